"""The corpus pipeline: from raw documents to batches for training.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it
keeps, with all their columns; the last one returns the batches. :func:`run`
applies the stages in order to table ``documents`` of a folder and writes every
result below the shared folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm import decontamination, packing, quality_model, quality_rules, simhash
from cellscope.llm.common import read, stored

# Documents below this calibrated probability of being good are dropped.
LEAST_QUALITY = 0.5


def _keep(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id and text are listed in ``chosen`` (``doc_id, text_id``)."""
    chosen = chosen.select(F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_text"))
    return docs.join(chosen, same, "left_semi")


def quality_rule_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _keep(docs, quality_rules.judge(docs, read(spark, data_dir, "labels")).where("kept"))


def quality_model_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds more likely bad than good."""
    scores = quality_model.score_quality(docs, read(spark, data_dir, "labels"))
    return _keep(docs, scores.where(F.col("score") >= LEAST_QUALITY))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Documents without an id, or with the same id, are told apart by their text.
    """
    groups = simhash.near_groups(docs)
    first = groups.groupBy("root").agg(F.min(F.struct("doc_id", "text_id")).alias("f")).select("f.*")
    return _keep(docs, first).dropDuplicates(["doc_id", "text"])


def decontamination_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.contamination(docs, read(spark, data_dir, "benchmark"))
    return _keep(docs, found.where("n_hit = 0"))


def packing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put every remaining document into a length bucket and a batch."""
    return packing.pack_documents(docs, packing.default_rank_file())


STAGES = [
    ("quality rules", quality_rule_stage),
    ("quality classifier", quality_model_stage),
    ("near duplicates", near_duplicate_stage),
    ("benchmark decontamination", decontamination_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to table ``documents`` and return the batches."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

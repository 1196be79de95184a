"""Toxicity scores from two Kneser-Ney language models, one per class.

An *expression* is how a word begins, up to ``OPENING`` letters in any script, so the
inflected forms of a word count together. Scripts written without spaces give
every letter with the one after it instead. Each class's model discounts its own
counts, and what the discount frees goes to a backoff that both share: in how many
different texts of either class an expression was seen. Where the texts show no clear lean to one
class, both models use that backoff alone, so rare expressions stay neutral. A
document's evidence is the difference of its two log-likelihoods per expression,
which labelled documents that the counts have not seen turn into a probability.

Counts are Spark tables with a row per expression and grow with the corpus. The
table joined to the documents holds the expressions that lean to a class; Spark
broadcasts it while its files are below ``spark.sql.autoBroadcastJoinThreshold``
and shuffles both sides beyond, with equal results.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.common import read, stored

OPENING = 5
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF"  # Thai and Lao, Burmese, Khmer, Kana, Han
# Digits and all other letters of lower-cased text. Java matches a list of ranges several times faster than one of exceptions.
SPACED = rf"[a-z0-9\x80-\u0DFF\u0F00-\u0FFF\u10A0-\u177F\u1800-\u303F\u3100-\u33FF\uA000-{chr(sys.maxunicode)}]"
EXPRESSION = rf"(?=({SPACED}{{1,{OPENING}}}|[{UNSPACED}]{{1,2}}))(?:{SPACED}++|[{UNSPACED}])"
DISCOUNT = 0.75
CLEAR_LEAN = 10.83  # likelihood ratio that chance exceeds once in 1,000 expressions (chi-squared, one degree)
CALIBRATION_ROWS, CALIBRATION_SHARE = 50_000, 0.2
FOLDS, HELD_OUT_FOLD = 5, 0
COUNTS = ["ordinary", "toxic", "ordinary_texts", "toxic_texts"]
FLUSH_AT = 200_000  # expressions that a task counts before it hands them on


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    find = re.compile(EXPRESSION).findall
    counts: dict[str, list[int]] = {}

    def rows() -> pa.RecordBatch:
        columns = zip(*counts.values()) if counts else [[]] * len(COUNTS)
        return pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), *(pa.array(c, pa.int64()) for c in columns)], ["expression", *COUNTS])

    for b in batches:
        for text, toxic in zip(b.column("text"), b.column("toxic").to_pylist()):
            for expression, times in Counter(find(text.as_py() or "")).items():
                row = counts.setdefault(expression, [0, 0, 0, 0])
                row[toxic] += times
                row[2 + toxic] += 1
            if len(counts) >= FLUSH_AT:
                yield rows()
                counts.clear()
    yield rows()


def count_expressions(labelled: DataFrame) -> DataFrame:
    """Occurrences of every expression of ``text, toxic`` rows and the texts that hold it, per class."""
    lower = labelled.select(F.lower("text").alias("text"), F.col("toxic").cast("int").alias("toxic"))
    found = lower.mapInArrow(_count, ", ".join(["expression string", *(f"{c} long" for c in COUNTS)]))
    return found.groupBy("expression").agg(*(F.sum(c).alias(c) for c in COUNTS))


def kneser_ney(counts: DataFrame, texts: tuple[int, int]) -> DataFrame:
    """``expression``, its probability in either class's model (``p_ordinary``, ``p_toxic``) and its ``lean``.

    ``texts`` are the numbers of ordinary and toxic texts. ``lean`` is the likelihood
    ratio between the texts seen per class and those expected if the class did not matter.
    """
    shared = F.col("ordinary_texts") + F.col("toxic_texts")
    sums = [F.sum(c).alias(c) for c in COUNTS[:2]] + [F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in COUNTS[:2]]
    total = counts.agg(*sums, F.sum(shared).alias("shared")).first()
    models, lean = [], F.lit(0.0)
    for name, n in zip(COUNTS[:2], texts):
        size = total[name] or 0
        freed = DISCOUNT * total[f"{name}_kinds"] / size if size else 1.0
        own = F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) / max(size, 1)
        models.append((own + freed * shared / (total["shared"] or 1)).alias(f"p_{name}"))
        seen, expected = F.col(f"{name}_texts"), shared * (n / max(sum(texts), 1))
        lean += F.when(seen > 0, 2 * seen * F.ln(seen / expected)).otherwise(0.0)
    return counts.select("expression", *models, lean.alias("lean"))


def evidence(rows: DataFrame, ratios: DataFrame) -> DataFrame:
    """``rows`` with the mean log ratio of their expressions as ``evidence`` instead of ``text``.

    Repeated rows are weighed together and returned as often as they came.
    """
    keys = [c for c in rows.columns if c != "text"]
    found = F.posexplode_outer(F.regexp_extract_all(F.lower("text"), F.lit(EXPRESSION), F.lit(1)))
    hashed = rows.withColumn("_text", F.xxhash64("text"))  # before the texts are taken apart, so once per text
    pieces = hashed.select(*keys, "_text", found.alias("_pos", "expression"))
    mean = F.coalesce(F.sum("ratio"), F.lit(0)) / F.greatest(F.count("expression"), F.lit(1))
    copies = F.count_if(F.coalesce("_pos", F.lit(0)) == 0)
    weighed = pieces.join(ratios, "expression", "left").groupBy(*keys, "_text").agg(mean.alias("evidence"), copies.alias("_copies"))
    return weighed.select(*keys, "evidence", F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy")).drop("_copy")


def rising_steps(evidence: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that never falls as the evidence grows: the ends of each step and the share of toxic rows on it.

    Neighbouring steps are merged while the later one has no greater share.
    """
    values, at = np.unique(evidence, return_inverse=True)
    steps: list[tuple] = []  # rows, toxic rows, least and greatest evidence
    for x, rows, found in zip(values, np.bincount(at), np.bincount(at, toxic)):
        steps.append((rows, found, x, x))
        while len(steps) > 1 and steps[-2][1] * steps[-1][0] >= steps[-1][1] * steps[-2][0]:
            (n, t, low, _), (m, u, _, high) = steps[-2:]
            steps[-2:] = [(n + m, t + u, low, high)]
    n, y, low, high = np.array(steps or [(2, 1, 0, 0)], float).T
    return np.column_stack([low, high]).ravel(), np.repeat((y + 0.5) / (n + 1), 2)


def train(labelled: DataFrame) -> tuple[DataFrame, tuple[np.ndarray, np.ndarray]]:
    """Log ratios of the leaning expressions and probability steps, from ``doc_id, text, toxic`` rows.

    Rows whose id hashes low set the steps: a share of ``CALIBRATION_SHARE``, or about
    ``CALIBRATION_ROWS`` rows if that is less. All others are counted. Rows without
    a label are left out. Without rows, every score is one half.
    """
    place = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(1_000_000))
    labelled = stored(labelled.where(F.col("toxic").isin(0, 1)).select(place.alias("place"), "text", "toxic"), "toxicity-labelled")
    share = int(1_000_000 * min(CALIBRATION_SHARE, CALIBRATION_ROWS / max(labelled.count(), 1)))
    counted = labelled.where(F.col("place") >= share)
    texts = counted.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    models = kneser_ney(stored(count_expressions(counted), "toxicity-counts"), tuple(texts))
    ratio = F.round(1e6 * F.ln(F.col("p_toxic") / F.col("p_ordinary"))).cast("long")  # whole numbers add up alike in any order
    ratios = stored(models.where(F.col("lean") >= CLEAR_LEAN).select("expression", ratio.alias("ratio")), "toxicity-ratios")
    unseen = evidence(labelled.where(F.col("place") < share).select("place", "text", "toxic"), ratios).toPandas()
    return ratios, rising_steps(unseen["evidence"].to_numpy(), unseen["toxic"].to_numpy())


def score_toxicity(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the probability that each document is toxic, for ``doc_id, text``.

    ``labelled`` holds ``doc_id, text, toxic``, best with every text once (see
    :func:`different_texts`). Only texts enter the scores. NULL and empty texts
    have no expressions, hence no evidence, and are scored so.
    """
    ratios, steps = train(labelled)

    @F.pandas_udf("double")
    def probability(found: pd.Series) -> pd.Series:
        return pd.Series(np.interp(found, *steps))

    return evidence(documents.select("doc_id", "text"), ratios).select("doc_id", probability("evidence").alias("score"))


def different_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text, toxic`` of the labelled documents, each text once, under its smallest id.

    A page copied a thousand times would otherwise make its ordinary words look toxic.
    """
    ids = documents.select("doc_id", F.xxhash64("text").alias("text_id"))
    # Labels grow with the documents, so there is no size up to which they could be broadcast.
    first = ids.join(labels.hint("merge"), "doc_id").groupBy("text_id").agg(F.min(F.struct("doc_id", "toxic")).alias("f"))
    chosen = first.select("f.*", "text_id").hint("merge")
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    return texts.join(chosen, ["doc_id", "text_id"]).dropDuplicates(["doc_id", "text_id"]).drop("text_id")


def fold(folds: int) -> Column:
    """Fold of a document, by a checksum of its id."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def toxicity_scores(spark, data_dir: str) -> DataFrame:
    """Toxicity of every row of table ``documents``; fold 0 of 5 is never learned from."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").select("doc_id", "toxic").where(fold(FOLDS) != HELD_OUT_FOLD)
    scored = score_toxicity(documents, different_texts(documents, labels))
    return scored.select("doc_id", (fold(FOLDS) == HELD_OUT_FOLD).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

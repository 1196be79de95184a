"""Text rules whose cutoffs come with a bound on false rejection.

Fixed base rules reject texts that are too short or repeat themselves. Further
rules each compare one measure of the text with a cutoff. The cutoffs are set
on labelled documents: of all cutoffs on a grid, a rule may use those for which
an exact binomial test shows, with confidence ``1 - delta``, that at most a share
``alpha`` of good documents is rejected in each stratum. Both error budgets are
divided by the number of rules and strata (Bonferroni), so the bounds hold for
all of them together. Within one rule, cutoffs are tested from the most lenient
on and the first failure ends the series, which needs no further correction.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.llm.common import WHITE_SPACE, read, shifted, stored, words

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS, MAX_REPEAT_PCT = 50, 50
ALPHA, DELTA = 0.02, 0.05
GRID = 200

# Measures of which high values speak against a text; each is a share from 0 to 1.
MEASURES = ("symbol_share", "capital_share", "dup_line_share")


def _repeated_words(df: DataFrame, array: str, size: int = 3) -> DataFrame:
    """Add ``n_repeat_words``: words inside windows of ``size`` words that occur twice or more in the text.

    Window hashes are sorted with their positions; equal neighbours are repeats.
    """
    windows = F.arrays_zip(*[shifted(array, i).alias(f"w{i}") for i in range(size)])
    windows = F.slice(windows, 1, F.greatest(F.size(array) - size + 1, F.lit(0)))
    df = df.withColumn("_at", F.sort_array(F.transform(windows, lambda w, i: F.struct(F.xxhash64(w).alias("h"), i.alias("i")))))
    same = lambda a, b: F.coalesce(a.h == b.h, F.lit(False))
    df = df.withColumn("_twice", F.filter("_at", lambda w, i: same(w, F.get("_at", i - 1)) | same(w, F.get("_at", i + 1))))
    covered = F.flatten(F.transform("_twice", lambda w: F.sequence(w.i, w.i + size - 1)))
    return df.withColumn("n_repeat_words", F.size(F.array_distinct(covered)).cast("long")).drop("_at", "_twice")


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``lang`` with the counts that the rules use.

    NULL texts have no words. Lines count as repeated when they hold a word and
    equal an earlier line.
    """
    text = F.coalesce("text", F.lit(""))
    df = documents.select("doc_id", F.xxhash64("text").alias("text_id"), "lang", text.alias("text"), words(F.col("text"), WHITE_SPACE).alias("w"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\x0c\r"))) > 0)
    df = _repeated_words(df.withColumns({"lines": lines, "all": F.array_join("w", "")}), "w")
    return df.select(
        "doc_id",
        "text_id",
        "lang",
        F.size("w").cast("long").alias("n_words"),
        F.length("all").cast("long").alias("word_chars"),
        F.regexp_count("all", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.size("lines").alias("n_lines"),
        F.regexp_count("all", F.lit(r"\p{Lu}")).alias("n_capitals"),
    )


def base_failed() -> Column:
    """True for texts that the fixed rules reject."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PCT * F.col("n_words"))


def _steps(share: Column) -> Column:
    """A measure as a step from 0 to ``GRID``, rounded up."""
    return F.least(F.ceil(share * GRID), F.lit(GRID)).cast("int")


def with_steps(measured: DataFrame) -> DataFrame:
    """Add every measure as its step on the grid, and the stratum: the language, or ``other`` without one."""
    ratio = lambda a, b: _steps(F.col(a) / F.greatest(F.col(b), F.lit(1)))
    steps = [ratio("n_symbols", "word_chars"), ratio("n_capitals", "word_chars"), ratio("n_dup_lines", "n_lines")]
    return measured.withColumns({**dict(zip(MEASURES, steps)), "stratum": F.coalesce("lang", F.lit("other"))})


def allowed_rejections(n: Column, rate: float, error: Column) -> Column:
    """The most rejections among ``n`` good documents that prove a rate of at most ``rate``.

    That is the largest ``k`` with P(Binomial(n, rate) <= k) <= ``error``, or -1;
    the same test as an exact (Clopper-Pearson) upper bound. The terms are added
    up from 0 in logarithms; the sum passes ``error`` before ``n * rate``.
    """
    odds = math.log(rate / (1 - rate))
    start = F.struct(F.lit(-1).cast("long").alias("k"), (n * math.log1p(-rate)).alias("term"), F.lit(0.0).alias("total"))

    def add(s: Column, i: Column) -> Column:
        total = s.total + F.exp(s.term)
        term = s.term + F.log((n - i) / (i + 1)) + odds
        return F.struct(F.when(total <= error, i).otherwise(s.k).alias("k"), term.alias("term"), total.alias("total"))

    upto = F.floor(n * rate).cast("long")
    return F.when(n > 0, F.aggregate(F.sequence(F.lit(0).cast("long"), upto), start, add, lambda s: s.k)).otherwise(-1)


def choose_cutoffs(labelled: DataFrame, alpha: float = ALPHA, delta: float = DELTA) -> DataFrame:
    """Per stratum and measure the largest step that is still accepted.

    Takes documents with ``stratum``, the measures as steps and ``quality``. A
    cutoff must pass the binomial test and reject more bad than good documents;
    of those the one with the greatest difference is taken. Strata with too few
    good documents to prove anything get no cutoff. The table has at most
    one row per stratum and measure.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("step")) for m in MEASURES])).alias("m")
    good, bad = F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") == 0)
    steps = labelled.where(F.col("quality").isNotNull()).select("stratum", "quality", pairs).groupBy("stratum", "m.measure", "m.step").agg(good.alias("good"), bad.alias("bad"))
    per = Window.partitionBy("stratum", "measure")
    above = per.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    tests = steps.select(
        "stratum", "measure", "step",
        F.sum("good").over(per).alias("n"),
        F.coalesce(F.sum("good").over(above), F.lit(0)).alias("good_lost"),
        F.coalesce(F.sum("bad").over(above), F.lit(0)).alias("bad_lost"),
    )
    sizes = steps.groupBy("stratum").agg((F.sum("good") / len(MEASURES)).cast("long").alias("n"))
    strata = F.count("*").over(Window.partitionBy())
    limits = sizes.select("stratum", F.col("n").alias("n_good"), (F.lit(delta) / (len(MEASURES) * strata)).alias("error"))
    limits = limits.select("stratum", allowed_rejections(F.col("n_good"), alpha / len(MEASURES), F.col("error")).alias("allowed"))
    proven = tests.join(F.broadcast(limits), "stratum").where((F.col("good_lost") <= F.col("allowed")) & (F.col("bad_lost") > F.col("good_lost")))
    best = F.max_by("step", F.struct(F.col("bad_lost") - F.col("good_lost"), "step"))
    return proven.groupBy("stratum", "measure").agg(best.alias("cutoff"))


def judge(documents: DataFrame, labels: DataFrame, alpha: float = ALPHA, delta: float = DELTA) -> DataFrame:
    """Counts and verdict for every document.

    Takes ``doc_id, text, lang`` and ``doc_id, quality``. Returns the counts of
    :func:`measure`, ``base_failed``, ``kept`` and ``failed_rules``. Documents that
    pass the base rules are rejected when a measure exceeds the cutoff of their
    stratum. Without labels only the base rules apply. Repeated rows are judged
    alike; NULL and empty texts fail the base rules.
    """
    measured = stored(with_steps(measure(documents)).withColumn("base_failed", base_failed()), "quality-measures")
    holdout = measured.where(~F.col("base_failed")).join(labels.select("doc_id", "quality"), "doc_id")
    # Copies are no independent trials: every text counts once, as good if any of its labels says so.
    holdout = holdout.groupBy("stratum", "text_id", *MEASURES).agg(F.max("quality").alias("quality"))
    cutoffs = choose_cutoffs(holdout, alpha, delta).groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("measure", "cutoff"))).alias("cutoffs"))
    judged = measured.join(F.broadcast(cutoffs), "stratum", "left")
    failed = [F.when(F.col(m) > F.try_element_at("cutoffs", F.lit(m)), F.lit(m)) for m in MEASURES]
    judged = judged.withColumn("failed_rules", F.array_compact(F.array(*failed)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).drop("cutoffs", "stratum")


def quality_verdicts(spark, data_dir: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    judged = judge(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")

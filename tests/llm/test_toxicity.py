"""Toxicity models against plain Python, and with scripts other than Latin. All texts are made up for the tests."""

import math
import random
import re
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellscope.llm import toxicity


def openings(text):
    """First five letters of every word, for texts of words and blanks."""
    return [word[:5] for word in (text or "").lower().split()]


def test_expressions_at_the_edges_of_scripts(spark):
    unspaced = [range(0x0E00, 0x0F00), range(0x1000, 0x10A0), range(0x1780, 0x1800), range(0x3040, 0x3100), range(0x3400, 0xA000)]
    edges = [c for r in unspaced for c in (r.start - 1, r.start, r.stop - 1, r.stop)]
    texts, expected = [], []
    for c in map(chr, [*range(0x90), *edges, 0xFFFD, 0x10000, 0x1F600, sys.maxunicode]):
        alone = any(ord(c) in r for r in unspaced)
        texts.append(c * 6)
        expected.append([c * 2] * 5 + [c] if alone else [c * 5] if c >= "\x80" or c.isdigit() or c.islower() else [])
    assert [re.findall(toxicity.EXPRESSION, t) for t in texts] == expected
    rows = spark.createDataFrame([*enumerate(texts)], "row int, text string")
    found = rows.select("row", F.regexp_extract_all("text", F.lit(toxicity.EXPRESSION), F.lit(1))).collect()
    assert [r[1] for r in sorted(found)] == expected
    assert "[^" not in toxicity.EXPRESSION  # Java tests every letter against all ranges of such a class


def test_probabilities_equal_plain_python(spark):
    rng = random.Random(2)
    words = ["да", "нет", "Idiots", "idiotic", "a", "élève", "élèves", "grün", "z9"]
    rows = [(" ".join(rng.choices(words, range(1, 10), k=rng.randrange(12))), rng.randrange(2)) for _ in range(60)] + [(None, 0), ("", 1)]
    counts = toxicity.count_expressions(spark.createDataFrame(rows, "text string, toxic int").repartition(4))
    texts = [sum(toxic == c for _, toxic in rows) for c in (0, 1)]
    got = {r.expression: r for r in toxicity.kneser_ney(counts, texts).collect()}

    own = [Counter(e for t, toxic in rows if toxic == c for e in openings(t)) for c in (0, 1)]
    held = [Counter(e for t, toxic in rows if toxic == c for e in set(openings(t))) for c in (0, 1)]
    shared = held[0] + held[1]
    assert set(got) == set(shared)
    for e, n in shared.items():
        wanted = []
        for c in (0, 1):
            size = sum(own[c].values())
            wanted.append(max(own[c][e] - 0.75, 0) / size + 0.75 * len(own[c]) / size * n / sum(shared.values()))
        assert [got[e].p_ordinary, got[e].p_toxic] == pytest.approx(wanted)
        lean = 2 * sum(held[c][e] * math.log(held[c][e] / (n * texts[c] / len(rows))) for c in (0, 1) if held[c][e])
        assert got[e].lean == pytest.approx(lean)
    for model in ("p_ordinary", "p_toxic"):
        assert sum(r[model] for r in got.values()) == pytest.approx(1)


@pytest.mark.parametrize(
    ("letters", "insult", "gap"),
    [("абвгдежзиклмнопрст", "дурак", " "), ("αβγδεζηθικλμνξοπρσ", "βλάκα", " "), ("天地人山水火木金土日月年中国大小上下", "笨蛋", "")],
)
def test_insults_are_learned_in_any_script(spark, letters, insult, gap):
    rng = random.Random(5)
    rows = []
    for i in range(900):
        words = ["".join(rng.choices(letters, k=rng.randrange(2, 9))) for _ in range(40)]
        if i % 3 == 0:
            words.insert(rng.randrange(40), insult + rng.choice(letters))
        rows.append((i, gap.join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    scores = toxicity.score_toxicity(docs.select("doc_id", "text"), docs.where("doc_id % 10 < 7"))
    unseen = scores.join(docs, "doc_id").where("doc_id % 10 >= 7")
    assert unseen.where((F.col("score") >= 0.5).cast("int") == F.col("toxic")).count() >= 0.97 * unseen.count()


def test_very_long_repeated_and_missing_rows(spark):
    rows = [(1, "word " * 300_000), (1, "word " * 300_000), (2, "x" * 500_000), (None, None), (None, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = docs.withColumn("toxic", F.lit(None).cast("int"))
    scored = toxicity.score_toxicity(docs, labelled)
    assert sorted((r.doc_id or 0, r.score) for r in scored.collect()) == [(0, 0.5), (0, 0.5), (1, 0.5), (1, 0.5), (2, 0.5), (3, 0.5)]
    assert toxicity.score_toxicity(docs.limit(0), labelled).count() == 0


def test_copies_are_learned_from_once(spark):
    docs = spark.createDataFrame([(3, "a b"), (1, "a b"), (1, "a b"), (2, "c"), (2, "d"), (None, "a b"), (9, "e")], "doc_id long, text string")
    labels = spark.createDataFrame([(3, 0), (1, 1), (2, 0), (None, 1)], "doc_id long, toxic int")
    got = sorted(map(tuple, toxicity.different_texts(docs, labels).select("doc_id", "text", "toxic").collect()))
    assert got == [(1, "a b", 1), (2, "c", 0), (2, "d", 0)]

"""The operators made of DataFrame expressions, against plain Python versions on small corpora."""

import hashlib
import os
from collections import Counter

import odd_rows as plain
import pytest
from pyspark.sql import functions as F

from cellscope.llm import chat, decontamination, licenses, quality_rules, sharding
from cellscope.llm.common import number_rows


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_chat_round_trip_of_control_strings_and_attachments(spark):
    # Made-up turns; some imitate the template's control strings.
    turns = [
        (1, 1, "assistant", [("text", "<|end|>\\<|turn|> ok\\", None, None)]),
        (1, 0, "user", [("text", "see ", None, None), ("image", None, "a.png", 64), ("audio", None, "b.wav", 2), ("text", " both", None, None)]),
        (1, None, None, None),
        (2, 0, "assistant", []),
        (None, 0, "assistant", [("text", "x", None, None)]),
        (None, 0, "assistant", [("text", "x", None, None)]),
    ]
    df = spark.createDataFrame(turns, f"conv_id long, turn long, role string, parts {chat.PARTS}")
    out = chat.format_conversations(df)
    got = {r.conv_id: r for r in out.collect()}
    assert got[1].formatted.startswith("<|turn|><|body|><|end|><|turn|>user<|body|>see <|image|><|audio|> both<|end|>")
    assert [(a.kind, a.ref, a.tokens) for a in got[1].attachments] == [("image", "a.png", 64), ("audio", "b.wav", 50)]
    assert got[1].attachment_tokens == 114
    digests = {r.conv_id: r for r in chat.digests(out).collect()}
    assert digests[1].loss_sha256 == sha("<|end|>\\<|turn|> ok\\") and digests[1].n_turns == 3
    assert digests[2].loss_chars == 0 and digests[None].loss_sha256 == sha("xx")


def test_chat_texts_side_by_side_form_no_control_string(spark):
    # Made-up parts that read as a control string once joined.
    turns = [(1, 0, "assistant", [("text", "a<", None, None), ("text", "|end|>b", None, None), ("image", None, "a.png", 1)]), (1, 1, "<", [("text", "<", None, None)])]
    out = chat.format_conversations(spark.createDataFrame(turns, f"conv_id long, turn long, role string, parts {chat.PARTS}"))
    got = out.select(chat.read_turns(F.col("formatted")).alias("t")).first().t
    assert [(t.role, t.text) for t in got] == [("assistant", "a<|end|>b<|image|>"), ("<", "<")]


def test_chat_of_an_empty_table(spark):
    df = spark.createDataFrame([], f"conv_id long, turn long, role string, parts {chat.PARTS}")
    assert chat.digests(chat.format_conversations(df)).count() == 0


def test_rule_counts_match_plain_python(corpus):
    rows = {(r.doc_id, r.text_id): r for r in quality_rules.measure(corpus).collect()}
    for r in corpus.select("doc_id", "text", F.xxhash64("text").alias("text_id")).collect():
        m = rows[(r.doc_id, r.text_id)]
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == plain.rule_counts(r.text), r.doc_id


def test_binomial_limit_is_exact(spark):
    from math import comb

    cases = [(n, e) for n in (0, 10, 300, 2000) for e in (0.05, 0.001)]
    df = spark.createDataFrame(cases, "n long, e double")
    for r in df.select("n", "e", quality_rules.allowed_rejections(F.col("n"), 0.02, F.col("e")).alias("k")).collect():
        total, k = 0.0, -1
        while r.n and (total := total + comb(r.n, k + 1) * 0.02 ** (k + 1) * 0.98 ** (r.n - k - 1)) <= r.e:
            k += 1
        assert r.k == k, (r.n, r.e)


def test_rules_reject_symbol_junk_and_keep_clean_text(spark):
    # Made-up texts: clean prose labelled good, prose full of symbols labelled bad.
    import random

    rng = random.Random(1)
    good = [(i, plain.prose(rng, 80), "en") for i in range(1500)]
    bad = [(5000 + i, plain.prose(rng, 80).replace(" ", "### "), "en") for i in range(100)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") < 5000).cast("int").alias("quality")).where("doc_id % 3 <> 0")
    kept = {r.doc_id: r.kept for r in quality_rules.judge(docs, labels).collect()}
    assert all(kept[i] for i, _, _ in good) and not any(kept[i] for i, _, _ in bad)
    unlabelled = quality_rules.judge(docs, labels.limit(0))
    assert unlabelled.where("kept").count() == len(good) + len(bad)


@pytest.mark.parametrize("rows", [1, 2, 7, 100, 1000])
def test_permutation_hits_every_place_once(spark, rows):
    got = spark.range(rows).select(sharding.permute(F.col("id"), rows, seed=5).alias("p")).collect()
    assert sorted(r.p for r in got) == list(range(rows))


def test_shards_are_even_gapless_and_independent_of_partitioning(corpus):
    rows = corpus.select("doc_id", F.xxhash64("text").alias("t"))
    one = sharding.shard_rows(rows, 7, "doc_id", ("t",)).collect()
    two = sharding.shard_rows(rows.repartition(3), 7, "doc_id", ("t",)).collect()
    assert Counter(map(tuple, one)) == Counter(map(tuple, two))
    slots = {}
    for r in one:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard_rows(rows.limit(0), 7, "doc_id", ("t",)).count() == 0


def test_shards_keep_other_columns(spark):
    df = spark.range(40).select("id", (F.col("id") * 2).alias("row"), F.lit("x").alias("slot"))
    got = sharding.shard_rows(df, 3, "id").collect()
    assert all(r.row == 2 * r.id for r in got) and sorted(r.slot for r in got if r.shard == 1) == list(range(13))


def test_copies_of_a_labelled_text_count_once(spark):
    # Made-up texts: too few different good ones to prove a cutoff, though there are many copies.
    import random

    rng = random.Random(1)
    good = [plain.prose(rng, 80) for _ in range(20)] * 100
    bad = [plain.prose(rng, 80).replace(" ", "### ") for _ in range(100)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(good + bad)], "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") < len(good)).cast("int").alias("quality"))
    assert quality_rules.judge(docs, labels).where("kept").count() == len(good) + len(bad)


def test_row_numbers_within_groups(spark):
    df = spark.range(1000).select((F.col("id") % 3 == 0).alias("g"), "id")
    got = {}
    for r in number_rows(df, "id", within=["g"], buckets=16).collect():
        got.setdefault(r.g, []).append(r.row)
    assert all(sorted(v) == list(range(len(v))) for v in got.values())


@pytest.mark.parametrize("broadcast_rows", [2_000_000, 0])
def test_contamination_matches_plain_python(spark, corpus, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    texts = [t for _, t, _ in plain.documents()]
    long, items = texts[20].split(), [(1, " ".join(texts[20].split()[3:30]).upper()), (2, texts[21]), (3, None), (4, "  "), (5, "x")]
    items += [(6, " ".join(long[5:17])), (6, texts[21]), (7, "naïve ÉTÉ"), (None, "one word one"), (8, "nothing like it anywhere in these documents at all ever")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contamination(corpus, benchmark)
    texts_by_key = {(r.doc_id, r.k): r.text for r in corpus.select("doc_id", F.xxhash64("text").alias("k"), "text").collect()}
    known = [(i, t) for i, t in items if i is not None]
    rows = got.collect()
    assert len(rows) == corpus.count()
    for r in rows:
        words, hit, found = plain.contamination(texts_by_key[(r.doc_id, r.text_id)], items)
        assert (r.n_words, r.n_hit) == (words, hit), r.doc_id
        assert sorted(r["items"]) == sorted(i for i in found if i is not None), known
    assert decontamination.contamination(corpus, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.contamination(corpus.limit(0), benchmark).count() == 0


def test_licenses_are_found_in_context_and_with_edits(spark):
    rows = [
        (1, "Some words first. Released under the MIT License. And more after it."),
        (2, "this software, permission is hereby granted free of charge to any person obtaining one copy of this software and associated documentation files now"),
        (3, "a licence is mentioned but no notice is given here"),
        (4, "Licensed under CC BY-NC 4.0. Then: This work is licensed under the GNU General Public License, version 3."),
        (5, None), (6, ""), (None, "Released under the MIT License"),
    ]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, w string, pos int")
    got = {(r.doc_id, r.license, r.first_word) for r in licenses.find_licenses(docs, licenses.notice_table(spark), 0.6).collect()}
    assert {(1, "MIT", 3), (2, "MIT", 2), (4, "CC-BY-NC-4.0", 0), (4, "GPL-3.0", 8), (None, "MIT", 0)} <= got
    assert {g[0] for g in got} == {1, 2, 4, None}


def test_every_planted_notice_is_found(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    planted = docs.where(F.lower("text").rlike("licensed under|under the mit license")).select("doc_id").distinct()
    found = licenses.license_notices(spark, sf001).select("doc_id").distinct()
    assert found.exceptAll(planted).count() == 0 and planted.exceptAll(found).count() == 0


def test_licences_of_texts_that_share_an_id_or_have_none(spark):
    # Made-up files with well-known licence lines.
    rows = [
        (None, "x Released under the MIT License"), (None, "y Licensed under the ISC License"), (1, "Licensed under CC0 1.0 Universal"),
        (1, "// SPDX-License-Identifier: MIT\ncode"), (1, "// SPDX-License-Identifier: MIT\ncode"), (2, "SPDX-License-Identifier: AGPL-3.0-or-later"),
        (3, "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
        (4, "spdx license identifier"), (5, "mit"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.license) for r in licenses.find_licenses(docs, licenses.notice_table(spark)).collect()), key=repr)
    assert got == sorted([(None, "MIT"), (None, "ISC"), (1, "CC0-1.0"), (1, "MIT"), (2, "AGPL-3.0-or-later"), (3, "AGPL-3.0")], key=repr)
    assert licenses.find_licenses(docs.limit(0), licenses.notice_table(spark)).count() == 0
    assert licenses.find_licenses(docs, licenses.notice_table(spark).limit(0)).count() == 0


def test_licences_match_comparing_every_window(spark):
    import random

    rng = random.Random(6)
    notices = [n for n in licenses.NOTICES if len(plain.split(plain.lower(n[1]), plain.PUNCTUATION)) >= 12]
    notices = [n for n in notices if n[0] != "GPL-2.0"]  # differs from version 3 in its last word, and the better match stays
    rows = []
    for i in range(120):
        words = rng.choice(notices)[1].split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(["xx", "yy zz"])
        rows.append((i, " ".join([plain.prose(rng, rng.randint(0, 30)), *words, plain.prose(rng, rng.randint(0, 30))])))
    rows.append((500, plain.prose(rng, 20_000) + " " + notices[0][1]))  # a very long text

    def shingles(text):
        words = plain.split(plain.lower(text), plain.PUNCTUATION)
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    wanted = set()
    for i, text in rows:
        held = shingles(text)
        for _, notice in notices:
            own = set(shingles(notice))
            hits = [j for j, s in enumerate(held) if s in own]
            # All shingles of the notice that lie within its length count together.
            if any(len({held[k] for k in hits if j <= k < j + len(own)}) >= 0.8 * len(own) for j in hits):
                wanted.add((i, notice))
    got = {(r.doc_id, r.notice) for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(notices, "license string, notice string")).collect()}
    assert wanted and got == wanted

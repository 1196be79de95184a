"""Periodic runs, ranked search and repeated passages against plain versions on small texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import odd_rows as plain

from cellscope.llm import periodic_runs, repeated_text, search


def plain_runs(words):
    """All runs by trying every period: maximal stretches of equal words, each with its smallest period only."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        while start < n - q:
            end = start
            while end < n - q and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            inner = words[start : start + length]
            smaller = any(all(inner[i] == inner[i + p] for i in range(length - p)) for p in range(1, q))
            if length >= max(6, 4 * q) and not smaller:
                found.append((start, length, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_of_random_and_periodic_words_match_every_period():
    rng = random.Random(4)
    cases = [[rng.choice("ab") for _ in range(rng.randint(0, 60))] for _ in range(300)]
    for _ in range(300):
        block = [rng.choice("abcd") for _ in range(rng.randint(1, 9))]
        body = (block * 9)[: rng.randint(1, 9 * len(block))]
        cases.append([rng.choice("abcd") for _ in range(rng.randint(0, 9))] + body + [rng.choice("abcd")] + body[: rng.randint(0, 40)])
    documents = [[w.encode() for w in words] for words in cases]
    for words, runs in zip(cases, periodic_runs.runs_of_documents(documents)):
        assert [tuple(r) for r in runs.tolist()] == plain_runs(words), words


def test_runs_and_collapsed_texts_of_odd_documents(spark, corpus):
    texts = {(r.doc_id, r.text) for r in corpus.select("doc_id", "text").collect()}
    rows = periodic_runs.find_runs(corpus).collect()
    assert len(rows) == corpus.count()
    by_id = {i: t for i, t in texts if i is not None}
    for r in rows:
        if r.doc_id is None:
            continue
        words = plain.split(by_id[r.doc_id])
        assert r.n_words == len(words)
        if len(words) < 500:
            runs = plain_runs(words)
            assert [tuple(x) for x in r.runs] == runs
            dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
            assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    long = next(r for r in rows if r.doc_id == 405)
    assert [tuple(x) for x in long.runs] == [(0, 18000, 2)] and long.collapsed == "one word"
    assert periodic_runs.find_runs(corpus.limit(0)).count() == 0


def test_run_digests_name_the_longest_run_first_on_ties(spark):
    # Made-up words: two runs of six words each.
    docs = spark.createDataFrame([(1, "b b b b b b x a a a a a a"), (2, None)], "doc_id long, text string")
    one, two = periodic_runs.run_digests(periodic_runs.find_runs(docs)).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 0, 6, 1, 6000)
    assert one.runs_sha256 == plain.sha("0,6,1\n7,6,1\n") and one.collapsed_sha256 == plain.sha("b x a")
    assert (two.n_runs, two.start, two.length, two.period, two.exponent_milli) == (0, None, None, None, None)
    assert two.runs_sha256 == two.collapsed_sha256 == plain.sha("")


def plain_ranking(documents, text, k):
    """``(doc_id, score)`` of the best documents by scoring all of them."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", plain.lower(t))
    counts = [(i, Counter(split(t))) for i, t in documents]
    n, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    scored = []
    for i, c in counts:
        m = 50 + 50 * sum(c.values()) * n // max(total, 1)
        parts = [math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in set(split(text)) if c[w]]
        scored.append((-sum(parts), i is None, i or 0, i))
    return [(i, -s) for s, _, _, i in sorted(scored, key=lambda r: r[:3]) if s < 0][:k]


def test_search_matches_scoring_every_document(spark, corpus, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BYTES", 3000)  # several blocks of queries
    texts = [t for _, t, _ in plain.documents()]
    queries = [(1, texts[5]), (2, texts[20]), (3, "Two naïve ÉTÉ"), (4, None), (5, "notfound anywhere"), (None, texts[7][:200]), (1, "one word")]
    table = spark.createDataFrame([(*q, "x") for q in queries], "item_id long, text string, rank string")
    for k in (1, 7, 50):
        wanted = Counter((q, rank, *r) for q, t in queries for rank, r in enumerate(plain_ranking([d[:2] for d in plain.documents()], t, k), 1))
        assert Counter(map(tuple, search.search(corpus, table, k).collect())) == wanted
    assert search.search(corpus.limit(0), table).count() == 0
    assert search.search(corpus, table.limit(0)).count() == 0


def test_best_first_search_keeps_the_first_of_equal_scores():
    rng = np.random.default_rng(1)
    for _ in range(60):
        documents, words = int(rng.integers(1, 200)), 6
        held = [np.flatnonzero(rng.random(words) < 0.4) for _ in range(documents)]
        impacts = rng.integers(0, 4, sum(map(len, held)))
        index = search.PostingLists(np.array([len(h) for h in held]), np.concatenate(held), impacts, words)
        query = np.flatnonzero(rng.random(words) < 0.7)
        scores, at = [], 0
        for d, h in enumerate(held):
            scores.append((int(impacts[at : at + len(h)][np.isin(h, query)].sum()), -d))
            at += len(h)
        assert sorted(index.top(query, 9), reverse=True) == sorted((s for s in scores if s[0]), reverse=True)[:9]


def plain_repeats(texts, length):
    """Removed places of each text by counting all its strings of ``length`` bytes."""
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    return [{j for i in range(len(t) - length + 1) if counts[t[i : i + length]] > 1 for j in range(i, i + length)} for t in texts]


def repeat_cases(rng):
    """Made-up texts that share passages, with edits, copies, periodic and odd texts."""
    passages = [plain.prose(rng, 60) for _ in range(4)]
    texts = [None, "", "short", "x" * 700, "ab" * 300, "é" * 250]
    for _ in range(60):
        own = [plain.prose(rng, rng.randint(1, 60)) for _ in range(3)]
        shared = rng.choice(passages)
        a, b = sorted(rng.choices(range(len(shared)), k=2))
        texts.append(rng.choice([own[0] + shared + own[1], own[0] + shared[a:b] + own[1], shared[a:] + own[2] + shared[:b], own[0], shared]))
    return texts


def test_removed_bytes_match_counting_every_string(spark):
    rng = random.Random(9)
    for length in (400, 100, 20, 3):
        texts = repeat_cases(rng)
        rows = [(i if i % 7 else None, t, i) for i, t in enumerate(texts)] + [(11, texts[11], 0)]  # one row twice
        docs = spark.createDataFrame(rows, "doc_id long, text string, row long").repartition(3)
        wanted = Counter()
        raw = [(t or "").encode() for _, t, _ in rows]
        for (i, _, _), text, gone in zip(rows, raw, plain_repeats(raw, length)):
            edges = tuple((j, j - 1 in gone) for j in range(len(text) + 1) if (j in gone) != (j - 1 in gone))
            wanted[(i, len(text), tuple(j for j, _ in edges), bytes(c for j, c in enumerate(text) if j not in gone))] += 1
        got = repeated_text.remove_repeats(docs, length).collect()
        assert Counter((r.doc_id, r.n_bytes, tuple(x for s in r.removed for x in s), bytes(r.kept)) for r in got) == wanted, length
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0


def test_a_long_text_cut_into_parts_repeats_across_the_cuts(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "TOGETHER", 500)
    rng = random.Random(2)
    passage = plain.prose(rng, 400)
    texts = [plain.prose(rng, 300) + passage + plain.prose(rng, 100), passage[50:], passage[:1200] + "!" + passage[1201:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept) for r in repeated_text.remove_repeats(docs).collect()}
    raw = [t.encode() for t in texts]
    for i, (text, gone) in enumerate(zip(raw, plain_repeats(raw, 400))):
        assert got[i] == bytes(c for j, c in enumerate(text) if j not in gone)

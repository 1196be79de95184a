"""Near duplicates, classifiers, packing, token files and the pipeline."""

import itertools
import os
import random

import numpy as np
import odd_rows as plain
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cellscope.llm import packing, quality_model, simhash, token_files, toxicity
from cellscope.llm.components import connected_components

VOCABULARY = os.environ.get("TOKENIZER_DIR")


def test_near_groups_match_all_pairs(corpus):
    rows = simhash.near_groups(corpus).collect()
    texts = {(r.doc_id, r.k): r.text for r in corpus.select("doc_id", F.xxhash64("text").alias("k"), "text").collect()}
    prints = [plain.fingerprint(texts[(r.doc_id, r.text_id)]) for r in rows]
    assert [r.print % (1 << 64) for r in rows] == prints
    roots = plain.components(prints, simhash.DISTANCE)
    least = {}
    for r, root in zip(rows, roots):
        if r.doc_id is not None:
            least[root] = min(least.get(root, r.doc_id), r.doc_id)
    assert [r.component_id for r in rows] == [least[root] for root in roots]
    assert len(rows) == corpus.count()


def test_near_duplicate_stage_keeps_different_texts_without_or_with_the_same_id(spark):
    rng = random.Random(8)
    a, b, c, d, e = (plain.prose(rng, 60) for _ in range(5))
    docs = spark.createDataFrame([(None, a), (None, b), (None, b), (None, c), (1, d), (1, e), (1, e), (2, d)], "doc_id long, text string")
    kept = corpus_pipeline.near_duplicate_stage(spark, docs, "").collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted([("None", a), ("None", b), ("None", c), ("1", d), ("1", e)])


def test_links_find_every_near_pair_of_a_dense_cluster():
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    values = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.choice([0, 1, 2, 3, 4, 6]))) for _ in range(900)}
    values = np.array(sorted(values | {0, (1 << 64) - 1}), np.uint64)
    values = values[np.argsort(simhash.gray_rank(values))]
    found = {(int(i), int(j)) for a, b in simhash.near(np.zeros(len(values), np.int64), values, 2) for i, j in zip(a, b)}
    wanted = {(i, j) for i, j in itertools.combinations(range(len(values)), 2) if (int(values[i]) ^ int(values[j])).bit_count() <= 2}
    assert found == wanted


def test_links_find_every_near_pair_in_groups_of_mixed_sizes():
    rng = random.Random(7)
    rows = []
    for group, size in enumerate((2, 300, 1, 17, 2)):
        centre, values = rng.getrandbits(64), set()
        while len(values) < size:
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.choice([0, 1]))) ^ (rng.getrandbits(64) if len(values) > 40 else 0))
        rows += [(group, v) for v in values]
    groups, values = np.array([g for g, _ in rows]), np.array([v for _, v in rows], np.uint64)
    order = np.lexsort((simhash.gray_rank(values), groups))
    groups, values = groups[order], values[order]
    found = {(int(i), int(j)) for a, b in simhash.near(groups, values, 2) for i, j in zip(a, b)}
    pairs = itertools.combinations(range(len(values)), 2)
    wanted = {(i, j) for i, j in pairs if groups[i] == groups[j] and (int(values[i]) ^ int(values[j])).bit_count() <= 2}
    assert found == wanted and {int(groups[i]) for i, _ in wanted} == {0, 1, 3, 4}


def test_components_of_a_chain_a_star_and_nothing(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, 500 + i) for i in range(1, 40)] + [(7, 7), (3, 900)]
    random.Random(0).shuffle(edges)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {500 + i: 500 for i in range(40)} | {3: 3, 900: 3}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def labelled_texts(spark, mark):
    """Made-up texts; half of them carry a marker, which is what the label says."""
    rng = random.Random(4)
    rows = []
    for i in range(1200):
        text, marked = plain.prose(rng, 60), i % 2
        rows.append((i, mark(text, rng) if marked else text, marked))
    return spark.createDataFrame(rows, "doc_id long, text string, label int").repartition(4)


def test_toxicity_is_learned_from_inflected_words(spark):
    def mark(text, rng):
        words = text.split()
        for _ in range(3):
            words.insert(rng.randrange(len(words)), "zwerg" + rng.choice(plain.SYLLABLES))  # a made-up insult
        return " ".join(words)

    docs = labelled_texts(spark, mark)
    seen = docs.where("doc_id % 10 < 7").withColumnRenamed("label", "toxic")
    odd = spark.createDataFrame([(9000, None), (9001, ""), (9001, "")], "doc_id long, text string")
    scores = toxicity.score_toxicity(docs.select("doc_id", "text").union(odd), seen)
    unseen = scores.join(docs, "doc_id").where("doc_id % 10 >= 7")
    assert unseen.where((F.col("score") >= 0.5).cast("int") == F.col("label")).count() >= 0.95 * unseen.count()
    assert scores.where("doc_id >= 9000 and score between 0 and 1").count() == 3
    assert toxicity.score_toxicity(odd, seen.limit(0)).where("score = 0.5").count() == 3


def test_quality_is_learned_from_context(spark):
    docs = labelled_texts(spark, lambda text, _: text.replace(" ", "!! ").upper())
    labels = docs.where("doc_id % 10 < 7").select("doc_id", (1 - F.col("label")).alias("quality"))
    odd = spark.createDataFrame([(9000, None), (9001, "")], "doc_id long, text string")
    scores = quality_model.score_quality(docs.select("doc_id", "text").union(odd), labels)
    unseen = scores.join(docs, "doc_id").where("doc_id % 10 >= 7")
    assert unseen.where((F.col("score") < 0.5).cast("int") == F.col("label")).count() >= 0.97 * unseen.count()
    assert scores.where("doc_id >= 9000 and score between 0 and 1").count() == 2
    assert quality_model.score_quality(odd, labels.limit(0)).where("score = 0.5").count() == 2


def test_held_out_accuracy_on_the_tables(data_root, spark):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    quality = quality_model.quality_scores(spark, folder).join(labels, "doc_id").where("held_out")
    assert quality.where("predicted = quality").count() >= 0.95 * quality.count()
    # Some labels are wrong by design, so no score can match all of them.
    toxic = toxicity.toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out")
    assert toxic.where("predicted = toxic").count() >= 0.97 * toxic.count()


def test_buckets_pad_least(spark):
    rng = np.random.default_rng(3)
    for size, buckets in ((1, 3), (6, 2), (9, 4), (5, 9)):
        lengths = np.sort(rng.choice(100, size, replace=False)) + 1
        counts = rng.integers(1, 50, size)

        def padding(ends):
            return sum(int(n) * (int(lengths[min(e for e in ends if e >= i)]) - int(lengths[i])) for i, n in enumerate(counts))

        least = min(padding((*cut, size - 1)) for k in range(min(buckets, size)) for cut in itertools.combinations(range(size - 1), k))
        ends = packing.best_buckets(counts, counts * lengths, lengths, buckets)
        assert len(ends) <= buckets and ends[-1] == size - 1 and padding(ends) == least


def test_exact_lengths_beyond_a_few_hundred_tokens_pad_least(spark):
    rows = [(i, 1000 + i % 11) for i in range(11_000)] + [(20_000 + i, 7) for i in range(3)]
    df = spark.createDataFrame(rows, "doc_id long, n_tokens long").withColumn("slot", F.lit("x")).withColumn("bucket", F.lit("x"))
    packed = packing.pack(df, buckets=2)
    padding = packed.agg(F.sum(F.col("padded_length") - F.col("n_tokens"))).first()[0]
    lengths = sorted(n for _, n in rows)
    least = min(sum((max(p) * len(p) - sum(p)) for p in ([n for n in lengths if n <= c], [n for n in lengths if n > c]) if p) for c in set(lengths))
    assert padding == least
    assert packed.count() == len(rows) and set(packed.columns) == {"doc_id", "n_tokens", "bucket", "padded_length", "batch", "slot"}


def test_buckets_pad_least_over_many_lengths():
    rng = np.random.default_rng(8)
    for _ in range(40):
        size, buckets = int(rng.integers(1, 60)), int(rng.integers(1, 7))
        lengths, counts = np.sort(rng.choice(5000, size, replace=False)), rng.integers(1, 90, size)
        cost = np.r_[0.0, np.full(size, np.inf)]  # plain dynamic program over all cuts
        for _ in range(buckets):
            cost = np.array([0.0] + [min(cost[j], min(cost[i] + int((counts[i:j] * (lengths[j - 1] - lengths[i:j])).sum()) for i in range(j))) for j in range(1, size + 1)])
        ends = packing.best_buckets(counts, counts * lengths, lengths, buckets)
        starts = [0, *(e + 1 for e in ends)]
        padding = sum(int((counts[a : e + 1] * (lengths[e] - lengths[a : e + 1])).sum()) for a, e in zip(starts, ends))
        assert len(ends) <= buckets and ends[-1] == size - 1 and padding == cost[-1]


def test_batches_hold_the_budget_and_every_document(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([0, 5, 5, 5, 40, 300])) for i in range(3000)] + [(None, 7), (None, 7), (1, 100_000)]
    df = spark.createDataFrame(rows, "doc_id long, n_tokens long")
    got = packing.pack(df, budget=1000).collect()
    assert sorted((r.n_tokens for r in got)) == sorted(n for _, n in rows)
    batches = {}
    for r in got:
        assert r.n_tokens <= r.padded_length
        batches.setdefault((r.bucket, r.batch), []).append(r)
    for held in batches.values():
        assert sorted(r.slot for r in held) == list(range(len(held)))
        assert len(held) == 1 or len(held) * held[0].padded_length <= 1000
    assert packing.pack(df.limit(0)).count() == 0


@pytest.mark.skipif(not VOCABULARY, reason="TOKENIZER_DIR names no vocabularies")
def test_token_files_round_trip(spark, corpus, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(VOCABULARY, "byte_bpe_50k.json")
    parts = token_files.write_tokens(corpus, file, f"{scratch}/tokens", length=64).collect()
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    texts = sorted(plain.documents(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    read = [d for p in sorted(parts, key=lambda p: p.part) for d in token_files.read_documents(p.path)]
    assert [d for d, _ in read] == [r[0] for r in texts]
    for (_, ids), (_, text, _) in zip(read, texts):
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [token_files.END]
    stream = np.concatenate([ids for _, ids in token_files.read_documents(parts[0].path)])
    ids, mask = token_files.sequence(parts[0].path + ".arrow", 1)
    assert ids.tolist() == stream[64:128].tolist() and mask.all()


def test_arrow_finds_folders_named_for_hadoop():
    assert token_files.arrow_uri("s3a://bucket/a/s3a://b") == "s3://bucket/a/s3a://b"
    assert token_files.arrow_uri("file:///tmp/x") == "file:///tmp/x" and token_files.arrow_uri("/tmp/s3a://") == "/tmp/s3a://"


@pytest.mark.skipif(not VOCABULARY, reason="TOKENIZER_DIR names no vocabularies")
def test_odd_white_space_is_encoded_as_a_whole_text(spark):
    from tokenizers import Tokenizer

    with open(os.path.join(VOCABULARY, "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    encoder, rng = token_files.Encoder(definition), random.Random(6)
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    pieces = [" ", "  ", "\n", "\t", " ", " ", "\x1c", "\x85", "a", "'s", "12", "!", "é", "<|endoftext|>", "　"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 12)))
        assert np.frombuffer(encoder.encode(text), encoder.kind).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)

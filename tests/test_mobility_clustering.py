import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from cellscope.functions.hours import hour_span
from cellscope.operators import clustering, mobility
from helpers import hourly, sessions, utc


def test_hour_codecs(spark):
    df = spark.createDataFrame([(9, 11), (23, 1), (None, 3)], "a int, b int")
    assert [r[0] for r in df.select(hour_span("a", "b")).collect()] == [[9, 10, 11], [], None]


def test_signatures_keep_repeated_rows(spark):
    rows = [dict(circle="alpha", partition_date="2026-05-11", imsi=1, hour=h) for h in ["23", "00", "09", "09"]]
    rows.append(dict(circle="alpha", partition_date="2026-05-11", imsi=2, hour="xx"))
    got = {r.imsi: r.signature for r in mobility.hour_signatures(hourly(spark, rows)).collect()}
    assert got == {1: "AJJX", 2: None}


def test_spans_and_merge(spark):
    rows = [
        dict(session_id=1, partition_date="2026-05-11", circle="AA", imsi=7, start_time=utc("2026-05-11 09:10:00"),
             end_time=utc("2026-05-11 11:05:00")),
        dict(session_id=2, partition_date="2026-05-11", circle="AA", imsi=7, start_time=utc("2026-05-11 23:50:00"),
             end_time=utc("2026-05-12 00:10:00")),
        dict(session_id=3, partition_date="2026-05-11", circle="AA", imsi=8, start_time=utc("2026-05-11 05:00:00")),
    ]
    spans = mobility.activity_hour_spans(sessions(spark, rows))
    assert [r.hours for r in spans.orderBy("session_id").collect()] == [[9, 10, 11], [], None]
    merged = {r.imsi: r.hours for r in mobility.merge_active_hours(spans).collect()}
    assert merged == {7: [9, 10, 11], 8: []}


def _planted(spark, per=30, seed=3):
    # Made-up sessions scattered around three planted centres.
    rng = np.random.default_rng(seed)
    centres = [(10.0, 70.0, 1.0, 3.0, -80.0), (20.0, 80.0, 50.0, 12.0, -110.0), (15.0, 75.0, 100.0, 7.0, -95.0)]
    rows = []
    sid = 0
    for c in centres:
        for _ in range(per):
            sid += 1
            p = [v + rng.normal(0, 0.01) for v in c]
            rows.append((sid, 42, "2026-05-11", p[0], p[1], round(p[2], 2), int(round(c[3])), int(round(c[4])),
                         [p[0], p[1], round(p[2], 2), float(round(c[3])), float(round(c[4]))]))
    schema = ("session_id long, imsi long, partition_date string, end_latitude double, end_longitude double, "
              "usage double, last_cqi int, rsrp int, features array<double>")
    return spark.createDataFrame(rows, schema), centres


def test_planted_clusters_are_recovered_and_rows_go_to_nearest(spark, scratch):
    feats, centres = _planted(spark)
    model, out, score = clustering.cluster_sessions(feats, k=3, seed=5, model_path=f"{scratch}/model")
    got = sorted(tuple(round(v) for v in c) for c in model.clusterCenters())
    assert got == sorted(tuple(round(v) for v in c) for c in centres)
    rows = out.collect()
    cs = model.clusterCenters()
    for r in rows:
        x = np.array([r.end_latitude, r.end_longitude, r.usage, r.last_cqi, r.rsrp])
        d = [float(np.sum((x - c) ** 2)) for c in cs]
        assert d[r.prediction] == min(d)
    assert score is not None and score > 0.9
    # A reloaded model predicts as the saved one.
    again = clustering.assign(feats, clustering.load_model(spark, f"{scratch}/model"))
    pred = {r.session_id: r.prediction for r in again.collect()}
    assert all(pred[r.session_id] == r.prediction for r in rows)


def test_exact_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    pts = rng.normal(size=(40, 5)) + np.repeat(np.arange(4)[:, None] * 3.0, 10, axis=0)
    labels = np.repeat(np.arange(4), 10)
    labels[0] = 3  # a mislabelled point
    df = spark.createDataFrame([(int(l), *map(float, p)) for l, p in zip(labels, pts)],
                               "prediction int, " + ", ".join(f"{c} double" for c in clustering.FEATURES))
    got = clustering.exact_silhouette(df).first()
    d = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(len(pts)):
        own = labels == labels[i]
        a = d[i, own & (np.arange(len(pts)) != i)].mean() if own.sum() > 1 else 0.0
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append(0.0 if own.sum() == 1 or max(a, b) == 0 else (b - a) / max(a, b))
    assert math.isclose(got.silhouette, float(np.mean(s)), rel_tol=1e-9)
    assert got.rows == 40
    single = df.withColumn("prediction", F.lit(0))
    assert clustering.exact_silhouette(single).first().silhouette is None


def test_per_subscriber_kmeans(spark):
    feats, centres = _planted(spark, per=20)
    other = feats.withColumn("imsi", F.lit(43)).withColumn("end_latitude", F.col("end_latitude") + 1)
    out = clustering.per_group_kmeans(feats.unionByName(other), k=3, seed=1).collect()
    by_sub = {}
    for r in out:
        by_sub.setdefault(r.imsi, []).append(r)
    assert set(by_sub) == {42, 43}
    for sub, rows in by_sub.items():
        assert len(rows) <= 3 and sum(r.members for r in rows) == 60 and all(r.converged for r in rows)


def test_heavy_subscriber_in_parts_gives_the_planted_centres(spark):
    # Made-up sessions: two tight spots far apart.
    spots = [(10.0, 70.0, 1.0, 5, -90), (20.0, 80.0, 9.0, 12, -60)]
    rows = [(7, "2026-05-11", *(x + d / 100 for x in (a, b, c)), q, r) for a, b, c, q, r in spots for d in range(-10, 11)]
    feats = spark.createDataFrame(rows, "imsi long, partition_date string, end_latitude double, end_longitude double, usage double, last_cqi int, rsrp int")
    whole, parts = (sorted(clustering.per_group_kmeans(feats, k=2, part_rows=n).drop("cluster").collect()) for n in (1000, 4))
    for got in (whole, parts):
        assert [r.members for r in got] == [21, 21] and all(r.converged for r in got)
        for r, spot in zip(got, spots):
            assert [r[f"centre_{c}"] for c in ("latitude", "longitude", "usage", "last_cqi", "rsrp")] == pytest.approx(spot)
    assert not any(r.converged for r in clustering.per_group_kmeans(feats, k=2, max_iter=1, tol=0.0).collect())


def test_feature_subset_and_scaling(spark, scratch):
    feats, _ = _planted(spark)
    _, out, score = clustering.cluster_sessions(feats, k=3, seed=5, scale=True, use=["usage", "rsrp"])
    rows = out.collect()
    assert all(r.centre_latitude is None and r.centre_usage is not None for r in rows)
    mean_usage = sum(r.usage for r in rows) / len(rows)
    assert abs(mean_usage) < 1e-9 and score is not None and score > 0.9

"""Clustering subscribers' sessions by location, usage and radio quality.

Single-subscriber clustering uses Spark ML (``KMeans``,
``ClusteringEvaluator``). The network-wide variant fits one model per
subscriber and day at once with Lloyd's algorithm written as DataFrame
joins and aggregations; a subscriber with a huge share of the sessions is
dealt into parts that are summed up separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators.common import complete_rows, top_per_group
from cellscope.operators.usage import MIB
from cellscope.session import shared_dir

FEATURES = ["end_latitude", "end_longitude", "usage", "last_cqi", "rsrp"]
CENTRE_NAMES = [f"centre_{c.replace('end_', '')}" for c in FEATURES]
K = 8
FIT_PARTITIONS = 32


def usage_mib(up="s1_u_upload_data_volume", down="s1_u_download_data_volume") -> Column:
    """Session bytes in MiB, rounded to two decimals."""
    return F.round((F.col(up) + F.col(down)) / F.lit(MIB), 2)


def session_features(sessions: DataFrame, imsi: int | None, day: str | None) -> DataFrame:
    """Feature rows: session_id, the five features, and ``features`` as a list of doubles.

    ``imsi`` or ``day`` of ``None`` keeps every subscriber or day; ``imsi``
    is kept as a column for the network-wide jobs.
    """
    s = sessions
    if imsi is not None:
        s = s.where(F.col("imsi") == F.lit(imsi))
    if day is not None:
        s = s.where(F.col("partition_date") == F.lit(day))
    s = s.withColumn("usage", usage_mib())
    s = complete_rows(s, FEATURES)
    return s.select(
        "session_id", "imsi", "partition_date", *FEATURES,
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
    )


def assemble(df: DataFrame, cols: Sequence[str] = FEATURES, out: str = "vec") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def fit_kmeans(features: DataFrame, k: int = K, seed: int = 1, col: str = "vec") -> KMeansModel:
    """k-means with Euclidean distance and Spark's defaults otherwise (k-means|| init).

    Rows are assigned one by one, because assignment in blocks fails where the
    points allow fewer than ``k`` centres.
    """
    return KMeans(k=k, seed=seed, featuresCol=col, predictionCol="prediction", solver="row").fit(features)


def centres_frame(spark, model: KMeansModel, used: Sequence[str] = FEATURES) -> DataFrame:
    """Cluster number and centre coordinates of a fitted model (at most k rows).

    ``used`` names the features the model was fitted on; the centre columns of
    the other features are NULL.
    """
    position = {c: i for i, c in enumerate(used)}
    rows = [
        (n, *[float(c[position[f]]) if f in position else None for f in FEATURES])
        for n, c in enumerate(model.clusterCenters())
    ]
    schema = "cluster int, " + ", ".join(f"{n} double" for n in CENTRE_NAMES)
    return spark.createDataFrame(rows, schema)


def silhouette(predictions: DataFrame, col: str = "vec") -> float | None:
    """Mean silhouette with squared Euclidean distance; ``None`` with fewer than two clusters."""
    if predictions.select("prediction").distinct().limit(2).count() < 2:
        return None
    ev = ClusteringEvaluator(featuresCol=col, predictionCol="prediction", metricName="silhouette",
                             distanceMeasure="squaredEuclidean")
    return float(ev.evaluate(predictions))


def standardised(features: DataFrame) -> DataFrame:
    """``features`` with mean 0 and deviation 1 in every column; a constant column becomes 0.

    Sums are exact decimals, so the result is the same to the last digit
    however the rows are partitioned.
    """
    exact = "decimal(38, 15)"
    x = {c: F.col(c).cast("double") for c in FEATURES}
    n, *sums = features.agg(F.count("*"), *[F.sum(v.cast(exact)) for v in x.values()]).first()
    means = {c: float(total) / n if n else 0.0 for c, total in zip(FEATURES, sums)}
    squares = features.agg(*[F.sum(F.pow(x[c] - F.lit(means[c]), 2).cast(exact)) for c in FEATURES], *[F.min(v) == F.max(v) for v in x.values()]).first()
    scaled = {}
    for c, square, constant in zip(FEATURES, squares, squares[len(FEATURES) :]):
        deviation = 0.0 if constant or n < 2 else (float(square) / (n - 1)) ** 0.5
        scaled[c] = (x[c] - F.lit(means[c])) / F.lit(deviation) if deviation else F.lit(0.0)
    return features.withColumns(scaled)


def cluster_sessions(
    features: DataFrame,
    k: int = K,
    seed: int = 1,
    scale: bool = False,
    model_path: str | None = None,
    use: Sequence[str] | None = None,
) -> tuple[KMeansModel, DataFrame, float | None]:
    """Fit, optionally save, assign and score. Returns (model, per-row result, silhouette).

    With ``scale`` each feature is standardised (mean 0, deviation 1; a
    constant feature becomes 0) and the output reports scaled values. ``use``
    fits on a subset of the five features (default all); centre columns of
    the others are NULL.
    """
    spark = features.sparkSession
    used = list(use) if use else list(FEATURES)
    unknown = [c for c in used if c not in FEATURES]
    if unknown:
        raise ValueError(f"unknown features: {unknown}")
    df = assemble(standardised(features) if scale else features, used, "vec")
    # The seeding samples rows by partition and position, so the same rows must
    # lie the same way for the same seed to give the same clusters. Fitting scans
    # the rows once per iteration: keep them in memory.
    df = df.repartition(FIT_PARTITIONS, *FEATURES).sortWithinPartitions(*FEATURES, "session_id").cache()
    model = fit_kmeans(df, k=k, seed=seed)
    if model_path is not None:
        save_model(model, model_path)
    pred = model.transform(df)
    score = silhouette(pred)
    centres = F.broadcast(centres_frame(spark, model, used).withColumnRenamed("cluster", "prediction"))
    out = pred.join(centres, "prediction").select(
        "session_id", *FEATURES, "prediction", *CENTRE_NAMES,
        F.lit(score).cast("double").alias("silhouette"),
    )
    return model, out, score


def save_model(model: KMeansModel, base: str) -> str:
    """Save a model as a new version below ``base``; the latest version replaces earlier ones.

    Earlier versions are kept (nothing is deleted); :func:`load_model` reads
    the latest one, recorded in a small log written after the model.
    """
    from cellscope.sources import sinks

    spark = SparkSession.getActiveSession()
    version = sinks.new_version()
    path = f"{base}/{sinks.VERSION}={version}"
    model.write().save(path)
    spark.createDataFrame([(version, path)], "version long, path string").write.mode("append").parquet(f"{base}/_log")
    return path


def load_model(spark: SparkSession, base: str) -> KMeansModel:
    """The latest model saved below ``base`` with :func:`save_model`."""
    row = spark.read.schema("version long, path string").parquet(f"{base}/_log").orderBy(F.col("version").desc()).first()
    if row is None:
        raise FileNotFoundError(base)
    return KMeansModel.load(row["path"])


def centre_members(spark, model: KMeansModel, features: DataFrame) -> DataFrame:
    """Centres of a model with the number of feature rows assigned to each."""
    pred = model.transform(assemble(features, FEATURES, model.getFeaturesCol()))
    members = pred.groupBy(F.col("prediction").alias("cluster")).agg(F.count(F.lit(1)).alias("members"))
    centres = centres_frame(spark, model)
    out = centres.join(members, "cluster", "left")
    return out.select("cluster", *CENTRE_NAMES, F.coalesce("members", F.lit(0).cast("long")).alias("members"))


def nearest_centre(model_centres: Sequence[Sequence[float]], cols: Sequence[str] = FEATURES) -> tuple[Column, Column]:
    """(prediction, Euclidean distance) to the nearest of fixed centres; ties to the lower number.

    The centres are a handful of literals, so this is a plain projection.
    """
    dists = []
    for i, c in enumerate(model_centres):
        sq = None
        for col, v in zip(cols, c):
            d = F.pow(F.col(col).cast("double") - F.lit(float(v)), 2)
            sq = d if sq is None else sq + d
        dists.append(F.struct(sq.alias("d2"), F.lit(i).alias("cluster")))
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    return best["cluster"].cast("int"), F.sqrt(best["d2"])


def assign(features: DataFrame, model: KMeansModel) -> DataFrame:
    """Nearest centre of a saved model and its distance, for every feature row."""
    pred, dist = nearest_centre([list(c) for c in model.clusterCenters()])
    return features.select("session_id", "imsi", pred.alias("prediction"), dist.alias("distance"))


def exact_silhouette(rows: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Mean silhouette (squared Euclidean) of labelled rows without pairwise distances.

    For squared Euclidean distance the mean distance from a point x to a
    cluster C is ``|x|^2 - 2 x . mean(C) + mean(|y|^2, y in C)``, so per-cluster
    counts, sums and squared norms (one row per cluster) are all that is
    needed. Returns one row: silhouette (NULL with fewer than two clusters)
    and the number of rows.
    """
    x = [F.col(c).cast("double") for c in cols]
    norm = sum((v * v for v in x[1:]), x[0] * x[0])
    stats_df = rows.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(v).alias(f"m{i}") for i, v in enumerate(x)],
        F.avg(norm).alias("msq"),
    )
    # One row per cluster: a bounded list (at most k) used as literals.
    stats = stats_df.collect()
    if len(stats) < 2:
        return rows.agg(F.lit(None).cast("double").alias("silhouette"), F.count(F.lit(1)).alias("rows"))

    def mean_dist(st) -> Column:
        dot = sum((x[i] * F.lit(float(st[f"m{i}"])) for i in range(1, len(x))), x[0] * F.lit(float(st["m0"])))
        return norm - 2 * dot + F.lit(float(st["msq"]))

    own_n = F.lit(None).cast("long")
    a = F.lit(None).cast("double")
    for st in stats:
        here = F.col("prediction") == F.lit(st["prediction"])
        own_n = F.when(here, F.lit(st["n"])).otherwise(own_n)
        # Mean over the *other* rows of the own cluster: the self term is 0.
        a = F.when(here, mean_dist(st) * F.lit(st["n"]) / F.lit(max(st["n"] - 1, 1))).otherwise(a)
    b = None
    for st in stats:
        cand = F.when(F.col("prediction") != F.lit(st["prediction"]), mean_dist(st))
        b = cand if b is None else F.least(b, cand)
    top = F.greatest(a, b)
    s = F.when((own_n <= 1) | (top <= 0), F.lit(0.0)).otherwise((b - a) / top)
    return rows.agg(F.avg(s).alias("silhouette"), F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------------------
# one model per subscriber and day, fitted together


# Points of one group that a task takes at a time.
PART_ROWS = 500_000


def per_group_kmeans(
    features: DataFrame,
    group: Sequence[str] = ("imsi", "partition_date"),
    k: int = K,
    seed: int = 1,
    max_iter: int = 20,
    tol: float = 1e-4,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Lloyd's k-means fitted separately for every group, all groups in one job per iteration.

    Initial centres are the ``k`` distinct points of a group with the smallest
    seeded hash (deterministic). Each iteration joins the points of the groups
    still moving to their group's centres (at most ``k`` per group, packed in
    one array), assigns the nearest, and averages per (group, cluster). A
    group stops once none of its centres moves more than ``tol``, so the work
    of an iteration shrinks as groups converge; all stop after ``max_iter``
    rounds, and groups that were still moving then have ``converged`` false. New
    centres are checkpointed every round, so a lost executor never replays
    earlier rounds. A group of many points is dealt into parts of about
    ``PART_ROWS`` points: its centres go to every part, and the sums of its
    parts are added up, so one subscriber with a large share of all points keeps many tasks busy.

    Returns one row per (group, cluster): centre coordinates, members and ``converged``.
    """
    shared_dir(features.sparkSession)
    g = list(group)
    cols = FEATURES
    pts = features.select(*g, *[F.col(c).cast("double").alias(c) for c in cols])
    distinct_pts = pts.distinct()
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    init = top_per_group(distinct_pts.withColumn("_h", h), g, [F.col("_h"), *[F.col(c) for c in cols]], k=k,
                         rank_col="cluster")
    centres = init.select(*g, (F.col("cluster") - 1).cast("int").alias("cluster"),
                          *[F.col(c).alias(f"c_{c}") for c in cols])

    def assign_step(cent: DataFrame) -> DataFrame:
        """Points of the groups in ``cent`` with their nearest centre (ties to the lower number)."""
        packed = cent.groupBy(*g).agg(
            F.collect_list(F.struct("cluster", *[f"c_{c}" for c in cols])).alias("cs")
        )
        packed = packed.join(parts, g).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
        joined = pts.join(packed, [*g, "part"])

        def dist(c):
            d = None
            for col in cols:
                t = F.pow(F.col(col) - c[f"c_{col}"], 2)
                d = t if d is None else d + t
            return F.struct(d.alias("d2"), c["cluster"].alias("cluster"))

        best = F.array_min(F.transform("cs", dist))["cluster"]
        return joined.withColumn("assigned", best)

    def means(assigned: DataFrame) -> DataFrame:
        sums = assigned.groupBy(*g, "part", F.col("assigned").alias("cluster")).agg(
            *[F.sum(c).alias(c) for c in cols], F.count(F.lit(1)).alias("members")
        )
        return sums.groupBy(*g, "cluster").agg(
            *[(F.sum(c) / F.sum("members")).alias(f"c_{c}") for c in cols], F.sum("members").alias("members")
        )

    parts = pts.groupBy(*g).agg(F.ceil(F.count("*") / part_rows).alias("parts")).checkpoint()
    # Points are scanned once per iteration: keep them (memory, spilling to disk).
    pts = pts.join(parts, g).withColumn("part", F.pmod(F.xxhash64(*cols), "parts")).drop("parts").persist(StorageLevel.MEMORY_AND_DISK)
    moving = centres.checkpoint()
    settled = []
    for _ in range(max_iter):
        new = means(assign_step(moving)).drop("members").checkpoint()
        shift = F.sqrt(sum((F.pow(F.col(f"n.c_{c}") - F.col(f"o.c_{c}"), 2) for c in cols), F.lit(0.0)))
        still = (
            new.alias("n").join(moving.alias("o"), [*g, "cluster"], "left")
            .groupBy(*g).agg(F.max(shift).alias("shift"))
            .where(F.col("shift") > tol)
            .select(*g)
            .checkpoint()
        )
        remaining = still.count()
        # Groups that stopped moving keep these centres; the others go round again.
        settled.append(new.join(still, g, "left_anti"))
        moving = new.join(still, g, "left_semi")
        if remaining == 0:
            break
    centres = moving
    for done in settled:
        centres = centres.unionByName(done)
    unsettled = moving.select(*g).distinct().withColumn("moving", F.lit(True))
    final = means(assign_step(centres)).join(unsettled, g, "left").withColumn("converged", F.col("moving").isNull()).checkpoint()
    pts.unpersist()
    return final.select(*g, "cluster", *[F.col(f"c_{c}").alias(n) for c, n in zip(cols, CENTRE_NAMES)], "members", "converged")

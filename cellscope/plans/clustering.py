"""Clustering jobs: one subscriber's sessions by location, usage and radio quality.

Defaults: the latest load day and the subscriber with the most usable
sessions that day. Models are saved below the shared folder unless a path is
given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession

from cellscope.operators import clustering as ops
from cellscope.plans.feeds import Feeds, busiest_subscriber, latest_day
from cellscope.session import table_dir


def _features(f: Feeds, imsi: int | None, day: str | None) -> tuple[DataFrame, int, str]:
    sessions = f.radio_sessions
    day = day or latest_day(sessions)
    if imsi is None:
        imsi = busiest_subscriber(ops.session_features(sessions, None, day))
    return ops.session_features(sessions, imsi, day), imsi, day


def _model_path(spark: SparkSession, data_dir: str, imsi: int, day: str, k: int, seed: int, scaled: bool = False) -> str:
    suffix = "_scaled" if scaled else ""
    return f"{table_dir(spark, 'location_models', data_dir)}/imsi={imsi}/day={day}/k={k}_seed={seed}{suffix}"


def session_features(spark: SparkSession, data_dir: str, imsi: int | None = None, day: str | None = None) -> DataFrame:
    """The five-value feature rows of one subscriber's sessions of a day."""
    feats, _, _ = _features(Feeds(spark, data_dir), imsi, day)
    return feats.select("session_id", *ops.FEATURES, "features")


def location_clusters(
    spark: SparkSession,
    data_dir: str,
    imsi: int | None = None,
    day: str | None = None,
    k: int = ops.K,
    seed: int = 1,
    model_path: str | None = None,
) -> DataFrame:
    """Fit k-means on one subscriber-day, save the model (replacing the earlier one) and score it.

    Returns one row per session with its features, cluster, centre and the
    silhouette of the whole clustering.
    """
    feats, imsi, day = _features(Feeds(spark, data_dir), imsi, day)
    path = model_path or _model_path(spark, data_dir, imsi, day, k, seed)
    _, out, _ = ops.cluster_sessions(feats, k=k, seed=seed, model_path=path)
    return out


def location_clusters_scaled(
    spark: SparkSession,
    data_dir: str,
    imsi: int | None = None,
    day: str | None = None,
    k: int = ops.K,
    seed: int = 1,
    model_path: str | None = None,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """As :func:`location_clusters` with every feature standardised first.

    ``features`` fits on a subset of the five (default all); the output
    reports all five scaled features.
    """
    feats, imsi, day = _features(Feeds(spark, data_dir), imsi, day)
    path = model_path or _model_path(spark, data_dir, imsi, day, k, seed, scaled=True)
    _, out, _ = ops.cluster_sessions(feats, k=k, seed=seed, scale=True, model_path=path, use=features)
    return out


def _load_or_fit(spark, data_dir, imsi, day, k, seed, model_path) -> tuple[KMeansModel, DataFrame]:
    f = Feeds(spark, data_dir)
    feats, imsi, day = _features(f, imsi, day)
    path = model_path or _model_path(spark, data_dir, imsi, day, k, seed)
    try:
        model = ops.load_model(spark, path)
    except (AnalysisException, FileNotFoundError):
        ops.cluster_sessions(feats, k=k, seed=seed, model_path=path)
        model = ops.load_model(spark, path)
    return model, feats


def kmeans_centres(
    spark: SparkSession, data_dir: str, imsi: int | None = None, day: str | None = None,
    k: int = ops.K, seed: int = 1, model_path: str | None = None,
) -> DataFrame:
    """Centres of the saved location model (fitted first if absent) with member counts."""
    model, feats = _load_or_fit(spark, data_dir, imsi, day, k, seed, model_path)
    return ops.centre_members(spark, model, feats)


def kmeans_assign(
    spark: SparkSession, data_dir: str, imsi: int | None = None, day: str | None = None,
    k: int = ops.K, seed: int = 1, model_path: str | None = None,
) -> DataFrame:
    """Nearest centre of a saved location model for every subscriber's sessions of the day."""
    model, _ = _load_or_fit(spark, data_dir, imsi, day, k, seed, model_path)
    f = Feeds(spark, data_dir)
    day = day or latest_day(f.radio_sessions)
    return ops.assign(ops.session_features(f.radio_sessions, None, day), model)


def kmeans_silhouette(
    spark: SparkSession, data_dir: str, imsi: int | None = None, day: str | None = None,
    k: int = ops.K, seed: int = 1,
) -> DataFrame:
    """Exact mean silhouette (squared Euclidean) of a subscriber-day clustering, and its row count."""
    rows = location_clusters(spark, data_dir, imsi, day, k, seed)
    return ops.exact_silhouette(rows)


def subscriber_location_clusters(
    spark: SparkSession, data_dir: str, day: str | None = None, k: int = ops.K, seed: int = 1, max_iter: int = 20
) -> DataFrame:
    """A separate k-means for every subscriber and day, fitted together; centres and members.

    ``day`` limits the fit to one load day; by default every day is used.
    """
    feats = ops.session_features(Feeds(spark, data_dir).radio_sessions, None, day)
    return ops.per_group_kmeans(feats, k=k, seed=seed, max_iter=max_iter)


# ---------------------------------------------------------------------------
# reference SQL (DuckDB)

SESSION_FEATURES_SQL = """
WITH d AS (SELECT max(partition_date) AS day FROM radio_sessions),
f AS (
  SELECT session_id, imsi, end_latitude, end_longitude,
         CAST(round(CAST(CAST((s1_u_upload_data_volume + s1_u_download_data_volume) / 1048576.0 AS VARCHAR)
                         AS DECIMAL(38, 20)), 2) AS DOUBLE) AS usage,
         last_cqi, rsrp
  FROM radio_sessions WHERE partition_date = (SELECT day FROM d)
),
k AS (
  SELECT * FROM f WHERE usage IS NOT NULL AND end_latitude IS NOT NULL AND end_longitude IS NOT NULL
    AND last_cqi IS NOT NULL AND rsrp IS NOT NULL
),
p AS (SELECT imsi FROM k GROUP BY imsi ORDER BY count(*) DESC, imsi LIMIT 1)
SELECT session_id, end_latitude, end_longitude, usage, last_cqi, rsrp,
       [end_latitude, end_longitude, usage, CAST(last_cqi AS DOUBLE), CAST(rsrp AS DOUBLE)] AS features
FROM k WHERE imsi = (SELECT imsi FROM p)
"""

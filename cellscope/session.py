"""Session helpers: building a local session and locating shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


# Settings for a large cluster: adaptive execution sizes shuffle partitions
# from the data (start high, coalesce to ~256 MiB), splits skewed join
# partitions, and scans read 512 MiB splits.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": str(512 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
}


def apply_cluster_settings(spark: SparkSession) -> None:
    """Apply :data:`CLUSTER_SETTINGS` to a running session (runtime SQL settings only)."""
    for key, value in CLUSTER_SETTINGS.items():
        spark.conf.set(key, value)


def local_session(
    app: str = "cellscope", cores: int | str = "*", shuffle_partitions: int = 8, checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session for development and tests (no web UI, UTC, AQE on)."""
    builder = SparkSession.builder
    if checkpoint_dir is not None:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables, checkpoints and stream state below it, so that
    every executor sees them and they survive the loss of an executor. When
    the setting is missing, a local session uses a ``cellscope-shared`` folder
    below its SQL warehouse; on a cluster that is an error, because the
    warehouse may lie on one machine's disk.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse or not sc.master.split("[")[0] == "local":
            raise RuntimeError(f"{CHECKPOINT_KEY} is not set: name a folder that the driver and all executors share")
        path = warehouse.rstrip("/") + "/cellscope-shared"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def table_dir(spark: SparkSession, name: str, source: object) -> str:
    """Default location of a table derived from the feeds in ``source``.

    Tables of different feed folders live apart (keyed by a hash of the
    folder), so a job run on one folder never reads state left by another.
    """
    import hashlib

    return output_dir(spark, name, hashlib.sha1(str(source).encode()).hexdigest()[:16])


def output_dir(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A location below the shared folder; ``unique`` appends a fresh run id."""
    segs = [shared_dir(spark), "cellscope", *parts]
    if unique:
        segs.append(uuid.uuid4().hex)
    return "/".join(segs)

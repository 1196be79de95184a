"""IoT device data consumption.

The daily job sums upload and download bytes per registered device and
serving circle. While the registry is small enough to be sent to every task,
sessions of other subscribers are dropped where they are read. The others are
aggregated per (imsi, circle) *before* meeting the registry: a device listed
``n`` times contributes ``n`` times its sum, so ``sum over pairs = n * sum over
sessions`` and the join runs on one row per device instead of one per session.
Partial (map-side) aggregation also keeps a single very busy device from loading
one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions.text import digits_to_long
from cellscope.operators.common import complete_rows

VOLUMES = ["s1_u_upload_data_volume", "s1_u_download_data_volume"]
MIB = float(2**20)
GIB = float(2**30)

# Registry rows up to which the device ids (8 bytes each) are broadcast.
BROADCAST_DEVICES = 4_000_000

# Upper edges (MiB) of the usage histogram buckets (lo, hi]; the last bucket is open.
HISTOGRAM_EDGES_MB = [0, 1, 2, 3, 4, 5]


def registry_devices(registry: DataFrame, dedupe: bool = False) -> DataFrame:
    """One row per registered IMSI value with the number of registry rows carrying it.

    An IMSI matches only if, with surrounding white space removed, it is
    decimal digits; other text matches nothing. With ``dedupe`` every device
    counts once however often it is listed.
    """
    ids = registry.select(digits_to_long("IMSI").alias("imsi")).where(F.col("imsi").isNotNull())
    out = ids.groupBy("imsi").agg(F.count(F.lit(1)).alias("listings"))
    return out.withColumn("listings", F.lit(1).cast("long")) if dedupe else out


def usable_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions with a subscriber and both volumes."""
    return complete_rows(sessions, ["imsi", *VOLUMES])


def session_bytes():
    return F.col("s1_u_upload_data_volume") + F.col("s1_u_download_data_volume")


def select_circles(sessions: DataFrame, circle_registry: DataFrame, circles: Iterable[str] | None) -> DataFrame:
    """Sessions of the listed circle codes, or of every registered circle."""
    if circles is not None:
        return sessions.where(F.col("circle").isin(list(circles)))
    codes = F.broadcast(circle_registry.select(F.col("circle_code").alias("circle")))
    return sessions.join(codes, "circle", "left_semi")


def device_usage(
    sessions: DataFrame,
    registry: DataFrame,
    circle_registry: DataFrame,
    day: str | None,
    circles: Iterable[str] | None = None,
    dedupe: bool = False,
) -> DataFrame:
    """Daily bytes per registered device and serving circle.

    ``day`` selects one ``partition_date``; ``None`` keeps every day (one run
    per day, as a backfill). Returns ``imsi, total_usage_bytes, circle_lsr, day``.
    """
    s = sessions if day is None else sessions.where(F.col("partition_date") == F.lit(day))
    s = usable_sessions(select_circles(s, circle_registry, circles))
    devices = registry_devices(registry, dedupe)
    if registry.count() <= BROADCAST_DEVICES:
        s = s.join(F.broadcast(devices.select("imsi")), "imsi", "left_semi")
    per_device = s.groupBy("imsi", "circle", "partition_date").agg(F.sum(session_bytes()).alias("bytes"))
    return per_device.join(devices, "imsi").select(
        "imsi",
        (F.col("bytes") * F.col("listings")).alias("total_usage_bytes"),
        F.col("circle").alias("circle_lsr"),
        F.col("partition_date").alias("day"),
    )


def circle_report(usage: DataFrame, day: str | None = None) -> DataFrame:
    """Devices, GiB and a MiB histogram per circle.

    Buckets are closed on the right: (0,1], (1,2], ... (4,5] and over 5 MiB;
    zero usage counts in ``cnt_imsi`` but in no bucket, and buckets count rows.
    """
    u = usage if day is None else usage.where(F.col("day") == F.lit(day))
    mb = F.col("total_usage_bytes") / F.lit(MIB)
    buckets = [
        F.count_if((mb > lo) & (mb <= hi)).alias(f"range_{lo}-{hi}")
        for lo, hi in zip(HISTOGRAM_EDGES_MB[:-1], HISTOGRAM_EDGES_MB[1:])
    ]
    top = HISTOGRAM_EDGES_MB[-1]
    report = u.groupBy("circle_lsr").agg(
        F.count_distinct("imsi").alias("cnt_imsi"),
        (F.sum("total_usage_bytes") / F.lit(GIB)).alias("consumption_volume_gb"),
        *buckets,
        F.count_if(mb > top).alias(f"range_more_than_{top}_mb"),
    )
    return report.orderBy("circle_lsr")


def floor_buckets(usage: DataFrame) -> DataFrame:
    """Whole-MiB bucket of each device-day."""
    mb = F.col("total_usage_bytes") / F.lit(MIB)
    return usage.select(
        "imsi", "circle_lsr", "day",
        mb.alias("total_usage_bytes_mb"),
        F.floor(mb).cast("long").alias("flag_mb"),
    )


def usage_extremes(usage: DataFrame) -> DataFrame:
    """Least and greatest device usage per circle and day."""
    return usage.groupBy("circle_lsr", "day").agg(
        F.min("total_usage_bytes").alias("total_usage_bytes_min"),
        F.max("total_usage_bytes").alias("total_usage_bytes_max"),
        F.count(F.lit(1)).alias("devices"),
    )


def usage_day_pivot(usage: DataFrame, days: list[str]) -> DataFrame:
    """Devices and GiB per circle, one column pair per listed day (fixed pivot values)."""
    return (
        usage.groupBy("circle_lsr")
        .pivot("day", days)
        .agg(
            F.count_distinct("imsi").alias("cnt_imsi"),
            (F.sum("total_usage_bytes") / F.lit(GIB)).alias("consumption_volume_gb"),
        )
    )


def usage_quantiles(usage: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of device usage per circle and day.

    ``percentile_approx`` keeps a bounded quantile sketch per group (rank error
    about 1/accuracy), so a circle with many devices never gathers its values.
    """
    return usage.groupBy("circle_lsr", "day").agg(
        F.count(F.lit(1)).alias("devices"),
        F.percentile_approx("total_usage_bytes", [0.5, 0.95], accuracy).alias("q"),
    ).select(
        "circle_lsr", "day", "devices",
        F.col("q")[0].alias("p50_bytes"), F.col("q")[1].alias("p95_bytes"),
    )


def registry_load(registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate registry IMSIs: 15 decimal digits after trimming white space.

    Returns ``(devices, rejected)``: one row per valid IMSI with the number of
    registry rows carrying it and its sorted distinct categories, and the
    rows whose IMSI is invalid, with the raw value.
    """
    # Column names resolve case-insensitively: keep the parsed id apart from IMSI.
    parsed = registry.withColumn("valid_id", digits_to_long("IMSI", 15))
    devices = parsed.where(F.col("valid_id").isNotNull()).groupBy(F.col("valid_id").alias("imsi")).agg(
        F.count(F.lit(1)).alias("registry_rows"),
        F.array_sort(F.collect_set("device_category")).alias("categories"),
    )
    rejected = parsed.where(F.col("valid_id").isNull()).select(
        F.col("IMSI").alias("raw_imsi"), *[c for c in registry.columns if c != "IMSI"]
    )
    return devices, rejected


def device_activity(devices: DataFrame, sessions: DataFrame, circle_registry: DataFrame) -> DataFrame:
    """Per registered device: active days, circles, total bytes, and whether it was seen.

    Each session counts once per device (no registry multiplicity). Devices
    never seen keep a row with zero bytes.
    """
    s = usable_sessions(select_circles(sessions, circle_registry, None))
    daily = s.groupBy("imsi", "circle", "partition_date").agg(F.sum(session_bytes()).alias("bytes"))
    per_device = daily.groupBy("imsi").agg(
        F.count_distinct("partition_date").alias("active_days"),
        F.array_sort(F.collect_set("circle")).alias("circles"),
        F.sum("bytes").alias("total_bytes"),
    )
    out = devices.select("imsi").join(per_device, "imsi", "left")
    return out.select(
        "imsi",
        F.coalesce("active_days", F.lit(0).cast("long")).alias("active_days"),
        F.coalesce("circles", F.array().cast("array<string>")).alias("circles"),
        F.coalesce("total_bytes", F.lit(0).cast("long")).alias("total_bytes"),
        (F.coalesce("active_days", F.lit(0)) > 0).alias("seen"),
    )

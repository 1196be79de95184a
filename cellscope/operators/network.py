"""Network scorecards over radio sessions: per circle, cell and subscriber."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions.time import day_start_seconds, utc_day, utc_hour
from cellscope.operators.common import top_per_group
from cellscope.operators.usage import session_bytes

POOR_RSRP_DBM = -110
GOOD_RSRP_DBM = -90
LOW_CQI_MAX = 6
MID_CQI_MAX = 9


def _both_volumes():
    return F.col("s1_u_upload_data_volume").isNotNull() & F.col("s1_u_download_data_volume").isNotNull()


def circle_daily_kpis(sessions: DataFrame) -> DataFrame:
    """Sessions, subscribers, bytes and radio quality per serving circle and day."""
    rsrp = F.col("rsrp")
    return sessions.groupBy("circle", "partition_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("imsi").alias("subscribers"),
        F.sum(F.when(_both_volumes(), session_bytes())).alias("volume_bytes"),
        F.avg(rsrp).alias("avg_rsrp"),
        F.try_divide(F.count_if(rsrp < POOR_RSRP_DBM), F.count(rsrp)).alias("poor_rsrp_share"),
        F.avg("last_cqi").alias("avg_cqi"),
    )


def top_data_subscribers(sessions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heaviest data users per circle and day (ties to the lower IMSI)."""
    usable = sessions.where(F.col("imsi").isNotNull() & _both_volumes())
    per_sub = usable.groupBy("circle", "partition_date", "imsi").agg(F.sum(session_bytes()).alias("bytes"))
    ranked = top_per_group(
        per_sub, ["circle", "partition_date"], [F.col("bytes").desc(), F.col("imsi").asc()], k=k, rank_col="usage_rank"
    )
    return ranked.select("circle", "partition_date", "usage_rank", "imsi", "bytes")


def approx_distinct_subscribers(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct subscribers per circle and day, and exact rows."""
    return (
        sessions.where(F.col("imsi").isNotNull())
        .groupBy("circle", "partition_date")
        .agg(F.approx_count_distinct("imsi", rsd).alias("subscribers"), F.count(F.lit(1)).alias("sessions"))
    )


def late_session_report(sessions: DataFrame) -> DataFrame:
    """Rows per circle and partition that started on an earlier UTC day, and the worst lateness."""
    late = utc_day("start_time") < F.col("partition_date")
    lateness = day_start_seconds("partition_date") - F.unix_seconds("start_time")
    return sessions.groupBy("circle", "partition_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, lateness)).alias("max_late_seconds"),
    )


def signal_quality_distribution(sessions: DataFrame) -> DataFrame:
    """Sessions per circle, environment, signal band and channel-quality band, with circle shares."""
    s = sessions.where(F.col("rsrp").isNotNull() & F.col("last_cqi").isNotNull())
    rsrp_band = (
        F.when(F.col("rsrp") >= GOOD_RSRP_DBM, "good").when(F.col("rsrp") >= POOR_RSRP_DBM, "average").otherwise("poor")
    )
    cqi_band = F.when(F.col("last_cqi") <= LOW_CQI_MAX, "low").when(F.col("last_cqi") <= MID_CQI_MAX, "mid").otherwise("high")
    counts = s.groupBy("circle", "environment", rsrp_band.alias("rsrp_band"), cqi_band.alias("cqi_band")).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    w = Window.partitionBy("circle")
    return counts.withColumn("share", F.col("sessions") / F.sum("sessions").over(w))


def cell_session_load(sessions: DataFrame, cell_bands: DataFrame) -> DataFrame:
    """Sessions, subscribers and bytes per serving cell and UTC start hour, with the cell's band.

    ``cell_bands`` holds (snapshot_date, end_cell_id, band) rows; a cell with
    no band or several different bands that day is ``unmapped``.
    """
    s = sessions.where(F.col("end_cell_id").isNotNull())
    load = s.groupBy("partition_date", "end_cell_id", utc_hour("start_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("imsi").alias("subscribers"),
        F.coalesce(F.sum(F.when(_both_volumes(), session_bytes())), F.lit(0).cast("long")).alias("volume_bytes"),
    )
    bands = cell_bands.groupBy("snapshot_date", "end_cell_id").agg(
        F.when(F.count_distinct("band") == 1, F.max("band")).alias("band")
    )
    load = load.withColumn("snapshot_date", F.regexp_replace("partition_date", "-", ""))
    out = load.join(bands, ["snapshot_date", "end_cell_id"], "left")
    return out.select(
        "partition_date", "end_cell_id", "hour", "sessions", "subscribers", "volume_bytes",
        F.coalesce("band", F.lit("unmapped")).alias("band"),
    )


def deduplicate_sessions(sessions: DataFrame) -> DataFrame:
    """One row per ``session_id`` with its number of copies and usability flags.

    Re-delivered copies of a session are identical rows, so any copy's values
    stand for the session. ``late`` marks sessions whose UTC start day is
    before their load day.
    """
    others = [c for c in sessions.columns if c != "session_id"]
    dedup = sessions.groupBy("session_id", *others).agg(F.count(F.lit(1)).alias("copies"))
    usage = F.col("imsi").isNotNull() & _both_volumes()
    location = usage
    for c in ("end_latitude", "end_longitude", "last_cqi", "rsrp"):
        location = location & F.col(c).isNotNull()
    return dedup.select(
        "session_id", *others, "copies",
        usage.alias("usable_for_usage"),
        location.alias("usable_for_location"),
        (utc_day("start_time") < F.col("partition_date")).alias("late"),
    )

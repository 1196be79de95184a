"""Subscriber experience: data, coverage and voice quality indoors, outdoors and on the move.

Input is the hourly session rollup (one row per subscriber, cell, hour and
environment, or finer). The jobs

* pick a study cohort's rows and unpack the packed ``misc`` fields,
* roll them up per subscriber, cell, day, hour and environment,
* label each cell-hour with its measured throughput (left join),
* pivot per subscriber and day into fixed per-environment columns, and
* find each subscriber's most-used cell per environment.

The pivots use conditional aggregation over a fixed list of environments, so
no extra job is run to discover pivot values and the output schema is
stable. All sums are 0 and all hour sets ``[]`` for an environment a
subscriber never visited.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions.text import decimal_number, digits_to_long, packed_item, packed_number
from cellscope.operators.common import sum0, top_per_group

# Environment labels as delivered, and the codes used in output column names.
ENVIRONMENTS = {"indoor": "IND", "outdoor stationary": "ODS", "mobile": "MOB"}
ENV_ORDER = ["IND", "MOB", "ODS"]
# Environments tagged "in" (stationary); everything else is "out".
IN_ENVIRONMENTS = ["indoor", "outdoor stationary"]

LOW_KBPS = 1024.0
HIGH_KBPS = 2024.0
# Item of misc1 (0-based, ';'-packed) holding bad-voice seconds, and of misc holding the application.
BAD_VOICE_ITEM = 4
APPLICATION_ITEM = 1

ROLLUP_KEYS = ["imsi", "end_cell_id", "partition_date", "hour", "env"]


def cohort_ids(cohort: DataFrame) -> DataFrame:
    """Cohort identifiers as numbers: digits only after trimming; other rows are dropped."""
    return cohort.select(digits_to_long("imsi").alias("imsi"), "msisdn").where(F.col("imsi").isNotNull())


def inline_cohort(spark, pairs) -> DataFrame:
    """A cohort given in code as (IMSI text, MSISDN text) pairs, typed like :func:`cohort_ids`."""
    from cellscope.sources.schemas import COHORT

    return cohort_ids(spark.createDataFrame([(str(i), m) for i, m in pairs], COHORT))


def unpack(sessions: DataFrame) -> DataFrame:
    """Add ``misc2`` (application), ``misc1_split`` (list) and ``env_tag`` (in/out)."""
    return sessions.withColumns(
        {
            "misc2": packed_item("misc", APPLICATION_ITEM),
            "misc1_split": F.split(F.col("misc1"), ";"),
            "env_tag": F.when(F.col("environment").isin(IN_ENVIRONMENTS), "in").otherwise("out"),
        }
    )


def cohort_sessions(hourly: DataFrame, cohort: DataFrame, slug: str, day: str) -> DataFrame:
    """The cohort's hourly sessions of one circle and day, unpacked and tagged.

    Every matching cohort row pairs with a session, so a subscriber listed
    twice has its sessions doubled. The cohort is a study list: it is joined
    without a hint and Spark's size check picks the broadcast.
    """
    s = hourly.where(
        (F.col("circle") == F.lit(slug)) & (F.col("partition_date") == F.lit(day)) & F.col("imsi").isNotNull()
    )
    ids = cohort_ids(cohort).select("imsi")
    return unpack(s.join(ids, "imsi").select(*hourly.columns))


def environment_code(sessions: DataFrame) -> DataFrame:
    """Keep the three known environments (exact text) and code them IND, ODS, MOB."""
    code = F.try_element_at(F.create_map(*[F.lit(x) for kv in ENVIRONMENTS.items() for x in kv]), F.col("environment"))
    return sessions.withColumn("env", code).where(F.col("env").isNotNull())


def coverage_duration() -> Column:
    """Good + average + poor signal seconds of a row; any NULL part voids the row."""
    return F.col("rsrp_data_good_duration") + F.col("rsrp_data_average_duration") + F.col("rsrp_data_poor_duration")


def cell_hours(
    sessions: DataFrame, extra: Sequence[str] = (), cluster_by: Sequence[str] | None = None, env: str | None = None
) -> DataFrame:
    """Per subscriber, cell, day, hour and environment: six duration and session sums (0 if none).

    ``extra`` adds grouping columns in front (such as the circle). ``env`` names a
    column that takes the place of the environment code; every row then counts.

    ``cluster_by`` (a subset of the keys, such as the cell-hour) hash-partitions
    the rows on those columns first, so the rollup and a following join on the
    same columns share one shuffle. It is off by default: the default plan
    shuffles twice but keeps the join's input a plain shuffle stage, which
    adaptive execution can split when one cell-hour is hot.
    """
    s = environment_code(sessions) if env is None else sessions.withColumn("env", F.col(env))
    if cluster_by is not None:
        s = s.repartition(*[F.col(c) for c in cluster_by])
    if "misc1_split" in s.columns:
        bad_voice = decimal_number(F.get(F.col("misc1_split"), BAD_VOICE_ITEM))
    else:
        bad_voice = packed_number("misc1", BAD_VOICE_ITEM)
    return s.groupBy(*extra, *ROLLUP_KEYS).agg(
        sum0(F.col("tot_duration")).alias("total_rrc_duration"),
        sum0(coverage_duration()).alias("total_rrc_duration_rsrp"),
        sum0(F.col("rsrp_data_poor_duration")).alias("bad_rsrp_rrc_duration_rsrp"),
        sum0(F.col("cnt_sessions")).alias("total_session"),
        sum0(F.col("voice_duration")).alias("voice_duration"),
        F.coalesce(F.sum(bad_voice), F.lit(0.0)).alias("voice_any_condition_duration"),
    )


def flag_throughput(
    rollup: DataFrame,
    throughput: DataFrame,
    low: float = LOW_KBPS,
    high: float = HIGH_KBPS,
    keys: Sequence[str] = ("partition_date", "hour", "end_cell_id"),
) -> DataFrame:
    """Left-join the serving cell's hourly throughput and flag the two low limits.

    Missing throughput counts as good. A cell-hour with two ``ne_id`` rows
    repeats the rollup row, as in the measured data. Throughput is one row
    per cell-hour, so it is joined by a shuffle (or a broadcast, when Spark's
    size check allows) without a hint.
    """
    tp = throughput.select(*keys, "ipthruavg_kbps")
    j = rollup.join(tp, list(keys), "left")
    k = F.col("ipthruavg_kbps")
    return j.withColumns(
        {
            "low_1m": F.coalesce(k < low, F.lit(False)),
            "low_2m": F.coalesce(k < high, F.lit(False)),
        }
    )


SUMMARY_MEASURES = [
    ("total_session", "total_session", None),
    ("hsi_sec", "total_rrc_duration", None),
    ("bad_hsi_1M_sec", "total_rrc_duration", "low_1m"),
    ("bad_hsi_2M_sec", "total_rrc_duration", "low_2m"),
    ("coverage_sec", "total_rrc_duration_rsrp", None),
    ("bad_coverage_sec", "bad_rsrp_rrc_duration_rsrp", None),
    ("voice_sec", "voice_duration", None),
    ("bad_voice_sec", "voice_any_condition_duration", None),
]


# What makes an hour bad, in SQL.
BAD_HOURS = {
    "bad_hsi_1M": "low_1m",
    "bad_hsi_2M": "low_2m",
    "bad_coverage": "bad_rsrp_rrc_duration_rsrp > 0",
    "bad_voice": "voice_any_condition_duration > 0",
}


def _hours(env: str, kind: str) -> Column:
    """Sorted distinct hours of one environment and kind, from the set of all bad hours."""
    found = F.filter("bad_hours", lambda h: (h["env"] == env) & h[kind])
    return F.array_sort(F.array_distinct(F.transform(found, lambda h: h["hour"])))


def summary(flagged: DataFrame, group: Sequence[str] = ("partition_date", "imsi")) -> DataFrame:
    """Per subscriber and day, twelve measures per environment plus the dominant environment."""
    # One set for all environments and kinds: a set for each would be shuffled twelve times per subscriber, mostly empty.
    bad = F.expr(" OR ".join(BAD_HOURS.values())) & F.col("hour").isNotNull()
    hour = F.struct("env", "hour", *[F.expr(condition).alias(kind) for kind, condition in BAD_HOURS.items()])
    aggs = [F.collect_set(F.when(bad, hour)).alias("bad_hours")]
    for env in ENV_ORDER:
        here = F.col("env") == env
        for name, src, flag in SUMMARY_MEASURES:
            cond = here if flag is None else here & F.col(flag)
            zero = F.lit(0.0) if src == "voice_any_condition_duration" else F.lit(0).cast("long")
            aggs.append(F.coalesce(F.sum(F.when(cond, F.col(src))), zero).alias(f"{env}_{name}"))
    hours = {f"{env}_{kind}_hours": _hours(env, kind) for env in ENV_ORDER for kind in BAD_HOURS}
    return flagged.groupBy(*group).agg(*aggs).withColumns(hours | {"dominant_env": dominant_environment()}).drop("bad_hours")


def dominant_environment() -> Column:
    """The environment whose connected seconds exceed both others; NULL on a tie for first."""
    ind, ods, mob = F.col("IND_hsi_sec"), F.col("ODS_hsi_sec"), F.col("MOB_hsi_sec")
    return (
        F.when((ind > ods) & (ind > mob), "IND")
        .when((ods > ind) & (ods > mob), "ODS")
        .when((mob > ind) & (mob > ods), "MOB")
    )


def summary_columns() -> list[str]:
    cols = ["partition_date", "imsi"]
    for env in ENV_ORDER:
        cols += [f"{env}_{name}" for name, _, _ in SUMMARY_MEASURES]
        cols += [f"{env}_bad_hsi_1M_hours", f"{env}_bad_hsi_2M_hours", f"{env}_bad_coverage_hours", f"{env}_bad_voice_hours"]
    return cols + ["dominant_env", "circle"]


def experience_summary(sessions: DataFrame, throughput: DataFrame, slug: str) -> DataFrame:
    """Experience summary of unpacked sessions of one circle (``circle`` = slug)."""
    flagged = flag_throughput(cell_hours(sessions), throughput)
    return summary(flagged).withColumn("circle", F.lit(slug)).select(*summary_columns())


def bad_experience_pct(summary_df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Bad seconds as percentages (one decimal) per environment; a zero denominator gives NULL.

    ``extra`` columns (such as the circle) are carried after the percentages.
    """
    cols = [F.col("partition_date"), F.col("imsi")]
    for env in ENV_ORDER:
        for name, num, den in [
            ("bad_hsi_1M_pct", "bad_hsi_1M_sec", "hsi_sec"),
            ("bad_hsi_2M_pct", "bad_hsi_2M_sec", "hsi_sec"),
            ("bad_cv_pct", "bad_coverage_sec", "coverage_sec"),
            ("bad_voice_pct", "bad_voice_sec", "voice_sec"),
        ]:
            pct = F.try_divide(F.col(f"{env}_{num}").cast("double") * 100, F.col(f"{env}_{den}"))
            cols.append(F.round(pct, 1).alias(f"{env}_{name}"))
    return summary_df.select(*cols, *extra)


# Below this hourly throughput, data is bad in the shares by in and out tag.
TAG_KBPS = 2048.0
TAG_MEASURES = {"hsi": "total_rrc_duration", "coverage": "total_rrc_duration_rsrp", "voice": "voice_duration"}


def tagged_experience_pct(sessions: DataFrame, throughput: DataFrame) -> DataFrame:
    """Seconds and bad shares of data, coverage and voice per circle, day and subscriber, by in and out tag.

    Takes unpacked sessions and throughput, both with ``circle``. Every session
    counts, whatever its environment. Percentages have one decimal and are NULL
    without seconds to divide by; bad coverage can exceed coverage, whose NULL parts void a row.
    """
    keys = ("circle", "partition_date", "hour", "end_cell_id")
    flagged = flag_throughput(cell_hours(sessions, extra=("circle",), env="env_tag"), throughput, low=TAG_KBPS, keys=keys)
    bad = {
        "hsi": F.when(F.col("low_1m"), F.col("total_rrc_duration")),
        "coverage": F.col("bad_rsrp_rrc_duration_rsrp"),
        "voice": F.col("voice_any_condition_duration"),
    }
    sums, shares = [], {}
    for tag in ("in", "out"):
        here = F.col("env") == tag
        for name, column in TAG_MEASURES.items():
            sums.append(sum0(F.when(here, F.col(column))).alias(f"{tag}_{name}_sec"))
            zero = F.lit(0.0) if name == "voice" else F.lit(0).cast("long")
            sums.append(F.coalesce(F.sum(F.when(here, bad[name])), zero).alias(f"{tag}_bad_{name}_sec"))
            share = F.try_divide(F.col(f"{tag}_bad_{name}_sec").cast("double") * 100, F.col(f"{tag}_{name}_sec"))
            shares[f"{tag}_bad_{'cv' if name == 'coverage' else name}_pct"] = F.round(share, 1)
    out = flagged.groupBy("circle", "partition_date", "imsi").agg(*sums).withColumns(shares)
    tagged = [c for tag in ("in_", "out_") for c in out.columns[3:] if c.startswith(tag)]
    return out.select("circle", "partition_date", "imsi", *tagged)


def cell_impact(hourly: DataFrame, throughput: DataFrame) -> DataFrame:
    """Cells of every circle and day ranked by the subscribers they served badly.

    A subscriber is harmed by data seconds in an hour of low throughput, by
    seconds at poor signal or by bad voice. Rows are first reduced per subscriber,
    cell and hour, so a busy cell is spread over tasks until only its subscribers are left to count.
    """
    place = ["circle", "partition_date", "end_cell_id"]
    slow = throughput.where(F.col("ipthruavg_kbps") < LOW_KBPS).select(*place, "hour").distinct().withColumn("slow", F.lit(True))
    voice, poor, data = packed_number("misc1", BAD_VOICE_ITEM), F.col("rsrp_data_poor_duration"), F.col("tot_duration")
    rows = hourly.where(F.col("imsi").isNotNull() & F.col("end_cell_id").isNotNull())
    hours = rows.groupBy(*place, "hour", "imsi").agg(
        sum0(data).alias("hsi_sec"),
        sum0(poor).alias("poor_sec"),
        F.coalesce(F.sum(voice), F.lit(0.0)).alias("bad_voice_sec"),
        F.coalesce(F.max(data) > 0, F.lit(False)).alias("used"),
        F.coalesce(F.greatest(F.max(poor), F.max(voice)) > 0, F.lit(False)).alias("poor_service"),
    )
    hours = hours.join(slow, [*place, "hour"], "left").withColumn("slow", F.coalesce("slow", F.lit(False)))
    people = hours.groupBy(*place, "imsi").agg(
        F.sum("hsi_sec").alias("hsi_sec"),
        sum0(F.when(F.col("slow"), F.col("hsi_sec"))).alias("slow_sec"),
        F.sum("poor_sec").alias("poor_sec"),
        F.sum("bad_voice_sec").alias("bad_voice_sec"),
        F.bool_or(F.col("poor_service") | (F.col("slow") & F.col("used"))).alias("harmed"),
    )
    cells = people.groupBy(*place).agg(
        F.count("*").alias("subscribers"),
        F.count_if("harmed").alias("harmed"),
        *[F.sum(c).alias(c) for c in ("hsi_sec", "slow_sec", "poor_sec", "bad_voice_sec")],
    )
    rank = Window.partitionBy("circle", "partition_date").orderBy(F.desc("harmed"), "end_cell_id")
    return cells.withColumn("impact_rank", F.row_number().over(rank))


def cell_dwell(sessions: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Connected seconds per subscriber, cell, day and environment (NULL when all NULL)."""
    return environment_code(sessions).groupBy(*extra, "imsi", "end_cell_id", "partition_date", "env").agg(
        F.sum("tot_duration").alias("dwell")
    )


def most_used_cells(
    sessions: DataFrame,
    dimension: DataFrame,
    group_extra: Sequence[str] = (),
    dim_keys: Sequence[str] = ("end_cell_id",),
) -> DataFrame:
    """Each subscriber's most-used cell per environment and day, labelled from the inventory.

    Ties go to the lowest ``end_cell_id``; a winner missing from the inventory
    yields nothing (no runner-up replaces it). ``group_extra`` adds grouping
    columns (such as the circle) and ``dim_keys`` the columns joining a
    winner to its inventory rows.
    """
    keys = [*group_extra, "imsi", "partition_date", "env"]
    dwell = cell_dwell(sessions, group_extra)
    winners = top_per_group(
        dwell, keys, [F.col("dwell").desc_nulls_last(), F.col("end_cell_id").asc_nulls_last()], k=1, keep_rank=False
    )
    dim = dimension.select(*dim_keys, "ne_name", "cnum", "band", "jc_sapid")
    labelled = winners.join(dim, list(dim_keys))
    label = F.concat(F.col("ne_name"), F.lit("-"), F.col("cnum"), F.lit("["), F.col("band"), F.lit("]"))
    aggs = []
    for env in ENV_ORDER:
        here = F.col("env") == env
        aggs += [
            F.array_sort(F.collect_set(F.when(here, label))).alias(f"{env}_ne_name_cnum_band"),
            F.array_sort(F.collect_set(F.when(here, F.col("jc_sapid")))).alias(f"{env}_jc_sapid"),
        ]
    return labelled.groupBy(*group_extra, "imsi", "partition_date").agg(*aggs)


MOST_USED_COLUMNS = ["imsi", "partition_date"] + [
    f"{env}_{m}" for env in ENV_ORDER for m in ("ne_name_cnum_band", "jc_sapid")
]


def duration_cohort(hourly: DataFrame, slug: str, day: str, lo: int = 3600, hi: int = 7200, n: int = 101) -> DataFrame:
    """Subscribers whose connected seconds lie in [lo, hi]; the ``n`` lowest IMSIs, in order."""
    s = hourly.where(
        (F.col("circle") == F.lit(slug)) & (F.col("partition_date") == F.lit(day)) & F.col("imsi").isNotNull()
    )
    tot = s.groupBy("imsi").agg(F.sum("tot_duration").alias("tot_duration"))
    return tot.where(F.col("tot_duration").between(lo, hi)).orderBy("imsi").limit(n)


def top_cells(hourly: DataFrame, k: int = 3) -> DataFrame:
    """Each subscriber's ``k`` most-used cells per day, across environments."""
    s = hourly.where(F.col("imsi").isNotNull() & F.col("end_cell_id").isNotNull())
    dwell = s.groupBy("imsi", "partition_date", "end_cell_id").agg(sum0(F.col("tot_duration")).alias("dwell"))
    ranked = top_per_group(
        dwell, ["imsi", "partition_date"], [F.col("dwell").desc(), F.col("end_cell_id").asc()], k=k, rank_col="cell_rank"
    )
    return ranked.select("imsi", "partition_date", "cell_rank", "end_cell_id", "dwell")


def voice_quality_by_cell(hourly: DataFrame) -> DataFrame:
    """Voice and bad-voice seconds, bad-voice share and subscribers per cell and day."""
    s = hourly.where(F.col("end_cell_id").isNotNull())
    out = s.groupBy("circle", "partition_date", "end_cell_id").agg(
        sum0(F.col("voice_duration")).alias("voice_sec"),
        F.coalesce(F.sum(packed_number("misc1", BAD_VOICE_ITEM)), F.lit(0.0)).alias("bad_voice_sec"),
        F.count_distinct("imsi").alias("subscribers"),
    )
    return out.select(
        "circle", "partition_date", "end_cell_id", "voice_sec", "bad_voice_sec",
        F.try_divide(F.col("bad_voice_sec"), F.col("voice_sec")).alias("bad_voice_share"),
        "subscribers",
    )


def poor_coverage_cells(hourly: DataFrame, min_coverage_sec: int = 600) -> DataFrame:
    """Cells ranked by the share of connected time at poor signal, per circle and day."""
    s = hourly.where(F.col("end_cell_id").isNotNull())
    agg = s.groupBy("circle", "partition_date", "end_cell_id").agg(
        sum0(coverage_duration()).alias("coverage_sec"),
        sum0(F.col("rsrp_data_poor_duration")).alias("poor_sec"),
    )
    agg = agg.where(F.col("coverage_sec") >= min_coverage_sec).withColumn(
        "poor_share", F.try_divide(F.col("poor_sec").cast("double"), F.col("coverage_sec"))
    )
    w = Window.partitionBy("circle", "partition_date").orderBy(F.col("poor_share").desc(), F.col("end_cell_id"))
    return agg.withColumn("poor_rank", F.row_number().over(w)).select(
        "circle", "partition_date", "end_cell_id", "coverage_sec", "poor_sec", "poor_share", "poor_rank"
    )


def dominant_environment_share(hourly: DataFrame) -> DataFrame:
    """How subscribers of each circle and day split by dominant environment."""
    s = environment_code(hourly.where(F.col("imsi").isNotNull()))
    per_sub = s.groupBy("circle", "partition_date", "imsi").agg(
        *[sum0(F.when(F.col("env") == e, F.col("tot_duration"))).alias(f"{e}_hsi_sec") for e in ENV_ORDER]
    )
    per_sub = per_sub.withColumn("dominant_env", dominant_environment())
    counts = per_sub.groupBy("circle", "partition_date", "dominant_env").agg(F.count(F.lit(1)).alias("subscribers"))
    w = Window.partitionBy("circle", "partition_date")
    return counts.withColumn("share", F.col("subscribers") / F.sum("subscribers").over(w))

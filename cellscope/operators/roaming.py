"""Inbound-roaming location-update analysis per partner network and 15-minute slot.

For each partner (``plmn_operator``) and slot the job counts circuit-switched
(procedure ``2``) and packet-switched (``23``) attempts, failures and probe
timeouts, derives success rates, looks back at the three previous slots with
data, and raises eight Y/N flags for volume drops, success-rate drops and
outages.

Scale notes
-----------
* Events are reduced to one row per (partner, partition, slot, boundary
  second) with partial aggregation before anything else, so a partner holding
  a third of the traffic never lands in one task.
* The look-back of a slot spans at most five slots, so lags run over tiny
  windows of aggregated rows.
* The history backfill evaluates every slot of many days in one pass: each
  pre-aggregated row is copied to the (at most five) evaluation slots whose
  look-back it falls into, instead of re-reading the events once per slot.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions.text import event_seconds
from cellscope.functions.time import as_timestamp, date_of_seconds, slot_start

SLOT_SECONDS = 900
LOOKBACK_SECONDS = 3600
HISTORY_DEPTH = 3

CS_PROCEDURE = "2"
PS_PROCEDURE = "23"

# Failure reasons that count as failed attempts (compared as exact text).
FAILURE_REASONS = [
    "FAIL_NW_MAP_SYNTAX_ERROR",
    "OTHERS_UNKNOWN",
    "OTHERS_UNDEFINED",
    "FAIL_NW_UDTS_ROUTING_FAILURE",
    "FAIL_NW_UDTS_LINK_FAILURE",
    "FAIL_NW_UDTS_LINK_CONGESTION",
    "FAIL_NW_MAP_ISD_TIMEOUT",
    "FAIL_NW_UDTS_UNRECOGNIZED_TRANSACTION",
    "FAIL_NW_UDTS_MAP_USER_ABORT",
    "FAIL_NW_UDTS_RETURN_ERROR",
]
# The probe timeout reason; timeouts leave the success-rate denominator.
TIMEOUT_REASON = "FAIL_TIMEOUT_PROBE"

COUNT_COLUMNS = [
    "attempt_current_lucs",
    "attempt_current_lups",
    "Total_Failure_current_lucs",
    "TIMEOUT_current_lucs",
    "Total_Failure_current_lups",
    "TIMEOUT_current_lups",
]
RATE_COLUMNS = ["success_Rate_current_lucs", "success_Rate_current_lups"]
KPI_COLUMNS = ["plmn_operator", "slot15", *COUNT_COLUMNS, *RATE_COLUMNS]
HISTORY_COLUMNS = [
    *[f"iu_cs_attempts_m{k}" for k in range(1, HISTORY_DEPTH + 1)],
    *[f"iu_ps_attempts_m{k}" for k in range(1, HISTORY_DEPTH + 1)],
    *[f"sr_cs_m{k}" for k in range(1, HISTORY_DEPTH + 1)],
    *[f"sr_ps_m{k}" for k in range(1, HISTORY_DEPTH + 1)],
]
FLAG_COLUMNS = [
    "isIuCSaffected", "isIuPSaffected", "isCSSRaffected", "isPSSRaffected",
    "isIuCSzero", "isIuPSzero", "isCSSRzero", "isPSSRzero",
]
ALERT_COLUMNS = [*KPI_COLUMNS, *HISTORY_COLUMNS, *FLAG_COLUMNS]


# ---------------------------------------------------------------------------
# slot parameters


def slot_epoch(slot: str | int | datetime) -> int:
    """Epoch seconds of a slot given as ``yyyy-MM-dd HH:mm:ss`` UTC text, a datetime or seconds."""
    if isinstance(slot, int):
        return slot
    if isinstance(slot, str):
        slot = datetime.strptime(slot, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    if slot.tzinfo is None:
        slot = slot.replace(tzinfo=timezone.utc)
    return int(slot.timestamp())


def slot_partitions(slot_seconds: int) -> list[str]:
    """The two daily partitions a slot's look-back can need: its day and the day before."""
    day = datetime.fromtimestamp(slot_seconds, tz=timezone.utc).date()
    return [day.isoformat(), (day - timedelta(days=1)).isoformat()]


# ---------------------------------------------------------------------------
# events -> slot counts


def usable_events(events: DataFrame, partitions: Iterable[str] | None = None) -> DataFrame:
    """Events with a non-zero priority and a well-formed event time, plus ``t`` (epoch seconds)."""
    e = events
    if partitions is not None:
        e = e.where(F.col("partition_date").isin(sorted(set(partitions))))
    e = e.where(F.col("priority").isNotNull() & (F.col("priority") != 0))
    return e.withColumn("t", event_seconds("event_time")).where(F.col("t").isNotNull())


def _count_aggregates() -> list[Column]:
    cs = F.col("roamingprocedure") == CS_PROCEDURE
    ps = F.col("roamingprocedure") == PS_PROCEDURE
    fail = F.col("failure_reason").isin(FAILURE_REASONS)
    timeout = F.col("failure_reason") == TIMEOUT_REASON
    return [
        F.count_if(cs).alias("attempt_current_lucs"),
        F.count_if(ps).alias("attempt_current_lups"),
        F.count_if(cs & fail).alias("Total_Failure_current_lucs"),
        F.count_if(cs & timeout).alias("TIMEOUT_current_lucs"),
        F.count_if(ps & fail).alias("Total_Failure_current_lups"),
        F.count_if(ps & timeout).alias("TIMEOUT_current_lups"),
    ]


def success_rate(attempts, failures, timeouts) -> Column:
    """``(1 - failures / (attempts - timeouts)) * 100`` to two decimals; NULL when attempts = timeouts."""
    return F.round((F.lit(1.0) - F.try_divide(F.col(failures), F.col(attempts) - F.col(timeouts))) * 100, 2)


def with_rates(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "success_Rate_current_lucs": success_rate(
                "attempt_current_lucs", "Total_Failure_current_lucs", "TIMEOUT_current_lucs"
            ),
            "success_Rate_current_lups": success_rate(
                "attempt_current_lups", "Total_Failure_current_lups", "TIMEOUT_current_lups"
            ),
        }
    )


def slot_kpis(
    events: DataFrame,
    partitions: Iterable[str] | None = None,
    after: int | None = None,
    before: int | None = None,
) -> DataFrame:
    """Attempts, failures, timeouts and success rates per partner and 15-minute slot.

    ``after`` and ``before`` are exclusive bounds on the event time in epoch
    seconds. A partner with only other procedures still gets a row.
    """
    e = usable_events(events, partitions)
    if after is not None:
        e = e.where(F.col("t") > F.lit(after))
    if before is not None:
        e = e.where(F.col("t") < F.lit(before))
    counts = (
        e.withColumn("slot", slot_start("t", SLOT_SECONDS))
        .groupBy("plmn_operator", "slot")
        .agg(*_count_aggregates())
    )
    return with_rates(counts).select(
        "plmn_operator", as_timestamp("slot").alias("slot15"), *COUNT_COLUMNS, *RATE_COLUMNS
    )


# ---------------------------------------------------------------------------
# history and flags


def with_history(kpis: DataFrame, partition: Sequence[str] = ("plmn_operator",)) -> DataFrame:
    """Attempts and rates 1..3 rows earlier per partner (empty slots are skipped)."""
    w = Window.partitionBy(*partition).orderBy("slot15")
    lags = {}
    for name, src in [
        ("iu_cs_attempts", "attempt_current_lucs"),
        ("iu_ps_attempts", "attempt_current_lups"),
        ("sr_cs", "success_Rate_current_lucs"),
        ("sr_ps", "success_Rate_current_lups"),
    ]:
        for k in range(1, HISTORY_DEPTH + 1):
            lags[f"{name}_m{k}"] = F.lag(src, k).over(w)
    return kpis.withColumns(lags)


def _yn(cond: Column) -> Column:
    return F.when(cond, F.lit("Y")).otherwise(F.lit("N"))


def _all(conds: Iterable[Column]) -> Column:
    out = None
    for c in conds:
        out = c if out is None else out & c
    return out


def with_flags(
    df: DataFrame,
    min_attempts: int = 50,
    attempt_drop: float = 0.10,
    rate_drop: float = 0.05,
    strict_history: bool = False,
) -> DataFrame:
    """The eight Y/N flags; a false or NULL test gives ``N`` and x/0 is NULL.

    By default the volume guards test the current slot and the two previous
    slots, and the zero-rate test looks one slot back. ``strict_history``
    extends every guard to all three previous slots.
    """
    flags = {}
    for proc, att, rate, hist_a, hist_s in [
        ("CS", "attempt_current_lucs", "success_Rate_current_lucs", "iu_cs_attempts", "sr_cs"),
        ("PS", "attempt_current_lups", "success_Rate_current_lups", "iu_ps_attempts", "sr_ps"),
    ]:
        a, s = F.col(att), F.col(rate)
        ak = [F.col(f"{hist_a}_m{k}") for k in range(1, HISTORY_DEPTH + 1)]
        sk = [F.col(f"{hist_s}_m{k}") for k in range(1, HISTORY_DEPTH + 1)]
        guard_depth = HISTORY_DEPTH if strict_history else 2
        volume_guard = _all([a > min_attempts, *[x > min_attempts for x in ak[:guard_depth]]])
        flags[f"isIu{proc}affected"] = _yn(
            _all([F.try_divide(x - a, a) > attempt_drop for x in ak]) & volume_guard
        )
        flags[f"is{proc}SRaffected"] = _yn(_all([F.try_divide(x - s, s) > rate_drop for x in sk]) & volume_guard)
        flags[f"isIu{proc}zero"] = _yn((a == 0) & (ak[0] > 0) & (ak[1] > 0))
        rate_depth = HISTORY_DEPTH if strict_history else 1
        flags[f"is{proc}SRzero"] = _yn(_all([s == 0, *[x > 0 for x in sk[:rate_depth]]]))
    return df.withColumns(flags)


def alerts(
    events: DataFrame,
    current_slot: str | int | datetime,
    min_attempts: int = 50,
    strict_history: bool = False,
) -> DataFrame:
    """Partner indicators, three earlier slots and eight flags for one 15-minute slot.

    Reads the slot's day and the day before, events strictly inside
    (slot - 3600 s, slot + 900 s). Partners silent in the slot have no row.
    """
    s = slot_epoch(current_slot)
    kpis = slot_kpis(events, slot_partitions(s), after=s - LOOKBACK_SECONDS, before=s + SLOT_SECONDS)
    current = with_history(kpis).where(F.col("slot15") == as_timestamp(F.lit(s)))
    return (
        with_flags(current, min_attempts=min_attempts, strict_history=strict_history)
        .select(*ALERT_COLUMNS)
        .orderBy("plmn_operator", "slot15")
    )


# ---------------------------------------------------------------------------
# backfill: every slot of a set of days in one pass


def slot_base(events: DataFrame) -> DataFrame:
    """Counts per (partner, partition, slot, at-the-slot's-first-second), plus the latest event time.

    Counts are additive, so bases of separate batches of events can simply be
    summed; this is what the live alert stream keeps instead of raw events.
    """
    e = usable_events(events)
    return (
        e.withColumn("slot", slot_start("t", SLOT_SECONDS))
        .withColumn("edge", F.col("t") == F.col("slot"))
        .groupBy("plmn_operator", "partition_date", "slot", "edge")
        .agg(*_count_aggregates(), F.max("t").alias("max_t"))
    )


def evaluation_counts(
    events: DataFrame | None = None,
    eval_slots: DataFrame | None = None,
    days: Iterable[str] | None = None,
    base: DataFrame | None = None,
) -> DataFrame:
    """Slot counts as seen from each evaluation slot's own look-back window.

    Returns one row per (partner, evaluation slot ``eval``, slot ``slot``)
    whose counts equal those a single-slot run at ``eval`` would compute.
    Restrict the evaluation slots with a set of ``days`` or a DataFrame of
    ``eval`` seconds (joined, not collected). ``base`` may replace ``events``
    with rows of :func:`slot_base`.
    """
    base = base if base is not None else slot_base(events)
    # Copy each row to the evaluation slots whose window (eval-3600, eval+900) holds it:
    # eval = slot + 900*j, j = 0..4; at j = 4 only events after the slot's first second count.
    steps = LOOKBACK_SECONDS // SLOT_SECONDS
    fanned = base.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(steps)))).where(
        (F.col("j") < steps) | ~F.col("edge")
    ).withColumn("eval", F.col("slot") + F.col("j") * SLOT_SECONDS)
    # The single-slot job reads only the evaluation slot's day and the day before.
    eval_day = date_of_seconds("eval")
    prev_day = F.date_sub(F.to_date(eval_day), 1).cast("string")
    fanned = fanned.where((F.col("partition_date") == eval_day) | (F.col("partition_date") == prev_day))
    if days is not None:
        fanned = fanned.where(eval_day.isin(sorted(set(days))))
    if eval_slots is not None:
        fanned = fanned.join(eval_slots.select("eval").distinct(), "eval", "left_semi")
    sums = [F.sum(c).alias(c) for c in COUNT_COLUMNS]
    return fanned.groupBy("plmn_operator", "eval", "slot").agg(*sums)


def alerts_history(
    events: DataFrame | None,
    days: Iterable[str] | None = None,
    eval_slots: DataFrame | None = None,
    min_attempts: int = 50,
    strict_history: bool = False,
    base: DataFrame | None = None,
) -> DataFrame:
    """Roaming alerts for every slot of ``days`` (or of ``eval_slots``), each on its own look-back.

    Equal, row for row, to running :func:`alerts` at each slot alone.
    ``base`` may replace ``events`` with rows of :func:`slot_base`.
    """
    days = None if days is None else sorted(set(days))
    if days is not None and events is not None:
        # A day's look-back reads its own partition and the one before; name them for the scan.
        before = [(date.fromisoformat(d) - timedelta(days=1)).isoformat() for d in days]
        events = events.where(F.col("partition_date").isin(sorted({*days, *before})))
    counts = with_rates(evaluation_counts(events, eval_slots=eval_slots, days=days, base=base))
    counts = counts.withColumn("slot15", as_timestamp("slot"))
    hist = with_history(counts, partition=("plmn_operator", "eval")).where(F.col("slot") == F.col("eval"))
    return with_flags(hist, min_attempts=min_attempts, strict_history=strict_history).select(*ALERT_COLUMNS)


def incidents(alerts: DataFrame, gap_seconds: int = HISTORY_DEPTH * SLOT_SECONDS) -> DataFrame:
    """Join each partner's flagged slots into incidents.

    A flagged slot continues the incident of the flagged slot before it when it
    starts at most ``gap_seconds`` later, the slots that alerts look back on.
    Unflagged slots in between add nothing. Partners are told apart by exact
    text; NULL is a partner of its own.
    """
    raised = F.array_compact(F.array(*[F.when(F.col(c) == "Y", F.lit(c)) for c in FLAG_COLUMNS]))
    flagged = alerts.withColumns({"raised": raised, "t": F.unix_seconds("slot15")}).where(F.size("raised") > 0)
    w = Window.partitionBy("plmn_operator").orderBy("t")
    opens = F.coalesce(F.col("t") - F.lag("t").over(w) > gap_seconds, F.lit(True))
    numbered = flagged.withColumn("opens", opens.cast("int")).withColumn("incident", F.sum("opens").over(w))
    both = lambda name: (F.sum(f"{name}_current_lucs") + F.sum(f"{name}_current_lups")).alias
    return (
        numbered.groupBy("plmn_operator", "incident")
        .agg(
            F.min("slot15").alias("first_slot"),
            F.max("slot15").alias("last_slot"),
            F.count("*").alias("flagged_slots"),
            # At most the eight flag names.
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("raised")))).alias("alerts"),
            both("attempt")("attempts"),
            both("Total_Failure")("failures"),
            both("TIMEOUT")("timeouts"),
        )
        .drop("incident")
    )


# ---------------------------------------------------------------------------
# gap-filled single slot


def alerts_gap_filled(events: DataFrame, current_slot: str | int | datetime, min_attempts: int = 50) -> DataFrame:
    """Alerts for one slot where empty slots count as zero and every guard covers all history.

    Every partner with events in the look-back window gets a row, so a total
    outage in the current slot raises the zero-attempt flags.
    """
    s = slot_epoch(current_slot)
    kpis = slot_kpis(events, slot_partitions(s), after=s - LOOKBACK_SECONDS, before=s + SLOT_SECONDS)
    sec = F.unix_seconds("slot15")

    def at(k: int, c: str) -> Column:
        return F.max(F.when(sec == F.lit(s - k * SLOT_SECONDS), F.col(c)))

    aggs = [F.coalesce(at(0, c), F.lit(0).cast("long")).alias(c) for c in COUNT_COLUMNS]
    aggs += [at(0, c).alias(c) for c in RATE_COLUMNS]
    for k in range(1, HISTORY_DEPTH + 1):
        aggs += [
            F.coalesce(at(k, "attempt_current_lucs"), F.lit(0).cast("long")).alias(f"iu_cs_attempts_m{k}"),
            F.coalesce(at(k, "attempt_current_lups"), F.lit(0).cast("long")).alias(f"iu_ps_attempts_m{k}"),
            at(k, "success_Rate_current_lucs").alias(f"sr_cs_m{k}"),
            at(k, "success_Rate_current_lups").alias(f"sr_ps_m{k}"),
        ]
    filled = kpis.groupBy("plmn_operator").agg(*aggs).withColumn("slot15", as_timestamp(F.lit(s)))
    return (
        with_flags(filled, min_attempts=min_attempts, strict_history=True)
        .select(*ALERT_COLUMNS)
        .orderBy("plmn_operator")
    )


# ---------------------------------------------------------------------------
# partner reports


def failure_breakdown(events: DataFrame) -> DataFrame:
    """Outcome counts per partner, event day, procedure and exact failure reason, with shares."""
    e = usable_events(events)
    proc = (
        F.when(F.col("roamingprocedure") == CS_PROCEDURE, "CS")
        .when(F.col("roamingprocedure") == PS_PROCEDURE, "PS")
        .otherwise("OTHER")
    )
    counts = (
        e.select(
            "plmn_operator",
            date_of_seconds("t").alias("day"),
            proc.alias("procedure"),
            F.col("failure_reason").alias("reason"),
        )
        .groupBy("plmn_operator", "day", "procedure", "reason")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    w = Window.partitionBy("plmn_operator", "day", "procedure")
    return counts.withColumn("share", F.col("events") / F.sum("events").over(w))


def daily_summary(events: DataFrame, min_attempts: int = 50) -> DataFrame:
    """Daily partner scorecard from the slot KPIs, with the worst CS slot of the day."""
    k = slot_kpis(events).withColumn("day", date_of_seconds(F.unix_seconds("slot15")))
    eligible = (F.col("attempt_current_lucs") >= min_attempts) & F.col("success_Rate_current_lucs").isNotNull()
    out = k.groupBy("plmn_operator", "day").agg(
        F.sum("attempt_current_lucs").alias("cs_attempts"),
        F.sum("attempt_current_lups").alias("ps_attempts"),
        F.sum("Total_Failure_current_lucs").alias("cs_failures"),
        F.sum("Total_Failure_current_lups").alias("ps_failures"),
        F.sum("TIMEOUT_current_lucs").alias("cs_timeouts"),
        F.sum("TIMEOUT_current_lups").alias("ps_timeouts"),
        F.count(F.lit(1)).alias("active_slots"),
        F.min(F.when(eligible, F.struct("success_Rate_current_lucs", "slot15"))).alias("worst"),
    )
    return out.select(
        "plmn_operator", "day", "cs_attempts", "ps_attempts", "cs_failures", "ps_failures",
        "cs_timeouts", "ps_timeouts",
        success_rate("cs_attempts", "cs_failures", "cs_timeouts").alias("cs_success_rate"),
        success_rate("ps_attempts", "ps_failures", "ps_timeouts").alias("ps_success_rate"),
        "active_slots",
        F.col("worst.slot15").alias("worst_cs_slot"),
    )


def classify_events(events: DataFrame) -> DataFrame:
    """Give every event the first status that applies: bad_priority, bad_time, late or ok.

    Adds ``status`` and ``t`` (parsed event time in epoch seconds, NULL when bad).
    """
    t = event_seconds("event_time")
    status = (
        F.when(F.col("priority").isNull() | (F.col("priority") == 0), "bad_priority")
        .when(t.isNull(), "bad_time")
        .when(date_of_seconds(t) != F.col("partition_date"), "late")
        .otherwise("ok")
    )
    return events.withColumns({"status": status, "t": t})


def validation_counts(classified: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows and distinct rows (NULLs equal) per partition and status."""
    return classified.groupBy("partition_date", "status").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct(*columns)).alias("distinct_rows"),
    )


def partner_roamers(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct inbound roamers per partner and partition (HyperLogLog++)."""
    return (
        events.where(F.col("imsi").isNotNull())
        .groupBy("plmn_operator", "partition_date")
        .agg(F.approx_count_distinct("imsi", rsd).alias("roamers"))
    )


def day_over_day(kpis: DataFrame) -> DataFrame:
    """Each partner-slot next to the same slot one day earlier.

    Separates the daily traffic shape from real drops: ``attempt_ratio_*`` is
    attempts now over attempts a day before (NULL when there were none) and
    ``sr_delta_*`` the change in success rate. Slots without a row the day
    before keep NULL history. A join of aggregated slot rows (one per partner
    and slot), never of events.
    """
    prev = kpis.select(
        F.col("plmn_operator").alias("p_plmn"),
        F.timestamp_seconds(F.unix_seconds("slot15") + 86400).alias("p_slot"),
        F.col("attempt_current_lucs").alias("attempts_lucs_day_before"),
        F.col("attempt_current_lups").alias("attempts_lups_day_before"),
        F.col("success_Rate_current_lucs").alias("sr_lucs_day_before"),
        F.col("success_Rate_current_lups").alias("sr_lups_day_before"),
    )
    j = kpis.join(
        prev,
        kpis["plmn_operator"].eqNullSafe(prev["p_plmn"]) & (kpis["slot15"] == prev["p_slot"]),
        "left",
    )
    return j.select(
        "plmn_operator", "slot15", "attempt_current_lucs", "attempt_current_lups",
        "success_Rate_current_lucs", "success_Rate_current_lups",
        "attempts_lucs_day_before", "attempts_lups_day_before", "sr_lucs_day_before", "sr_lups_day_before",
        F.try_divide(F.col("attempt_current_lucs").cast("double"), F.col("attempts_lucs_day_before")).alias(
            "attempt_ratio_lucs"
        ),
        F.try_divide(F.col("attempt_current_lups").cast("double"), F.col("attempts_lups_day_before")).alias(
            "attempt_ratio_lups"
        ),
        (F.col("success_Rate_current_lucs") - F.col("sr_lucs_day_before")).alias("sr_delta_lucs"),
        (F.col("success_Rate_current_lups") - F.col("sr_lups_day_before")).alias("sr_delta_lups"),
    )

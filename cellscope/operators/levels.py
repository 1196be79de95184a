"""Lasting changes of a roaming partner's failure rate and share of traffic.

The slot alerts compare a slot with the few before it and miss slow declines. Here the
whole series of a partner's slots is cut where two levels explain it clearly better
than one, and its parts likewise, until no cut is worth it.

A series has one row per 15-minute slot however many events there were, so one task
takes a whole series: a year has 35,040 slots.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions.time import DAY_SECONDS, as_timestamp, day_start_seconds
from cellscope.operators.roaming import SLOT_SECONDS, slot_kpis

MIN_GAIN = 10.0


def _fit(part: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Log-likelihood of ``part`` out of ``total`` at their own rate."""
    rest, size = total - part, np.maximum(total, 1)
    terms = [np.where(x > 0, x * np.log(np.maximum(x, 1) / size), 0.0) for x in (part, rest)]
    return terms[0] + terms[1]


def level_runs(part: np.ndarray, total: np.ndarray, min_gain: float = MIN_GAIN) -> list[tuple[int, int]]:
    """Runs ``first, end`` (exclusive) of slots that each keep one level of ``part`` out of ``total``.

    A run is cut where that gains most, at the earliest of equal places, if it gains ``min_gain``.
    """
    k, n = (np.concatenate(([0], np.cumsum(x))) for x in (part, total))
    runs, waiting = [], [(0, len(part))] if len(part) else []
    while waiting:
        a, b = waiting.pop()
        cuts = np.arange(a + 1, b)
        gains = _fit(k[cuts] - k[a], n[cuts] - n[a]) + _fit(k[b] - k[cuts], n[b] - n[cuts]) - _fit(k[b] - k[a], n[b] - n[a])
        if len(cuts) and gains.max() >= min_gain:
            cut = int(cuts[gains.argmax()])
            waiting += [(cut, b), (a, cut)]
        else:
            runs.append((a, b))
    return runs


def slot_series(events: DataFrame) -> DataFrame:
    """Every partner's measures in every slot of every partition's day: ``plmn_operator, procedure, measure, slot, part, total``.

    ``failures`` are counted out of attempts without timeouts, ``volume`` is the partner's
    attempts out of those of all partners. Slots without events are zeros.
    """
    kpis = slot_kpis(events).withColumn("slot", F.unix_seconds("slot15"))
    counts = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("procedure"),
                    F.col(f"attempt_current_{code}").alias("attempts"),
                    F.col(f"Total_Failure_current_{code}").alias("failed"),
                    F.col(f"TIMEOUT_current_{code}").alias("timeouts"),
                )
                for name, code in (("CS", "lucs"), ("PS", "lups"))
            ]
        )
    )
    counts = kpis.select("plmn_operator", "slot", counts)
    start = day_start_seconds("partition_date")
    days = events.select("partition_date").distinct().where(start.isNotNull())
    slots = days.select(F.explode(F.sequence(start, start + DAY_SECONDS - SLOT_SECONDS, F.lit(SLOT_SECONDS).cast("long"))).alias("slot"))
    all_slots = slots.agg(F.array_sort(F.collect_set("slot"))).first()[0]  # 96 a day
    series = counts.select("plmn_operator", "procedure").distinct().select("*", F.explode(F.lit(all_slots).cast("array<long>")).alias("slot"))
    every = counts.groupBy("procedure", "slot").agg(F.sum("attempts").alias("everyone"))
    own = counts.withColumnRenamed("plmn_operator", "_partner")
    same = F.col("plmn_operator").eqNullSafe(F.col("_partner")) & (series["procedure"] == own["procedure"]) & (series["slot"] == own["slot"])
    rows = series.join(own, same, "left").select(series["plmn_operator"], series["procedure"], series["slot"], "attempts", "failed", "timeouts")
    rows = rows.join(every, ["procedure", "slot"], "left").fillna(0, ["attempts", "failed", "timeouts", "everyone"])
    measures = F.array(
        F.struct(F.lit("failures").alias("measure"), F.col("failed").alias("part"), (F.col("attempts") - F.col("timeouts")).alias("total")),
        F.struct(F.lit("volume").alias("measure"), F.col("attempts").alias("part"), F.col("everyone").alias("total")),
    )
    return rows.select("plmn_operator", "procedure", "slot", F.inline(measures))


def level_changes(events: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """One row per partner, procedure, measure and run of slots with one level, with its sums and rate.

    A partner without lasting changes has one run over all days.
    """

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("slot")
        slot, part, total = (series[c].to_numpy() for c in ("slot", "part", "total"))
        names = series.iloc[0][["plmn_operator", "procedure", "measure"]].tolist()
        rows = [(*names, slot[a], slot[b - 1], part[a:b].sum(), total[a:b].sum()) for a, b in level_runs(part, total, min_gain)]
        return pd.DataFrame(rows, columns=["plmn_operator", "procedure", "measure", "first", "last", "part", "total"])

    keys = ["plmn_operator", "procedure", "measure"]
    schema = "plmn_operator string, procedure string, measure string, first long, last long, part long, total long"
    runs = slot_series(events).groupBy(*keys).applyInPandas(cut, schema)
    level = F.try_divide(F.col("part").cast("double"), F.col("total"))
    return runs.select(*keys, as_timestamp("first").alias("first_slot"), as_timestamp("last").alias("last_slot"), "part", "total", level.alias("level"))

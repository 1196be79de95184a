"""Lasting level changes of roaming partners."""

import math
import random

import numpy as np
from helpers import events, utc

from cellscope.operators import levels

DAY = "2026-05-11"


def plain_runs(part, total, min_gain):
    """The same cuts by recursion over plain sums."""

    def fit(a, b):
        k, n = sum(part[a:b]), sum(total[a:b])
        return sum(x * math.log(x / n) for x in (k, n - k) if x)

    def cut(a, b):
        gains = [(fit(a, c) + fit(c, b) - fit(a, b), -c) for c in range(a + 1, b)]
        if not gains or max(gains)[0] < min_gain:
            return [(a, b)]
        c = -max(gains)[1]
        return cut(a, c) + cut(c, b)

    return cut(0, len(part))


def test_runs_match_plain_recursion():
    rng = random.Random(5)
    for _ in range(60):
        total, part = [], []
        for _ in range(rng.randint(1, 4)):
            rate, size = rng.random(), rng.choice([0, 3, 40])
            for _ in range(rng.randint(1, 15)):
                total.append(size)
                part.append(sum(rng.random() < rate for _ in range(size)))
        assert levels.level_runs(np.array(part), np.array(total), 5.0) == plain_runs(part, total, 5.0)


def test_a_slow_decline_of_traffic_and_a_jump_of_failures_are_found(spark):
    rows = []
    for slot in range(96):
        at = f"{DAY} {slot // 4:02d}:{slot % 4 * 15:02d}:01"
        base = dict(partition_date=DAY, event_time=at, priority=1, roamingprocedure="2")
        rows += [dict(base, plmn_operator="steady") for _ in range(8)]
        rows += [dict(base, plmn_operator=None, failure_reason="OTHERS_UNKNOWN" if slot >= 48 else None) for _ in range(8 if slot < 72 else 2)]
    got = {}
    for r in levels.level_changes(events(spark, rows)).collect():
        got.setdefault((r.plmn_operator, r.procedure, r.measure), []).append((r.first_slot, r.last_slot, r.part, r.total, r.level))
    day = lambda text: utc(f"{DAY} {text}:00").replace(tzinfo=None)
    assert sorted(got[None, "CS", "failures"]) == [(day("00:00"), day("11:45"), 0, 384, 0.0), (day("12:00"), day("23:45"), 240, 240, 1.0)]
    assert sorted(got[None, "CS", "volume"]) == [(day("00:00"), day("17:45"), 576, 1152, 0.5), (day("18:00"), day("23:45"), 48, 240, 0.2)]
    assert got["steady", "CS", "failures"] == [(day("00:00"), day("23:45"), 0, 768, 0.0)]
    assert got["steady", "PS", "volume"] == [(day("00:00"), day("23:45"), 0, 0, None)]
    assert len(got) == 8

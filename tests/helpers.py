"""Small-table builders for hand-worked cases."""

from __future__ import annotations

from datetime import datetime, timezone

from cellscope.sources import schemas


def frame(spark, schema, rows: list[dict]):
    """A DataFrame of ``schema`` from dicts; missing columns are NULL."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def utc(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)


def sessions(spark, rows):
    return frame(spark, schemas.RADIO_SESSIONS, rows)


def registry(spark, ids):
    return frame(spark, schemas.IOT_REGISTRY, [{"IMSI": i} for i in ids])


def circles(spark):
    # Made-up circles for the tests.
    return frame(
        spark,
        schemas.CIRCLE_REGISTRY,
        [
            {"circle_code": "AA", "circle_name": "Alpha", "circle_slug": "alpha", "mcc": "999", "mnc": "701"},
            {"circle_code": "BB", "circle_name": "Beta", "circle_slug": "beta", "mcc": "999", "mnc": "702"},
        ],
    )


def events(spark, rows):
    return frame(spark, schemas.ROAMING_LU_EVENTS, rows)


def inventory(spark, rows):
    return frame(spark, schemas.CELL_INVENTORY, rows)


def hourly(spark, rows):
    return frame(spark, schemas.HOURLY_SESSIONS, rows)


def counters(spark, rows):
    return frame(spark, schemas.CELL_COUNTERS, rows)


def cohort(spark, ids):
    return frame(spark, schemas.COHORT, [{"imsi": i} for i in ids])

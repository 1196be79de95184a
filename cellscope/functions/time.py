"""Time helpers that work in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellscope.functions.text import col_

DAY_SECONDS = 86400


def utc_hour(ts) -> Column:
    """Hour of day (0-23) of a timestamp, in UTC."""
    return F.floor(F.pmod(F.unix_seconds(col_(ts)), F.lit(DAY_SECONDS)) / 3600).cast("int")


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp as ``yyyy-MM-dd`` text."""
    return date_of_seconds(F.unix_seconds(col_(ts)))


def date_of_seconds(seconds) -> Column:
    """UTC day of epoch seconds as ``yyyy-MM-dd`` text."""
    return F.date_from_unix_date(F.floor(col_(seconds) / DAY_SECONDS).cast("int")).cast("string")


def day_start_seconds(day) -> Column:
    """Epoch seconds of 00:00 UTC of a ``yyyy-MM-dd`` text day."""
    return F.unix_date(F.try_to_date(col_(day), "yyyy-MM-dd")).cast("long") * DAY_SECONDS


def slot_start(seconds, width: int = 900) -> Column:
    """Floor epoch seconds to an epoch-aligned slot of ``width`` seconds."""
    s = col_(seconds)
    return s - F.pmod(s, F.lit(width))


def as_timestamp(seconds) -> Column:
    return F.timestamp_seconds(col_(seconds))

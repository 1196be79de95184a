"""Parsing helpers for delivered text: identifiers, packed fields, event times.

All of them return NULL for malformed input instead of failing the job, with
or without ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of event times in the feeds: exactly ``yyyy-MM-dd HH:mm:ss``.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def digits_to_long(c, length: int | None = None) -> Column:
    """Text identifier -> bigint.

    The value, with surrounding white space removed, must be only decimal
    digits (exactly ``length`` of them when given); anything else is NULL.
    """
    s = strip_ws(c)
    quant = "+" if length is None else "{%d}" % length
    return F.when(s.rlike("^[0-9]" + quant + "$"), s.try_cast("long"))


def decimal_number(c) -> Column:
    """Text holding a plain decimal number -> double; anything else, ``NaN`` and ``5d`` included, is NULL."""
    return F.when(col_(c).rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), col_(c).try_cast("double"))


def packed_item(c, index: int) -> Column:
    """Item ``index`` (0-based) of a ``;``-packed text; NULL if absent."""
    return F.get(F.split(col_(c), ";"), index)


def packed_number(c, index: int) -> Column:
    """Item ``index`` (0-based) of a ``;``-packed text as a double; NULL if absent or not a number."""
    return decimal_number(packed_item(c, index))


def event_seconds(c) -> Column:
    """Epoch seconds of an event time written exactly ``yyyy-MM-dd HH:mm:ss`` in UTC.

    Fractional seconds, a ``T`` separator, impossible dates and NULL give NULL.
    The result does not depend on the session time zone.
    """
    s = col_(c)
    ts = F.try_to_timestamp(F.concat(s, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(s.rlike(EVENT_TIME_PATTERN), F.unix_seconds(ts))

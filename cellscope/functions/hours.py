"""Clock-hour list helpers: spans, merges and letter signatures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellscope.functions.text import col_

# Hours 0..25 are encoded as the letters A..Z.
SIGNATURE_MAX_HOUR = 25


def hour_span(first, last) -> Column:
    """Inclusive list first..last; ``[]`` when first > last; NULL when either is NULL."""
    a, b = col_(first), col_(last)
    return F.when(a <= b, F.sequence(a, b)).when(a > b, F.array().cast("array<int>"))

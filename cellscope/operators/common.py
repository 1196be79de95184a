"""Small table operators shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def complete_rows(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Drop rows with NULL in any required column (NaN is kept, unlike ``dropna``)."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def sum0(c) -> Column:
    """Sum that is 0, not NULL, when nothing non-null is summed."""
    return F.coalesce(F.sum(c), F.lit(0))


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int = 1,
    rank_col: str = "rank",
    keep_rank: bool = True,
) -> DataFrame:
    """Keep the first ``k`` rows of each group under a total order.

    ``row_number`` followed by a filter on it is planned as a
    ``WindowGroupLimit``: every map task keeps only its local top ``k`` per
    group before the shuffle, so a hot group does not ship all its rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    return out if keep_rank else out.drop(rank_col)

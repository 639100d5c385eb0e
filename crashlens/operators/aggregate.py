"""Grouped counts and the small operators applied to their results.

``count_by`` is a partial-then-final hash aggregate.  The operators that follow
(ordering, top-k, share of total, running total) act on the grouped result,
whose size is the number of groups, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNT = "crash_count"


def count_by(df: DataFrame, keys: Sequence[str | Column], count_col: str = COUNT) -> DataFrame:
    """Rows per key combination; null is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def by_count_desc(keys: Sequence[str], count_col: str = COUNT) -> list[Column]:
    """Count descending, then keys ascending in code-point order, nulls first."""
    return [F.col(count_col).desc()] + [F.col(k).asc_nulls_first() for k in keys]


def top_k(
    report: DataFrame, keys: Sequence[str], k: int, count_col: str = COUNT, rank_col: str | None = "rank"
) -> DataFrame:
    """The ``k`` largest groups with their rank 1..k (ties by key).

    ``orderBy().limit()`` plans as a per-task top-k followed by one merge of at
    most k rows per task; the rank window then runs over those k rows only.
    """
    order = by_count_desc(keys, count_col)
    top = report.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def share_of_total(report: DataFrame, count_col: str = COUNT, pct_col: str = "pct") -> DataFrame:
    """Each group's percentage of the summed counts (not rounded).

    The total is a window over the whole report, which holds one row per
    group (weekdays, postal codes), never one per crash.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return report.withColumn(pct_col, F.lit(100.0) * F.col(count_col) / total)


def running_total(report: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Cumulative sum of ``value_col`` in ascending ``order_col`` order.

    Meant for small ordered reports (years, components): the frame spans the
    whole report in one partition.
    """
    w = Window.orderBy(F.col(order_col).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return report.withColumn(out_col, F.sum(value_col).over(w))

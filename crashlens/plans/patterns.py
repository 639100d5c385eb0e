"""Frequent combinations of crash and driver categories, and their share of deaths."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.schema import ONEHOT_PREDICTORS

MIN_PERCENT = 1


def fatal_crash_patterns(
    rows: DataFrame, predictors: Sequence[str] = ONEHOT_PREDICTORS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Every combination of predictor values that ``min_percent`` of the rows match.

    ``rows`` holds the predictors (never null) and ``label`` (1: killed).  A
    pattern leaves any predictors but one open (null).  ``lift`` is its share
    of deaths over that of all rows, null when nobody died.

    Equal rows are counted together first.  A value that is rare on its own
    can't be part of a frequent pattern, so only frequent values (at most
    ``100 / min_percent`` a predictor) are combined.
    """
    groups = (
        rows.groupBy(*predictors)
        .agg(F.count(F.lit(1)).alias("crash_count"), F.sum(F.col("label").cast("long")).alias("killed_count"))
        .checkpoint(eager=True)
    )
    total, killed = groups.agg(F.sum("crash_count"), F.sum("killed_count")).first()
    total, killed = total or 0, killed or 0

    values = F.inline(F.array(*[F.struct(F.lit(c).alias("predictor"), F.col(c).alias("value")) for c in predictors]))
    frequent = (
        groups.select("crash_count", values)
        .groupBy("predictor", "value")
        .agg(F.sum("crash_count").alias("n"))
        .where(100 * F.col("n") >= min_percent * total)
        .collect()
    )
    kept = {c: [r["value"] for r in frequent if r["predictor"] == c] for c in predictors}
    common = groups.select(
        *[F.when(F.col(c).isin(kept[c]), F.col(c)).alias(c) for c in predictors], "crash_count", "killed_count"
    )
    common = common.groupBy(*predictors).agg(*[F.sum(n).alias(n) for n in ("crash_count", "killed_count")])

    patterns = common.cube(*predictors).agg(
        F.sum("crash_count").alias("crash_count"),
        F.sum("killed_count").alias("killed_count"),
        *[F.grouping(c).alias(f"open_{c}") for c in predictors],
    )
    # A null that isn't an open predictor stands for all its rare values together.
    meant = reduce(lambda a, b: a & b, [(F.col(f"open_{c}") == 1) | F.col(c).isNotNull() for c in predictors])
    fixed = reduce(lambda a, b: a + b, [1 - F.col(f"open_{c}").cast("int") for c in predictors])
    share = F.col("killed_count") / F.col("crash_count")
    return patterns.where(meant & (fixed > 0) & (100 * F.col("crash_count") >= min_percent * total)).select(
        *predictors,
        fixed.alias("predictor_count"),
        "crash_count",
        "killed_count",
        share.alias("killed_share"),
        (share / F.lit(killed / total) if killed else F.lit(None).cast("double")).alias("lift"),
    )

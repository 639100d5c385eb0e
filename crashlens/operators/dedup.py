"""Keep one row per key: the latest version, the lowest record id, or any.

The first two are plain aggregates (``max_by`` / ``min_by`` of the whole row), so Spark
reduces each key inside every map task before the shuffle.  A key that holds a
large share of the rows (one big incident) therefore sends one row per task,
not all of its rows, to a single reducer; a ranking window would not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.features import MAX_BROADCAST_ROWS

_ROW = "__row"


def _keep_one(df: DataFrame, keys: Sequence[str], order_col: str, latest: bool) -> DataFrame:
    keys = list(keys)
    row = F.struct(*[F.col(c) for c in df.columns])
    pick = F.max_by if latest else F.min_by
    return (
        df.groupBy(*keys)
        .agg(pick(row, F.col(order_col)).alias(_ROW))
        .select(*[F.col(f"{_ROW}.{c}").alias(c) for c in df.columns])
    )


def latest_per_key(df: DataFrame, keys: Sequence[str] | str, version_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``version_col``.

    Rows tied on (key, version) must be identical repeats; any of them stands.
    Columns and their order are unchanged.
    """
    keys = [keys] if isinstance(keys, str) else keys
    return _keep_one(df, keys, version_col, latest=True)


def first_per_key(df: DataFrame, keys: Sequence[str] | str, order_col: str) -> DataFrame:
    """One row per key: the row with the smallest ``order_col``.

    Rows tied on (key, order) must be identical repeats; any of them stands.
    """
    keys = [keys] if isinstance(keys, str) else keys
    return _keep_one(df, keys, order_col, latest=False)


def without_repeats(df: DataFrame, key: str, max_repeated: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df.dropDuplicates([key])`` for tables in which few keys repeat.

    The keys alone are counted first, and only rows whose key repeats are
    shuffled.  With more than ``max_repeated`` such keys, all rows are.
    """
    counts = df.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("n"))
    repeated = counts.where("n > 1").select("__key", F.lit(True).alias("__repeats")).checkpoint()
    if repeated.count() > max_repeated:
        return df.dropDuplicates([key])
    marked = df.join(F.broadcast(repeated), F.col(key).eqNullSafe(F.col("__key")), "left")
    single, several = marked.where("__repeats is null"), marked.where("__repeats")
    return single.select(*df.columns).unionByName(several.select(*df.columns).dropDuplicates([key]))

"""Inner equi-join of several tables on one key, safe against hot keys.

Names shared by several tables are dropped from all but the first table, so
the result has no clashing columns.  One key may hold a large share of either
table's rows (a single incident with thousands of persons); a plain shuffle
join would send all of them, multiplied by the other side's rows, to one task.
A key with more than ``rows_per_salt`` rows on a side is therefore cut into
pieces on that side, and the other side's rows are copied once per piece.
There are at most ``rows / rows_per_salt`` such keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PIECES = ("__left_pieces", "__right_pieces")
_PIECE = ("__left_piece", "__right_piece")
ROWS_PER_SALT = 1_000_000


def drop_shared_names(dfs: Sequence[DataFrame], key: str) -> list[DataFrame]:
    """Drop from every table after the first the names other tables also have."""
    seen: dict[str, int] = {}
    for df in dfs:
        for c in df.columns:
            seen[c] = seen.get(c, 0) + 1
    out = [dfs[0]]
    for df in dfs[1:]:
        out.append(df.select(*[c for c in df.columns if c == key or seen[c] == 1]))
    return out


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """(key, n): rows per non-null key."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def hot_keys(left_counts: DataFrame, right_counts: DataFrame, key: str, rows_per_salt: int) -> DataFrame | None:
    """(key, pieces on the left, pieces on the right) of the keys found on both
    sides that have more than ``rows_per_salt`` rows on one; None without any."""
    pieces = [F.ceil(F.col(f"{side}.n") / rows_per_salt).cast("int").alias(p) for side, p in zip("lr", _PIECES)]
    found = left_counts.alias("l").join(right_counts.alias("r"), key).select(key, *pieces)
    rows = found.where(F.greatest(*_PIECES) > 1).collect()
    return left_counts.sparkSession.createDataFrame(rows, found.schema) if rows else None


def _cut(df: DataFrame, hot: DataFrame, key: str, side: int) -> DataFrame:
    """Give each row of a hot key one piece of its own side and all of the other's."""
    own, other = side, 1 - side
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    n_own, n_other = (F.coalesce(F.col(_PIECES[s]), F.lit(1)) for s in (own, other))
    return (
        df.join(F.broadcast(hot), key, "left")
        .withColumn(_PIECE[own], F.pmod(row_hash, n_own).cast("int"))
        .withColumn(_PIECE[other], F.explode(F.sequence(F.lit(0), n_other - 1)))
        .drop(*_PIECES)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    rows_per_salt: int = ROWS_PER_SALT,
    left_counts: DataFrame | None = None,
    right_counts: DataFrame | None = None,
) -> DataFrame:
    """``left.join(right, key, 'inner')`` with the hot keys of both sides split.

    Rows per key are counted unless ``left_counts`` and ``right_counts`` give them.
    """
    left_counts = key_counts(left, key) if left_counts is None else left_counts
    right_counts = key_counts(right, key) if right_counts is None else right_counts
    hot = hot_keys(left_counts, right_counts, key, rows_per_salt)
    if hot is None:
        return left.join(right, key, "inner")
    return _cut(left, hot, key, 0).join(_cut(right, hot, key, 1), [key, *_PIECE], "inner").drop(*_PIECE)


def multiway_join(dfs: Sequence[DataFrame], key: str, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Left-deep inner join of ``dfs`` on ``key``, without clashing names.

    Columns: the first table's, then each later table's own columns, in order.
    Null keys never match.
    """
    parts = drop_shared_names(list(dfs), key)
    out = parts[0].where(F.col(key).isNotNull())
    counts = key_counts(parts[0], key)
    for df in parts[1:]:
        more = key_counts(df, key)
        out = salted_join(out, df.where(F.col(key).isNotNull()), key, rows_per_salt, counts, more)
        # A key's rows in a join are the product of its rows on both sides.
        counts = counts.alias("l").join(more.alias("r"), key).select(key, (F.col("l.n") * F.col("r.n")).alias("n"))
    cols = [c for df in parts for c in df.columns]
    ordered = list(dict.fromkeys(cols))
    return out.select(*ordered)

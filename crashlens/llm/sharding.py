"""Shuffled shards from a keyed permutation of row numbers.

Rows are numbered 0 to n - 1, and a Feistel network permutes the numbers.
Its domain is a power of four above n; a result outside 0 to n - 1 is permuted
again until it falls inside (cycle walking), so the numbers stay a permutation.
Position p goes to slot p // shards of shard p % shards: sizes differ by one
row at most, and a row's place follows from its number and the seed alone.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096  # row numbering deals rows into this many parts
ROUNDS = 6
WALK = 256  # steps of cycle walking; a row needs more with probability below 2 ** -100


def number_rows(rows: DataFrame, id_column: str) -> DataFrame:
    """``rows`` as a struct ``row``, with ``number`` from 0 without gaps.

    Numbers follow from the rows' contents, not from files or partitions.
    Rows are dealt by a hash of id and contents, so rows that share an id
    spread out; equal rows are interchangeable.
    """
    content = F.xxhash64(*rows.columns)
    dealt = rows.select(
        F.struct("*").alias("row"),
        F.col(id_column).alias("id"),
        content.alias("content"),
        F.pmod(content, F.lit(BUCKETS)).alias("bucket"),
    )
    sizes = dealt.groupBy("bucket").count()
    before = F.sum("count").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("bucket", F.coalesce(before, F.lit(0)).alias("start"))  # BUCKETS rows at most
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("id", "content")) - 1
    numbered = dealt.withColumn("place", place).join(F.broadcast(starts), "bucket")
    return numbered.select("row", (F.col("start") + F.col("place")).alias("number"))


def permuted(number: Column, n: int, seed: int) -> Column:
    """The position of each row number below ``n`` in a seeded permutation."""
    half = max(1, ((n - 1).bit_length() + 1) // 2)
    low = F.lit((1 << half) - 1).cast("long")

    def network(x: Column) -> Column:
        halves = F.struct(F.shiftright(x, half).alias("a"), x.bitwiseAND(low).alias("b"))
        mixed = lambda s, k: s["a"].bitwiseXOR(F.xxhash64(s["b"], k, F.lit(seed)).bitwiseAND(low))
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(ROUNDS)),
            halves,
            lambda s, k: F.struct(s["b"].alias("a"), mixed(s, k).alias("b")),
            lambda s: F.shiftleft(s["a"], half).bitwiseOR(s["b"]),
        )

    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(WALK)), network(number), lambda x, _: F.when(x < n, x).otherwise(network(x))
    )
    return F.when(walked < n, walked).otherwise(F.raise_error(F.lit("cycle walking did not end")))


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, id_column: str = "doc_id") -> DataFrame:
    """``row`` (each input row as a struct), ``shard`` from 0 to ``shards`` - 1
    and ``slot``, its place in the shard, from 0 without gaps.  No row gives
    no row; fewer rows than shards leave shards empty."""
    n = rows.count()
    position = permuted(F.col("number"), n, seed)
    placed = number_rows(rows, id_column).select("row", position.alias("position"))
    return placed.select(
        "row",
        F.pmod("position", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("position") / shards).alias("slot"),
    )

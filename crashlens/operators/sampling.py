"""Exact-size seeded sampling, permutation and train/test splits.

Every row gets a pseudo-random 64-bit hash of (seed, salt, row id).  Taking
the rows with the smallest hashes gives a uniform sample of an exact size that
depends only on the seed and the ids, never on partitioning.

To stay distributed, rows are bucketed by the top bits of their hash.  One
small aggregate counts rows per bucket; from those counts the driver finds the
bucket where the wanted size is reached.  That bucket is counted again by the
next bits, which leaves about ``rows / 16 million`` rows to order for the exact
cut-off.  Selection is then a plain filter.  The input is read several times:
pass narrow rows that are written already.  Positions of a permutation are bucket offsets plus a rank
within the bucket, a window partitioned by bucket.
"""

from __future__ import annotations

import math
from fractions import Fraction
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 12
_H, _B = "__h", "__b"


def seeded_hash(seed: int, salt: str, ids: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(c) for c in ids])


def with_hash(df: DataFrame, seed: int, salt: str, ids: Sequence[str]) -> DataFrame:
    h = seeded_hash(seed, salt, ids)
    return df.withColumn(_H, h).withColumn(_B, F.shiftrightunsigned(F.col(_H), 64 - BUCKET_BITS).cast("int"))


def _order_key(ids: Sequence[str]) -> Column:
    return F.struct(F.col(_B), F.col(_H), *[F.col(c) for c in ids])


def _cutoffs(hdf: DataFrame, wanted: Mapping, ids: Sequence[str], group: str | None):
    """Per group value: 'all', 'none' or the struct value of the last row kept."""
    keys = [group, _B] if group else [_B]
    counts = hdf.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).collect()
    per_group: dict = {}
    for r in counts:
        per_group.setdefault(r[group] if group else None, []).append((r[_B], r["n"]))
    out = {}
    for g, n_wanted in wanted.items():
        buckets = sorted(per_group.get(g, []))
        total = sum(n for _, n in buckets)
        if n_wanted <= 0:
            out[g] = "none"
            continue
        if n_wanted >= total:
            out[g] = "all"
            continue
        seen = 0
        for b, n in buckets:
            if seen + n >= n_wanted:
                inside = hdf.where(F.col(_B) == b)
                if group:
                    inside = inside.where(F.col(group) == g)
                out[g] = _row_at(inside, n_wanted - seen, ids)
                break
            seen += n
    return out


def _row_at(bucket: DataFrame, rank: int, ids: Sequence[str]) -> tuple:
    """(bucket, hash, ids) of the ``rank``-th row of one bucket in hash order."""
    # Within a bucket hashes share their top bits, so the next bits order like the hash.
    fine = F.shiftrightunsigned(F.col(_H), 64 - 2 * BUCKET_BITS).bitwiseAND(2**BUCKET_BITS - 1)
    counts = bucket.groupBy(fine.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()
    for part, n in sorted(tuple(r) for r in counts):
        if rank <= n:
            break
        rank -= n
    rows = bucket.where(fine == part).select(_B, _H, *ids).orderBy(_H, *ids).limit(rank).collect()
    return tuple(rows[-1])


def _selected(cutoffs: Mapping, ids: Sequence[str], group: str | None) -> Column:
    cond = F.lit(False)
    for g, cut in cutoffs.items():
        in_group = F.lit(True) if group is None else (F.col(group) == F.lit(g))
        if cut == "none":
            continue
        if cut == "all":
            hit = in_group
        else:
            names = [_B, _H, *ids]
            bound = F.struct(*[F.lit(v).alias(k) for k, v in zip(names, cut)])
            hit = in_group & (_order_key(ids) <= bound)
        cond = cond | hit
    return cond


def holdout_size(test_fraction: float, n: int) -> int:
    """``ceil(test_fraction * n)`` in exact arithmetic (0.3 * 10 is 3, not 4)."""
    return math.ceil(Fraction(str(test_fraction)) * n)


def sample_exact(df: DataFrame, n: int, seed: int, ids: Sequence[str], salt: str = "sample") -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, uniform and seeded."""
    hdf = with_hash(df, seed, salt, ids)
    cut = _cutoffs(hdf, {None: n}, ids, None)
    return hdf.where(_selected(cut, ids, None)).drop(_H, _B)


def split_random(
    df: DataFrame, test_fraction: float, seed: int, ids: Sequence[str], flag: str = "is_test", salt: str = "split"
) -> DataFrame:
    """Add ``flag``: true for exactly ``ceil(test_fraction * rows)`` rows."""
    hdf = with_hash(df, seed, salt, ids)
    total = hdf.count()
    cut = _cutoffs(hdf, {None: holdout_size(test_fraction, total)}, ids, None)
    return hdf.withColumn(flag, _selected(cut, ids, None)).drop(_H, _B)


def stratified_test_sizes(class_counts: Mapping, test_fraction: float) -> dict:
    """Test rows per class: floor of the proportional share, and the slots
    left one each to the largest fractional parts (ties: larger class, then
    smaller label)."""
    n = sum(class_counts.values())
    t = holdout_size(test_fraction, n)
    if n == 0:
        return {c: 0 for c in class_counts}
    exact = {c: Fraction(t * k, n) for c, k in class_counts.items()}
    sizes = {c: math.floor(v) for c, v in exact.items()}
    left = t - sum(sizes.values())
    order = sorted(class_counts, key=lambda c: (-(exact[c] - sizes[c]), -class_counts[c], c))
    for c in order[:left]:
        sizes[c] += 1
    return sizes


def split_stratified(
    df: DataFrame,
    label: str,
    test_fraction: float,
    seed: int,
    ids: Sequence[str],
    flag: str = "is_test",
    salt: str = "stratified",
) -> DataFrame:
    """Add ``flag`` so that each label keeps its share of the test rows."""
    hdf = with_hash(df, seed, salt, ids)
    counts = {r[label]: r["n"] for r in hdf.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = stratified_test_sizes(counts, test_fraction)
    cut = _cutoffs(hdf, sizes, ids, label)
    return hdf.withColumn(flag, _selected(cut, ids, label)).drop(_H, _B)


def seeded_permutation(df: DataFrame, seed: int, ids: Sequence[str], out: str = "position", salt: str = "shuffle") -> DataFrame:
    """Add ``out``: a seeded uniform permutation 1..n of the rows."""
    hdf = with_hash(df, seed, salt, ids)
    counts = sorted((r[_B], r["n"]) for r in hdf.groupBy(_B).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, seen = [], 0
    for b, n in counts:
        offsets.append((b, seen))
        seen += n
    spark = df.sparkSession
    off = spark.createDataFrame(offsets or [(0, 0)], f"{_B} int, __off long")
    w = Window.partitionBy(_B).orderBy(F.col(_H), *[F.col(c) for c in ids])
    return (
        hdf.join(F.broadcast(off), _B)
        .withColumn(out, (F.col("__off") + F.row_number().over(w)).cast("long"))
        .drop(_H, _B, "__off")
    )

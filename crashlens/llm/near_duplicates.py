"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint is 64 bits voted by the hashes of a document's word shingles.
Two documents are linked when their fingerprints differ in at most
``max_bits`` bits.  Links are found without comparing all pairs:

1. Equal fingerprints count as one, however many documents share them.
2. Fingerprints are cut into ``max_bits + 1`` bands or more; a linked pair
   agrees on enough of them to meet in a cell of equal band values.
3. Inside a cell, each fingerprint's Hamming distances to 64 reference
   fingerprints (the pivots) are tabulated once.  A pair whose distances to
   any pivot differ by more than ``max_bits`` can't be linked (triangle
   inequality) and is discarded.  The pivots are the 64 Walsh functions: the
   squared differences over them add up to 64 times the pair's distance, so
   pairs that differ in more than ``max_bits ** 2`` bits never survive.
4. Survivors are verified on the fingerprints themselves.

A cell reports only links that join its fingerprints into groups, never all
pairs, and a cell with many fingerprints is dealt out as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import by_key
from crashlens.llm.components import connected_components

SEED = 42
# Walsh function k as a fingerprint: bit j is the parity of the bits that k and j share.
PIVOTS = np.array(
    [sum((bin(k & j).count("1") & 1) << j for j in range(64)) for k in range(64)], dtype=np.uint64
)


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of one text, as a signed 64-bit number.

    A-Z are lower-cased; words are runs without ASCII white space; repeated
    shingles vote again.  A text of fewer words votes as a whole, and one
    without words (or null) has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[: max(1, len(words) - shingle + 1)].tolist()
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    votes, block = np.zeros(64, np.int64), 1 << 16
    for i in range(0, len(starts), block):
        hashes = [
            xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[i : i + block], ends[i : i + block])
        ]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(starts)).view(">i8")[0])


def simhash(text: Column, shingle: int) -> Column:
    """``fingerprint`` as a column function."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        parts = (texts.slice(i, 256).to_pylist() for i in range(0, len(texts), 256))  # few texts in memory at once
        return pa.array([fingerprint(t, shingle) for part in parts for t in part], pa.int64())

    return hashed(text)


def _roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of the pairs (a, b); a group's root is its first member."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return parent
        np.minimum.at(parent, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (parent != parent[parent]).any():
            parent = parent[parent]


def groups_in_cell(prints: np.ndarray, side: np.ndarray, max_bits: int, rows: int = 64) -> np.ndarray:
    """For each fingerprint, the first one of its group of linked ones.

    Where ``side`` holds two values, only pairs across them are compared:
    pairs on one side are another cell's task.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    columns = np.ascontiguousarray(table.T)
    parent, across = np.arange(len(prints)), bool((side != side[0]).any())
    for start in range(0, len(prints), rows):
        near = np.ones((min(rows, len(prints) - start), len(prints) - start), bool)
        for distances in columns[1:5]:
            near &= np.abs(distances[start : start + rows, None] - distances[None, start:]) <= max_bits
        a, b = np.nonzero(near)
        keep = a < b
        a, b = a[keep] + start, b[keep] + start
        if across:
            keep = side[a] != side[b]
            a, b = a[keep], b[keep]
        keep = np.abs(table[a] - table[b]).max(axis=1, initial=0) <= max_bits
        a, b = a[keep], b[keep]
        keep = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        parent = _roots(parent, a[keep], b[keep])
    return parent


def _cells(bands: int, agree: int) -> Column:
    """The cells of a fingerprint: one for each choice of ``agree`` of its bands."""
    edges = [round(64 * i / bands) for i in range(bands + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges[:-1], edges[1:])]
    keys = []
    for i, chosen in enumerate(combinations(masks, agree)):
        mask = sum(chosen)
        keys.append(F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(mask - (1 << 64) * (mask >> 63)).cast("long"))))
    return F.array(*keys)


def similar_prints(prints: DataFrame, max_bits: int, cell_rows: int = 4096) -> DataFrame:
    """Links (``first``, ``second``) that join the distinct fingerprints of
    ``prints.print`` into the same groups as all pairs within ``max_bits``.

    The number of bands follows the number of fingerprints, so that a cell
    holds few of them at any size; the links found are the same.
    """
    total = prints.count()
    bands = next(n for n in range(max_bits + 1, 65) if total >> (64 * (n - max_bits) // n) < cell_rows // 2)
    placed = prints.select("print", F.explode(_cells(bands, bands - max_bits)).alias("cell"))
    large = placed.groupBy("cell").count().where(F.col("count") > cell_rows)
    large = large.select("cell", F.ceil(2 * F.col("count") / cell_rows).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    dealt = (
        placed.join(large, "cell", "left")
        .withColumn("block", F.when(F.col("blocks").isNull(), 0).otherwise(block))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
        .select(
            F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
            F.when(F.col("block") <= F.col("other"), 0).otherwise(1).alias("side"),
            "print",
        )
    )

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in by_key(batches, "cell"):
            if cell.num_rows > 1:
                values = np.asarray(cell["print"])
                root = groups_in_cell(values.view(np.uint64), np.asarray(cell["side"]), max_bits)
                member = np.flatnonzero(root != np.arange(len(root)))
                yield pa.record_batch({"first": values[root[member]], "second": values[member]})

    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(links, "first long, second long")


def near_duplicates(
    docs: DataFrame, shingle: int, max_bits: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The fingerprint and near-duplicate group of every document.

    Returns one row per row of ``docs``: the id column, ``print`` (signed
    64-bit) and ``component_id``, the smallest id in the group (null if all
    its ids are null).  Documents without words share fingerprint zero and so
    one group.  Other columns are neither read nor returned.
    """
    hashed = _hashed(docs, shingle, id_column, text_column).checkpoint()
    groups = _groups(hashed, max_bits)
    return hashed.join(groups, "print").select(
        F.col("id").alias(id_column), "print", F.col("kept.id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int, max_bits: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the
    smallest id (a null id only if the group has no other), one of equal rows.
    All columns stay as they are."""
    kept = _groups(_hashed(docs, shingle, id_column, text_column).checkpoint(), max_bits)
    # Joined on fingerprint and id together, exact copies spread over all tasks.
    kept = kept.select("kept.print", F.struct("kept.id").alias("key")).distinct()
    rows = docs.select(
        F.struct("*").alias("row"),
        simhash(F.col(text_column), shingle).alias("print"),
        F.struct(F.col(id_column).alias("id")).alias("key"),
    )
    return rows.join(kept, ["print", "key"]).dropDuplicates(["print", "key"]).select("row.*")


def _hashed(docs: DataFrame, shingle: int, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).alias("id"), simhash(F.col(text_column), shingle).alias("print"))


def _groups(hashed: DataFrame, max_bits: int) -> DataFrame:
    """For each distinct ``print`` of (id, print) rows, ``kept``: the smallest
    id of its group and that row's fingerprint."""
    prints = hashed.groupBy("print").agg(F.min("id").alias("id")).checkpoint()
    found = connected_components(similar_prints(prints, max_bits)).withColumnRenamed("node", "print")
    grouped = prints.join(found, "print", "left").withColumn("component", F.coalesce("component", "print"))
    kept = grouped.groupBy("component").agg(F.min(F.struct(F.isnull("id"), "id", "print")).alias("kept"))
    return grouped.select("print", "component").join(kept, "component").select("print", "kept")

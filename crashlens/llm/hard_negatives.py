"""Hard negatives for contrastive training, scored by lookups instead of products.

For an anchor, rows of its own label that score highest are its positives; rows
of another label that score nearly as high are the negatives worth training on.

Scores are exact inner products of whole numbers, by the method of Four
Russians.  A candidate's components are stored as bit planes, eight components
a byte.  For each group of eight components an anchor has a table of all 256
subset sums, so one byte of a plane looks up what eight components add.  From
the highest plane down, the total is doubled and the next plane's lookups are
added; the highest plane is the sign and is subtracted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.vectors import (
    BEST_SCHEMA, Best, beside_queries, best_of_blocks, blocks, extent, growing_slices, in_few_partitions, matrix, ranked, usable,
)

CANDIDATES, ANCHORS = 8192, 128  # rows of a block


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of each component, padded with zeros to whole groups of eight."""
    numbers = np.floor(scale * vectors).astype(np.int64)
    return np.pad(numbers, ((0, 0), (0, -numbers.shape[1] % 8)))


def bit_planes(numbers: np.ndarray, planes: int) -> np.ndarray:
    """planes x groups x rows bytes of the numbers' two's complement, lowest plane first."""
    grouped = numbers.reshape(len(numbers), -1, 8)
    return np.stack([np.packbits((grouped >> p & 1).astype(np.uint8), axis=2)[:, :, 0].T for p in range(planes)])


def subset_sums(numbers: np.ndarray, kind: type) -> np.ndarray:
    """groups x 256 x anchors: what each byte of a bit plane adds to the score."""
    grouped = numbers.T.reshape(-1, 8, len(numbers)).astype(kind)
    tables = np.zeros((len(grouped), 1, len(numbers)), kind)
    for i in range(7, -1, -1):  # the first component is a byte's highest bit
        tables = np.concatenate([tables, tables + grouped[:, i : i + 1]], axis=1)
    return tables


def scores(planes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """candidates x anchors inner products."""
    total = np.zeros((planes.shape[2], tables.shape[2]), tables.dtype)
    found = np.empty_like(total)
    for number, plane in enumerate(planes[::-1]):
        total += total
        for table, codes in zip(tables, plane):
            np.take(table, codes, axis=0, out=found, mode="clip")
            if number:
                total += found
            else:
                total -= found
    return total


def pack_candidates(batches, scale: int, planes: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, CANDIDATES):
        packed = bit_planes(whole_numbers(matrix(block["vector"]), scale), planes)
        ids, labels = (np.asarray(block[c], np.int64).tobytes() for c in ("id", "label"))
        yield pa.record_batch({"part": [0], "ids": [ids], "labels": [labels], "planes": [packed.tobytes()]})


def pack_anchors(batches, scale: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, ANCHORS):
        columns = {f"q_{c}s": [np.asarray(block[c], np.int64).tobytes()] for c in ("id", "label")}
        columns |= {c: [np.asarray(block[c].flatten(), np.int64).tobytes()] for c in ("low", "high")}
        yield pa.record_batch({"part": [0], **columns, "numbers": [whole_numbers(matrix(block["vector"]), scale).tobytes()]})


def compare(row: dict, best: Best, planes: int, kind: type, same_label: bool, slots: int) -> None:
    """Offer the candidates of equal or of other label to each of an anchor's
    ``slots``, which take scores from ``low`` to ``high``."""
    ids, labels, q_ids, q_labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels", "q_ids", "q_labels"))
    low, high = (np.frombuffer(row[c], np.int64).reshape(-1, slots) for c in ("low", "high"))
    packed = np.frombuffer(row["planes"], np.uint8).reshape(planes, -1, len(ids))
    tables = subset_sums(np.frombuffer(row["numbers"], np.int64).reshape(len(q_ids), -1), kind)
    for part in growing_slices(len(ids)):
        found = scores(packed[:, :, part], tables)
        fits = (labels[part, None] == q_labels) == same_label
        for slot in range(slots):
            bar = np.maximum(low[:, slot], best.least[slot::slots])
            candidate, anchor = np.nonzero(fits & (found >= bar) & (found <= high[:, slot]))
            other = ids[part][candidate] != q_ids[anchor]
            candidate, anchor = candidate[other], anchor[other]
            best.offer(anchor * slots + slot, found[candidate, anchor].astype(np.float64), ids[part][candidate])


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
    **limits: int,
) -> DataFrame:
    """For each anchor and each of its first ``positives`` rows of equal label,
    the first ``negatives`` rows of another label whose score lies between the
    two ``percent`` of the positive's.  Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``, all whole numbers.  Ids and
    labels are whole numbers too.  Rows without id, label or a finite vector
    take no part; a repeated id takes part once for each row, never as its own
    anchor's partner, and is an anchor once.  No anchors or no partners: no
    rows.  Vectors of different lengths, or so large that scores pass 2 ** 53,
    raise ValueError.
    """
    used = rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
        F.col(vector_column).alias("vector"), is_anchor.alias("is_anchor"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    all_rows = extent(used)
    top = int(scale * all_rows.largest) + 1  # no whole number is larger, above or below zero
    greatest = (all_rows.size + 8) * top * top
    if greatest >= 1 << 53:
        raise ValueError(f"components up to {all_rows.largest:g} are too large for exact scores")
    planes, kind = top.bit_length() + 1, np.int32 if greatest < 1 << 30 else np.int64

    candidates = used.select("id", "label", "vector").mapInArrow(
        partial(pack_candidates, scale=scale, planes=planes), "part long, ids binary, labels binary, planes binary"
    ).checkpoint()
    anchors = used.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = anchors.select("id", "row.*").checkpoint()
    n_anchors = anchors.count()
    anchor_bytes = n_anchors * 8 * (all_rows.size + 2 * positives + 2)

    def search(queries: DataFrame, same_label: bool, slots: int, k: int) -> DataFrame:
        offer = partial(compare, planes=planes, kind=kind, same_label=same_label, slots=slots)
        packed = in_few_partitions(queries, n_anchors).mapInArrow(
            partial(pack_anchors, scale=scale), "part long, q_ids binary, q_labels binary, low binary, high binary, numbers binary"
        )
        met = beside_queries(candidates, packed, all_rows.rows, anchor_bytes, **limits)
        found = met.mapInArrow(partial(best_of_blocks, compare=offer, k=k, slots=slots), BEST_SCHEMA)
        return found.select(F.col("query_id").alias("anchor_id"), "slot", "id", F.col("score").cast("long").alias("score"))

    anything = [F.array(F.lit(x).cast("long")).alias(c) for c, x in (("low", -(1 << 53)), ("high", 1 << 53))]
    found = search(anchors.select("*", *anything), same_label=True, slots=1, k=positives)
    found = ranked(found, ["anchor_id"], positives).select("anchor_id", F.col("rank").alias("slot"), "id", "score").checkpoint()

    # A slot for each positive; those that an anchor lacks take no score at all.
    low, high = (F.expr(f"cast({f}({p} * score / 100.0) as long)") for f, p in zip(("ceil", "floor"), percent))
    bounds = found.groupBy("anchor_id").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", F.struct(low.alias("low"), high.alias("high"))))).alias("bounds")
    )
    slots = F.sequence(F.lit(1), F.lit(positives))
    of_slot = lambda field, none: F.transform(
        slots, lambda i: F.coalesce(F.try_element_at("bounds", i)[field], F.lit(none).cast("long"))
    ).alias(field)
    queries = anchors.join(bounds, anchors["id"] == bounds["anchor_id"]).select(
        "id", "label", "vector", of_slot("low", 1), of_slot("high", 0)
    )
    mined = ranked(search(queries, same_label=False, slots=positives, k=negatives), ["anchor_id", "slot"], negatives)
    mined = mined.select("anchor_id", (F.col("slot") + 1).alias("slot"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    known = found.select("anchor_id", "slot", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return known.join(mined, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )

"""Short codes for vectors: each part of a vector is replaced by the number of
its nearest codebook entry.

The codebooks are found by k-means over whole numbers, so results are exact and
don't depend on how rows are dealt to tasks.  Each task grows a metric tree over
each part of its rows once.  A round walks the trees with the present codebooks
and adds up whole balls; only their totals leave the tasks.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.metric_trees import Balls, grow, members, settle
from crashlens.llm.vectors import blocks, extent, matrix, usable

BLOCK_ROWS = 4096  # rows of a tree
FEW_LABELS = 100_000  # totals of so many labels may be broadcast


@dataclass
class VectorCodes:
    """``rows``: id, label, ``code`` (a byte for each part), ``error`` and
    ``label_error``.  ``codebooks``: parts x entries x components."""

    rows: DataFrame
    codebooks: np.ndarray


def whole_parts(vectors: np.ndarray, scale: int, parts: int) -> np.ndarray:
    """parts x rows x components of a part, as floor(scale * x)."""
    numbers = np.floor(scale * vectors).astype(np.int64)
    return numbers.reshape(len(numbers), parts, numbers.shape[1] // parts).swapaxes(0, 1)


def grow_trees(batches, scale: int, parts: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, BLOCK_ROWS):
        numbers = whole_parts(matrix(block["vector"]), scale, parts)
        kept = [pa.ListArray.from_arrays([0, block.num_rows], block[c]) for c in ("id", "label")]
        trees = pickle.dumps([(part, grow(part)) for part in numbers])
        yield pa.record_batch([*kept, pa.array([trees], pa.binary())], ["id", "label", "trees"])


def nearest(points: np.ndarray, balls: Balls, entries: np.ndarray) -> tuple[np.ndarray, ...]:
    """Wholly owned balls and their entries, then the other points and theirs."""
    owned, owners, rest, left = settle(balls, entries)
    rows, ball = members(balls, rest)
    gap = ((points[rows][:, None] - entries) ** 2).sum(2)
    return owned, owners, rows, np.where(left[ball], gap, np.iinfo(np.int64).max).argmin(1)


def add_up(batches, codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number and componentwise sum of the parts nearest to each entry."""
    totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
    for batch in batches:
        for trees in batch["trees"]:
            for (points, balls), entries, total in zip(pickle.loads(trees.as_py()), codebooks, totals):
                owned, owners, rows, chosen = nearest(points, balls, entries)
                np.add.at(total[:, 0], owners, balls.end[owned] - balls.start[owned])
                np.add.at(total[:, 1:], owners, balls.sums[owned])
                np.add.at(total[:, 0], chosen, 1)
                np.add.at(total[:, 1:], chosen, points[rows])
    yield pa.record_batch({"place": np.arange(totals.size), "total": totals.ravel()})


def encode(batches, codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            ids, labels = (batch[c].slice(i, 1).flatten() for c in ("id", "label"))
            codes, error = np.zeros((len(ids), len(codebooks)), np.uint8), np.zeros(len(ids), np.int64)
            for part, ((points, balls), entries) in enumerate(zip(pickle.loads(batch["trees"][i].as_py()), codebooks)):
                owned, owners, rows, chosen = nearest(points, balls, entries)
                inside, ball = members(balls, owned)
                codes[inside, part], codes[rows, part] = owners[ball], chosen
                error += ((points - entries[codes[:, part]]) ** 2).sum(1)
            code = pa.array([c.tobytes() for c in codes], pa.binary())
            yield pa.record_batch([ids, labels, code, pa.array(error)], ["id", "label", "code", "error"])


def compress_vectors(
    rows: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
) -> VectorCodes:
    """Codes of all rows whose vector is finite, and the codebooks (at most 256
    entries a part).

    Components count as floor(scale * x).  Each codebook starts as that part of
    the rows with the smallest ids (fewer rows: fewer entries).  A part belongs
    to its nearest entry, ties to the lower number; after each round an entry
    is the mean of its parts, rounded down, and an entry without parts stays.
    ``label_error`` is the error summed over equal labels, nulls together.

    Repeated ids are rows of their own, null ids come last.  No usable rows: no
    rows and empty codebooks.  ValueError: vectors of different lengths or not
    divisible into parts, or components too large for errors of 64 bits.
    """
    used = rows.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector")
    ).where(usable(F.col("vector")))
    found = extent(used)
    if found.size % parts:
        raise ValueError(f"vectors of {found.size} components can't be cut into {parts} equal parts")
    if 4 * found.size * (scale * found.largest + 1) ** 2 >= 2.0**62:
        raise ValueError(f"components up to {found.largest:g} are too large for exact errors")
    kinds = dict(used.dtypes)
    trees = used.mapInArrow(
        partial(grow_trees, scale=scale, parts=parts), f"id array<{kinds['id']}>, label array<{kinds['label']}>, trees binary"
    ).checkpoint()

    first = used.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    codebooks = whole_parts(np.array([r["vector"] for r in first], np.float64).reshape(len(first), found.size), scale, parts)
    for _ in range(rounds if len(first) else 0):
        totals = trees.mapInArrow(partial(add_up, codebooks=codebooks), "place long, total long")
        sums = np.zeros(codebooks[:, :, 0].size * (codebooks.shape[2] + 1), np.int64)
        for r in totals.groupBy("place").agg(F.sum("total").alias("total")).collect():  # as many rows as codebook numbers
            sums[r["place"]] = r["total"]
        sums = sums.reshape(*codebooks.shape[:2], -1)
        count = sums[:, :, :1]
        codebooks = np.where(count > 0, sums[:, :, 1:] // np.maximum(count, 1), codebooks)

    coded = trees.mapInArrow(
        partial(encode, codebooks=codebooks), f"id {kinds['id']}, label {kinds['label']}, code binary, error long"
    ).checkpoint()
    errors = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")).checkpoint()
    errors = F.broadcast(errors) if errors.count() <= FEW_LABELS else errors
    with_errors = coded.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
    return VectorCodes(with_errors, codebooks)

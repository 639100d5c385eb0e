"""Blocks of vectors, and the best candidates for each of many queries.

Searches set every query against all rows (or all rows of some partitions).
Rows travel as blocks of a few thousand, so that one joined row stands for
millions of comparisons, and each task keeps only the best of each query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST = 64 << 20  # bytes of query blocks that every executor may hold
SLICE_ROWS = 1 << 18  # candidates of a task if the queries are too many for a broadcast
HELD = 256  # query blocks whose best candidates a task keeps before it hands them on


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


@dataclass
class Extent:
    """Number of vectors, components of each, and the largest magnitude."""

    rows: int
    size: int
    largest: float


def extent(rows: DataFrame, vector: str = "vector") -> Extent:
    """Raises ValueError if the vectors differ in length."""
    v = F.col(vector)
    largest = F.greatest(F.max(F.array_max(v)), -F.min(F.array_min(v))).cast("double")
    found = rows.agg(F.count(F.lit(1)), F.min(F.size(v)), F.max(F.size(v)), largest).first()
    if found[1] != found[2]:
        raise ValueError(f"vectors have {found[1]} to {found[2]} components")
    return Extent(found[0], found[1] or 0, found[3] or 0.0)


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as double-precision rows."""
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def blocks(batches, rows: int, key: str | None = None) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``rows`` rows, each with one value of ``key``."""
    for batch in batches:
        cuts = [0, batch.num_rows]
        if key:
            values = np.asarray(batch[key])
            cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:]):
            for at in range(start, end, rows):
                yield batch.slice(at, min(rows, end - at))


def beside_queries(
    candidates: DataFrame, queries: DataFrame, rows: int, query_bytes: int, most: int = MAX_BROADCAST, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Every block of candidates beside every block of queries of its ``part``.

    ``query_bytes`` is the queries' measured size.  Up to ``most`` they are
    broadcast and the candidates stay where they are.  Beyond, the candidates
    are dealt into slices and each slice gets a copy of its part's queries.
    """
    if query_bytes <= most:
        return candidates.join(F.broadcast(queries), "part")
    slices = max(1, -(-rows // slice_rows))
    dealt = candidates.withColumn("slice", F.pmod(F.xxhash64("ids"), F.lit(slices)))
    copied = queries.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    return dealt.join(copied, ["part", "slice"])


class Best:
    """The ``k`` best candidates of each query so far: higher scores first,
    ties by smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.score, self.id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        self.least = np.full(queries, -np.inf)  # score of the last of k, which a newcomer must reach
        self.last = np.full(queries, np.iinfo(np.int64).max)

    def offer(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        better = (score > self.least[query]) | ((score == self.least[query]) & (ids < self.last[query]))
        if not better.any():
            return
        query = np.concatenate([self.query, query[better]])
        score, ids = np.concatenate([self.score, score[better]]), np.concatenate([self.id, ids[better]])
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        full = place == self.k - 1
        self.least[query[full]], self.last[query[full]] = score[full], ids[full]
        kept = place < self.k
        self.query, self.score, self.id = query[kept], score[kept], ids[kept]


def best_of_blocks(batches, compare: Callable[[dict, Best], None], k: int, slots: int = 1) -> Iterator[pa.RecordBatch]:
    """Let ``compare`` offer the candidates of each joined row to its queries
    (``q_ids``) and hand on the ``k`` best of each.  A query may have several
    ``slots``, each with candidates of its own; its first is query * slots."""
    held: dict[bytes, Best] = {}

    def hand_on() -> Iterator[pa.RecordBatch]:
        for ids, best in held.items():
            query, slot = np.divmod(best.query, slots)
            found = [np.frombuffer(ids, np.int64)[query], slot, best.id, best.score]
            yield pa.record_batch([pa.array(x) for x in found], ["query_id", "slot", "id", "score"])
        held.clear()

    for batch in batches:
        for row in batch.to_pylist():
            if row["q_ids"] not in held and len(held) == HELD:
                yield from hand_on()
            compare(row, held.setdefault(row["q_ids"], Best(len(row["q_ids"]) // 8 * slots, k)))
    yield from hand_on()


BEST_SCHEMA = "query_id long, slot long, id long, score double"


def growing_slices(rows: int, first: int = 64, most: int = 2048) -> Iterator[slice]:
    """Slices that double in size: what is scored before sets a bar that few of
    the next pass, so little has to be sorted."""
    start = 0
    while start < rows:
        yield slice(start, min(rows, start + first))
        start, first = start + first, min(most, 2 * first)


def in_few_partitions(queries: DataFrame, count: int) -> DataFrame:
    """Queries in partitions of thousands, so that they form full blocks."""
    return queries.coalesce(max(1, count // 4096))


def ranked(found: DataFrame, query: list[str], k: int, score: str = "score", candidate: str = "id") -> DataFrame:
    """The first ``k`` of what all tasks found for each query, with their ``rank``."""
    order = Window.partitionBy(*query).orderBy(F.desc(score), candidate)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

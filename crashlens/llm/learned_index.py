"""Nearest vectors by learned partitions.

A graph links each vector of a bounded sample to its nearest neighbours and is
divided into parts of equal size that cut few links.  A small neural network
learns in which parts a vector's neighbours lie.  It places every row of the
table, and it names the most probable parts of a query, whose rows are then
compared exactly.  How many parts a query needs is measured on sampled vectors
that the network hasn't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.vectors import (
    BEST_SCHEMA, Best, beside_queries, best_of_blocks, blocks, extent, growing_slices, in_few_partitions, matrix, ranked, usable,
)

SAMPLE = 8192  # distinct vectors that the partitions are learnt from
NEIGHBOURS = 20
CANDIDATES, QUERIES = 8192, 1024  # rows of a block


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """For each vector the ``k`` others with the largest inner product."""
    found = np.empty((len(vectors), k), np.int64)
    for at in range(0, len(vectors), 1024):
        scores = vectors[at : at + 1024] @ vectors.T
        scores[np.arange(len(scores)), at + np.arange(len(scores))] = -np.inf
        found[at : at + 1024] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return found


def evenly(wishes: np.ndarray) -> np.ndarray:
    """Each row's best part after full parts have raised their price."""
    price, fair = np.zeros(wishes.shape[1]), len(wishes) / wishes.shape[1]
    for _ in range(60):
        chosen = (wishes - price).argmax(1)
        price += 0.3 * wishes.std() * (np.bincount(chosen, minlength=len(price)) / fair - 1)
    return chosen


def divide_graph(graph: np.ndarray, vectors: np.ndarray, parts: int, rng: np.random.Generator, rounds: int = 15) -> np.ndarray:
    """Parts of about equal size: vectors move to where their neighbours are."""
    part = evenly(vectors @ vectors[rng.choice(len(vectors), parts, replace=False)].T)
    one, other = np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()
    for _ in range(rounds):
        links = np.concatenate([one * parts + part[other], other * parts + part[one]])
        wishes = np.bincount(links, minlength=len(graph) * parts).reshape(-1, parts) + rng.random((len(graph), parts)) / 2
        part = np.where(rng.random(len(part)) < 0.3, part, evenly(wishes))  # some stay, or neighbours would swap places for ever
    return part


@dataclass
class Router:
    """A network with one hidden layer, and the number of parts a query needs."""

    weights: list[np.ndarray]
    scale: float
    probes: int = 1

    def odds(self, vectors: np.ndarray) -> np.ndarray:
        """rows x parts; higher means more probable."""
        into, shift, out, prior = self.weights
        return np.maximum(vectors * self.scale @ into + shift, 0) @ out + prior

    def home(self, vectors: np.ndarray) -> np.ndarray:
        return self.odds(vectors).argmax(1)


def train(vectors: np.ndarray, shares: np.ndarray, rng: np.random.Generator, hidden: int = 128, epochs: int = 30) -> Router:
    """Fit a softmax over parts to each vector's shares by Adam."""
    size, parts = vectors.shape[1], shares.shape[1]
    scale = float(1 / max(np.sqrt((vectors**2).mean()), 1e-300))
    weights = [
        rng.normal(size=(size, hidden)) * (2 / size) ** 0.5, np.zeros(hidden),
        rng.normal(size=(hidden, parts)) * hidden**-0.5, np.zeros(parts),
    ]
    mean, spread, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(vectors)), -(-len(vectors) // 256)):
            x = vectors[rows] * scale
            inner = np.maximum(x @ weights[0] + weights[1], 0)
            odds = inner @ weights[2] + weights[3]
            chance = np.exp(odds - odds.max(1, keepdims=True))
            miss = (chance / chance.sum(1, keepdims=True) - shares[rows]) / len(rows)
            back = miss @ weights[2].T * (inner > 0)
            step += 1
            for w, slope, m, s in zip(weights, (x.T @ back, back.sum(0), inner.T @ miss, miss.sum(0)), mean, spread):
                m += 0.1 * (slope - m)
                s += 0.001 * (slope**2 - s)
                w -= 0.002 * (m / (1 - 0.9**step) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8) + 0.001 * w)
    return Router(weights, scale)


def learn_partitions(vectors: np.ndarray, parts: int, recall: float, seed: int = 0) -> Router:
    """Partitions of a sample; every eighth vector only measures the recall."""
    rng, parts = np.random.default_rng(seed), max(1, min(parts, len(vectors) // 32))
    if parts == 1:
        return Router([np.zeros((vectors.shape[1], 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)], 1.0)
    graph = neighbour_graph(vectors, NEIGHBOURS)
    part = divide_graph(graph, vectors, parts, rng)
    shares = np.eye(parts)[part] / 2 + np.eye(parts)[part[graph]].mean(1) / 2
    unseen = np.arange(len(vectors)) % 8 == 0
    router = train(vectors[~unseen], shares[~unseen], rng)
    order = np.argsort(-router.odds(vectors[unseen]), axis=1)
    found = (router.home(vectors)[graph[unseen]][:, :, None] == order[:, None]).mean((0, 1)).cumsum()
    router.probes = min(parts, int(np.searchsorted(found, recall)) + 1)
    return router


def place(batches, router: Router) -> Iterator[pa.RecordBatch]:
    """Blocks of rows that the network places in the same part."""
    for batch in batches:
        part = router.home(matrix(batch["vector"])) if batch.num_rows else np.zeros(0, np.int64)
        order = np.argsort(part, kind="stable")
        placed = pa.record_batch({"part": part[order], "id": batch["id"].take(order), "vector": batch["vector"].take(order)})
        for block in blocks([placed], CANDIDATES, "part"):
            ids, vectors = np.asarray(block["id"], np.int64).tobytes(), matrix(block["vector"]).tobytes()
            yield pa.record_batch({"part": block["part"].slice(0, 1), "rows": [block.num_rows], "ids": [ids], "vectors": [vectors]})


def route(batches, router: Router, held: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """For each part a block of the queries that it may answer.  A query takes
    more parts than usual until they hold more than ``k`` rows."""
    for block in blocks(batches, QUERIES):
        ids, vectors = np.asarray(block["id"], np.int64), matrix(block["vector"])
        order = np.argsort(-router.odds(vectors), axis=1)
        before = np.cumsum(held[order], axis=1) - held[order]
        query, place_in_order = np.nonzero((np.arange(len(held)) < router.probes) | (before <= k))
        part = order[query, place_in_order]
        for p in np.unique(part):
            chosen = query[part == p]
            yield pa.record_batch({"part": [int(p)], "q_ids": [ids[chosen].tobytes()], "q_vectors": [vectors[chosen].tobytes()]})


def compare(row: dict, best: Best) -> None:
    ids, q_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "q_ids"))
    vectors, queries = (np.frombuffer(row[c]).reshape(len(n), -1) for c, n in (("vectors", ids), ("q_vectors", q_ids)))
    # A matrix product rounds a pair's score by its place; close calls are scored again, all in the same way.
    error = 1e-12 * np.sqrt((queries**2).sum(1) * (vectors**2).sum(1).max())
    for part in growing_slices(len(ids)):
        candidate, query = np.nonzero(vectors[part] @ queries.T >= best.least - error)
        other = ids[part][candidate] != q_ids[query]
        candidate, query = candidate[other], query[other]
        best.offer(query, (vectors[part][candidate] * queries[query]).sum(1), ids[part][candidate])


@dataclass
class VectorIndex:
    """Every row in blocks by part, the rows of each part, and the router."""

    blocks: DataFrame
    held: np.ndarray
    router: Router


def build_index(rows: DataFrame, parts: int = 16, recall: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> VectorIndex:
    """Learn the partitions from at most ``SAMPLE`` distinct vectors and place
    every row.

    Ids are whole numbers.  Rows without an id, and vectors that are null,
    empty, all zeros or not finite, take no part; a repeated id is a row each
    time.  Vectors of different lengths raise ValueError.
    """
    used = vectors_of(rows, id_column, vector_column)
    found = extent(used)
    drawn = used.select("vector", F.xxhash64("vector").alias("hash"))
    share = min(1.0, 2 * SAMPLE / max(1, found.rows))
    drawn = drawn.where(F.pmod("hash", F.lit(1 << 20)) <= int(share * (1 << 20)))
    drawn = drawn.groupBy("hash").agg(F.min("vector").alias("vector")).orderBy("hash").limit(SAMPLE).select("vector")
    sample = drawn.collect()
    sample = np.array([r["vector"] for r in sample], np.float64).reshape(len(sample), found.size)
    router = learn_partitions(sample, parts, recall)
    placed = used.mapInArrow(partial(place, router=router), "part long, rows long, ids binary, vectors binary").checkpoint()
    held = np.zeros(len(router.weights[3]), np.int64)
    for r in placed.groupBy("part").agg(F.sum("rows").alias("rows")).collect():  # a row per part
        held[r["part"]] = r["rows"]
    return VectorIndex(placed, held, router)


def vectors_of(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    kept = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    return kept.where(F.col("id").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))


def nearest_vectors(
    index: VectorIndex, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding", **limits: int
) -> DataFrame:
    """The ``k`` rows found with the largest inner product for each query:
    ``query_id``, ``rank``, ``id`` and ``score``; ties go to the smaller id.

    A row with the query's own id is never its neighbour.  Queries without an
    id or a usable vector get no rows; a repeated query id is answered once, by
    its smallest vector.
    """
    asked = vectors_of(queries, id_column, vector_column).groupBy("id").agg(F.min("vector").alias("vector")).checkpoint()
    count = asked.count()
    size = index.router.weights[0].shape[0]
    routed = in_few_partitions(asked, count).mapInArrow(
        partial(route, router=index.router, held=index.held, k=k), "part long, q_ids binary, q_vectors binary"
    )
    query_bytes = count * 8 * (size + 1) * len(index.held)  # at most, if every part gets every query
    met = beside_queries(index.blocks.drop("rows"), routed, int(index.held.sum()), query_bytes, **limits)
    found = met.mapInArrow(partial(best_of_blocks, compare=compare, k=k), BEST_SCHEMA)
    return ranked(found, ["query_id"], k).select("query_id", "rank", "id", "score")

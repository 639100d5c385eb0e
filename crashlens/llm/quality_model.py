"""Text quality scores from a factorisation machine.

A text becomes a sparse vector: its words, hashed into a fixed number of
features and scaled to length one, and its statistics (capitals, symbols,
repetition, line and word lengths, recorded length), each cut into steps with
a feature of its own.  The model adds a weight for every feature and, for every
pair of features, the product of their low-rank vectors.  All pairs together
cost linear time: half of (sum of v x) squared minus the sum of (v x) squared.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import in_slices

WORDS = 1 << 15  # features for hashed words
LEVELS = 24  # steps of each statistic
STATISTICS = 10
FEATURES = WORDS + STATISTICS * LEVELS
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
CAPITALS = bytes(range(65, 91))


def features(text: str | None, n_chars: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one whole text; null counts as empty."""
    text = text or ""
    raw, words, lines = text.encode(), text.split(), text.split("\n")
    counts = Counter(words)
    size, n = max(1, len(raw)), max(1, len(words))
    shares = (
        sum(map(len, words)) / n / 20,
        (size - len(raw.translate(None, CAPITALS))) / size,
        (size - len(raw.translate(None, PUNCTUATION))) / size,
        (size - len(raw.translate(None, b"#*$%&|<>"))) / size,
        (size - len(raw.translate(None, b"0123456789"))) / size,
        1 - len(counts) / n,
        max(counts.values(), default=0) / n,
        1 - len(set(lines)) / len(lines),
    )
    steps = [min(LEVELS - 1, int(LEVELS * share**0.5)) for share in shares]
    steps += [min(LEVELS - 1, n.bit_length()), min(LEVELS - 1, max(0, n_chars or 0).bit_length())]
    index = np.fromiter((zlib.crc32(w.encode()) % WORDS for w in counts), np.int32, len(counts))
    value = np.sqrt(np.fromiter(counts.values(), np.float32, len(counts)))
    value /= max(1.0, float(np.sqrt((value**2).sum())))
    return (
        np.concatenate([index, WORDS + LEVELS * np.arange(STATISTICS, dtype=np.int32) + np.array(steps, np.int32)]),
        np.concatenate([value, np.ones(STATISTICS, np.float32)]),
    )


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray  # (features,)
    factors: np.ndarray  # (features, rank)

    def terms(self, index: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Raw scores of rows whose features start at ``starts``, and the sums
        of v x that their gradients need.  No row may be empty."""
        vx = self.factors[index] * value[:, None]
        sums = np.add.reduceat(vx, starts, axis=0)
        squares = np.add.reduceat(vx**2, starts, axis=0)
        linear = np.add.reduceat(self.weights[index] * value, starts)
        return self.bias + linear + 0.5 * (sums**2 - squares).sum(axis=1), sums

    def score(self, index: np.ndarray, value: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.terms(index, value, starts)[0], -30, 30)))


def fit(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 4, epochs: int = 5, batch: int = 128,
    rate: float = 0.05, decay: float = 1e-5, seed: int = 0,
) -> FactorisationMachine:
    """Logistic loss, minimised by adaptive gradient steps over small batches.
    Without rows, or with one label only, the score is that label's share."""
    random = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorisationMachine(
        float(np.log(share / (1 - share))),
        np.zeros(FEATURES, np.float32),
        random.normal(0, 0.01, (FEATURES, rank)).astype(np.float32),
    )
    if len(np.unique(labels)) < 2:
        return model
    past_w, past_v = np.full(FEATURES, 1e-6, np.float32), np.full((FEATURES, rank), 1e-6, np.float32)
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for start in range(0, len(rows), batch):
            chosen = order[start : start + batch]
            sizes = np.array([len(rows[i][0]) for i in chosen])
            index = np.concatenate([rows[i][0] for i in chosen])
            value = np.concatenate([rows[i][1] for i in chosen])
            raw, sums = model.terms(index, value, np.cumsum(sizes) - sizes)
            error = np.repeat((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) / len(chosen), sizes)
            step = (error * value).astype(np.float32)
            used, back = np.unique(index, return_inverse=True)
            grad_w = np.bincount(back, step, len(used)).astype(np.float32) + decay * model.weights[used]
            grad_v = np.zeros((len(used), rank), np.float32)
            np.add.at(grad_v, back, step[:, None] * (np.repeat(sums, sizes, axis=0) - model.factors[index] * value[:, None]))
            grad_v += decay * model.factors[used]
            past_w[used] += grad_w**2
            past_v[used] += grad_v**2
            model.weights[used] -= rate * grad_w / np.sqrt(past_w[used])
            model.factors[used] -= rate * grad_v / np.sqrt(past_v[used])
            model.bias -= rate * float(error.sum() / max(1, sizes.mean()))
    return model


def draw_of(text: Column, seed: int = 0) -> Column:
    """A seeded hash that decides whether a text is drawn for training."""
    return F.xxhash64(text, F.lit(seed))


def train_quality_model(
    labelled: DataFrame, max_rows: int = 8_000, text_column: str = "text", length_column: str = "n_chars",
    label_column: str = "quality", seed: int = 0, draw_column: str | None = None,
) -> FactorisationMachine:
    """Fit on at most ``max_rows`` distinct labelled texts, drawn by a seeded
    hash, so copies don't matter and a rerun gives the same model.  Features are
    built on the executors; the driver gets them only.

    If texts and labels come from a join, let ``draw_column`` name a ``draw_of``
    the text that was made before it: then only the texts drawn are moved."""

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, "text"):
            made = [features(t, n) for t, n in zip(part["text"].to_pylist(), part["n_chars"].to_pylist())]
            if made:
                yield pa.record_batch(
                    [pa.array([m[0] for m in made], pa.list_(pa.int32())), pa.array([m[1] for m in made], pa.list_(pa.float32())),
                     part["label"], part["draw"]],
                    ["index", "value", "label", "draw"],
                )

    rows = labelled.where(F.col(label_column).isNotNull()).select(
        F.col(text_column).alias("text"),
        F.col(length_column).cast("long").alias("n_chars"),
        F.col(label_column).cast("int").alias("label"),
        (F.col(draw_column) if draw_column else draw_of(F.col(text_column), seed)).alias("draw"),
    )
    total = rows.agg(F.count_distinct("draw", "label")).first()[0]
    if total > max_rows:  # a tenth more than needed goes on
        rows = rows.where(F.pmod("draw", F.lit(1 << 30)) < int((1 << 30) * 1.1 * max_rows / total))
    rows = rows.groupBy("draw", "label").agg(F.first("text").alias("text"), F.min("n_chars").alias("n_chars"))
    made = rows.mapInArrow(vectors, "index array<int>, value array<float>, label int, draw long")
    table = made.orderBy("draw", "label").limit(max_rows).toArrow()
    index, value = table["index"].combine_chunks(), table["value"].combine_chunks()
    ends = np.asarray(index.offsets)
    flat, weight = np.asarray(index.values), np.asarray(value.values)
    return fit(
        [(flat[a:b], weight[a:b]) for a, b in zip(ends[:-1], ends[1:])], np.asarray(table["label"], np.float32), seed=seed
    )


def score_quality(
    docs: DataFrame, model: FactorisationMachine, id_column: str = "doc_id", text_column: str = "text",
    length_column: str = "n_chars",
) -> DataFrame:
    """The id column and ``score`` (0 to 1) for every whole text; a null text
    is scored as an empty one.  Other columns don't matter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES * (rank + 1) numbers, whatever the data

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, "text"):
            made = [features(t, n) for t, n in zip(part["text"].to_pylist(), part["n_chars"].to_pylist())]
            if made:
                sizes = np.array([len(m[0]) for m in made])
                index, value = (np.concatenate(x) for x in zip(*made))
                scores = shared.value.score(index, value, np.cumsum(sizes) - sizes)
                yield pa.record_batch({"id": part["id"], "score": scores.astype(np.float64)})

    rows = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(length_column).cast("long").alias("n_chars")
    )
    kind = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(scored, f"id {kind}, score double").withColumnRenamed("id", id_column)

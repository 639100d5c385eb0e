"""Language identification by a convolutional network over bytes.

A lower-cased text is cut into windows of ``WINDOW`` UTF-8 bytes.  Filters of
several widths slide over a window; each filter's highest response (max
pooling) feeds a softmax over the languages.  A filter on one-hot bytes is a
table with a row per byte value, so a response is a sum of table rows.  A
text's probabilities are the mean over all its windows, weighted by length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.common import in_slices

WINDOW = 128
WIDTHS = (2, 3, 4)
SPAN = WINDOW - max(WIDTHS) + 1  # places where every filter fits
UNDETERMINED = "und"
FEW_LANGUAGES = 100_000  # counts of so many languages may be broadcast


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a text, the last one padded with zero bytes, and the
    number of text bytes in each."""
    raw = text.lower().encode()
    count = max(1, -(-len(raw) // WINDOW))
    padded = np.frombuffer(raw.ljust(count * WINDOW, b"\0"), np.uint8).reshape(count, WINDOW)
    return padded, np.minimum(WINDOW, len(raw) - WINDOW * np.arange(count))


@dataclass
class ByteNetwork:
    languages: list[str]
    filters: dict[int, np.ndarray]  # width -> (width, 256, filters)
    output: np.ndarray  # (filters of all widths + 1, languages)

    def pooled(self, data: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Each filter's highest response over a window, zero at least, and where it lies."""
        found, places = [], {}
        for width, table in self.filters.items():
            response = sum(table[k][data[:, k : k + SPAN]] for k in range(width))
            places[width] = response.argmax(axis=1)
            found.append(np.take_along_axis(response, places[width][:, None], 1)[:, 0])
        return np.maximum(np.concatenate([*found, np.ones((len(data), 1), np.float32)], axis=1), 0), places

    @cached_property
    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """The filters of all widths as two tables over pairs of bytes: what the
        pair at a position adds to a response there, and two bytes before."""
        two, three, four = (self.filters[w] for w in WIDTHS)
        pair = lambda a, b: (a[:, None] + b[None, :]).reshape(65536, -1)
        first = [pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])]
        return np.hstack(first), np.hstack([pair(three[2], 0 * three[2]), pair(four[2], four[3])])

    def probabilities(self, data: np.ndarray, block: int = 256) -> np.ndarray:
        """Softmax over the languages for each window: the responses of
        ``pooled``, with two look-ups a byte."""
        here, ahead = self.pair_tables
        parts = []
        for start in range(0, len(data), block):
            places = data[start : start + block].T.astype(np.intp)
            pairs = places[:-1] * 256 + places[1:]
            response = np.take(here, pairs[:SPAN], axis=0, mode="clip")
            response[:, :, -ahead.shape[1] :] += np.take(ahead, pairs[2:], axis=0, mode="clip")
            highest = np.maximum(response.max(axis=0), 0)
            raw = highest @ self.output[:-1] + self.output[-1]
            raw = np.exp(raw - raw.max(axis=1, keepdims=True))
            parts.append(raw / raw.sum(axis=1, keepdims=True))
        return np.concatenate(parts)


def fit(
    data: np.ndarray, labels: np.ndarray, languages: list[str], filters: int = 12, epochs: int = 12, batch: int = 64,
    rate: float = 0.02, seed: int = 0,
) -> ByteNetwork:
    """Cross-entropy, minimised by adaptive gradient steps over small batches.
    Max pooling sends a filter's gradient to the one place it came from."""
    random = np.random.default_rng(seed)
    network = ByteNetwork(
        languages,
        {w: random.normal(0, 0.1, (w, 256, filters)).astype(np.float32) for w in WIDTHS},
        random.normal(0, 0.1, (filters * len(WIDTHS) + 1, len(languages))).astype(np.float32),
    )
    past = {w: np.full_like(t, 1e-4) for w, t in network.filters.items()}
    past_output = np.full_like(network.output, 1e-4)
    for _ in range(epochs):
        order = random.permutation(len(data))
        for start in range(0, len(data), batch):
            chosen = order[start : start + batch]
            pooled, places = network.pooled(data[chosen])
            raw = pooled @ network.output
            error = np.exp(raw - raw.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            error /= len(chosen)
            back = (error @ network.output.T) * (pooled > 0)
            gradient = pooled.T @ error
            past_output += gradient**2
            network.output -= rate * gradient / np.sqrt(past_output)
            for i, width in enumerate(WIDTHS):
                part, table = back[:, i * filters : (i + 1) * filters], network.filters[width]
                gradient = np.zeros_like(table)
                for k in range(width):
                    seen = np.take_along_axis(data[chosen], places[width] + k, 1)
                    np.add.at(gradient[k], (seen, np.arange(filters)[None, :]), part)
                past[width] += gradient**2
                table -= rate * gradient / np.sqrt(past[width])
    return network


def train_language_model(
    labelled: DataFrame, docs_per_language: int = 400, windows_per_doc: int = 6, text_column: str = "text",
    language_column: str = "lang", seed: int = 0,
) -> ByteNetwork | None:
    """Fit on at most ``docs_per_language`` distinct texts of each language, drawn
    by a seeded hash, and ``windows_per_doc`` windows of each, spread over the
    text.  Copies don't matter, and a rerun gives the same network.  Rows without
    a language or letter are left out; None if none are left."""
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("draw", F.xxhash64("text", F.lit(seed)))
    # About twice as many as needed are drawn where the texts are; only these meet in their language's task.
    counts = rows.groupBy("lang").agg(F.count_distinct("draw").alias("texts")).checkpoint()
    counts = F.broadcast(counts) if counts.count() <= FEW_LANGUAGES else counts
    drawn = rows.join(counts, "lang").where(F.pmod("draw", F.lit(1 << 30)) * F.col("texts") < (1 << 30) * 2.0 * docs_per_language)
    drawn = drawn.groupBy("lang", "draw").agg(F.first("text").alias("text"))
    order = Window.partitionBy("lang").orderBy("draw")
    drawn = drawn.withColumn("place", F.row_number().over(order)).where(F.col("place") <= docs_per_language)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, "text"):
            made = []
            for text, lang in zip(part["text"].to_pylist(), part["lang"].to_pylist()):
                found = windows(text)[0]
                spread = np.unique(np.linspace(0, len(found) - 1, windows_per_doc).astype(int))
                made += [(found[i].tobytes(), lang) for i in spread]
            if made:
                yield pa.record_batch({"window": [m[0] for m in made], "lang": [m[1] for m in made]})

    table = drawn.select("text", "lang").mapInArrow(cut, "window binary, lang string").toArrow().sort_by(
        [("lang", "ascending"), ("window", "ascending")]
    )
    if not table.num_rows:
        return None
    languages, labels = np.unique(np.array(table["lang"].to_pylist(), dtype=object), return_inverse=True)
    data = np.frombuffer(b"".join(table["window"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    return fit(data, labels, [str(x) for x in languages], seed=seed)


def identify_language(
    docs: DataFrame, network: ByteNetwork | None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The id column, ``lang_pred`` and ``score`` (its probability) for every
    whole text.  A null text or one without a letter is ``und`` with score 0,
    and so is every text if there was nothing to learn from."""
    shared = docs.sparkSession.sparkContext.broadcast(network)  # a fixed number of weights per language

    def identified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in in_slices(batches, "text", 2 << 20):
            found, scores = np.full(part.num_rows, UNDETERMINED, object), np.zeros(part.num_rows)
            rows = np.flatnonzero(np.asarray(part["spelt"]))
            if len(rows) and model:
                data, sizes = zip(*[windows(t) for t in part["text"].take(pa.array(rows)).to_pylist()])
                counts, sizes = np.array([len(x) for x in sizes]), np.concatenate(sizes)
                starts = np.cumsum(counts) - counts
                weighted = model.probabilities(np.concatenate(data)) * sizes[:, None]
                mean = np.add.reduceat(weighted, starts, axis=0) / np.add.reduceat(sizes, starts)[:, None]
                found[rows] = np.array(model.languages, object)[mean.argmax(axis=1)]
                scores[rows] = np.minimum(mean.max(axis=1), 1)
            yield pa.record_batch({"id": part["id"], "lang_pred": pa.array(found, pa.string()), "score": scores})

    rows = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("spelt"),
    )
    kind = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(identified, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)

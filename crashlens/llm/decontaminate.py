"""Finding training documents that hold copies of benchmark items.

1. Seeds are ordered pairs of words, next to each other or one word apart.  An
   alignment that keeps a share of the full score holds a known number of an item's
   pairs, whatever was changed, inserted or deleted (see ``kept_pairs``).
2. The item's pairs are counted over all documents, and only its rarest become its
   seeds: so many that every such copy still holds two of them.  A stock phrase in an
   item is thus no seed, however many documents use it.
3. A Bloom filter of the seeds goes to all tasks, which keep the passages of documents
   that hold two seeds close together; only these few passages move on.
4. Distinct passages meet the items with which they share two seeds, and Smith-Waterman
   alignment of the words scores each such candidate.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.common import in_slices

WHOLE_TEXT = 4  # an item of fewer words counts only as a document's whole text
WHOLE_ITEM = 8  # an item of fewer words must be copied without a change
BITS_PER_SEED, MOST_BITS = 256, 1 << 30  # of the Bloom filter: 128 MB at most
MATCH, MISMATCH, GAP = 2, -1, -1
WORD = re.compile(r"[^\W_]+")
ODD = np.uint64(0x9E3779B97F4A7C15)
POWERS = np.multiply.accumulate(np.full(256, ODD))
ASCII = bytes(range(128))
SPACED = bytes(b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256))


def words_of(text: str) -> list[str]:
    """The text's lower-case runs of letters and digits.  Other characters become
    spaces, which takes half as long as matching ``WORD`` unless there are very many kinds."""
    text = text.lower()
    marks = [c for c in set(text.encode().translate(None, ASCII).decode()) if not c.isalnum()]
    if len(marks) > 30:
        return WORD.findall(text)
    for mark in marks:
        text = text.replace(mark, " ")
    return text.encode().translate(SPACED).decode().split()


def word_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of every word: its bytes, each times the power of its place.
    Equal hashes of unlike words only cost an alignment."""
    found = [np.zeros(0, np.uint64)]
    for k in range(0, len(words), 1 << 14):
        data = np.frombuffer((" ".join(words[k : k + (1 << 14)]) + " ").encode(), np.uint8)
        ends = np.flatnonzero(data == ord(" ")) + 1
        starts = np.concatenate([[0], ends[:-1]])
        places = np.arange(len(data)) - np.repeat(starts, ends - starts)
        found.append(np.add.reduceat(data * POWERS[places & 255], starts))
    return np.concatenate(found)


def words_and_pairs(text: str | None) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Lower-case words without punctuation, a 64-bit hash of every pair of words at
    most one word apart, and the place of each pair's first word.  A text of fewer than
    ``WHOLE_TEXT`` words has one hash of all its words instead, at two places."""
    words = words_of(text or "")
    if len(words) < WHOLE_TEXT:
        whole = np.repeat(word_hashes(["_".join(words)] if words else []), 2)
        return words, whole, np.arange(len(whole))
    hashes = word_hashes(words)
    first = hashes * ODD
    pairs = np.concatenate([first[:-1] + hashes[1:], first[:-2] + hashes[2:]])
    places = np.arange(len(words))
    return words, pairs ^ (pairs >> np.uint64(31)), np.concatenate([places[:-1], places[:-2]])


def kept_pairs(n_words: int, least_score: float) -> int:
    """The least number of an item's places whose pair is in a copy of that score.

    m matching words and e edits score 2m - e of 2n.  Of the m - 1 steps from one
    match to the next, at most e / 2 hold two edits or more; the others, at least
    ``least_score`` * n - 1, join words that are at most one word apart on both sides.
    """
    return n_words - 1 if n_words < WHOLE_ITEM else math.ceil(least_score * n_words) - 1


def alignment_score(item: list[str], passage: list[str]) -> float:
    """The best Smith-Waterman score of the item's words against the passage,
    as a share of the score of a full copy."""
    numbers: dict[str, int] = {}
    a, b = (np.array([numbers.setdefault(w, len(numbers)) for w in words]) for words in (item, passage))
    if not len(a) or not len(b):
        return 0.0
    slope = -GAP * np.arange(len(b) + 1)
    row, best = np.zeros(len(b) + 1, np.int64), 0
    for word in a:
        here = np.maximum(row + GAP, 0)
        here[1:] = np.maximum(here[1:], row[:-1] + np.where(b == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(here + slope) - slope  # gaps along the passage
        best = max(best, int(row.max()))
    return best / (MATCH * len(a))


def shares_pairs(least: int, item: list[str], passage: list[str]) -> bool:
    """Whether the passage has the pairs from at least that many of the item's places."""
    known = {*zip(passage, passage[1:]), *zip(passage, passage[2:])}
    after = [*item[2:], None]
    return sum((a, b) in known or (a, c) in known for a, b, c in zip(item, item[1:], after)) >= least


def _bloom_filter(seeds: DataFrame) -> np.ndarray:
    """The packed bits of all seeds, two for each: a power of two, by the number of
    seeds, up to ``MOST_BITS``.  Beyond that, more passages pass that hold no seed."""
    bits = min(MOST_BITS, 1 << max(16, (BITS_PER_SEED * seeds.count()).bit_length()))
    low = F.lit(bits - 1)
    place = seeds.select(F.explode(F.array(F.col("seed").bitwiseAND(low), F.shiftright("seed", 32).bitwiseAND(low))).alias("place"))
    word = place.groupBy(F.shiftright("place", 6).alias("word"))
    table = word.agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 AS int))")).alias("bits")).toArrow()
    words = np.zeros(bits >> 6, "<i8")
    words[np.asarray(table["word"])] = np.asarray(table["bits"])
    return words.view(np.uint8)


def _possible(bloom: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The indexes of the pairs that the Bloom filter knows."""
    low = np.uint64(8 * len(bloom) - 1)
    is_set = lambda place: (bloom[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1
    hits = np.flatnonzero(is_set(pairs & low))
    return hits[is_set((pairs[hits] >> np.uint64(32)) & low) == 1]


def _pair_counts(docs: DataFrame, bloom: np.ndarray) -> DataFrame:
    """How often each pair that the Bloom filter knows occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(bloom)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, "text"):
            found = [pairs[_possible(shared.value, pairs)] for _, pairs, _ in map(words_and_pairs, part["text"].to_pylist())]
            seeds, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.record_batch([pa.array(seeds.view(np.int64)), pa.array(counts, pa.int64())], ["seed", "n"])

    return docs.select("text").mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))


def _passages(docs: DataFrame, bloom: np.ndarray, reach: int) -> DataFrame:
    """The stretches of documents around two possible seeds or more that are at most
    ``reach`` words apart, with ``reach`` words either way."""
    shared = docs.sparkSession.sparkContext.broadcast(bloom)

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, "text"):
            rows = []
            for key, doc_id, text in zip(*(part[c].to_pylist() for c in ("key", "id", "text"))):
                words, pairs, places = words_and_pairs(text)
                hits = _possible(shared.value, pairs)
                hits = hits[np.argsort(places[hits], kind="stable")]
                for near in np.split(hits, np.flatnonzero(np.diff(places[hits]) > reach) + 1):
                    if len(near) and places[near[0]] < places[near[-1]]:
                        start, end = max(0, int(places[near[0]]) - reach), int(places[near[-1]]) + 2 + reach
                        rows.append((key, doc_id, words[start:end], np.unique(pairs[near]).view(np.int64)))
            if rows:
                kinds = [pa.int64(), part.schema.field("id").type, pa.list_(pa.string()), pa.list_(pa.int64())]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["key", "id", "words", "seeds"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(found, f"key long, id {kind}, words array<string>, seeds array<long>")


def _rarest_pairs(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """(item_key, start, seed): the pairs from the ``n_seeds`` places of each item whose
    pairs are rarest in the documents."""
    pairs = texts.select("item_key", "n_seeds", F.explode(F.arrays_zip("start", "seed")).alias("pair"))
    pairs = pairs.select("item_key", "n_seeds", "pair.start", "pair.seed")
    counts = _pair_counts(docs, _bloom_filter(pairs.select("seed").distinct()))
    places = pairs.join(counts, "seed", "left").groupBy("item_key", "n_seeds", "start")
    places = places.agg(F.sum(F.coalesce("n", F.lit(0))).alias("n"), F.collect_set("seed").alias("seeds"))
    rank = F.row_number().over(Window.partitionBy("item_key").orderBy("n", "start"))
    return places.withColumn("rank", rank).where("rank <= n_seeds").select("item_key", "start", F.explode("seeds").alias("seed"))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5, id_column: str = "doc_id",
    text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """All pairs of a document and a benchmark item whose alignment scores at least
    ``least_score`` (over 0.25) of a full copy: ``key`` (names the document by id and
    text), the id column, the item column and ``score``.

    An item of fewer than ``WHOLE_ITEM`` words must be copied without a change, and one
    of fewer than ``WHOLE_TEXT`` words must be the document's whole text: such words
    stand in many clean texts.  Null texts and texts without a word match nothing; items
    with equal texts are all reported.
    """
    if not 0.25 < least_score <= 1:
        raise ValueError("least_score must be over 0.25 and at most 1")

    def item_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [words_and_pairs(text) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "item": batch["item"],
                    "item_words": [words for words, _, _ in made],
                    "start": [places for _, _, places in made],
                    "seed": [pairs.view(np.int64) for _, pairs, _ in made],
                    "n_seeds": [len(words) + 1 - kept_pairs(len(words), least_score) for words, _, _ in made],
                }
            )

    kind = benchmark.schema[item_column].dataType.simpleString()
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text"))
    items = items.mapInPandas(item_pairs, f"item {kind}, item_words array<string>, start array<long>, seed array<long>, n_seeds int")
    items = items.withColumn("item_key", F.xxhash64("item_words")).checkpoint()
    texts = items.drop("item").dropDuplicates(["item_key"])
    longest = items.agg(F.max(F.size("item_words"))).first()[0] or 0
    reach = math.ceil((3 - 2 * least_score) * longest)  # words of the longest possible alignment

    keyed = docs.select(
        document_key(id_column, text_column).alias("key"), F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    seeds = _rarest_pairs(texts, keyed).checkpoint()
    passages = _passages(keyed, _bloom_filter(seeds.select("seed").distinct()), reach)
    passages = passages.withColumn("passage", F.xxhash64("words")).checkpoint()
    # Copies of a passage are aligned once; equal words have equal seeds.
    distinct = passages.select("passage", "words", "seeds").dropDuplicates(["passage"])
    shared = distinct.select("passage", F.explode("seeds").alias("seed")).join(seeds, "seed").groupBy("passage", "item_key")
    shared = shared.agg(F.min("start").alias("first"), F.max("start").alias("last")).where("first < last")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            scores = []
            for item_words, words in zip(part["item_words"], part["words"]):
                a, b = item_words.as_py(), words.as_py()
                near = len(a) < WHOLE_TEXT or shares_pairs(kept_pairs(len(a), least_score), a, b)
                found = alignment_score(a, b) if near else 0.0
                scores.append(found if found >= (1 if len(a) < WHOLE_ITEM else least_score) else None)
            found = part.select(["passage", "item_key"]).append_column("score", pa.array(scores, pa.float64()))
            yield found.filter(pc.is_valid(found["score"]))

    candidates = shared.select("passage", "item_key").join(distinct.drop("seeds"), "passage")
    candidates = candidates.join(texts.select("item_key", "item_words"), "item_key")
    scored = candidates.mapInArrow(score, "passage long, item_key long, score double")
    best = passages.select("key", "id", "passage").join(scored, "passage").groupBy("key", "id", "item_key")
    best = best.agg(F.max("score").alias("score")).join(items.select("item_key", "item"), "item_key")
    return best.select("key", F.col("id").alias(id_column), F.col("item").alias(item_column), "score")


def document_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """A 64-bit name of a document by id and text, set even where both are null."""
    return F.xxhash64(id_column, text_column)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` without the documents in which ``find_leaks`` finds an item."""
    leaks = find_leaks(docs, benchmark, id_column=id_column, text_column=text_column, **options).select("key").distinct()
    rows = docs.select(F.struct("*").alias("row"), document_key(id_column, text_column).alias("key"))
    return rows.join(leaks, "key", "left_anti").select("row.*")

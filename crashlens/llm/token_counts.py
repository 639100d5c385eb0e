"""Token counts under a unigram model, computed over a trie of pre-tokens.

A pre-token is a run of spaces and the word after it.  Its best segmentation
maximises the sum of its pieces' log-probabilities.  The best score of a prefix
doesn't depend on what follows, so pre-tokens that begin alike share it: the
distinct new pre-tokens of a batch are visited in sorted order, which walks
their trie depth first, and scores are computed only below the node where a
word leaves the one before it.  The count at a word's end is stored and looked
up for every later occurrence.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from os.path import commonprefix

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import in_slices, kept_in_worker

SPACE = "▁"
PRE_TOKEN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def unigram_pieces(model_file: str) -> dict[str, float]:
    """The text pieces of a SentencePiece model with log-probabilities.  Models
    with merge ranks in place of probabilities get them by Zipf's law."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.vocab_size()) if not any(f(i) for f in special)}
    ranks = all(score.is_integer() and score <= 0 for score in scores.values())
    return {piece: -math.log(2 - score) for piece, score in scores.items()} if ranks else scores


class TokenCounter:
    """Counts tokens; a character in no piece is one token per UTF-8 byte."""

    def __init__(self, pieces: Mapping[str, float], stored: int = 500_000):
        self.pieces, self.longest = pieces, max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - 10
        self.stored, self.counts = stored, {}

    def insert(self, words: Iterable[str]) -> None:
        """Store the token counts of distinct new pre-tokens."""
        pieces, longest = self.pieces, self.longest
        last, scores, tokens = "", [0.0], [0]
        for word in sorted(words):
            shared = len(commonprefix((last, word)))
            del scores[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                best, count = scores[end - 1] + self.unknown, tokens[end - 1] + len(word[end - 1].encode())
                for start in range(max(0, end - longest), end):
                    piece = pieces.get(word[start:end])
                    if piece is not None and scores[start] + piece > best:
                        best, count = scores[start] + piece, tokens[start] + 1
                scores.append(best)
                tokens.append(count)
            self.counts[word] = tokens[-1]
            last = word

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each whole text, written as SentencePiece does: a space in
        front, spaces as marks.  An empty text has none."""
        found = [Counter(PRE_TOKEN.findall(SPACE + t.replace(" ", SPACE))) if t else {} for t in texts]
        if len(self.counts) > self.stored:
            self.counts.clear()
        self.insert({word for words in found for word in words if word not in self.counts})
        return [sum(n * self.counts[word] for word, n in words.items()) for words in found]


def count_tokens(
    docs: DataFrame, pieces: Mapping[str, float], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The id column and ``n_tokens`` for every row; a null text has none.
    Nothing is shuffled: each task counts its own documents."""
    shared = docs.sparkSession.sparkContext.broadcast(dict(pieces))  # a vocabulary, whatever the data
    key = f"token counts {xxhash.xxh3_64_hexdigest(repr(sorted(pieces.items())))}"

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = kept_in_worker(key, lambda: TokenCounter(shared.value))
        for part in in_slices(batches, "text"):
            counts = counter.count([t or "" for t in part["text"].to_pylist()])
            yield pa.record_batch({"id": part["id"], "n_tokens": pa.array(counts, pa.int64())})

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(counted, f"id {kind}, n_tokens long").withColumnRenamed("id", id_column)

"""Token ids in seekable zstandard files.

A file holds one independent zstandard frame per document (its ids as
little-endian unsigned 32-bit numbers, the end id last), so a reader
decompresses only the documents it wants.  Two skippable frames follow, which
any zstandard reader passes over:

* the document ids, 8 bytes each (the lowest 64-bit number stands for null);
* the seek table of the public "zstd seekable format": for each frame its
  compressed size, its decompressed size and a checksum (the lower half of the
  ids' XXH64), then the number of frames, a flag byte and a magic number.

Files are in ascending order of document id, inside and among each other.  The
folder's ``manifest`` (Parquet) names the files that belong to it, so what a
lost or repeated task left behind is never read.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Collection, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crashlens.llm.common import in_slices, kept_in_worker

IDS_MAGIC, TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80  # flag: table entries carry checksums
NULL_ID = -(1 << 63)
ENTRY = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])

# A space before a word always begins a pre-token of a byte-level tokenizer; other white space may not.
LOOSE_SPACE = re.compile(r" (?=\s)")
WORD_START = re.compile(r"(?= \S)")
# Marks behind a letter always begin a pre-token too, so "word," and "word." share the ids of "word".
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class Encoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once.

    New words are joined and encoded together; as every token stands for a
    known number of bytes, the ids are then cut at the words' ends.  Words used
    lately stay in the store when it is full.  A text that writes out one of the
    tokenizer's added tokens, such as an end marker, is encoded as a whole.
    """

    def __init__(self, tokenizer_json: str, end_id: int = 0, stored: int = 800_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or r"(?!)")
        vocabulary = self.tokenizer.get_vocab()
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.lengths[number] = len(token)  # byte-level tokens write each byte as one character
        self.end = np.array([end_id], "<u4").tobytes()
        self.stored, self.words, self.earlier = stored, {}, {}  # ids of a word with a space before it

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        stems = {w: stem for w in words if (stem := w.rstrip(MARKS)) != w and stem and stem[-1].isalpha()}
        plain = (words - stems.keys()).union(stems.values()) - self.words.keys()
        known = self.earlier.keys() & plain
        self.words.update({w: self.earlier[w] for w in known})
        plain = list(plain - known)
        groups = [plain[i : i + 256] for i in range(0, len(plain), 256)]
        for group, ids in zip(groups, self._ids(["".join([f" {w}" for w in g]) for g in groups])):
            sizes = np.cumsum([1 + len(w.encode()) for w in group])
            ends = np.searchsorted(np.cumsum(self.lengths[ids]), sizes) + 1
            raw, start = ids.tobytes(), 0
            for word, end in zip(group, (4 * ends).tolist()):
                self.words[word] = raw[start:end]
                start = end
        tails = {w[len(stem) :] for w, stem in stems.items()}
        ids_of_tail = dict(zip(tails, [ids.tobytes() for ids in self._ids(list(tails))]))
        for word, stem in stems.items():
            self.words[word] = self.words[stem] + ids_of_tail[word[len(stem) :]]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text and the end id, as bytes."""
        if len(self.words) > self.stored // 2:
            self.words, self.earlier = {}, self.words
        texts = list(texts)
        whole = [bool(self.added.search(t)) for t in texts]
        split = [
            [t] if w else t.split(" ") if not LOOSE_SPACE.search(t) else [w[1:] if i else w for i, w in enumerate(WORD_START.split(t))]
            for t, w in zip(texts, whole)
        ]
        firsts = self._ids([s[0] for s in split])
        new = set().union(*[s[1:] for s in split]) - self.words.keys()
        known = self.earlier.keys() & new
        self.words.update({w: self.earlier[w] for w in known})
        if len(known) < len(new):
            self._learn(new - known)
        word = self.words.__getitem__
        return [b"".join([first.tobytes(), *map(word, s[1:]), self.end]) for first, s in zip(firsts, split)]


def write_documents(out, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write one file; returns its number of documents and of ids."""
    compressor, ids, table = zstandard.ZstdCompressor(write_content_size=True), [], []
    for doc_id, raw in documents:
        frame = compressor.compress(raw)
        out.write(frame)
        ids.append(NULL_ID if doc_id is None else doc_id)
        table.append((len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
    entries = np.array(table, ENTRY)
    out.write(struct.pack("<II", IDS_MAGIC, 8 * len(ids)) + np.array(ids, "<i8").tobytes())
    footer = struct.pack("<IBI", len(ids), CHECKSUMS, SEEKABLE_MAGIC)
    out.write(struct.pack("<II", TABLE_MAGIC, entries.nbytes + len(footer)) + entries.tobytes() + footer)
    return len(ids), int(entries["size"].sum(dtype=np.int64)) // 4


def read_documents(file, wanted: Collection[int | None] | None = None) -> Iterator[tuple[int | None, bytes]]:
    """(document id, ids as bytes) of the ``wanted`` documents, or all, in file
    order.  Reads and decompresses their frames only, and checks them."""
    end = file.seek(0, 2) or file.tell()
    file.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("not a seekable token file")
    start = end - 9 - ENTRY.itemsize * count - 8 - 8 * count
    file.seek(start)
    tail = file.read(end - 9 - start)
    ids, entries = np.frombuffer(tail, "<i8", count), np.frombuffer(tail, ENTRY, count, 8 * count + 8)
    ends = np.cumsum(entries["compressed"], dtype=np.int64)
    decompressor = zstandard.ZstdDecompressor()
    at = None
    for doc_id, entry, stop in zip(ids.tolist(), entries, ends.tolist()):
        doc_id = None if doc_id == NULL_ID else doc_id
        if wanted is not None and doc_id not in wanted:
            continue
        first = stop - int(entry["compressed"])
        if at != first:
            file.seek(first)
        raw, at = decompressor.decompress(file.read(stop - first)), stop
        if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"document {doc_id}: checksum differs")
        yield doc_id, raw


def write_token_files(
    docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every whole text (null: empty) and write ``folder``, which all
    executors must reach.  Rows with equal ids are in order of their text."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    key = f"token ids {xxhash.xxh3_64_hexdigest(tokenizer)} {end_id}"

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        encoder = kept_in_worker(key, lambda: Encoder(shared.value, end_id))
        store, root = fs.FileSystem.from_uri(folder)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.zst"

        def encoded() -> Iterator[tuple[int | None, bytes]]:
            for rows in in_slices(batches, "text", 4 << 20):
                yield from zip(rows["id"].to_pylist(), encoder.encode(t or "" for t in rows["text"].to_pylist()))

        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            documents, ids = write_documents(out, encoded())
        yield pa.record_batch({"part": [part], "file": [name], "documents": [documents], "ids": [ids]})

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    placed = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    written = placed.mapInArrow(write, "part long, file string, documents long, ids long")
    written.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """What the files of ``folder`` hold: ``id``, ``start`` (ids of all
    documents before), ``n_tokens`` and ``ids_crc32`` for each document."""
    manifest = spark.read.parquet(f"{folder}/manifest")
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # a row per file
    files = manifest.select("file", F.coalesce(before, F.lit(0)).alias("before"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["before"].to_pylist()):
                found = []
                with store.open_input_file(f"{root}/{name}") as file:
                    for doc_id, raw in read_documents(file):
                        found.append((doc_id, start, len(raw) // 4, zlib.crc32(raw)))
                        start += len(raw) // 4
                if found:
                    kinds = dict(zip(("id", "start", "n_tokens", "ids_crc32"), zip(*found)))
                    yield pa.record_batch({k: pa.array(v, pa.int64()) for k, v in kinds.items()})

    spread = files.repartition(max(1, manifest.count()), "file")
    return spread.mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long")

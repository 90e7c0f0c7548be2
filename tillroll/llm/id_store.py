"""Store documents as raw token ids in shard files, with constant-time access by document key.

Each shard holds a range of keys in ascending order:

- the payload: the ids of all its documents, one after another, as unsigned
  little-endian numbers of 2 or 4 bytes;
- the keys, and where each document starts in the payload;
- a minimal perfect hash over the keys: bit arrays in which a key's place is
  set at the first level where no other key falls on it.  The number of set
  bits before it is its slot, and the slot holds a fingerprint of the key,
  which tells unknown keys, and the document's number;
- a JSON footer that locates these sections, its length and the magic bytes.

A manifest row per shard, written by Spark after the tasks have finished,
names the files that count.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.files import attempt_path, open_input, open_output
from tillroll.llm.tokens import BYTES_PER_ID, END_ID, SPACE_DROPS, text_batches, tokenizer_file, worker_coder
from tillroll.session import run_dir
from tillroll.sources.tables import table_path

MAGIC = b"IDSHARD1"
READ_AT_ONCE = 4_000_000


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hashes of 64-bit keys (the finaliser of SplitMix64)."""
    x = keys.astype("i8").view("u8") + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash over distinct keys: ``slots(keys)`` numbers them from 0 without gaps."""

    def __init__(self, level_sizes: np.ndarray, words: np.ndarray):
        self.level_sizes = level_sizes
        self.words = words
        self.before = np.append(0, np.cumsum(np.bitwise_count(words), dtype="i8"))

    @classmethod
    def over(cls, keys: np.ndarray) -> PerfectHash:
        sizes, words = [], []
        while len(keys):
            size = -(-len(keys) * 3 // 2 // 64) * 64 or 64
            place = (mixed(keys, len(sizes)) % np.uint64(size)).astype("i8")
            hits = np.bincount(place, minlength=size)
            words.append(np.packbits(hits == 1, bitorder="little").view("<u8"))
            keys = keys[hits[place] > 1]
            sizes.append(size)
        return cls(np.array(sizes, dtype="<i8"), np.concatenate([np.array([], dtype="<u8"), *words]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for some keys that are not in; others get a slot that is not theirs."""
        found = np.full(len(keys), -1, dtype="i8")
        open_, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.level_sizes.tolist()):
            place = start + (mixed(keys[open_], level) % np.uint64(size)).astype("i8")
            word, bit = self.words[place >> 6], (place & 63).astype("u8")
            hit = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_[hit]] = (self.before[place >> 6] + below)[hit]
            open_, start = open_[~hit], start + size
        return found


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 977) >> np.uint64(32)).astype("<u4")


class ShardWriter:
    """Appends documents in key order to one shard file."""

    def __init__(self, path: str, width: int):
        self.path, self.width = path, width
        self.file = open_output(path)
        self.keys: list[np.ndarray] = []
        self.lengths: list[np.ndarray] = []

    def add(self, keys: np.ndarray, documents: list[bytes]) -> None:
        """Documents as little-endian 32-bit ids."""
        self.file.write(np.frombuffer(b"".join(documents), dtype="<u4").astype(f"<u{self.width}").tobytes())
        self.keys.append(keys.astype("<i8"))
        self.lengths.append(np.array([len(d) // BYTES_PER_ID for d in documents], dtype="<i8"))

    def close(self) -> tuple[int, int]:
        """Write the index; returns the numbers of documents and ids."""
        keys = np.concatenate(self.keys)
        starts = np.append(0, np.cumsum(np.concatenate(self.lengths))).astype("<i8")
        distinct, number = np.unique(keys, return_index=True)  # of a repeated key, the first document
        hashed = PerfectHash.over(distinct)
        slots = hashed.slots(distinct)
        prints, numbers = np.zeros(len(slots), dtype="<u4"), np.zeros(len(slots), dtype="<i8")
        prints[slots], numbers[slots] = _fingerprint(distinct), number
        sections = {}
        for name, values in {
            "keys": keys, "starts": starts, "levels": hashed.level_sizes, "words": hashed.words,
            "fingerprints": prints, "numbers": numbers,
        }.items():
            sections[name] = [self.file.tell(), values.dtype.str, len(values)]
            self.file.write(values.tobytes())
        footer = json.dumps({"width": self.width, "sections": sections}).encode()
        self.file.write(footer + len(footer).to_bytes(8, "little") + MAGIC)
        self.file.close()
        return len(keys), int(starts[-1])


class Shard:
    """Reads documents of one shard file by key or in order."""

    def __init__(self, path: str):
        self.file = open_input(path)
        end = self.file.size()
        tail = self.file.read_at(16, end - 16)
        if tail[8:] != MAGIC:
            raise ValueError(f"{path} is not a whole shard file")
        length = int.from_bytes(tail[:8], "little")
        footer = json.loads(self.file.read_at(length, end - 16 - length))
        self.width, self.sections = footer["width"], footer["sections"]

    def _section(self, name: str) -> np.ndarray:
        at, kind, count = self.sections[name]
        return np.frombuffer(self.file.read_at(np.dtype(kind).itemsize * count, at), dtype=kind)

    keys = cached_property(lambda self: self._section("keys"))
    starts = cached_property(lambda self: self._section("starts"))

    @cached_property
    def index(self) -> tuple[PerfectHash, np.ndarray, np.ndarray]:
        hashed = PerfectHash(self._section("levels"), self._section("words"))
        return hashed, self._section("fingerprints"), self._section("numbers")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key's document in this shard, or -1."""
        hashed, prints, numbers = self.index
        slots = hashed.slots(keys)
        known = slots >= 0
        known[known] = prints[slots[known]] == _fingerprint(keys[known])
        return np.where(known, numbers[slots] if len(numbers) else -1, -1)

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids of documents ``first`` to ``last`` (exclusive) by number."""
        a, b = int(self.starts[first]), int(self.starts[last])
        return np.frombuffer(self.file.read_at((b - a) * self.width, a * self.width), dtype=f"<u{self.width}")

    def get(self, key: int) -> np.ndarray | None:
        """The ids of one document by its key."""
        number = int(self.find(np.array([key]))[0])
        return None if number < 0 else self.ids(number, number + 1)


def write_store(documents: DataFrame, tokenizer: str, folder: str, width: int = 2) -> DataFrame:
    """Encode every document into shards under ``folder``; returns the manifest, one row per shard in key order.

    Each document ends with ``END_ID``; a missing text is only that.
    Documents without a key cannot be found again and raise an error.
    Manifest: ``path, first_key, documents, ids, ids_before``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, shard, first = worker_coder(tokenizer, SPACE_DROPS), None, None
        end = END_ID.to_bytes(BYTES_PER_ID, "little")
        for batch in text_batches(batches):
            if batch.column("doc_id").null_count:
                raise ValueError("a document has no doc_id")
            keys = batch.column("doc_id").to_numpy()
            if shard is None:
                shard, first = ShardWriter(attempt_path(folder, ".ids"), width), int(keys[0])
            shard.add(keys, [ids + end for ids in coder.encode(batch.column("text").to_pylist())])
        if shard:
            count, total = shard.close()
            yield pa.RecordBatch.from_pydict(
                {"path": [shard.path], "first_key": [first], "documents": [count], "ids": [total]}
            )

    manifest = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(write, "path string, first_key long, documents long, ids long")
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(documents.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The shards of a store with the number of ids in those before."""
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    return spark.read.parquet(f"{folder}/manifest").withColumn(
        "ids_before", F.coalesce(F.sum("ids").over(before), F.lit(0))
    )


def read_checksums(manifest: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every stored document, read through the shards' key index."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            shard = Shard(row["path"])
            keys, starts = shard.keys, shard.starts
            repeat = np.append(False, keys[1:] == keys[:-1])  # only the first of equal keys is indexed
            if not np.array_equal(shard.find(keys)[~repeat], np.flatnonzero(~repeat)):
                raise ValueError(f"the key index of {row['path']} does not match its keys")
            part = starts[:-1] // READ_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                raw = memoryview(shard.ids(a, b).astype("<u4").tobytes())
                ends = ((starts[a : b + 1] - starts[a]) * BYTES_PER_ID).tolist()
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": keys[a:b],
                        "start": starts[a:b] + row["ids_before"],
                        "n_tokens": np.diff(starts[a : b + 1]),
                        "ids_crc32": pa.array([zlib.crc32(raw[x:y]) for x, y in zip(ends, ends[1:])], pa.int64()),
                    }
                )

    shards = manifest.count()
    return manifest.select("path", "ids_before").repartition(max(1, shards)).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def id_store_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as ids of the word-end vocabulary and read every one back."""
    documents = spark.read.parquet(table_path(base_dir, "documents"))
    return read_checksums(write_store(documents, tokenizer_file("word_bpe_49k.json"), run_dir(spark, "id-store")))

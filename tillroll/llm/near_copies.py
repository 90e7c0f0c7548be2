"""Group documents whose word sequences are nearly the same, by SimHash fingerprints.

A document's fingerprint has a bit set where over half of its shingles'
hashes have it.  Fingerprints that differ in at most ``distance`` bits agree
on at least one of ``distance + 1`` blocks of bits, so Spark brings together
the distinct fingerprints that share a block.  By the same rule, these part
into those that also agree on every fifth bit, for each of the five ways to
count.  Each such group is sorted by Gray rank, which puts similar
fingerprints side by side, and indexed as a tree: a node
holds the bits that all fingerprints below it share and that its parent does
not hold yet.  A search adds up the differences on its way down and leaves a
whole group as soon as they exceed the distance, or once the group is known to
belong to the same component.  Each fingerprint passes on one link, not one
per neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tokens import text_batches
from tillroll.operators.graph import connected_components
from tillroll.session import materialised
from tillroll.sources.tables import table_path

WORDS = 4
DISTANCE = 4
SEED = 42

#: Children of an index node.
FAN_OUT = 16
#: Comparisons that a search holds at a time.
AT_ONCE = 3_000_000
#: Fingerprints that share a block are compared in parts of this size if there are more.
TOGETHER = 200_000

#: Odd factors that spread a group's number and a fingerprint's bits over a 64-bit key.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype="u8")

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def simhash(text: str | None, words: int = WORDS) -> int:
    """64-bit fingerprint of the shingles of ``words`` words, repeats included; without words it is 0.

    Words are parted by ASCII white space, A to Z are lower-cased, and a
    shorter text is one shingle.
    """
    import xxhash

    parts = (text or "").encode().translate(LOWER).split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    last = ends[min(words, len(parts)) - 1 :].tolist()
    starts = [0, *(ends + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, last)], dtype="<u8")
    bits = np.zeros(64, dtype="int64")
    for k in range(0, len(hashes), 4096):
        bits += np.unpackbits(hashes[k : k + 4096].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="int64")
    return int.from_bytes(np.packbits(bits * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id, print``: the fingerprint of every text as a signed 64-bit number."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            found = np.array([simhash(t, words) for t in batch.column("text").to_pylist()], dtype="u8")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view("i8"))], ["doc_id", "print"])

    return documents.select("doc_id", "text").mapInArrow(per_batch, "doc_id long, print long")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Place of each fingerprint in the reflected Gray code, where neighbours differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the components of each ``a`` and ``b`` the smaller of their labels; a label is the place of its first member."""
    while len(a):
        a, b = labels[a], labels[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(shorter := labels[labels], labels):
            labels[:] = shorter


class GrayIndex:
    """Tree over fingerprints sorted by group and Gray rank; every group has a root of its own."""

    def __init__(self, group: np.ndarray, prints: np.ndarray):
        begins = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        sizes = np.diff(np.append(begins, len(group)))
        place = np.arange(len(group)) - np.repeat(begins, sizes)
        self.prints = prints
        self.labels = np.arange(len(prints))
        ones, zeros, which, last = prints, ~prints, np.repeat(np.arange(len(begins)), sizes), np.arange(len(prints))
        shared = [np.full(len(prints), ~np.uint64(0))]
        self.ones, self.starts, self.last = [ones], [], [last]
        while True:
            place = place // FAN_OUT
            new = np.append(True, (which[1:] != which[:-1]) | (place[1:] != place[:-1]))
            starts = np.flatnonzero(new)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
            last = np.append(last[starts[1:] - 1], last[-1])
            which, place = which[starts], place[starts]
            self.ones.append(ones)
            self.last.append(last)
            self.starts.append(np.append(starts, len(new)))
            shared.append(ones | zeros)
            if len(starts) == len(begins):
                break
        self.root = np.repeat(np.arange(len(begins)), sizes)
        #: Bits that a node adds to those of its parent.
        self.own = [
            bits & ~np.repeat(above, np.diff(starts)) for bits, above, starts in zip(shared, shared[1:], self.starts)
        ] + [shared[-1]]
        self.sizes = sizes[self.root]
        self._spread()

    def _spread(self) -> None:
        """The lowest and highest component below each node."""
        self.low, self.high = [self.labels], [self.labels]
        for starts in self.starts:
            self.low.append(np.minimum.reduceat(self.low[-1], starts[:-1]))
            self.high.append(np.maximum.reduceat(self.high[-1], starts[:-1]))

    def near(self, asked: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Later fingerprints of the same group within ``distance`` of ``asked`` and not yet of its component."""
        level = len(self.ones) - 1
        node, differ = self.root[asked], np.zeros(len(asked), dtype="int64")
        while True:
            apart = np.bitwise_count((self.prints[asked] ^ self.ones[level][node]) & self.own[level][node])
            differ = differ + apart
            mine = self.labels[asked]
            keep = (differ <= distance) & (self.last[level][node] > asked)
            keep &= (self.low[level][node] != mine) | (self.high[level][node] != mine)
            asked, node, differ = asked[keep], node[keep], differ[keep]
            if level == 0:
                return asked, node
            level -= 1
            starts = self.starts[level]
            count = starts[node + 1] - starts[node]
            child = np.repeat(starts[node] - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
            asked, node, differ = np.repeat(asked, count), child, np.repeat(differ, count)

    def components(self, distance: int) -> np.ndarray:
        """For every fingerprint, the first one that it is linked to, directly or through others."""
        part = np.cumsum(self.sizes) // AT_ONCE
        for asked in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
            a, b = self.near(asked, distance)
            if len(a):
                unite(self.labels, a, b)
                self._spread()
        return self.labels


def every_nth_bit(n: int) -> list[np.uint64]:
    """``n`` masks that deal out the 64 bits in turn; prints with under ``n`` differing bits agree under one of them."""
    return [np.uint64(sum(1 << k for k in range(first, 64, n))) for first in range(n)]


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each group of fingerprints; rows arrive sorted by group and whole groups are searched together."""

    def found(group: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        first = np.arange(len(prints))
        for bits in every_nth_bit(distance + 1):
            # Large groups fall into many small ones; a chance meeting of two keys only adds comparisons.
            key = (group.view("u8") * MIX[0]) ^ ((prints & bits) * MIX[1])
            order = np.argsort(key)
            same = key[order[1:]] == key[order[:-1]]
            order = order[np.append(same, False) | np.append(False, same)]
            if len(order):
                order = order[np.lexsort((gray_rank(prints[order]), key[order]))]
                unite(first, order, order[GrayIndex(key[order], prints[order]).components(distance)])
        linked = np.flatnonzero(first != np.arange(len(first)))
        ends = [prints[first[linked]].view("i8"), prints[linked].view("i8")]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in ends], ["first", "print"])

    group, prints = np.array([], dtype="i8"), np.array([], dtype="u8")
    for batch in batches:
        group = np.append(group, batch.column("group").to_numpy())
        prints = np.append(prints, batch.column("print").to_numpy().view("u8"))
        whole = np.searchsorted(group, group[-1]) if len(group) else 0
        if whole > 50_000:
            yield found(group[:whole], prints[:whole])
            group, prints = group[whole:], prints[whole:]
    if len(group):
        yield found(group, prints)


def near_links(prints: DataFrame, distance: int = DISTANCE, together: int = TOGETHER) -> DataFrame:
    """``first, print``: links that connect all distinct fingerprints in ``prints`` within ``distance`` bits.

    A block value shared by more than ``together`` fingerprints is compared
    in parts, every part with every other.
    """
    blocks = distance + 1
    edges = [64 * b // blocks for b in range(blocks + 1)]
    values = [
        F.shiftrightunsigned("print", a).bitwiseAND((1 << (b - a)) - 1) * blocks + i
        for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ]
    keyed = prints.select("print", F.explode(F.array(*values)).alias("block"))
    crowded = (
        keyed.groupBy("block").count().where(F.col("count") > together)
        .select("block", F.ceil(F.col("count") / together).alias("parts"))
    )
    part = F.pmod(F.xxhash64("print"), F.col("parts"))
    meets = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
        lambda other: F.xxhash64("block", F.least(part, other), F.greatest(part, other)),
    )
    grouped = (
        keyed.join(crowded, "block", "left")
        .select("print", F.explode(F.when(F.col("parts").isNull(), F.array("block")).otherwise(meets)).alias("group"))
        .repartition("group")
        .sortWithinPartitions("group")
    )
    return grouped.mapInArrow(lambda batches: _links(batches, distance), "first long, print long")


def near_copies(documents: DataFrame, words: int = WORDS, distance: int = DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints
    that differ in at most ``distance`` bits.  Missing, empty and blank texts
    have fingerprint zero and link like any other.  Rows may repeat; a NULL
    ``doc_id`` never names a component that has another.
    """
    prints = materialised(fingerprints(documents, words), "fingerprints")
    distinct = materialised(prints.groupBy("print").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints")
    links = materialised(near_links(distinct.select("print"), distance), "links")
    members = links.select("first", "print").unionByName(links.select("first", F.col("first").alias("print")))
    components = connected_components(members, "first", "print").select("print", "component")
    named = distinct.join(components, "print").groupBy("component").agg(F.min("smallest").alias("component_id"))
    linked = components.join(named, "component").select("print", "component_id")
    settled = distinct.join(linked, "print", "left").select(
        "print", F.coalesce("component_id", "smallest").alias("component_id")
    )
    return prints.join(settled, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_copies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint over four-word shingles and its group of near copies."""
    return near_copies(spark.read.parquet(table_path(base_dir, "documents")))

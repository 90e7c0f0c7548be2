"""Pack documents into training sequences of a fixed length with next to no padding.

Only the number of pieces of each length decides how well they can be
combined, and there are at most ``capacity`` lengths.  So Spark counts the
pieces per length, the combinations are planned on those counts, and every
piece then finds its place from its length and its rank among the pieces of
that length.  No piece ever travels to the driver, and a length that a third
of all pieces share is ranked in many small groups.

The plan first consumes combinations that fill a sequence exactly: one, two
or three lengths whose sum is the gap left by a longer piece, found in an
index of sums.  What is left goes, longest first, where it leaves the least
room (best fit).
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tokens import BYTES_PER_ID, END_ID, SPACE_LEADS, text_batches, tokenizer_file, worker_coder
from tillroll.session import materialised
from tillroll.sources.tables import table_path

CAPACITY = 1024

#: Pieces of one length that are ranked together.
RANKED_TOGETHER = 100_000

Pattern = tuple[tuple[int, ...], int]


class _Sums:
    """Available lengths by what one, two or three of them add up to."""

    def __init__(self, available: Counter[int], capacity: int):
        self.available = available
        lengths = sorted(n for n, count in available.items() if count and n < capacity)
        self.singles = lengths[::-1]
        self.pairs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for i, small in enumerate(lengths):
            for large in lengths[i:]:
                if small + large >= capacity:
                    break
                self.pairs[small + large].append((large, small))

    def there(self, combination: tuple[int, ...]) -> bool:
        return all(self.available[n] >= combination.count(n) for n in combination)

    def _pair(self, gap: int, with_: tuple[int, ...]) -> tuple[int, ...] | None:
        found = self.pairs.get(gap, [])
        while found and not self.there(found[-1]):  # counts only fall, so it never comes back
            found.pop()
        return next((with_ + p for p in reversed(found) if self.there(with_ + p)), None)

    def exact(self, length: int, capacity: int) -> tuple[int, ...] | None:
        """A combination of at most four available lengths, ``length`` among them, that fills ``capacity``."""
        gap = capacity - length
        if gap == 0:
            return (length,)
        if self.there((length, gap)):
            return length, gap
        if pair := self._pair(gap, (length,)):
            return pair
        self.singles = [n for n in self.singles if self.available[n]]
        triples = (self._pair(gap - n, (length, n)) for n in self.singles if n < gap and self.there((length, n)))
        return next((t for t in triples if t), None)


def plan_patterns(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Combinations of lengths with how often each is used; together they use every piece once.

    Filling every gap exactly can use up the short pieces that later ones
    need.  So plans are made that fill exactly only around pieces above a
    share of the capacity, and the one with the fewest sequences is taken.
    """
    plans = (_plan(counts, capacity, least=int(share * capacity)) for share in (0, 0.5, 0.67, 0.8, 1))
    return min(plans, key=lambda patterns: sum(times for _, times in patterns))


def _plan(counts: dict[int, int], capacity: int, least: int) -> list[Pattern]:
    available = Counter({n: c for n, c in counts.items() if c})
    sums = _Sums(available, capacity)
    patterns: list[Pattern] = []
    for length in sorted((n for n in available if n > least), reverse=True):
        while available[length] and (found := sums.exact(length, capacity)):
            times = min(available[n] // found.count(n) for n in found)
            available.subtract({n: times * found.count(n) for n in set(found)})
            patterns.append((found, times))
    return patterns + _best_fit(available, capacity)


def _best_fit(left: Counter[int], capacity: int) -> list[Pattern]:
    """Best fit, longest first, for many equal pieces at a time; bins with equal contents are one entry."""
    bins: dict[int, list[Pattern]] = defaultdict(list)
    for length in sorted((n for n, c in left.items() if c), reverse=True):
        count = left[length]
        rooms = [room for room, held in bins.items() if held and room >= length]
        heapify(rooms)
        while count and rooms:
            room = heappop(rooms)
            while count and bins[room]:
                held, times = bins[room].pop()
                used = min(times, count)
                if used < times:
                    bins[room].append((held, times - used))
                bins[room - length].append(((*held, length), used))
                if room - length >= length:
                    heappush(rooms, room - length)
                count -= used
        each = capacity // length
        for size, times in ((each, count // each), (count % each, 1)):
            if size and times:
                bins[capacity - size * length].append(((length,) * size, times))
    return [pattern for held in bins.values() for pattern in held]


def _slots(patterns: list[Pattern]) -> Iterator[tuple[int, int, int, int, int]]:
    """``length, first rank, ranks, first sequence, offset``: where the pieces of a length go, by rank."""
    taken: Counter[int] = Counter()
    sequence = 0
    for lengths, times in patterns:
        offset = 0
        for length in lengths:
            yield length, taken[length], times, sequence, offset
            taken[length] += times
            offset += length
        sequence += times


def pack(pieces: DataFrame, keys: list[str], length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its sequence and its place there, gapless from 0.

    ``keys`` tell pieces apart; pieces equal in all of them are still placed
    one by one.  ``pieces`` is read more than once, so pass a stored table.
    A piece of no or unknown length takes no room and gets NULLs; one longer
    than ``capacity`` is an error.
    """
    spark = pieces.sparkSession
    counts = {r[0]: r[1] for r in pieces.where(F.col(length) > 0).groupBy(F.least(length, F.lit(capacity + 1))).count().collect()}
    if counts.get(capacity + 1):
        raise ValueError(f"{counts[capacity + 1]} pieces are longer than {capacity}")
    slots = spark.createDataFrame(
        list(_slots(plan_patterns(counts, capacity))),
        "_length long, _first long, _times long, _sequence long, offset long",
    )
    groups = max(16, sum(counts.values()) // RANKED_TOGETHER)
    dealt = pieces.withColumn("_length", F.col(length).cast("long")).withColumn(
        "_group", F.pmod(F.xxhash64(*keys), F.lit(groups))
    )
    sizes = dealt.groupBy("_length", "_group").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("_length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_length", "_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_length", "_group").orderBy(*keys)
    ranked = (
        dealt.withColumn("_rank", F.row_number().over(within) - 1)
        .join(starts, ["_length", "_group"], "left")
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
    )
    # a few slots for each of at most `capacity` lengths, whatever the number of pieces
    fits = (ranked["_length"] == slots["_length"]) & F.col("_rank").between(
        F.col("_first"), F.col("_first") + F.col("_times") - 1
    )
    return ranked.join(F.broadcast(slots), fits, "left").select(
        *[pieces[c] for c in pieces.columns],
        (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"),
        "offset",
    )


def cut_into_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids`` (little-endian unsigned 32-bit): token ids of every document.

    Each document ends with ``END_ID``; a missing text is only that.  Longer
    documents are cut so that every piece but the first is full.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = worker_coder(tokenizer, SPACE_LEADS)
        end = END_ID.to_bytes(BYTES_PER_ID, "little")
        for batch in text_batches(batches):
            rows = []
            for row, ids in enumerate(coder.encode(batch.column("text").to_pylist())):
                ids += end
                total = len(ids) // BYTES_PER_ID
                starts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(starts, starts[1:])):
                    rows.append((row, piece, a, b - a, ids[a * BYTES_PER_ID : b * BYTES_PER_ID]))
            row, *columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)),
                    *map(pa.array, columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary())),
                ],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )


def packed_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its place: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    The pieces with their ids are stored once; the checksum stands for the
    ids while places are found.
    """
    pieces = materialised(cut_into_pieces(documents, tokenizer, capacity), "pieces")
    light = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(light, ["doc_id", "piece"], capacity=capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the training sequences, from packed pieces that carry their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # at most `capacity` ids a sequence
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens of the byte-level vocabulary."""
    documents = spark.read.parquet(table_path(base_dir, "documents"))
    return packed_documents(documents, tokenizer_file("byte_bpe_50k.json"))

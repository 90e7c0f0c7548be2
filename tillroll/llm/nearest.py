"""The nearest vectors to a stated set of queries, by a block matrix join.

Queries and candidates are stored in blocks, each vector also as 8-bit
numbers with the length of what that rounding lost.  Every block of queries
meets every block of candidates.  The product of their 8-bit matrices gives
all distances of such a tile at once, each to within the two lengths lost.
Only pairs that may still be among a query's nearest are measured on the
original vectors, and go into the query's heap.  A task goes on to the next
candidates with the same heaps, so fewer and fewer pairs are measured.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.files import attempt_path, open_input, open_output
from tillroll.llm.vectors import finite
from tillroll.session import materialised, run_dir
from tillroll.sources.tables import table_path

NEAREST = 10
#: One of so many ids is a query.
EVERY = 100

#: Components in a stored block of queries and of candidates: 16,384 and 65,536 vectors of 64.
QUERIES = 1 << 20
CANDIDATES = 1 << 22
#: Queries that are gathered for a block, before their length is known.
GATHERED = 16_384
#: Queries and candidates multiplied at a time.
TILE = (1024, 4096)
#: Products of 8-bit numbers that a 32-bit float adds up exactly.
EXACT = 1024
#: Tiles that a task works through in a row, if there are many.
IN_A_ROW = 64


class Block:
    """Vectors with their 8-bit form: ``codes * scales`` is off by at most ``lost``, in Euclidean distance."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype("f8")
        self.scales = np.abs(self.vectors).max(1) / 127
        codes = np.rint(self.vectors / self.scales[:, None])
        rounded = codes * self.scales[:, None]
        # A little more, for the rounding of the numbers used to compare.
        self.lost = np.sqrt(((self.vectors - rounded) ** 2).sum(1)) + 1e-6 * self.scales
        self.codes = codes.astype("i1")
        self.squares = (rounded**2).sum(1)

    def part(self, rows: slice) -> Block:
        some = object.__new__(Block)
        some.__dict__ = {k: v[rows] for k, v in self.__dict__.items()}
        return some


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of all rows of two 8-bit matrices."""
    total = np.zeros((len(a), len(b)))
    for k in range(0, a.shape[1], EXACT):
        total += a[:, k : k + EXACT].astype("f4") @ b[:, k : k + EXACT].astype("f4").T
    return total


def measured(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between matching rows, in double precision."""
    return np.sqrt(((a - b) ** 2).sum(1))


class Heaps:
    """The nearest candidates of each query of a block found so far."""

    def __init__(self, queries: Block, count: int):
        self.queries, self.count = queries, count
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
        #: Distance that a candidate must not exceed.
        self.worst = np.full(len(queries.ids), np.inf)

    def meet(self, candidates: Block) -> None:
        for q in range(0, len(self.queries.ids), TILE[0]):
            for c in range(0, len(candidates.ids), TILE[1]):
                self._tile(slice(q, q + TILE[0]), candidates.part(slice(c, c + TILE[1])))

    def _tile(self, rows: slice, there: Block) -> None:
        here, worst = self.queries.part(rows), self.worst[rows]
        between = here.squares[:, None] + there.squares - 2 * products(here.codes, there.codes) * (here.scales[:, None] * there.scales)
        between = np.sqrt(np.maximum(between, 0))
        between[here.ids[:, None] == there.ids] = np.inf
        # Rounding in the sums above can shift small distances by this much.
        lost = here.lost[:, None] + there.lost + 1e-7 * np.sqrt(here.squares[:, None] + there.squares)
        if len(there.ids) > self.count:
            worst = np.minimum(worst, np.partition(between + lost, self.count - 1, axis=1)[:, self.count - 1])
        a, b = np.nonzero((between - lost <= worst[:, None]) & np.isfinite(between))
        for place, distance, key in zip((a + rows.start).tolist(), measured(here.vectors[a], there.vectors[b]).tolist(), there.ids[b].tolist()):
            heap = self.heaps[place]
            if len(heap) < self.count:
                heapq.heappush(heap, (-distance, -key))
            elif (-distance, -key) > heap[0]:
                heapq.heapreplace(heap, (-distance, -key))
            if len(heap) == self.count:
                self.worst[place] = -heap[0][0]

    def found(self) -> pa.RecordBatch:
        rows = [(q, -key, -distance) for q, heap in zip(self.queries.ids.tolist(), self.heaps) for distance, key in heap]
        columns = zip(*rows) if rows else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])


def _store(batches: Iterator[pa.RecordBatch], folder: str, components: int) -> Iterator[pa.RecordBatch]:
    """Write vectors of equal length together in files of about ``components``; a row for each names its file."""

    def written(width: int, held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        path = attempt_path(folder, f"-{width}.npy")
        with open_output(path) as out:
            for column in map(np.concatenate, zip(*held)):
                np.lib.format.write_array(out, np.ascontiguousarray(column))
        return pa.RecordBatch.from_arrays([pa.array([width]), pa.array([path])], ["width", "file"])

    waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for batch in batches:
        widths = batch.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
        for width in np.unique(widths).tolist():
            rows = batch.filter(pa.array(widths == width))
            vectors = rows.column("embedding").flatten().to_numpy().reshape(-1, width)
            size = max(1, components // width)
            for start in range(0, len(vectors), size):
                held = waiting.setdefault(width, [])
                held.append((rows.column("vec_id").to_numpy()[start : start + size], vectors[start : start + size]))
                if sum(len(ids) for ids, _ in held) >= size:
                    yield written(width, waiting.pop(width))
    for width, held in waiting.items():
        yield written(width, held)


def _read(path: str) -> Block:
    with open_input(path) as file:
        return Block(np.lib.format.read_array(file), np.lib.format.read_array(file))


def _tiles(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """Nearest candidates over a run of tiles; those of the same queries follow each other."""
    pairs = (pair for batch in batches for pair in zip(batch.column("queries").to_pylist(), batch.column("file").to_pylist()))
    for queries, tiles in groupby(pairs, key=lambda pair: pair[0]):
        heaps = Heaps(_read(queries), count)
        for _, candidates in tiles:
            heaps.meet(_read(candidates))
        yield heaps.found()


def nearest(embeddings: DataFrame, queries: DataFrame, count: int = NEAREST) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each vector of ``queries`` the ``count`` nearest ones of ``embeddings``.

    ``score`` is the Euclidean distance.  Nearest first, ties to the smaller
    id; fewer than ``count`` rows if there are no more candidates.  Rows with
    the query's own id are not its candidates.  Missing, zero and not finite
    vectors take no part, nor do rows without an id, and only vectors of
    equal length are compared.  Of queries that repeat an id the one with the
    smallest vector counts; a candidate that is stored twice is found twice.
    """
    spark = embeddings.sparkSession
    usable = F.col("vec_id").isNotNull() & finite("embedding") & F.exists("embedding", lambda x: x != 0)
    folder = run_dir(spark, "vector-blocks")
    asked = queries.where(usable).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    parts = max(1, -(-queries.count() // GATHERED))

    def blocks(rows: DataFrame, components: int, name: str) -> DataFrame:
        stored = rows.select("vec_id", "embedding").mapInArrow(lambda b: _store(b, f"{folder}/{name}", components), "width long, file string")
        return materialised(stored, f"{name}-blocks")

    left = blocks(asked.repartition(parts, "vec_id"), QUERIES, "queries").withColumnRenamed("file", "queries")
    right = blocks(embeddings.where(usable), CANDIDATES, "candidates")
    tiles = left.join(right, "width")  # a few bytes for each pair of blocks
    tasks = max(1, min(tiles.count(), max(2 * spark.sparkContext.defaultParallelism, left.count() * right.count() // IN_A_ROW)))
    runs = tiles.repartitionByRange(tasks, "queries", "file").sortWithinPartitions("queries", "file")
    found = runs.select("queries", "file").mapInArrow(lambda b: _tiles(b, count), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    embeddings = spark.read.parquet(table_path(base_dir, "embeddings"))
    return nearest(embeddings, embeddings.where(F.col("vec_id") % EVERY == 0))

"""Compress vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers, so that every run gives the same codebooks.  A
codebook per part is refined in rounds: each part goes to its nearest entry,
then each entry moves to the mean of its parts.

Most parts stay where they are from one round to the next.  To see that
without measuring all entries, every part keeps its few closest entries with
a lower bound of the distance to each, in ascending order, and one outer
bound for all other entries.  When entries move, the bounds give way by as
much.  A part is settled if its entry is nearer than all bounds; otherwise
the entries before the first bound that holds are measured in whole numbers,
or all entries if even the outer bound fails.  How many entries are kept
follows from how many were needed in the round before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.files import remove_folder
from tillroll.llm.joins import broadcast_if_small
from tillroll.llm.vectors import finite
from tillroll.session import materialised, run_dir
from tillroll.sources.tables import table_path

PARTS = 4
ENTRIES = 256
ROUNDS = 4
UNITS = 1024

#: Closest entries that a part keeps at first.
CLOSEST = 16
#: Share of all parts for which the closest entries kept should be enough.
SERVED = 0.95
#: Components of as many units are an error, as squared distances might not fit in 64 bits.
LARGEST = 1 << 25

#: What bounds give way by besides the entries' moves, for rounding.
SLACK = 1e-6
ROWS = 4096
KEPT = ("vec_id", "label", "units")


def squared(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between whole-number rows of both, or between matching rows if ``entries`` has three axes."""
    if entries.ndim == 3:
        return ((parts[:, None, :] - entries) ** 2).sum(2)
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * int(largest) ** 2 * parts.shape[1] < 1 << 53:  # doubles hold every term exactly
        a, b = parts.astype("f8"), entries.astype("f8")
        return ((a**2).sum(1)[:, None] - 2 * (a @ b.T) + (b**2).sum(1)).astype("i8")
    return (parts**2).sum(1)[:, None] - 2 * (parts @ entries.T) + (entries**2).sum(1)


class Closest:
    """For each of some parts: its closest entries, a lower bound for each, and the outer bound as last column."""

    def __init__(self, near: np.ndarray, low: np.ndarray):
        self.near, self.low = near, low

    @classmethod
    def measured(cls, parts: np.ndarray, entries: np.ndarray, keep: int) -> tuple[Closest, np.ndarray]:
        """From the distances to all entries; also the squared distance to the nearest."""
        far = squared(parts, entries)
        order = np.argsort(far, axis=1, kind="stable")[:, : keep + 1]  # ties to the lower number
        low = np.sqrt(np.take_along_axis(far, order, 1).astype("f8"))
        if len(entries) <= keep:
            low = np.column_stack([low, np.full(len(parts), np.inf)])
        return cls(order[:, :keep], low), far[np.arange(len(parts)), order[:, 0]]

    def moved(self, parts: np.ndarray, entries: np.ndarray, moves: np.ndarray, keep: int) -> tuple[Closest, np.ndarray, np.ndarray]:
        """After ``entries`` moved by up to ``moves``; also each squared distance, and how many entries had to be looked at."""
        keep = min(keep, self.near.shape[1])
        # A bound also holds for all that follow it.
        low = self.low - np.column_stack([moves[self.near], np.full(len(parts), moves.max())]) - SLACK
        low = np.minimum.accumulate(low[:, ::-1], axis=1)[:, ::-1]
        error = squared(parts, entries[self.near[:, :1]])[:, 0]
        own = np.sqrt(error.astype("f8")) + SLACK
        needed = np.maximum((low <= own[:, None]).sum(1), 1)  # bounds ascend: those are the first ones
        near = self.near.copy()
        low[:, 0] = np.minimum(own - 2 * SLACK, low[:, 1])
        for width in np.unique(needed[(needed > 1) & (needed <= near.shape[1])]):
            at = np.flatnonzero(needed == width)
            some = near[at, :width]
            far = squared(parts[at], entries[some])
            order = np.lexsort((some, far), axis=1)
            near[at, :width] = np.take_along_axis(some, order, 1)
            far = np.take_along_axis(far, order, 1)
            error[at] = far[:, 0]
            low[at, :width] = np.minimum(np.sqrt(far.astype("f8")) - SLACK, low[at, width, None])
        near, low = near[:, :keep], low[:, : keep + 1]
        lost = np.flatnonzero(needed > self.near.shape[1])
        if len(lost):
            anew, error[lost] = Closest.measured(parts[lost], entries, keep)
            near[lost], low[lost] = anew.near, anew.low
        return Closest(near, low), error, needed


def _lists(rows: np.ndarray) -> pa.Array:
    """One list per row."""
    values = pa.array(rows.ravel())
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype="i4") * (len(values) // max(len(rows), 1))), values)


def _assign(batches: Iterator[pa.RecordBatch], books: np.ndarray, moves: np.ndarray | None, keep: int) -> Iterator[pa.RecordBatch]:
    """Each vector's state under ``books``, of shape (parts, entries, width); without ``moves`` everything is measured."""
    count = len(books)
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            rows = batch.slice(start, ROWS)
            units = rows.column("units").flatten().to_numpy().reshape(rows.num_rows, count, -1).astype("i8")
            if np.abs(units).max(initial=0) >= LARGEST:
                raise ValueError(f"a vector has a component of {LARGEST} units or more")
            states, errors, most = [], np.zeros(rows.num_rows, dtype="i8"), np.zeros((rows.num_rows, count), dtype="i4")
            for p, entries in enumerate(books):
                if moves is None:
                    state, error = Closest.measured(units[:, p], entries, keep)
                else:
                    near, low = (rows.column(c).flatten().to_numpy().reshape(rows.num_rows, count, -1)[:, p] for c in ("near", "low"))
                    state, error, most[:, p] = Closest(near, low).moved(units[:, p], entries, moves[p], keep)
                states.append(state)
                errors += error
            near = np.stack([s.near for s in states], 1).astype("i4")
            low = np.nextafter(np.stack([s.low for s in states], 1).astype("f4"), np.float32(-np.inf))  # rounded down
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in KEPT), *map(_lists, (near, low, most, near[:, :, 0])), pa.array(errors)],
                [*KEPT, "near", "low", "needed", "code", "error"],
            )


def _tallies(batches: Iterator[pa.RecordBatch], shape: tuple[int, int, int]) -> Iterator[pa.RecordBatch]:
    """A task's sum and count of the parts of every entry, and how often so many entries were needed."""
    parts, entries, width = shape
    sums, needed = np.zeros((parts * entries, width + 1), dtype="i8"), np.zeros(entries + 2, dtype="i8")
    for batch in batches:
        units = batch.column("units").flatten().to_numpy().reshape(-1, width)
        code = batch.column("code").flatten().to_numpy() + np.tile(np.arange(parts) * entries, batch.num_rows)
        np.add.at(sums, code, np.column_stack([units, np.ones(len(units), dtype="i8")]))
        needed += np.bincount(batch.column("needed").flatten().to_numpy(), minlength=len(needed))
    used = np.flatnonzero(sums[:, -1])
    asked = np.flatnonzero(needed)
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(np.append(used, -1 - asked)),
            pa.array([*sums[used].tolist(), *([n] for n in needed[asked].tolist())], pa.list_(pa.int64())),
        ],
        ["slot", "amounts"],
    )


def _totals(state: DataFrame, shape: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray]:
    """All tasks' tallies added up: numbers for each codebook entry, whatever the number of vectors."""
    parts, entries, width = shape
    tallies = state.select("units", "code", "needed").mapInArrow(lambda b: _tallies(b, shape), "slot long, amounts array<long>")
    added = tallies.select("slot", F.posexplode("amounts")).groupBy("slot", "pos").agg(F.sum("col").alias("amount"))
    sums, needed = np.zeros((parts * entries, width + 1), dtype="i8"), np.zeros(entries + 2, dtype="i8")
    for slot, pos, amount in added.collect():
        if slot < 0:
            needed[-1 - slot] = amount
        else:
            sums[slot, pos] = amount
    return sums.reshape(parts, entries, width + 1), needed


def whole_numbers(embeddings: DataFrame, units: int) -> DataFrame:
    """``vec_id, label, units``: finite vectors with every component as the whole number below ``units`` times it."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * units))
    return embeddings.where(finite("embedding")).select("vec_id", "label", whole.alias("units"))


def learned_codes(
    embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, units: int = UNITS, closest: int = CLOSEST
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` for every finite vector, and the codebooks, of shape (parts, entries, width).

    ``code`` lists the nearest entry of each part, ``error`` is their summed
    squared distance in ``units``.  The codebooks start as the vectors with
    the ``entries`` smallest ids (rows that repeat an id in the order of
    their values, NULL ids last).  Missing, empty and not finite vectors
    take no part, nor do vectors of another length than the one with the
    smallest id.  Repeated rows count as often as they occur.  If nothing is
    left, the result is empty and the codebooks have no entries.
    """
    spark = embeddings.sparkSession
    vectors = whole_numbers(embeddings, units)
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "units").limit(entries).select("units").collect()
    width = len(first[0].units) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components do not part into {parts}")
    started = [r.units for r in first if len(r.units) == width]
    books = np.array(started, dtype="i8").reshape(len(started), parts, width // parts).swapaxes(0, 1)
    schema = "vec_id long, label {}, units array<long>, near array<int>, low array<float>, needed array<int>, code array<int>, error long"
    schema = schema.format(embeddings.schema["label"].dataType.simpleString())
    state, moves, keep = vectors.where(F.size("units") == width), None, min(closest, max(1, len(started)))
    if not started:
        return spark.createDataFrame([], schema).select("vec_id", "label", "code", "error"), books
    folder = None
    for left in range(rounds, -1, -1):
        before, folder = folder, run_dir(spark, "vector-codes")
        state.mapInArrow(lambda b, at=(books, moves, keep): _assign(b, *at), schema).write.parquet(folder)
        state = spark.read.parquet(folder)
        if before:
            remove_folder(spark, before)
        if left:
            sums, needed = _totals(state, (*books.shape[:2], books.shape[2]))
            used = sums[:, :, -1:] > 0
            means = np.where(used, sums[:, :, :-1] // np.maximum(sums[:, :, -1:], 1), books)
            moves = np.sqrt(((means - books) ** 2).sum(2).astype("f8"))
            books = means
            if needed[1:].any():  # one more than would have served, as bounds wear off
                enough = int(np.searchsorted(np.cumsum(needed[1:]), SERVED * needed[1:].sum())) + 2
                keep = min(keep, enough)
    return state.select("vec_id", "label", "code", "error"), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's code in hex, its error, the summed error of its label, and a digest of the codebooks."""
    coded, books = learned_codes(spark.read.parquet(table_path(base_dir, "embeddings")))
    sums = materialised(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    by_label = broadcast_if_small(sums.withColumnRenamed("label", "of_label"))
    digits = F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id",
        F.concat_ws("", digits).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks_digest(books)).alias("codebooks_sha256"),
    )

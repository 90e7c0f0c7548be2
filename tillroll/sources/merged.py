"""A stored table that lasts from run to run and takes in landed batches by key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.dedup import newest_version
from tillroll.session import materialised
from tillroll.sources.storage import TableStore

#: Batches kept beside the stored copy before they are merged into a new one.
COMPACT_EVERY = 6


class MergedTable:
    """One row per key, the version that landed last.

    The table is its newest whole copy and the batches applied since, all
    immutable: a batch writes only its own rows, however large the table is.
    After some batches everything is merged into a new copy.  A batch that
    fails half-way leaves nothing that readers see and can be applied again.
    One writer at a time.
    """

    def __init__(
        self, store: TableStore, name: str, keys: Sequence[str], version: str = "ingested_at", compact_every: int = COMPACT_EVERY
    ):
        self.store, self.name, self.keys, self.version, self.compact_every = store, name, list(keys), version, compact_every

    def read(self) -> DataFrame:
        """The current table."""
        stored = self._stored()
        if stored is None:
            raise FileNotFoundError(f"table {self.name!r} has no rows yet under {self.store.folder}")
        return newest_version(stored, self.keys, self.version)

    def _stored(self) -> DataFrame | None:
        """The rows of the newest whole copy and of the batches since, older versions included."""
        copy, batches = self.store.current(self.name), self.store.batches(self.name)
        parts = [self.store.spark.read.parquet(copy)] if copy else []
        if batches:
            parts.append(self.store.spark.read.parquet(*batches).where("change != 'unchanged'").drop("change", "before"))
        return reduce(DataFrame.unionByName, parts) if parts else None

    def apply(self, landed: DataFrame, watched: str) -> DataFrame:
        """Merge a batch and return what it did, one row per key of the batch.

        ``change`` is 'inserted' for a new key, 'updated' where the batch has
        a later version than the table, else 'unchanged': an older version
        never replaces a newer one, and a batch applied again changes
        nothing.  ``before`` is the value of column ``watched`` that was
        stored before; the other columns are as stored afterwards.
        """
        batch, stored = newest_version(landed, self.keys, self.version), self._stored()
        if stored is None:
            merged = batch.select("*", F.lit("inserted").alias("change"), F.lit(None).cast(batch.schema[watched].dataType).alias("before"))
        else:
            # Only stored rows of the batch's keys are sorted out by version.
            held = newest_version(self._with_keys_of(stored, landed), self.keys, self.version)
            rest = [c for c in batch.columns if c not in self.keys]
            old = held.select(*self.keys, F.struct(*rest).alias("_old"))
            now, then = F.col(self.version), F.col(f"_old.{self.version}")
            newer = F.col("_old").isNull() | F.coalesce(now > then, then.isNull() & now.isNotNull())
            change = F.when(F.col("_old").isNull(), "inserted").when(newer, "updated").otherwise("unchanged")
            merged = batch.join(old, self.keys, "left").select(
                *self.keys,
                *(F.when(newer, F.col(c)).otherwise(F.col(f"_old.{c}")).alias(c) for c in rest),
                change.alias("change"),
                F.col(f"_old.{watched}").alias("before"),
            )
        changes = self.store.write(self.name, merged, "batch-")
        if len(self.store.batches(self.name)) >= self.compact_every:
            self.compact()
        return changes

    def _with_keys_of(self, stored: DataFrame, landed: DataFrame) -> DataFrame:
        """The rows of ``stored`` whose keys ``landed`` has too, and a few others by chance.

        The keys are matched by their hashes first, so that a batch moves eight
        bytes per stored row and not the whole table.
        """
        digest = F.xxhash64(*self.keys).alias("_digest")
        shared = materialised(stored.select(digest).join(landed.select(digest), "_digest", "left_semi").distinct(), "shared-keys")
        return stored.withColumn("_digest", digest).join(shared, "_digest", "left_semi").drop("_digest")

    def compact(self) -> DataFrame:
        """Merge the batches applied so far into a new whole copy."""
        return self.store.write(self.name, self.read())

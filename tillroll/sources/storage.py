"""Stored tables: whole-table replacement, date-clustered layouts, bucketed copies and views."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_by_date(df: DataFrame, path: str, date_col: str, files: int = 8, partition_by_year: bool = True) -> None:
    """Store ``df`` clustered by ``date_col``: files hold disjoint date ranges, sorted inside.

    Range partitioning gives each file a narrow min/max for ``date_col`` in
    its Parquet statistics, so a date-range read skips row groups (and, with
    ``partition_by_year``, whole year folders) outside the range.  There is
    never one folder per day.
    """
    out = df.repartitionByRange(files, F.col(date_col)).sortWithinPartitions(date_col)
    writer = out.write.mode("overwrite")
    if partition_by_year:
        out = out.withColumn("_year", F.year(date_col))
        writer = out.write.mode("overwrite").partitionBy("_year")
    writer.parquet(path)


def read_date_range(spark: SparkSession, path: str, date_col: str, start: date, end: date) -> DataFrame:
    """Rows of a table stored by ``save_by_date`` with ``date_col`` from ``start`` to ``end`` inclusive."""
    df = spark.read.parquet(path)
    cond = F.col(date_col).between(F.lit(start), F.lit(end))
    if "_year" in df.columns:
        cond = cond & F.col("_year").between(start.year, end.year)
        return df.where(cond).drop("_year")
    return df.where(cond)


def save_by_key(df: DataFrame, table: str, path: str, keys: Sequence[str], buckets: int) -> DataFrame:
    """Store ``df`` as catalog table ``table`` at ``path``, hashed into ``buckets`` by ``keys``, sorted by them.

    Two tables bucketed the same way on their join key are joined without
    moving rows between workers.  Returns the stored table.
    """
    (
        df.repartition(buckets, *keys)  # each bucket is one sorted file
        .write.mode("overwrite")
        .format("parquet")
        .option("path", path)
        .bucketBy(buckets, *keys)
        .sortBy(*keys)
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)


def publish_view(df: DataFrame, name: str) -> None:
    """Make ``df`` queryable by ``name`` in this session; the view re-runs its plan on every read.

    It reads the files that its tables had when ``df`` was made.  A view that
    follows its tables, and lasts, is defined in SQL: see ``tillroll.plans.views``.
    """
    df.createOrReplaceTempView(name)


def _new_id() -> str:
    """An id that sorts after earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Named tables kept as immutable copies under one folder.

    ``write`` stores a new complete copy of a table beside the old ones; the
    current table is the newest copy whose write finished (Spark's
    ``_SUCCESS`` marker).  A reader therefore always sees one whole copy:
    never a half-written one, never two mixed.  An interrupted write leaves
    an unfinished copy that readers ignore.  Nothing is deleted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def _names(self, name: str) -> list[str]:
        """Folders under ``name``, oldest first."""
        fs, p = self._fs(f"{self.folder}/{name}")
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []

    def current(self, name: str) -> str | None:
        """The newest finished copy of ``name``."""
        copies = (f"{self.folder}/{name}/{n}" for n in reversed(self._names(name)) if n.startswith("copy-"))
        return next((c for c in copies if self.exists(f"{c}/_SUCCESS")), None)

    def batches(self, name: str) -> list[str]:
        """The finished batches stored since the current copy of ``name``, oldest first."""
        since = "batch-" + (self.current(name) or "").rpartition("/copy-")[2]
        later = (f"{self.folder}/{name}/{n}" for n in self._names(name) if n.startswith("batch-") and n > since)
        return [b for b in later if self.exists(f"{b}/_SUCCESS")]

    def read(self, name: str) -> DataFrame:
        path = self.current(name)
        if path is None:
            raise FileNotFoundError(f"no finished copy of table {name!r} under {self.folder}")
        return self.spark.read.parquet(path)

    def write(self, name: str, df: DataFrame, kind: str = "copy-") -> DataFrame:
        """Store a new copy of ``name``, or a batch beside its copies, and return it, read back."""
        path = f"{self.folder}/{name}/{kind}{_new_id()}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def publish(self, database: str, name: str, df: DataFrame) -> None:
        """Store a new copy of ``name`` and make it the table of that name in ``database``.

        The catalog entry moves from the old copy to the finished new one in
        one step, so a reader finds either of them, whole.
        """
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.write(name, df).schema)
        table, path = f"`{database}`.`{name}`", self.current(name)
        if self.spark.catalog.tableExists(table):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(table)
        else:
            self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{path}'")

    def open_build(self) -> str:
        """Id of the newest build if it was interrupted, else of a new one."""
        started = self._names("_done")
        if started and not self.marked(f"{started[-1]}/whole"):
            return started[-1]
        return _new_id()

    def mark(self, name: str) -> None:
        """Record that ``name`` (a build's id and one of its steps) finished: an empty marker file."""
        fs, p = self._fs(f"{self.folder}/_done/{name}")
        fs.create(p, True).close()

    def marked(self, name: str) -> bool:
        return self.exists(f"{self.folder}/_done/{name}")

"""Stream sources and exactly-once sinks for micro-batch jobs.

Landing folders receive Parquet files over time; a stream reads them with
the table's declared schema (streams never infer).  Jobs write through
``BatchLog``: every micro-batch lands in a folder named after its batch id,
written whole or not at all, and a replayed batch (after a failure between
writing and committing) rewrites the same folder with the same rows.  So
restarts never land a row twice, whatever point the job stopped at.
An upsert log is read as its newest row per key; compacting it writes that
table as a new base so later reads skip the batches it covers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.schemas import RAW

BATCH = "batch_id"

#: Default trigger of the ``start_*`` jobs: process what has landed, then stop.
#: Pass for example ``{"processingTime": "1 minute"}`` to run continuously.
DRAIN = {"availableNow": True}


def read_landing_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the landing table ``table`` from the Parquet files arriving under ``folder``.

    Files may sit directly in ``folder`` or one level below it (one
    sub-folder per landed slice).  Files are taken oldest first.
    """
    reader = spark.readStream.schema(RAW[table]).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


class BatchLog:
    """A table under ``folder`` made of one immutable slice per micro-batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store one batch; a replay of the same batch replaces its own slice only."""
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{self.folder}/batch-{batch_id:012d}"
        )

    def _ids(self, prefix: str) -> list[int]:
        """Batch ids of the sub-folders named ``<prefix>-<id>`` that hold a finished write."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.folder)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        ids = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix + "-"):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    ids.append(int(name[len(prefix) + 1:]))
        return sorted(ids)

    def _full(self, schema):
        from pyspark.sql import types as T

        return T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])

    def read_all(self, schema) -> DataFrame:
        """Every row of every batch, with its ``batch_id``."""
        full = self._full(schema)
        if not path_exists(self.spark, self.folder):
            return self.spark.createDataFrame([], full)
        paths = [f"{self.folder}/batch-{i:012d}" for i in self._ids("batch")]
        if not paths:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(*paths)

    def read_latest(self, schema, keys: Sequence[str]) -> DataFrame:
        """Per ``keys``, the row of the latest batch that wrote the key (an upsert table).

        Reads the newest compacted base, if any, and the batches after it.
        """
        full = self._full(schema)
        bases = self._ids("base")
        since = bases[-1] if bases else -1
        paths = ([f"{self.folder}/base-{since:012d}"] if bases else []) + [
            f"{self.folder}/batch-{i:012d}" for i in self._ids("batch") if i > since
        ]
        if not paths:
            return self.spark.createDataFrame([], full).drop(BATCH)
        rows = self.spark.read.schema(full).parquet(*paths)
        w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
        return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank", BATCH)

    def compact(self, schema, keys: Sequence[str]) -> None:
        """Write the upsert table as a new base through the newest batch, so later reads skip older batches.

        The base is a new folder beside the batches; nothing is overwritten
        or removed, and compacting twice without new batches does nothing.
        """
        batches = self._ids("batch")
        bases = self._ids("base")
        if not batches or (bases and bases[-1] >= batches[-1]):
            return
        latest = self.read_latest(schema, keys).withColumn(BATCH, F.lit(batches[-1]).cast("bigint"))
        latest.write.mode("errorifexists").parquet(f"{self.folder}/base-{batches[-1]:012d}")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

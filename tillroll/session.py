"""Session helpers: where jobs keep the files they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage (HDFS, object store).
    Only a local session without the setting gets a fresh temporary folder,
    which is then also registered as the checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs that write"
        )
    base = tempfile.mkdtemp(prefix="tillroll-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tillroll/{job}-{uuid.uuid4().hex[:12]}"


def materialised(df, name: str = "table"):
    """``df`` written once as a Parquet table under the shared folder and read back, lineage cut.

    For a result read many times (by an estimator's passes, by several
    downstream models, or by the next round of an iterative job) this runs
    its plan once instead of once per read.  Unlike an eager
    ``checkpoint()`` of an uncached plan, which computes it once to count
    and again to write, the table is computed in one pass.
    """
    path = run_dir(df.sparkSession, f"materialised-{name}")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)

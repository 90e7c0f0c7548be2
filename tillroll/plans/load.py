"""Load raw landing tables from headed CSV files and store them as Parquet tables."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import RAW
from tillroll.sources.files import list_files, load_csv, read_header
from tillroll.sources.storage import TableStore


def load_raw_tables(spark: SparkSession, csv_paths: dict[str, str], target_dir: str) -> DataFrame:
    """Read each landing table's CSV with its declared schema and store it under ``target_dir/<name>``.

    Each stored table replaces any earlier copy.  Returns ``table_name, rows``
    counted from the stored copies.
    """
    counts = []
    for name, path in csv_paths.items():
        out = f"{target_dir.rstrip('/')}/{name}"
        load_csv(spark, path, RAW[name]).write.mode("overwrite").parquet(out)
        counts.append(spark.read.parquet(out).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def take_in_drops(spark: SparkSession, folder: str, name: str, store: TableStore, total: Column | str) -> DataFrame:
    """Store all CSV files below ``folder`` that have every column of landing table ``name``, whatever their order.

    Columns are matched by each file's own header; further ones are ignored.
    A file that lacks a column is rejected whole and doesn't stop the others.
    The accepted rows become one table in ``store``, with declared types and
    the ``source_file`` of each row.  Files with the same header are read
    together.  A record that doesn't fit its header or types is an error,
    and then nothing is stored.

    Returns ``file, accepted, missing, rows, total`` per file: the columns
    that it lacks (NULL if none), the rows stored, and the sum of ``total``
    over them as a control figure.
    """
    declared = {f.name: f for f in RAW[name].fields}
    layouts, missing = defaultdict(list), {}
    for file in list_files(spark, folder):
        header = read_header(spark, file)
        missing[file] = ",".join(c for c in declared if c not in header) or None
        if not missing[file]:
            layouts[header].append(file)
    empty = spark.createDataFrame([], RAW[name]).withColumn("source_file", F.lit(""))
    parts = [
        load_csv(spark, files, T.StructType([declared.get(c, T.StructField(c, T.StringType())) for c in header]))
        .select(*declared, F.col("_metadata.file_path").alias("source_file"))
        for header, files in layouts.items()
    ]
    stored = store.write(name, reduce(DataFrame.unionByName, parts, empty))
    sums = stored.groupBy("source_file").agg(F.count(F.lit(1)), F.sum(total).cast("decimal(28,2)")).collect()
    by_path = {urlsplit(unquote(r[0])).path: tuple(r)[1:] for r in sums}
    report = [(f, not m, m, *by_path.get(urlsplit(f).path, (0, None))) for f, m in missing.items()]
    return spark.createDataFrame(report, "file string, accepted boolean, missing string, rows bigint, total decimal(28,2)")

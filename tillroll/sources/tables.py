"""Read landing tables by logical name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import RAW


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table; Catalyst prunes columns and pushes filters into the scan.

    Landing tables are read with their declared schema: a column that is
    missing or stored under another name is an error, and a stored column of
    another type fails the read.  Other tables infer their schema.
    """
    stored = spark.read.parquet(table_path(base_dir, name))
    if name not in RAW:
        return stored
    missing = [c for c in RAW[name].names if c not in stored.columns]
    if missing:
        raise ValueError(f"table {name!r} lacks the columns {missing}; it has {stored.columns}")
    if all(stored.schema[f.name].dataType == f.dataType for f in RAW[name]):
        return stored.select(RAW[name].names)
    return spark.read.schema(RAW[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy, name-addressed access to the landing tables under ``base_dir``.

    ``Tables(spark, path).order_items`` or ``tables["order_items"]`` returns a
    DataFrame; nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, base_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base_dir, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables swapped for other DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.base_dir, merged)

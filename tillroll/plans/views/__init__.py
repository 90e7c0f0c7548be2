"""Marts as lasting SQL views, for sessions that read them by name.

Spark keeps a view beyond its session only if it is defined in SQL.  Each
file here defines one mart by the models that it reads, in braces; the rows
are those of the DataFrame function of the same name.  A view is evaluated
anew by every query that reads it, and lists the files of its tables then.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

HERE = Path(__file__).parent

#: What each mart reads.
SOURCES = {
    "sales_daily": ("order_headers", "order_items", "customers", "products", "sellers"),
    "sales_monthly": ("sales_daily",),
    "monthly_kpis": ("sales_monthly",),
    "yoy_anomalies": ("sales_monthly", "yoy_params"),
    "monthly_growth": ("yoy_anomalies",),
}


def publish(spark: SparkSession, database: str, name: str, relations: dict[str, str]) -> None:
    """Define mart ``name`` as a view of ``database``, replacing an earlier definition.

    ``relations`` gives the SQL relation of each model that isn't stored or
    published under its own name in ``database``.
    """
    sources = {model: relations.get(model, f"`{database}`.`{model}`") for model in SOURCES[name]}
    text = (HERE / f"{name}.sql").read_text().format(**sources)
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {text}")

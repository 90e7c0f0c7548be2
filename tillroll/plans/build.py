"""Building the models in dependency order: full builds, tested builds, restarts and refreshes.

The daily and monthly marts are stored as tables (each build writes a new
whole copy); the other twelve models are published as named views over
them.  Later marts read the stored copies, so the expensive fact joins run
once per build.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.checks import Check, check_report, conform
from tillroll.plans.enrich import enrich_items, enrich_orders
from tillroll.plans.marts import monthly_growth, monthly_kpis, yoy_anomalies
from tillroll.plans.quality import STAGING_CHECKS, mart_checks
from tillroll.plans.sales import daily_sales_from, monthly_sales
from tillroll.plans.staging import (
    stage_customers,
    stage_order_items,
    stage_orders,
    stage_payments,
    stage_products,
    stage_reviews,
    stage_sellers,
)
from tillroll.schemas import MONTHLY_GROWTH, MONTHLY_KPIS, SALES_DAILY, SALES_MONTHLY, YOY_ANOMALIES
from tillroll.session import run_dir
from tillroll.sources.storage import TableStore, publish_view
from tillroll.sources.tables import Tables

#: Models in dependency order, with the models each one reads.
LINEAGE: dict[str, tuple[str, ...]] = {
    "stage_orders": (),
    "stage_order_items": (),
    "stage_customers": (),
    "stage_payments": (),
    "stage_products": (),
    "stage_sellers": (),
    "stage_reviews": (),
    "orders_enriched": ("stage_orders", "stage_customers"),
    "items_enriched": ("stage_order_items", "stage_products", "stage_sellers"),
    "sales_daily": ("orders_enriched", "items_enriched"),
    "sales_monthly": ("sales_daily",),
    "monthly_kpis": ("sales_monthly",),
    "monthly_growth": ("sales_monthly",),
    "yoy_anomalies": ("sales_monthly",),
}

#: Models stored as tables; the rest are views.
STORED = ("sales_daily", "sales_monthly")

#: Declared output types of the marts that have contracts or are stored.
CONTRACTS = {
    "sales_daily": SALES_DAILY,
    "sales_monthly": SALES_MONTHLY,
    "monthly_kpis": MONTHLY_KPIS,
    "monthly_growth": MONTHLY_GROWTH,
    "yoy_anomalies": YOY_ANOMALIES,
}


def _definitions(t: Tables) -> dict[str, Callable[[dict[str, DataFrame]], DataFrame]]:
    return {
        "stage_orders": lambda m: stage_orders(t.order_headers),
        "stage_order_items": lambda m: stage_order_items(t.order_items),
        "stage_customers": lambda m: stage_customers(t.customers),
        "stage_payments": lambda m: stage_payments(t.payments),
        "stage_products": lambda m: stage_products(t.products),
        "stage_sellers": lambda m: stage_sellers(t.sellers),
        "stage_reviews": lambda m: stage_reviews(t.order_reviews),
        "orders_enriched": lambda m: enrich_orders(m["stage_orders"], m["stage_customers"]),
        "items_enriched": lambda m: enrich_items(m["stage_order_items"], m["stage_products"], m["stage_sellers"]),
        "sales_daily": lambda m: daily_sales_from(m["orders_enriched"], m["items_enriched"]),
        "sales_monthly": lambda m: monthly_sales(m["sales_daily"]),
        "monthly_kpis": lambda m: monthly_kpis(m["sales_monthly"]),
        "monthly_growth": lambda m: monthly_growth(m["sales_monthly"], t.yoy_params),
        "yoy_anomalies": lambda m: yoy_anomalies(m["sales_monthly"], t.yoy_params),
    }


def model_checks(yoy_floor=None, yoy_cap=None) -> dict[str, list[Check]]:
    checks: dict[str, list[Check]] = {name: [] for name in LINEAGE}
    for c in STAGING_CHECKS + mart_checks(yoy_floor, yoy_cap):
        checks[c.model].append(c)
    return checks


class Build:
    """One build of the models into ``folder``.

    Stored marts are written through a ``TableStore``.  If the last build there
    was interrupted, this one goes on where it stopped; after a finished one,
    everything is built anew and the new copies replace the old.
    """

    def __init__(self, spark: SparkSession, tables: Tables, folder: str, view_prefix: str = ""):
        self.spark = spark
        self.tables = tables
        self.store = TableStore(spark, folder)
        self.id = self.store.open_build()
        self.view_prefix = view_prefix
        self.models: dict[str, DataFrame] = {}
        self._defs = _definitions(tables)

    def finished(self, name: str) -> bool:
        return self.store.marked(f"{self.id}/{name}")

    def finish(self) -> None:
        """Close this build, so that the next one in the folder starts anew."""
        self.store.mark(f"{self.id}/whole")

    def define(self, name: str) -> DataFrame:
        """The lazy definition of one model over the models built so far (nothing is stored)."""
        return self._defs[name](self.models)

    def build(self, name: str) -> DataFrame:
        """Build one model from already built upstream models."""
        if name in STORED and self.finished(name):
            df = self.store.read(name)
        else:
            df = self._defs[name](self.models)
            if name in CONTRACTS:
                df = conform(df, CONTRACTS[name])
            if name in STORED:
                df = self.store.write(name, df)
        publish_view(df, self.view_prefix + name)
        self.store.mark(f"{self.id}/{name}")
        self.models[name] = df
        return df

    def run(self, names: Sequence[str] | None = None) -> dict[str, DataFrame]:
        """Build ``names`` (default: all) in dependency order."""
        wanted = set(names) if names is not None else set(LINEAGE)
        for name in LINEAGE:
            if name in wanted:
                for up in LINEAGE[name]:
                    if up not in self.models:
                        self.build(up)
                self.build(name)
        return self.models

    def row_counts(self) -> DataFrame:
        """``model, rows`` for every built model."""
        parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("model"), "rows") for n, df in self.models.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def full_build(spark: SparkSession, tables: Tables, folder: str) -> DataFrame:
    """Build all models into ``folder`` (resuming any earlier interrupted build there)."""
    b = Build(spark, tables, folder)
    b.run()
    b.finish()
    return b.row_counts()


def build_and_test(spark: SparkSession, tables: Tables, folder: str) -> DataFrame:
    """Build each model and run its checks before its dependants.

    A model is built only if every upstream model passed; otherwise it is
    skipped.  Returns ``model, status, failed_checks``; the full check report
    is stored with the run under ``folder``.
    """
    params = tables.yoy_params.limit(1).collect()
    floor, cap = (params[0]["yoy_floor"], params[0]["yoy_cap"]) if params else (None, None)
    checks = model_checks(floor, cap)
    b = Build(spark, tables, folder)
    status: dict[str, str] = {}
    failed: dict[str, int] = {}
    reports = []
    for name, ups in LINEAGE.items():
        if any(status[u] != "pass" for u in ups):
            status[name], failed[name] = "skip", 0
            continue
        df = b.build(name)
        model_checks_ = checks[name]
        if model_checks_:
            report = check_report({name: df}, model_checks_)
            rows = report.collect()  # one row per check
            reports.extend(rows)
            n_failed = sum(1 for r in rows if not r["passed"])
        else:
            n_failed = 0
        status[name], failed[name] = ("pass" if n_failed == 0 else "fail"), n_failed
    if reports:
        b.store.write("check_report", spark.createDataFrame(reports, report.schema))
    b.finish()
    rows = [(n, status[n], int(failed[n])) for n in LINEAGE]
    return spark.createDataFrame(rows, "model string, status string, failed_checks int")


def refresh_marts(spark: SparkSession, tables: Tables, folder: str) -> DataFrame:
    """Store the daily mart, then the monthly mart computed from the stored daily copy.

    Each run writes whole new copies; rerunning leaves identical tables.
    Returns the stored monthly mart.
    """
    store = TableStore(spark, folder)
    m = _definitions(tables)
    models: dict[str, DataFrame] = {}
    for name in ("stage_orders", "stage_order_items", "stage_customers", "stage_products", "stage_sellers", "orders_enriched", "items_enriched"):
        models[name] = m[name](models)
    daily = store.write("sales_daily", conform(m["sales_daily"](models), SALES_DAILY))
    return store.write("sales_monthly", conform(monthly_sales(daily), SALES_MONTHLY))


# Jobs.

def full_build_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return full_build(spark, Tables(spark, base_dir), run_dir(spark, "full_build"))


def build_and_test_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_and_test(spark, Tables(spark, base_dir), run_dir(spark, "build_and_test"))


def touched_dates(orders: DataFrame, new_orders: DataFrame, new_items: DataFrame) -> DataFrame:
    """Purchase dates (NULL included) of every order that gained an order row or a line."""
    touched = new_orders.select("order_id").unionByName(new_items.select("order_id")).distinct()
    return (
        orders.select("order_id", F.col("order_purchase_timestamp").cast("date").alias("order_date"))
        .join(touched, "order_id", "left_semi")
        .select("order_date")
        .distinct()
    )


def _null_safe_filter(df: DataFrame, keys: DataFrame, col: str, keep: bool) -> DataFrame:
    cond = df[col].eqNullSafe(keys[col])
    return df.join(keys, cond, "left_semi" if keep else "left_anti")


def incremental_refresh(
    store: TableStore,
    tables: Tables,
    new_orders: DataFrame,
    new_items: DataFrame,
) -> DataFrame:
    """Bring the stored daily and monthly marts up to date after new rows landed.

    ``tables`` holds the landing tables including the new rows.  Only the
    purchase dates of orders that gained an order row or a line are
    recomputed (late rows thus change their old dates); other stored days are
    kept as they are.  Months of touched dates are rolled up again.  Returns
    the new stored daily mart.
    """
    dates = touched_dates(tables.order_headers, new_orders, new_items)
    m = _definitions(tables)
    models: dict[str, DataFrame] = {}
    for name in ("stage_orders", "stage_order_items", "stage_customers", "stage_products", "stage_sellers", "orders_enriched", "items_enriched"):
        models[name] = m[name](models)
    orders = _null_safe_filter(models["orders_enriched"], dates, "order_date", keep=True)
    recomputed = daily_sales_from(orders, models["items_enriched"])
    old_daily = store.read("sales_daily")
    daily = conform(
        _null_safe_filter(old_daily, dates, "order_date", keep=False).unionByName(recomputed),
        SALES_DAILY,
    ).orderBy(F.asc_nulls_last("order_date"))
    daily = store.write("sales_daily", daily)

    months = dates.select(F.trunc("order_date", "month").alias("month")).distinct()
    touched_daily = daily.join(months, F.trunc(daily["order_date"], "month").eqNullSafe(months["month"]), "left_semi")
    old_monthly = store.read("sales_monthly")
    monthly = _null_safe_filter(old_monthly, months, "month", keep=False).unionByName(monthly_sales(touched_daily))
    store.write("sales_monthly", conform(monthly, SALES_MONTHLY))
    return daily


def initial_marts(store: TableStore, tables: Tables) -> DataFrame:
    """First build of the stored daily and monthly marts into ``store``."""
    m = _definitions(tables)
    models: dict[str, DataFrame] = {}
    for name in ("stage_orders", "stage_order_items", "stage_customers", "stage_products", "stage_sellers", "orders_enriched", "items_enriched"):
        models[name] = m[name](models)
    daily = store.write("sales_daily", conform(m["sales_daily"](models), SALES_DAILY))
    store.write("sales_monthly", conform(monthly_sales(daily), SALES_MONTHLY))
    return daily

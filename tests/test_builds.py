"""Stored tables, builds, restarts, refreshes and merges of landed batches."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tillroll.plans.build import LINEAGE, Build, build_and_test, full_build, incremental_refresh, initial_marts
from tillroll.plans.current import apply_order_batch, current_orders, order_table, order_versions, upsert_in_batches
from tillroll.plans.sales import sales_daily_job
from tillroll.sources.merged import MergedTable
from tillroll.sources.storage import TableStore
from tillroll.sources.tables import Tables


def test_table_store_reads_only_finished_copies(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("t", spark.range(5))
    # A copy left behind by an interrupted write: files present, no completion marker.
    spark.range(100).write.parquet(str(tmp_path / "t" / "copy-99999999999999999999-unfinished"))
    (tmp_path / "t" / "copy-99999999999999999999-unfinished" / "_SUCCESS").unlink()
    assert store.read("t").count() == 5
    store.write("t", spark.range(7))
    assert store.read("t").count() == 7


def test_build_counts_and_resume(spark, sf0001, tmp_path):
    tables = Tables(spark, sf0001)
    first = {r.model: r.rows for r in full_build(spark, tables, str(tmp_path / "a")).collect()}
    assert set(first) == set(LINEAGE)
    assert first["sales_daily"] == sales_daily_job(spark, sf0001).count()
    # Interrupt a second build after the staging models, leaving a partial daily copy, then resume.
    folder = str(tmp_path / "b")
    b = Build(spark, tables, folder)
    b.run([n for n in LINEAGE if n.startswith("stage_")])
    spark.range(3).write.parquet(f"{folder}/sales_daily/copy-00000000000000000000-partial")
    (tmp_path / "b" / "sales_daily" / "copy-00000000000000000000-partial" / "_SUCCESS").unlink()
    resumed = {r.model: r.rows for r in full_build(spark, tables, folder).collect()}
    assert resumed == first
    assert_same_rows(TableStore(spark, folder).read("sales_daily"), TableStore(spark, str(tmp_path / "a")).read("sales_daily"))


def test_next_build_in_a_folder_replaces_the_marts(spark, sf0001, tmp_path):
    tables = Tables(spark, sf0001)
    some = tables.replace(order_headers=tables.order_headers.where("order_purchase_timestamp < '2017-09-01'"))
    full_build(spark, some, str(tmp_path))
    assert TableStore(spark, str(tmp_path)).read("sales_daily").where("order_date >= '2017-09-01'").count() == 0
    full_build(spark, tables, str(tmp_path))
    assert_same_rows(TableStore(spark, str(tmp_path)).read("sales_daily"), sales_daily_job(spark, sf0001))


def test_build_and_test_skips_dependants_of_failures(spark, sf0001, tmp_path):
    out = {r.model: (r.status, r.failed_checks) for r in build_and_test(spark, Tables(spark, sf0001), str(tmp_path)).collect()}
    assert set(out) == set(LINEAGE)
    for model, ups in LINEAGE.items():
        if out[model][0] == "skip":
            assert out[model][1] == 0
            assert any(out[u][0] in ("fail", "skip") for u in ups)
        else:
            assert all(out[u][0] == "pass" for u in ups)
    # Repeated orders and re-sent lines make these checks fail on the raw tables.
    assert out["stage_orders"][0] == "fail" and out["orders_enriched"][0] == "skip"
    assert TableStore(spark, str(tmp_path)).read("check_report").count() > 0


def test_incremental_refresh_equals_full_build(spark, sf001, tmp_path):
    full = Tables(spark, sf001)
    cutoff = F.col("ingested_at") < F.lit(datetime(2018, 6, 1))
    early = full.replace(order_headers=full.order_headers.where(cutoff), order_items=full.order_items.where(cutoff))
    store = TableStore(spark, str(tmp_path))
    initial_marts(store, early)
    daily = incremental_refresh(store, full, full.order_headers.where(~cutoff), full.order_items.where(~cutoff))
    assert_same_rows(daily, sales_daily_job(spark, sf001))
    from tillroll.plans.sales import sales_monthly_job

    assert_same_rows(store.read("sales_monthly"), sales_monthly_job(spark, sf001))


def test_upsert_does_not_depend_on_batches(spark, odd, tmp_path):
    raw = Tables(spark, odd).order_headers
    versions = order_versions(raw)
    for every in (1, 6, 100):
        table = MergedTable(TableStore(spark, str(tmp_path / str(every))), "orders", ["order_id"], compact_every=every)
        merged = upsert_in_batches(table, versions, "order_status")
        assert_same_rows(merged, current_orders(raw))
        changes = table.apply(versions, "order_status")
        assert {r.change for r in changes.select("change").distinct().collect()} == {"unchanged"}
        assert_same_rows(table.read(), merged)
    nothing = MergedTable(TableStore(spark, str(tmp_path / "none")), "orders", ["order_id"])
    assert upsert_in_batches(nothing, versions.limit(0), "order_status").count() == 0


def test_large_batch_leaves_stored_rows_in_place(spark, tmp_path):
    """A batch too large to broadcast moves only the stored rows whose keys it shares."""
    rows = lambda start, status: spark.range(start, start + 50_000).select("id", F.lit(status).alias("status"), F.lit(start).alias("ingested_at"))
    table = MergedTable(TableStore(spark, str(tmp_path)), "orders", ["id"])
    table.apply(rows(0, "created"), "status")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")
    try:
        held = table._with_keys_of(table._stored(), rows(49_990, "shipped"))
        assert "Exchange hashpartitioning" not in held._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.id for r in held.collect()) == list(range(49_990, 50_000))
        changes = table.apply(rows(49_990, "shipped"), "status").groupBy("change").count()
        assert_same_rows(changes, [("inserted", 49_990), ("updated", 10)])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_batch_finds_stored_rows_by_two_keys(spark, tmp_path):
    kinds = "review_id string, order_id string, score int, ingested_at int"
    table = MergedTable(TableStore(spark, str(tmp_path)), "reviews", ["review_id", "order_id"])
    table.apply(spark.createDataFrame([("a", "b", 1, 1), ("b", "a", 2, 1), ("a", None, 3, 1)], kinds), "score")
    table.apply(spark.createDataFrame([("a", "b", 5, 2), ("b", "c", 4, 2), ("a", None, 1, 2)], kinds), "score")
    assert_same_rows(table.read(), [("a", "b", 5, 2), ("b", "a", 2, 1), ("b", "c", 4, 2), ("a", None, 1, 2)])


def test_order_batch_reports_its_changes(spark, sf0001, tmp_path):
    """Stored rows outlive the writer; older versions, repeats and a second run of a batch change nothing."""
    day = lambda n: datetime(2018, 1, n)
    row = lambda key, status, landed: (key, None, status, day(1), None, None, None, day(20), landed)
    raw = lambda *rows: spark.createDataFrame(rows, Tables(spark, sf0001).order_headers.schema)
    folder = str(tmp_path)
    apply_order_batch(TableStore(spark, folder), raw(row("a", "shipped", day(3)), row("b", "shipped", day(5)), row("c", None, day(5))))
    batch = raw(
        row("a", "shipped", day(3)), row("a", "delivered", day(6)), row("a", "delivered", day(6)),
        row("b", "created", day(4)), row("c", "created", day(7)), row("d", None, day(7)),
    )
    changes = apply_order_batch(TableStore(spark, folder), batch)
    want = [("a", "updated", "shipped", "delivered"), ("b", "unchanged", "shipped", "shipped"), ("c", "updated", None, "created"), ("d", "inserted", None, None)]
    assert_same_rows(changes, want)
    again = apply_order_batch(TableStore(spark, folder), batch)
    assert_same_rows(again, [(k, "unchanged", after, after) for k, _, _, after in want])
    assert_same_rows(changes, want)
    stored = order_table(TableStore(spark, folder)).read()
    assert_same_rows(stored.select("order_id", "order_status", "ingested_at"), [("a", "delivered", day(6)), ("b", "shipped", day(5)), ("c", "created", day(7)), ("d", None, day(7))])

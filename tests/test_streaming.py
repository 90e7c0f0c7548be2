"""Streaming jobs over small landing folders built by the tests; all rows are made up."""

from __future__ import annotations

import time
from datetime import datetime
from decimal import Decimal as D

from tests.conftest import assert_same_rows
from tillroll.schemas import RAW
from tillroll.streaming.hourly import hourly_orders
from tillroll.streaming.landing import items_dedup, review_quarantine
from tillroll.streaming.status import order_status


def land(spark, folder, table, batches):
    """Write each batch of rows as its own file under ``folder``, oldest first."""
    schema = RAW[table]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{i:04d}")
        time.sleep(0.02)


def order(oid, status, purchase, arrival, customer="c1"):
    return (oid, customer, status, purchase, None, None, None, datetime(2018, 1, 20), arrival)


def line(oid, n, price, arrival, freight="1.00"):
    return (oid, n, "p1", "s1", datetime(2018, 1, 5), None if price is None else D(price), D(freight), arrival)


T0 = datetime(2018, 1, 1, 10, 0, 0)


def test_order_status_keeps_newest_version(spark, tmp_path):
    path = str(tmp_path / "orders")
    land(spark, path, "order_headers", [
        [order("a", "shipped", T0, datetime(2018, 1, 2)), order("a", "shipped", T0, datetime(2018, 1, 2))],
        [order("a", "delivered", T0, datetime(2018, 1, 5)), order("b", " Canceled", T0, datetime(2018, 1, 3))],
        [order("a", "created", T0, datetime(2018, 1, 1))],
    ])
    out = order_status(spark, path, str(tmp_path / "job"))
    assert_same_rows(out, [
        ("a", "delivered", T0, datetime(2018, 1, 5), 3),
        ("b", " Canceled", T0, datetime(2018, 1, 3), 1),
    ])


def test_hourly_orders_drop_late_rows(spark, tmp_path):
    path = str(tmp_path / "orders")
    h = datetime(2018, 3, 1, 14, 25)
    land(spark, path, "order_headers", [
        [order("a", "x", h, datetime(2018, 3, 1, 15)), order("a", "y", h, datetime(2018, 3, 2, 9)),
         order("b", "x", datetime(2018, 3, 1, 14, 59, 59), datetime(2018, 3, 3, 14, 59, 59))],
        [order("c", "x", datetime(2018, 3, 1, 15, 0), datetime(2018, 3, 3, 15, 0, 1)),
         order("d", "x", None, datetime(2018, 3, 4))],
        [order("e", "x", datetime(2018, 3, 10, 1), datetime(2018, 3, 10, 2))],
    ])
    out = hourly_orders(spark, path, str(tmp_path / "job"))
    assert_same_rows(out, [(datetime(2018, 3, 1, 14), 2, 3), (datetime(2018, 3, 10, 1), 1, 1)])


def test_purchase_in_the_far_future_drops_no_other_hour(spark, tmp_path):
    path = str(tmp_path / "orders")
    hour = lambda n: datetime(2018, 3, 1 + n, 9)
    later = [[order(f"o{n}", "x", hour(n), hour(n).replace(minute=30))] for n in range(1, 12)]
    land(spark, path, "order_headers", [[order("wrong", "x", datetime(2099, 1, 1, 5), datetime(2018, 3, 1, 8))], *later])
    out = hourly_orders(spark, path, str(tmp_path / "job"))
    assert_same_rows(out, [(datetime(2099, 1, 1, 5), 1, 1), *((hour(n), 1, 1) for n in range(1, 12))])


def test_line_dedup_keeps_corrections(spark, tmp_path):
    path = str(tmp_path / "lines")
    a = line("a", 1, "10.00", datetime(2018, 1, 1))
    land(spark, path, "order_items", [[a, a, line("a", 1, "11.00", datetime(2018, 1, 2))], [line("b", 1, "3.00", datetime(2018, 1, 3)), a]])
    out = items_dedup(spark, path, str(tmp_path / "job"))
    assert out.count() == 3 and out.distinct().count() == 3


def test_review_quarantine_splits_every_row_once(spark, tmp_path):
    path = str(tmp_path / "reviews")
    def review(rid, score):
        return (rid, "o1", score, None, None, datetime(2018, 1, 1), None, datetime(2018, 1, 2))
    land(spark, path, "order_reviews", [[review("r1", 5), review("r2", None)], [review("r3", 0), review("r4", 7), review("r2", None)]])
    folder = str(tmp_path / "job")
    bad = review_quarantine(spark, path, folder)
    assert sorted((r.review_id, r.reason) for r in bad.collect()) == [
        ("r2", "null_score"), ("r2", "null_score"), ("r3", "score_out_of_range"), ("r4", "score_out_of_range")
    ]
    from tillroll.streaming.landing import landed_reviews

    assert [r.review_id for r in landed_reviews(spark, folder).collect()] == ["r1"]


def test_upsert_log_compaction_keeps_the_latest_rows(spark, tmp_path):
    from tillroll.schemas import ddl
    from tillroll.streaming.io import BatchLog

    schema = ddl("k string, v int")
    log = BatchLog(spark, str(tmp_path / "log"))
    log.write(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    log.write(spark.createDataFrame([("a", 2)], schema), 1)
    log.compact(schema, ["k"])
    log.compact(schema, ["k"])
    log.write(spark.createDataFrame([("b", 3), ("c", 3)], schema), 2)
    log.write(spark.createDataFrame([("b", 3), ("c", 3)], schema), 2)
    assert sorted(map(tuple, log.read_latest(schema, ["k"]).collect())) == [("a", 2), ("b", 3), ("c", 3)]
    assert sorted(p.name for p in (tmp_path / "log").iterdir()) == [
        "base-000000000001", "batch-000000000000", "batch-000000000001", "batch-000000000002"
    ]

"""Jobs over small made-up tables that hold the cases which the given tables lack."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tillroll.functions.numeric import exact_share
from tillroll.operators.checks import orphans
from tillroll.operators.running import running_total
from tillroll.plans import sql
from tillroll.plans.load import take_in_drops
from tillroll.plans.products import category_affinity, product_abc_classes
from tillroll.plans.restatements import revenue_restatements
from tillroll.plans.reviews import complaint_words
from tillroll.schemas import RAW
from tillroll.sources.storage import TableStore


@pytest.mark.parametrize("seed", range(3))
def test_restatements_follow_every_kind_of_change(spark, seed):
    """Orders that are cancelled, come back and move to another month; lines that change price before and after."""
    pick = random.Random(seed)
    landed = lambda: pick.choice([datetime(2018, 1, 1), datetime(2018, 3, 1)] + [datetime(2018, 1, 5) + timedelta(days=pick.randrange(200))] * 6)
    orders, items = [], []
    for n in range(60):
        for when in {landed() for _ in range(pick.randint(1, 5))}:
            bought = pick.choice([None, datetime(2017, 12, 31, 23, 59, 59), datetime(2018, 1, 1), datetime(2018, 2, 2)])
            status = pick.choice(["delivered", "shipped", "canceled", "unavailable", None])
            orders.append((str(n), "c", status, bought, None, None, None, bought, when))
        for line in range(pick.randint(0, 3)):
            for when in {landed() for _ in range(pick.randint(1, 4))}:
                price = pick.choice([None, Decimal("0.00"), Decimal("12.50"), Decimal("99.99")])
                items.append((str(n + pick.choice([0, 0, 0, 100])), line, "p", "s", when, price, None, when))
    orders, items = orders + orders[:20], items + items[:20]
    tables = {name: spark.createDataFrame(rows, RAW[name]) for name, rows in (("order_headers", orders), ("order_items", items))}
    con = duckdb.connect()
    for name, rows in tables.items():
        con.register(name, rows.toArrow())
    got = revenue_restatements(tables["order_headers"], tables["order_items"])
    want = con.sql(sql.text("revenue_restatements")).fetchall()
    assert len(want) > 10
    assert_same_rows(got, want)


def test_running_total_over_many_ranges(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        rows = [(i, (i * 7919) % 101) for i in range(3000)]
        got = running_total(spark.createDataFrame(rows, "id int, amount int"), [F.desc("amount"), F.asc("id")], "amount").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    before, want = 0, set()
    for rank, (i, amount) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), 1):
        want.add((i, amount, rank, before, sum(a for _, a in rows)))
        before += amount
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_classes_at_the_bounds_and_without_revenue(spark):
    revenue = lambda *rows: spark.createDataFrame([(p, Decimal(r)) for p, r in rows], "product_id string, revenue decimal(18,2)")
    got = product_abc_classes(revenue(("a", 80), ("c", 15), ("d", 5), ("e", 0)))
    assert_same_rows(got.select("product_id", "rank", "class"), [("a", 1, "A"), ("c", 2, "B"), ("d", 3, "C"), ("e", 4, "C")])
    none = product_abc_classes(revenue(("b", 0), ("a", 0)))
    assert_same_rows(none, [("a", 1, Decimal(0), None, "C"), ("b", 2, Decimal(0), None, "C")])
    assert product_abc_classes(revenue()).count() == 0


def test_shares_of_large_counts_round_once(spark):
    pairs = [(1, 20_000), (1, 20_001), (2, 3), (0, 5), (7, 0), (10**25 + 1, 2 * 10**25), (49_999 * 10**18 - 1, 10**23)]
    table = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b in pairs], "a decimal(38,0), b decimal(38,0)")
    got = [r[0] for r in table.select(exact_share(F.col("a"), F.col("b"), 4)).collect()]
    assert got == [None if not b else Decimal((a * 20_000 + b) // (2 * b)) / 10_000 for a, b in pairs]


def test_affinity_of_few_baskets(spark):
    sets = spark.createDataFrame([(["a"], 2), (["a", "b"], 3), (["a", "b", "c"], 1)], "basket array<string>, orders long")
    want = [("a", "b", 4, 6, 4, Decimal("1.0")), ("a", "c", 1, 6, 1, Decimal("1.0")), ("b", "c", 1, 4, 1, Decimal("1.5"))]
    assert_same_rows(category_affinity(sets), want)


def test_words_of_any_script(spark):
    texts = [(1, "NÃO não, nao!\r\nCafé 2x"), (5, "não_éº ́x"), (1, ""), (None, "mute"), (2, None)]
    got = {r.word: (r.reviews, r.low_reviews) for r in complaint_words(spark.createDataFrame(texts, "review_score int, review_comment_message string")).collect()}
    assert got == {"não": (2, 1), "nao": (1, 1), "café": (1, 1), "x": (2, 1), "éº": (1, 0)}


def test_orphans_count_rows_and_values(spark):
    child = spark.createDataFrame([("a",), ("a",), ("b",), ("B",), (None,), ("",)], "k string")
    parent = spark.createDataFrame([("b",), ("b",), (None,)], "k string")
    assert tuple(orphans(child, "k", parent, "k").first()) == (4, 3)
    assert tuple(orphans(parent, "k", parent, "k").first()) == (0, 0)


def test_drops_match_columns_by_header(spark, tmp_path):
    """Reordered, extended and lacking files; one with a name that needs escaping and one without any rows."""
    columns = RAW["category_names"].names
    drops = {
        "plain.csv": f'{columns[0]},{columns[1]}\n"a, ""x""","A"\n"b",\n',
        "sub dir/turned=1 é.csv": f'﻿"{columns[1]}",{columns[0]}\n"C","c\nd"\n',
        "more.csv": f"{columns[0]},web,{columns[1]}\ne,7,E\n",
        "lacking.csv": f"{columns[0]},english\nf,F\n",
        "header.csv": ",".join(columns),
        "empty.csv": "",
    }
    for name, text in drops.items():
        (tmp_path / "drops" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "drops" / name).write_text(text, encoding="utf-8", newline="")
    store = TableStore(spark, str(tmp_path / "raw"))
    widths = F.length("product_category_name")
    report = take_in_drops(spark, str(tmp_path / "drops"), "category_names", store, widths)
    got = {r.file.rpartition("drops/")[2]: tuple(r)[1:] for r in report.collect()}
    assert got == {
        "plain.csv": (True, None, 2, 7), "sub dir/turned=1 é.csv": (True, None, 1, 3), "more.csv": (True, None, 1, 1),
        "lacking.csv": (False, columns[1], 0, None), "header.csv": (True, None, 0, None), "empty.csv": (False, ",".join(columns), 0, None),
    }
    assert_same_rows(store.read("category_names").select(columns), [('a, "x"', "A"), ("b", None), ("c\nd", "C"), ("e", "E")])

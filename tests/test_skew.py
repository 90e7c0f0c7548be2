"""Joins and aggregations with one key holding a third of all rows; the rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tillroll.operators.dedup import newest_version
from tillroll.operators.joins import left_join_split_right, salted_left_join


def _orders_and_lines(spark):
    orders = spark.createDataFrame(
        [("hot", "d1"), ("a", "d1"), ("b", "d2"), ("lonely", "d2"), (None, "d3")] + [(f"o{i}", "d3") for i in range(200)],
        "order_id string, day string",
    )
    lines = spark.range(6000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("o"), (F.col("id") % 200).cast("string"))).alias("order_id"),
        F.col("id").cast("int").alias("line"),
    ).unionByName(spark.createDataFrame([("a", 1), ("b", 1), (None, 7)], "order_id string, line int"))
    return orders, lines


def test_split_right_left_join_equals_left_join(spark):
    orders, lines = _orders_and_lines(spark)
    assert_same_rows(left_join_split_right(orders, lines, "order_id"), orders.join(lines, "order_id", "left"))


def test_hot_order_is_split_across_tasks(spark):
    orders, lines = _orders_and_lines(spark)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = left_join_split_right(orders.repartition(4), lines.repartition(4), "order_id")
        joined.write.format("noop").mode("overwrite").save()
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k in settings:
            spark.conf.unset(k)
    assert "skew=true" in plan, plan


def test_salted_lookup_equals_plain_lookup(spark):
    # Made-up lines where one seller holds a third of the rows; one seller key repeats in the dimension.
    lines = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("s_hot")).otherwise(F.concat(F.lit("s"), (F.col("id") % 50).cast("string"))).alias("seller_id"),
        F.col("id").alias("line"),
    ).unionByName(spark.createDataFrame([(None, 99999)], "seller_id string, line bigint"))
    sellers = spark.createDataFrame([("s_hot", "SP"), ("s1", "RJ"), ("s1", "rj "), ("s2", "MG")], "seller_id string, state string")
    assert_same_rows(salted_left_join(lines, sellers, "seller_id", salts=8), lines.join(sellers, "seller_id", "left"))


def test_newest_version_with_a_hot_key(spark):
    rows = spark.range(9000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"),
        F.col("id").alias("ingested_at"),
        (F.col("id") * 7 % 11).alias("v"),
    )
    got = newest_version(rows, ["k"]).where(F.col("k") == "hot").collect()
    assert len(got) == 1 and got[0].ingested_at == 8997

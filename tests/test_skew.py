"""Results stay exact, and hot keys spread over tasks, when one product holds a third of the
lines and one customer a third of the orders, with every join planned as a shuffle join."""

from __future__ import annotations

import tempfile

import pytest
from compare import assert_same, duck, rows
from pyspark.sql import functions as F
from skewed import write_skewed_warehouse

from shoplake.operators.joins import hot_keys, possibly_in, salted_join
from shoplake.plans import facts, inventory
from shoplake.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def skewed(spark):
    folder = tempfile.mkdtemp(prefix="skewed-")
    write_skewed_warehouse(spark, folder)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield folder
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_facts_exact_under_skew(spark, skewed):
    wh = Warehouse.load(spark, skewed)
    assert_same(facts.order_line_facts(wh), duck(skewed), facts.ORDER_LINE_FACTS_SQL)


def test_fold_exact_under_skew(spark, skewed):
    wh = Warehouse.load(spark, skewed)
    con = duck(skewed)
    lines = con.sql(
        """SELECT p.inventory_id, oi.quantity FROM order_items oi
           JOIN products p ON oi.product_id = p.product_id
           LEFT JOIN shop_orders o ON oi.order_id = o.order_id
           ORDER BY o.order_date NULLS LAST, oi.order_item_id"""
    ).fetchall()
    level = dict(con.sql("SELECT inventory_id, stock_quantity FROM inventory").fetchall())
    for inv, q in lines:
        if inv in level:
            level[inv] = max(0, level[inv] - q)
    assert {r[0]: r[1] for r in inventory.apply_inventory(wh).collect()} == level


def test_hot_product_is_spread_over_tasks(spark, skewed):
    wh = Warehouse.load(spark, skewed)
    hot = hot_keys(wh.order_items, "product_id", fraction=0.2)
    salts = {r.product_id: r._salts for r in hot.collect()}
    assert "p0" in salts and salts["p0"] >= 2
    joined = salted_join(
        wh.order_items, wh.products.select("product_id", "product_name"), "product_id", hot
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = joined.where("product_id = 'p0'").groupBy(F.spark_partition_id().alias("p")).count()
        per_task = tasks.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    total = sum(r["count"] for r in per_task)
    assert total == wh.order_items.where("product_id = 'p0'").count()
    assert len(per_task) >= 2 and max(r["count"] for r in per_task) < 0.8 * total


def test_many_hot_keys_and_nulls_are_spread(spark, skewed):
    # Made-up rows: 1,200 keys above the share of 2,000 tasks, and as many rows without a key.
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2000")
    try:
        keys = F.when(F.col("id") % 2 == 0, F.col("id") / 2 % 1200).cast("int")
        big = spark.range(240_000).select(keys.alias("k"), "id")
        small = spark.range(1200).select(F.col("id").cast("int").alias("k"), (F.col("id") * 3).alias("v"))
        hot = hot_keys(big, "k", fraction=1.0)
        assert hot.where("k is not null").count() == hot.count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    joined = salted_join(big, small, "k", hot, "left")
    assert joined.count() == 240_000
    assert joined.where("k is not null and v <> 3 * k").count() == 0
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        per_task = [r["count"] for r in joined.withColumn("p", F.spark_partition_id()).where("k is null").groupBy("p").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(per_task) == 120_000 and max(per_task) < 60_000


def test_rows_are_picked_by_many_keys_without_shuffling_them(spark):
    # Made-up keys, more than fit a broadcast of their own; every third stored row has one of them.
    keys = spark.range(1_200_000).select(F.when(F.col("id") > 0, F.concat(F.lit("key-"), F.col("id") * 3)).alias("k"))
    rows = spark.range(3_600_000).select(F.when(F.col("id") > 0, F.concat(F.lit("key-"), "id")).alias("k"), "id")
    marked = possibly_in(rows, keys, "k")
    wanted = F.col("id") % 3 == 0
    missed, others, total = marked.agg(F.count_if(wanted & ~F.col("_possible")), F.count_if(~wanted & F.col("_possible")), F.count("*")).first()
    assert (missed, total) == (0, 3_600_000) and others < 0.05 * total
    assert possibly_in(rows.limit(10), keys.limit(0), "k").where("_possible").isEmpty()

    plan = marked._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

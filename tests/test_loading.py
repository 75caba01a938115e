"""Overlapping exports against a loop over single order lines, and published reports against the jobs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from calculated import Shop
from compare import rows, spark_rows
from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.plans.loading import GROWING, _new_rows, create_store, load_sales, stock_levels, stored_sales
from shoplake.plans.publishing import PUBLISHED, publish_reports
from shoplake.settings import ensure_checkpoint_dir, run_folder
from shoplake.sources.warehouse import Warehouse

STORE = "store_test"


@pytest.fixture
def wh(spark, data_dir):
    return Warehouse.load(spark, f"{data_dir}/odd")


@pytest.fixture
def part(spark, wh):
    """Stores about half of the rows, once each, and returns the ids of the stored order lines."""
    half = {s.name: wh.table(s.name).where(F.crc32(s.key) % 2 == 0).dropDuplicates([s.key]) for s in GROWING}
    create_store(spark, wh.with_tables(**half), run_folder(spark, "store_test"), STORE)
    return {r.order_item_id for r in half["order_items"].collect()}


def levels_after(shop: Shop, stored: set) -> tuple[dict, dict]:
    """{stock row: level} after the lines that aren't stored, and {stock row: [lines, units]}."""
    products, orders = shop.by("products", "product_id"), shop.by("shop_orders", "order_id")
    level, reached = {r["inventory_id"]: r["stock_quantity"] for r in shop.inventory}, defaultdict(lambda: [0, 0])
    new = {r["order_item_id"]: r for r in shop.order_items if r["order_item_id"] not in stored}
    dated = [((orders.get(r["order_id"]) or {}).get("order_date") or dt.date.max, k, r) for k, r in new.items()]
    for _, _, line in sorted(dated, key=lambda d: d[:2]):
        row = (products.get(line["product_id"]) or {}).get("inventory_id")
        if row in level:
            level[row] = max(0, level[row] - line["quantity"])
            reached[row][0] += 1
            reached[row][1] += line["quantity"]
    return level, reached


def test_an_export_adds_what_is_new_once(spark, wh, part, data_dir):
    level, reached = levels_after(Shop.load(f"{data_dir}/odd"), part)
    export = {s.name: wh.table(s.name) for s in GROWING}
    first, again = run_folder(spark, "load_test"), run_folder(spark, "load_test")
    assert spark_rows(load_sales(spark, wh, export, first, STORE)) == rows([(k, *v, level[k]) for k, v in reached.items()])
    assert load_sales(spark, wh, export, again, STORE).isEmpty()
    assert spark_rows(stored_sales(spark, wh, STORE).inventory) == rows(level.items())
    for spec in GROWING:
        assert spark_rows(stored_sales(spark, wh, STORE).table(spec.name).select(spec.key)) == spark_rows(wh.table(spec.name).select(spec.key).distinct())
    for r in spark.read.parquet(f"{first}/report").collect():
        assert r.exported == wh.table(r.table_name).count() and 0 < r.known < r.exported and r.added > 0
    assert all(r.known == r.exported and r.added == 0 for r in spark.read.parquet(f"{again}/report").collect())


def test_stored_keys_are_read_once_for_new_rows_and_counts(spark):
    ensure_checkpoint_dir(spark)
    read = spark.sparkContext.accumulator(0)
    passed = F.udf(lambda key: read.add(1) or key).asNondeterministic()
    stored = spark.createDataFrame([("a",), ("b",), (None,)], "id string").select(passed("id").alias("id"))
    exported = spark.createDataFrame([("b", 1), ("b", 2), ("c", 3), ("c", 3), (None, 4), (None, 4)], "id string, n int")
    new, counts = _new_rows(exported, stored, "id")
    assert spark_rows(new) == rows([("c", 3), (None, 4)]) and tuple(counts.first()) == (6, 2)
    assert read.value == 3


def test_a_load_that_broke_off_changes_no_level(spark, wh, part):
    before, export = spark_rows(stock_levels(spark, STORE)), {s.name: wh.table(s.name) for s in GROWING}
    load_sales(spark, wh, export, run_folder(spark, "load_test"), STORE)
    after = spark_rows(stock_levels(spark, STORE))
    # Without its order lines, the last thing a load adds, it is as if it had stopped there.
    load = next(r.load for r in spark.table(f"{STORE}.order_items").select("load").distinct().collect() if r.load != "first")
    spark.sql(f"ALTER TABLE {STORE}.order_items DROP PARTITION (load='{load}')")
    assert spark_rows(stock_levels(spark, STORE)) == before != after
    load_sales(spark, wh, export, run_folder(spark, "load_test"), STORE)
    assert spark_rows(stock_levels(spark, STORE)) == after


def test_small_loads_rewrite_only_the_stock_they_change(spark, wh, part):
    line = wh.order_items.join(wh.products.join(wh.inventory, "inventory_id").select("product_id"), "product_id").limit(1)
    export = {s.name: wh.table(s.name).limit(0) for s in GROWING} | {"order_items": line.withColumn("order_item_id", F.lit("new"))}
    folder = run_folder(spark, "load_test")
    assert load_sales(spark, wh, export, folder, STORE).count() == 1
    assert spark.read.parquet(f"{folder}/inventory").select("part").distinct().count() == 1
    assert stock_levels(spark, STORE).count() == wh.inventory.count()


def test_reports_share_the_totals_of_the_order_lines(spark, wh):
    read = spark.sparkContext.accumulator(0)
    passed = F.udf(lambda price: read.add(1) or price, "decimal(18,2)")
    lines = wh.order_items.withColumn("price", passed("price"))
    publish_reports(spark, wh.with_tables(order_items=lines), run_folder(spark, "publish_test"), "reports_test")
    assert 0 < read.value <= 5 * wh.order_items.count()
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_published_reports_equal_the_jobs_and_replace_earlier_ones(spark, wh, data_dir):
    earlier = wh.with_tables(order_items=wh.order_items.limit(0), shop_orders=wh.shop_orders.limit(0))
    publish_reports(spark, earlier, run_folder(spark, "publish_test"), "reports_test")
    counts = {r.report_name: r.row_count for r in publish_reports(spark, wh, run_folder(spark, "publish_test"), "reports_test").collect()}
    assert set(counts) == {report.__name__ for report in PUBLISHED} and len(counts) == 15
    for name, n in counts.items():
        expected, stored = getattr(jobs, name)(spark, f"{data_dir}/odd"), spark.table(f"reports_test.{name}")
        assert stored.columns == expected.columns and spark_rows(stored) == spark_rows(expected) and stored.count() == n

"""Tables stored by order: the same reports, without moving rows for joins and with only the wanted year read."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

import pytest
from compare import assert_same, duck, spark_rows
from pyspark.sql import functions as F

from shoplake.plans import facts, ingest
from shoplake.plans.layout import YEAR, rows_by_year, store_by_order
from shoplake.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return Warehouse.load(spark, f"{data_dir}/odd")


@pytest.fixture(scope="module")
def stored(spark, wh):
    return store_by_order(spark, wh, tempfile.mkdtemp(prefix="layout-") + "/tables", "layout_test")


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_all_rows_are_stored(wh, stored):
    for name in ("shop_orders", "order_items", "shipments"):
        assert spark_rows(stored.table(name).drop(YEAR)) == spark_rows(wh.table(name))
    counts = rows_by_year(stored).groupBy("table_name").agg(F.sum("row_count").alias("n")).collect()
    assert {r.table_name: r.n for r in counts} == {n: wh.table(n).count() for n in ("shop_orders", "order_items", "shipments")}


def test_small_inserts_leave_stored_keys_where_they_are(spark, wh, no_broadcast):
    known = wh.couriers.first()
    rows = spark.createDataFrame([(known.courier_id, "Again"), ("new-1", "New"), ("new-1", "Twice"), (None, "Made")], "courier_id string, courier_name string")
    out = tempfile.mkdtemp(prefix="insert-") + "/run"
    added = ingest.insert_rows(spark, wh, "couriers", rows, out)
    assert added.count() == 2 and {r.courier_name for r in added.collect()} >= {"Made"}
    assert {r.reason for r in spark.read.parquet(f"{out}/_rejected").collect()} == {ingest.DUPLICATE_KEY}


def test_cube_adds_up(wh, data_dir):
    cube = facts.sales_cube(wh)
    assert_same(cube, duck(f"{data_dir}/odd"), facts.SALES_CUBE_SQL)

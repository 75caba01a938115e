"""Loading, clustering, courier registration and bulk onboarding."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from compare import assert_same, duck
from pyspark.sql import functions as F

from shoplake.plans import ingest
from shoplake.sources.tables import PRODUCT_REQUESTS_SCHEMA, SPECS, WAREHOUSE_TABLES
from shoplake.sources.warehouse import Warehouse, read_customer_requests, read_order_requests


def test_load_warehouse_round_trip(spark, data_dir):
    root = f"{data_dir}/odd"
    out = tempfile.mkdtemp(prefix="load-")
    counts = {r.table_name: r.row_count for r in ingest.load_warehouse(spark, root, f"{out}/a", "shop_test").collect()}
    wh = Warehouse.load(spark, root)
    for spec in WAREHOUSE_TABLES:
        assert counts[spec.name] == wh.table(spec.name).count()
        stored = spark.table(f"shop_test.{spec.name}")
        assert stored.schema == spec.schema
        assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, wh.table(spec.name).collect()), key=repr)
    again = {r.table_name: r.row_count for r in ingest.load_warehouse(spark, root, f"{out}/b", "shop_test").collect()}
    assert again == counts


def test_cluster_tables_keeps_rows_in_key_order(spark, data_dir):
    wh = Warehouse.load(spark, f"{data_dir}/odd")
    out = tempfile.mkdtemp(prefix="cluster-")
    counts = {r.table_name: r.row_count for r in ingest.cluster_tables(spark, wh, out).collect()}
    assert set(counts) == {s.name for s in WAREHOUSE_TABLES if s.sort_keys}
    for name, n in counts.items():
        spec = SPECS[name]
        assert n == wh.table(name).count()
        stored = spark.read.parquet(f"{out}/{name}")
        # Files hold disjoint, ordered ranges: within each file rows are sorted by the keys.
        per_file = stored.withColumn("_f", F.input_file_name())
        ordered = per_file.groupBy("_f").agg(F.collect_list(F.struct(*spec.sort_keys)).alias("rows")).collect()
        for r in ordered:
            keys = [tuple(x) for x in r.rows]
            assert keys == sorted(keys, key=lambda t: tuple((v is not None, v) for v in t))


def test_register_couriers_is_idempotent(spark, data_dir):
    root = f"{data_dir}/odd"
    wh, rq = Warehouse.load(spark, root), read_order_requests(spark, root)
    out = tempfile.mkdtemp(prefix="couriers-")
    added = ingest.register_couriers(spark, wh, rq, f"{out}/first")
    names = {r.courier_name for r in added.collect()}
    con = duck(root)
    expected = {r[0] for r in con.sql(ingest.REGISTER_COURIERS_SQL).fetchall()}
    assert names == expected
    ids = [r.courier_id for r in spark.read.parquet(f"{out}/first/couriers").collect()]
    assert len(ids) == len(set(ids))
    grown = wh.with_appended(couriers=added)
    assert ingest.new_couriers(grown, rq).count() == 0


def test_add_customers(spark, data_dir):
    root = f"{data_dir}/odd"
    out = tempfile.mkdtemp(prefix="customers-")
    got = ingest.add_customers(spark, read_customer_requests(spark, root), "b1", f"{out}/run")
    assert_same(got, duck(root), ingest.ADD_CUSTOMERS_SQL)
    accepted = got.where("status = 'accepted'").count()
    customers = spark.read.parquet(f"{out}/run/customers")
    addresses = spark.read.parquet(f"{out}/run/customers_address")
    assert customers.count() == accepted == addresses.count()
    assert customers.join(addresses, "address_id").count() == accepted
    rejects = spark.read.parquet(f"{out}/run/rejects").count()
    assert rejects + accepted == got.count()


def test_add_products_adds_four_linked_rows(spark):
    # Two requests in the same category get two category records.
    rows = [
        (1, "Drill", "Tools", Decimal("50.00"), 4, "spring", 10, dt.datetime(2024, 12, 31, 23, 59, 59)),
        (2, "Level", "Tools", Decimal("12.50"), 0, None, None, None),
        (3, None, "Tools", Decimal("1.00"), 1, None, 0, None),
        (4, "y" * 101, "Tools", Decimal("1.00"), 1, None, 0, None),
    ]
    requests = spark.createDataFrame(rows, PRODUCT_REQUESTS_SCHEMA)
    out = tempfile.mkdtemp(prefix="products-")
    stored = ingest.add_products(spark, requests, "b1", f"{out}/run")
    got = sorted(map(tuple, stored.collect()), key=repr)
    assert got == sorted(
        [
            ("Drill", "Tools", Decimal("50.00"), 4, "spring", 10, dt.datetime(2024, 12, 31, 23, 59, 59)),
            ("Level", "Tools", Decimal("12.50"), 0, None, None, None),
        ],
        key=repr,
    )
    assert spark.read.parquet(f"{out}/run/categories").count() == 2
    reasons = {r.request_id: r.reason for r in spark.read.parquet(f"{out}/run/rejects").collect()}
    assert reasons == {3: "null_value", 4: "too_long"}
    again = ingest.add_products(spark, requests, "b1", f"{out}/retry")
    first_keys = sorted(r[0] for r in spark.read.parquet(f"{out}/run/products").select("product_id").collect())
    second_keys = sorted(r[0] for r in spark.read.parquet(f"{out}/retry/products").select("product_id").collect())
    assert first_keys == second_keys and again.count() == 2


def test_insert_rows_fills_missing_columns_and_keys(spark, data_dir):
    wh = Warehouse.load(spark, f"{data_dir}/sf0.001")
    out = tempfile.mkdtemp(prefix="insert-")
    # Three couriers by name only, as a plain multi-row insert would add them; one is too long.
    rows = spark.createDataFrame([("Harbour Post",), ("Quick Van",), ("T" * 51,)], "courier_name string")
    added = ingest.insert_rows(spark, wh, "couriers", rows, f"{out}/run")
    got = {r.courier_name: r.courier_id for r in added.collect()}
    assert set(got) == {"Harbour Post", "Quick Van"} and all(len(k) == 36 for k in got.values())
    assert wh.with_appended(couriers=added).couriers.count() == wh.couriers.count() + 2
    twice = spark.createDataFrame([("k1", "One"), ("k1", "Two")], "courier_id string, courier_name string")
    assert ingest.insert_rows(spark, wh, "couriers", twice, f"{out}/twice").count() == 1
    assert [r.reason for r in spark.read.parquet(f"{out}/run/_rejected").collect()] == ["too_long"]
    keyed = spark.createDataFrame([(7, "Keyed")], "request_id bigint, courier_name string")
    first = ingest.insert_rows(spark, wh, "couriers", keyed, f"{out}/k1", batch_id="b").first()
    second = ingest.insert_rows(spark, wh, "couriers", keyed, f"{out}/k2", batch_id="b").first()
    assert first == second


def test_inserted_order_lines_lower_stock(spark):
    from golden import golden_warehouse

    wh = golden_warehouse(spark)
    out = tempfile.mkdtemp(prefix="lines-")
    # Made-up lines for the test: 4 hammers on order 2, then 3 hoses with no order.
    rows = spark.createDataFrame(
        [("n1", "2", "1", 4, Decimal("40.00")), ("n2", None, "3", 3, Decimal("75.00"))],
        "order_item_id string, order_id string, product_id string, quantity int, price decimal(18,2)",
    )
    added = ingest.insert_rows(spark, wh, "order_items", rows, f"{out}/run")
    assert added.count() == 2
    stock = {r.inventory_id: r.stock_quantity for r in spark.read.parquet(f"{out}/run/inventory").collect()}
    assert stock == {"1": 1, "2": 0, "3": 5, "4": 3, "5": 10, "6": 0, "7": 2}

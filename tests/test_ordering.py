"""Order placement: lookups, pricing, rejects, writes and stock."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from compare import assert_same, duck
from golden import golden_warehouse
from pyspark.sql import functions as F

from shoplake.functions.money import line_total
from shoplake.plans import ordering as O
from shoplake.sources.tables import ORDER_REQUESTS_SCHEMA
from shoplake.sources.warehouse import Warehouse, read_order_requests

DAY = dt.date(2024, 6, 1)
SHIP = dt.date(2024, 6, 3)
T0 = dt.datetime(2024, 6, 1, 9)

# Made-up requests for the test: (request_id, customer, product, courier, quantity)
BATCH = [
    (1, "Ada", "Saw", "Swift", 2),
    (2, "Ada", "Hammer", "Swift", 2),
    (3, "Nobody", "Hammer", "Nowhere", 4),
    (4, "Ada", "Hose", "Swift", 3),
    (5, "Ben", "Hose", "Swift", 1),
    (6, "Ada", "Pen", "Swift", 1),
    (7, "Ada", "Ghost", "Swift", 1),
    (8, "Ada", "Rope", "Swift", 1),
    (9, "Ada", "Hose", "Swift", None),
    (10, "Ada", "Hose", "Swift", 1),
]

OUTCOMES = {
    1: "accepted",
    2: "accepted",
    3: "accepted",
    4: "accepted",
    5: "ambiguous_customer",
    6: "ambiguous_product",
    7: "unknown_product",
    8: "missing_discount",
    9: "constraint_violation",
    10: "constraint_violation",
}


@pytest.fixture(scope="module")
def golden(spark):
    return golden_warehouse(spark)


@pytest.fixture(scope="module")
def requests(spark):
    rows = [
        (rid, c, p, k, DAY, SHIP, "x" * 51 if rid == 10 else "Pending", q, T0) for rid, c, p, k, q in BATCH
    ]
    return spark.createDataFrame(rows, ORDER_REQUESTS_SCHEMA)


def test_outcomes(golden, requests):
    got = {r.request_id: r.outcome for r in O.assess(golden, requests).collect()}
    assert got == OUTCOMES


def test_prices_and_lookups(golden, requests):
    got = {r.request_id: r for r in O.price(O.resolve(golden, requests)).collect()}
    assert got[1].line_total == Decimal("30.00")  # expired discounts still apply
    assert got[2].line_total == Decimal("20.00")
    assert got[3].line_total == Decimal("40.00")
    assert got[3].customer_id is None and got[3].courier_id is None
    assert got[4].line_total == Decimal("75.00")
    assert got[5].customer_matches == 2 and got[6].product_matches == 2
    assert got[8].discount_percent is None


def test_half_cents_round_away_from_zero(spark):
    df = spark.createDataFrame(
        [(1, Decimal("0.05"), 50), (-1, Decimal("0.05"), 50), (3, Decimal("1.00"), None)],
        "q int, price decimal(18,2), pct int",
    )
    got = [r[0] for r in df.select(line_total(F.col("q"), F.col("price"), F.col("pct"))).collect()]
    assert got == [Decimal("0.03"), Decimal("-0.03"), None]


def test_overflowing_line_is_null(spark):
    df = spark.createDataFrame([(2_000_000_000, Decimal("99999999.99"), 0)], "q int, price decimal(18,2), pct int")
    assert df.select(line_total(F.col("q"), F.col("price"), F.col("pct"))).first()[0] is None


def test_place_orders_writes_and_stock(spark, golden, requests):
    out = tempfile.mkdtemp(prefix="place-")
    placed = O.place_orders(spark, golden, requests, "batch-1", f"{out}/run")
    rows = {r.request_id: r for r in placed.collect()}
    assert set(rows) == {1, 2, 3, 4}
    keys = [getattr(r, k) for r in rows.values() for k in ("order_id", "shipment_id", "order_item_id", "tracking_number")]
    assert len(set(keys)) == len(keys) and all(len(k) == 36 for k in keys)
    assert spark.read.parquet(f"{out}/run/shop_orders").count() == 4
    assert spark.read.parquet(f"{out}/run/shipments").count() == 4
    assert spark.read.parquet(f"{out}/run/order_items").count() == 4
    rejects = {r.request_id: r.reason for r in spark.read.parquet(f"{out}/run/rejects").collect()}
    assert rejects == {k: v for k, v in OUTCOMES.items() if v != "accepted"}
    stock = {r.inventory_id: r.stock_quantity for r in spark.read.parquet(f"{out}/run/inventory").collect()}
    assert stock == {"1": 0, "2": 0, "3": 5, "4": 3, "5": 10, "6": 0, "7": 2}

    again = O.place_orders(spark, golden, requests, "batch-1", f"{out}/retry")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, placed.collect()))


def test_stock_after_requests_applies_in_request_order(spark, golden):
    rows = [
        (1, "Ada", "Hammer", "Swift", DAY, SHIP, "Pending", 8, T0),
        (2, "Ada", "Hammer", "Swift", DAY, SHIP, "Pending", -2, T0),
    ]
    stock = O.stock_after_requests(golden, spark.createDataFrame(rows, ORDER_REQUESTS_SCHEMA))
    assert {r.inventory_id: r.stock_quantity for r in stock.collect()}["1"] == 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_request_queries_match_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    wh, rq, con = Warehouse.load(spark, root), read_order_requests(spark, root), duck(root)
    assert_same(O.resolve_order_requests(wh, rq), con, O.RESOLVE_ORDER_REQUESTS_SQL)
    assert_same(O.price_order_requests(wh, rq), con, O.PRICE_ORDER_REQUESTS_SQL)
    assert_same(O.order_request_rejects(wh, rq), con, O.ORDER_REQUEST_REJECTS_SQL)
    assert_same(O.reject_reason_summary(wh, rq), con, O.REJECT_REASON_SUMMARY_SQL)
    assert_same(O.product_revenue_after_requests(wh, rq), con, O.PRODUCT_REVENUE_AFTER_REQUESTS_SQL)


def test_accepted_plus_rejected_is_everything(spark, data_dir):
    root = f"{data_dir}/odd"
    wh, rq = Warehouse.load(spark, root), read_order_requests(spark, root)
    assessed = O.assess(wh, rq)
    assert assessed.count() == rq.count()
    assert assessed.select("request_id").distinct().count() == rq.count()


def test_splitting_a_batch_changes_no_stock(spark, data_dir):
    # Placing the requests in two batches, the second starting from the first's stock,
    # ends with the same stock as placing them all at once.
    root = f"{data_dir}/odd"
    wh, rq = Warehouse.load(spark, root), read_order_requests(spark, root)
    whole = {r.inventory_id: r.stock_quantity for r in O.stock_after_requests(wh, rq).collect()}
    cut = rq.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY request_id)")).first()[0]
    first = O.stock_after_requests(wh, rq.where(F.col("request_id") <= cut))
    second = O.stock_after_requests(wh.with_tables(inventory=first), rq.where(F.col("request_id") > cut))
    assert {r.inventory_id: r.stock_quantity for r in second.collect()} == whole


def test_placed_rows_and_stock_match_sql_and_a_loop(spark, data_dir):
    root = f"{data_dir}/odd"
    wh, rq, con = Warehouse.load(spark, root), read_order_requests(spark, root), duck(root)
    out = tempfile.mkdtemp(prefix="placed-")
    placed = O.place_orders(spark, wh, rq, "odd-batch", f"{out}/run")
    values = placed.select(
        "request_id", "customer_id", "courier_id", "product_id", "order_date", "shipment_date", "status",
        "quantity", "line_total",
    )
    assert_same(
        values,
        con,
        O.ASSESSED_REQUESTS_CTE
        + """SELECT request_id, customer_id, courier_id, product_id, order_date, shipment_date, status,
                    quantity, line_total FROM assessed WHERE outcome = 'accepted'""",
    )
    accepted = con.sql(
        O.ASSESSED_REQUESTS_CTE
        + """SELECT p.inventory_id, a.quantity FROM assessed a JOIN products p ON a.product_id = p.product_id
             WHERE a.outcome = 'accepted' ORDER BY a.request_id"""
    ).fetchall()
    level = dict(con.sql("SELECT inventory_id, stock_quantity FROM inventory").fetchall())
    for inv, q in accepted:
        if inv in level:
            level[inv] = max(0, level[inv] - q)
    stored = {r.inventory_id: r.stock_quantity for r in spark.read.parquet(f"{out}/run/inventory").collect()}
    assert stored == level



def test_collation_matches_names_ignoring_case_and_trailing_spaces(spark, golden):
    rows = [(1, "ada ", "HAMMER", "swift", DAY, SHIP, "Pending", 1, T0)]
    requests = spark.createDataFrame(rows, ORDER_REQUESTS_SCHEMA)
    exact = O.resolve_order_requests(golden, requests).first()
    assert (exact.customer_matches, exact.product_matches, exact.courier_matches) == (0, 0, 0)
    loose = O.resolve_order_requests(golden, requests, collation="UTF8_LCASE_RTRIM").first()
    assert (loose.customer_id, loose.product_id, loose.courier_id) == ("1", "1", "1")
    assert loose.unit_price == Decimal("10.00")

"""Cancellations, replenishments and the stock ledger against a loop over single movements."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from calculated import Shop
from compare import rows, spark_rows

from shoplake import jobs
from shoplake.plans import cancelling, ordering
from shoplake.settings import run_folder
from shoplake.sources.warehouse import Warehouse, read_feed
from shoplake.streaming.restock import restock_rejects


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(data_dir, request):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def placed(spark, root):
    """{request_id: assessed order request}"""
    found = ordering.assess(Warehouse.load(spark, root), read_feed(spark, root, "order_requests"))
    return {r.request_id: r for r in found.collect()}


def feed(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def cancellations(root, placed):
    """{request_id: (status, order)}"""
    seen, out = set(), {}
    for c in sorted(feed(root, "cancel_requests"), key=lambda c: (c["received_at"], c["request_id"])):
        order = placed.get(c["order_request_id"])
        if order is None:
            status = "unknown_order"
        elif order.outcome != "accepted":
            status = "not_placed"
        else:
            status = "already_cancelled" if c["order_request_id"] in seen else "accepted"
        seen.add(c["order_request_id"])
        out[c["request_id"]] = status, order, c["received_at"]
    return out


def test_cancelled_orders_are_refunded_once(spark, root, placed):
    expected = [
        (k, status, order.quantity if status == "accepted" else None, order.line_total if status == "accepted" else None)
        for k, (status, order, _) in cancellations(root, placed).items()
    ]
    assert spark_rows(jobs.cancel_orders(spark, root)) == rows(expected)


def test_very_large_orders_of_one_product_can_be_cancelled(spark, tiny_dir):
    stock = spark.createDataFrame([("row", 7), ("other", 3)], "inventory_id string, stock_quantity int")
    order = "accepted", "order", "product", "row", 2_000_000_000, Decimal("5.00")
    placed = spark.createDataFrame(
        [(1, *order), (2, *order)],
        "request_id long, outcome string, order_id string, product_id string, inventory_id string, quantity int, line_total decimal(18,2)",
    )
    at = dt.datetime(2026, 1, 1)
    cancels = spark.createDataFrame([(11, 1, at), (12, 2, at)], "request_id long, order_request_id long, received_at timestamp_ntz")
    folder = run_folder(spark, "cancel_test")
    found = cancelling.cancel_orders(spark, Warehouse.load(spark, tiny_dir).with_tables(inventory=stock), cancels, placed, "batch", folder)
    assert spark_rows(found) == rows([(n, "accepted", *order[-2:]) for n in (11, 12)])
    assert spark_rows(spark.read.parquet(f"{folder}/inventory")) == rows([("row", 4_000_000_007), ("other", 3)])


def test_restocked_levels_and_rejects(spark, root):
    stock, added, rejected = Shop.load(root).by("inventory", "inventory_id"), {}, set()
    for r in feed(root, "stock_requests"):
        if r["inventory_id"] in stock and (r["quantity"] or 0) > 0:
            added[r["inventory_id"]] = added.get(r["inventory_id"], 0) + r["quantity"]
        else:
            rejected.add(r["request_id"])
    expected = rows([(k, n, stock[k]["stock_quantity"] + n) for k, n in added.items()])
    folder = run_folder(spark, "restock")
    assert spark_rows(jobs.restock_requests(spark, root, folder)) == expected
    assert spark_rows(jobs.restock_requests(spark, root, folder)) == expected  # nothing counts twice
    assert {r.request_id for r in restock_rejects(spark, folder).collect()} == rejected


def test_ledger_chains_every_movement(spark, root, placed):
    moves = [("order", k, r.inventory_id, r.received_at, -r.quantity) for k, r in placed.items() if r.outcome == "accepted"]
    moves += [("cancel", k, o.inventory_id, at, o.quantity) for k, (s, o, at) in cancellations(root, placed).items() if s == "accepted"]
    moves += [("restock", r["request_id"], r["inventory_id"], r["received_at"], r["quantity"]) for r in feed(root, "stock_requests") if (r["quantity"] or 0) > 0]
    level, expected = {r["inventory_id"]: r["stock_quantity"] for r in Shop.load(root).inventory}, []
    for kind, request, key, at, change in sorted(moves, key=lambda m: (m[3], m[0], m[1])):
        if key in level:
            before, level[key] = level[key], max(0, level[key] + change)
            expected.append((kind, request, key, at, change, before, level[key]))
    assert spark_rows(jobs.stock_ledger(spark, root)) == rows(expected)


def test_feeds_extend_the_warehouse(spark, root):
    found = {r.customer_name: r for r in jobs.process_request_feeds(spark, root).collect()}
    shop = Shop.load(root)
    assert {c["customer_name"] for c in shop.customers} <= set(found)
    known = shop.by("customers", "customer_id")
    old = sum(o["customer_id"] in known for o in shop.shop_orders)
    assert sum(r.total_order for r in found.values()) > old

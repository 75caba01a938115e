"""The ordered stock fold against a one-line-at-a-time loop."""

from __future__ import annotations

import random

import pytest
from compare import duck
from shoplake.plans import inventory as I
from shoplake.sources.warehouse import Warehouse


def sequential(opening: dict, moves: list[tuple]) -> dict:
    level = dict(opening)
    for key, _, q in sorted(moves, key=lambda m: (m[0], m[1])):
        if key in level:
            level[key] = max(0, level[key] - q)
    return level


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_inventory_equals_loop(spark, data_dir, folder):
    wh = Warehouse.load(spark, f"{data_dir}/{folder}")
    con = duck(f"{data_dir}/{folder}")
    lines = con.sql(
        """SELECT p.inventory_id, o.order_date, oi.order_item_id, oi.quantity
           FROM order_items oi JOIN products p ON oi.product_id = p.product_id
           LEFT JOIN shop_orders o ON oi.order_id = o.order_id
           ORDER BY o.order_date NULLS LAST, oi.order_item_id"""
    ).fetchall()
    level = dict(con.sql("SELECT inventory_id, stock_quantity FROM inventory").fetchall())
    for inv, _, _, q in lines:
        if inv in level:
            level[inv] = max(0, level[inv] - q)
    got = dict((r[0], r[1]) for r in I.apply_inventory(wh).collect())
    assert got == level


def test_returns_first_order_is_a_valid_sequence():
    # The streaming level formula equals the loop run with returns (least negative first) first.
    rng = random.Random(7)
    for _ in range(500):
        opening = rng.randint(0, 30)
        qs = [rng.randint(-6, 10) for _ in range(rng.randint(1, 12))]
        ordered = sorted([q for q in qs if q < 0], reverse=True) + [q for q in qs if q >= 0]
        level = opening
        for q in ordered:
            level = max(0, level - q)
        total = sum(qs)
        negatives = [q for q in qs if q < 0]
        peak = max(max(negatives), total) if negatives else total
        assert max(opening, peak) - total == level


def test_oversold_rows(spark, data_dir):
    folder = f"{data_dir}/odd"
    from compare import assert_same

    assert_same(I.oversold_stock_rows(Warehouse.load(spark, folder)), duck(folder), I.OVERSOLD_STOCK_ROWS_SQL)


def test_after_orders_reports_use_new_levels(spark, data_dir):
    wh = Warehouse.load(spark, f"{data_dir}/sf0.001")
    snapshot = I.apply_inventory(wh)
    zero_rows = {r[0] for r in snapshot.where("stock_quantity = 0").collect()}
    products = {r.product_id: r for r in wh.products.collect()}
    expected = sorted(p.product_name for p in products.values() if p.inventory_id in zero_rows)
    got = sorted(r.product_name for r in I.out_of_stock_after_orders(wh, snapshot).collect())
    assert got == expected

"""A small hand-made warehouse with every awkward case the reports must handle.

Small integers stand in for UUID keys. It covers namesakes (two 'Pen'
products, two 'Ben' customers, two 'Tools' categories), a product without a
category or with a dangling one, a product without a stock row, a NULL and a
missing discount percent, a customer without an address or orders, an order
without a customer, a shipment without an order or courier, year boundaries
and a line total that rounds from half a cent.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from shoplake.sources.tables import SPECS
from shoplake.sources.warehouse import Warehouse

D = Decimal


def _d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


ROWS = {
    "categories": [("1", "Tools"), ("2", "Tools"), ("3", "Garden"), ("4", "Paper"), ("5", "Empty")],
    "products": [
        ("1", "Hammer", "1", "1", "1", D("10.00")),
        ("2", "Saw", "2", "2", "2", D("20.00")),
        ("3", "Hose", "3", "3", "1", D("25.00")),
        ("4", "Pen", "4", "4", "3", D("0.05")),
        ("5", "Pen", "4", "5", "1", D("1.00")),
        ("6", "Lamp", None, "6", "1", D("30.00")),
        ("7", "Rope", "99", "7", "4", D("5.00")),
        ("8", "Kite", "3", None, "1", D("9.00")),
    ],
    "inventory": [("1", 5), ("2", 0), ("3", 8), ("4", 3), ("5", 10), ("6", 0), ("7", 2)],
    "products_discount": [
        ("1", "none", 0, None),
        ("2", "spring", 25, dt.datetime(2020, 1, 1)),
        ("3", "half", 50, None),
        ("4", "unset", None, None),
    ],
    "customers": [
        ("1", "Ada", "a@example.com", None, "1"),
        ("2", "Ben", "b@example.com", None, "2"),
        ("3", "Ben", "b2@example.com", None, "3"),
        ("4", "Cy", "c@example.com", None, None),
        ("5", "Dee", "d@example.com", None, "4"),
    ],
    "customers_address": [
        ("1", "1 A St", "Alder", "North"),
        ("2", "2 B St", "Birch", "South"),
        ("3", "3 C St", "Alder", "South"),
        ("4", "4 D St", None, None),
    ],
    "couriers": [("1", "Swift"), ("2", "Steady"), ("3", "Rare"), ("4", "Idle")],
    "shop_orders": [
        ("1", "1", _d("2023-12-31")),
        ("2", "1", _d("2024-01-01")),
        ("3", "2", _d("2024-01-15")),
        ("4", "3", _d("2024-02-29")),
        ("5", "5", _d("2024-02-01")),
        ("6", None, _d("2024-12-31")),
        ("7", "1", _d("2025-01-01")),
    ],
    "shipments": [
        ("1", "1", _d("2024-01-02"), "1", "1", "Delivered"),
        ("2", "2", _d("2024-01-03"), "1", "2", "Delivered"),
        ("3", "3", _d("2024-01-16"), "2", "3", "Delivered"),
        ("4", "3", _d("2024-01-17"), "2", "4", "In transit"),
        ("5", None, _d("2024-01-18"), "2", "5", None),
        ("6", "4", _d("2024-03-01"), "3", "6", "Delivered"),
        ("7", "5", _d("2024-02-02"), None, "7", "Delivered"),
    ],
    "order_items": [
        ("1", "1", "1", 2, D("20.00")),
        ("2", "2", "2", 1, D("15.00")),
        ("3", "3", "1", 5, D("50.00")),
        ("4", "3", "3", 2, D("50.00")),
        ("5", "4", "4", 1, D("0.03")),
        ("6", "4", "5", 2, D("2.00")),
        ("7", "5", "7", 2, D("10.00")),
        ("8", "6", "3", 1, D("35.00")),
    ],
}


def golden_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(
        **{name: spark.createDataFrame(rows, SPECS[name].schema) for name, rows in ROWS.items()}
    )


# Expected report rows, worked out by hand from the report definitions.
EXPECTED = {
    "product_catalog": [
        ("Hammer", "Tools"), ("Saw", "Tools"), ("Hose", "Garden"), ("Pen", "Paper"), ("Pen", "Paper"),
        ("Lamp", None), ("Rope", None), ("Kite", "Garden"),
    ],
    "product_sales": [
        ("Hammer", 7, D("70.00")), ("Saw", 1, D("15.00")), ("Hose", 3, D("85.00")), ("Pen", 3, D("2.03")),
        ("Lamp", 0, D("0.00")), ("Rope", 2, D("10.00")), ("Kite", 0, D("0.00")),
    ],
    "customer_order_counts": [("Ada", 3), ("Ben", 2), ("Dee", 1)],
    "top_categories": [("Tools", D("85.00"), 1), ("Garden", D("85.00"), 1)],
    "out_of_stock": [("Saw", "Out of stock"), ("Lamp", "Out of stock")],
    "best_sellers": [("Hammer", 7, 1), ("Hose", 3, 2), ("Pen", 3, 2), ("Rope", 2, 3)],
    "customer_revenue": [("Ada", D("35.00")), ("Ben", D("102.03")), ("Cy", D("0.00")), ("Dee", D("10.00"))],
    "monthly_sales": [(2024, 1, D("115.00")), (2024, 2, D("12.03")), (2024, 12, D("35.00"))],
    "top_couriers": [("Swift", 2, 1), ("Steady", 2, 1)],
    "stock_check": [
        ("Saw", 0, 1), ("Rope", 2, 2), ("Pen", 3, 1), ("Hammer", 5, 7), ("Hose", 8, 3), ("Pen", 10, 2),
    ],
    "product_revenue": [
        ("Hose", 3, D("85.00")), ("Hammer", 7, D("70.00")), ("Saw", 1, D("15.00")), ("Rope", 2, D("10.00")),
        ("Pen", 3, D("2.03")),
    ],
    "category_monthly_sales": [
        ("Tools", 2023, 12, D("40.00")), ("Tools", 2024, 1, D("265.00")), ("Garden", 2024, 1, D("100.00")),
        ("Paper", 2024, 2, D("4.03")), ("Garden", 2024, 12, D("35.00")),
    ],
    "category_monthly_sales_reconciled": [
        ("Tools", 2023, 12, D("20.00")), ("Tools", 2024, 1, D("65.00")), ("Garden", 2024, 1, D("50.00")),
        ("Paper", 2024, 2, D("2.03")), ("Garden", 2024, 12, D("35.00")),
    ],
    "city_revenue": [("Alder", D("37.03")), ("Birch", D("100.00")), (None, D("10.00"))],
    "best_product_per_city": [
        ("Alder", "Hammer", D("20.00")), ("Birch", "Hammer", D("50.00")), ("Birch", "Hose", D("50.00")),
    ],
    "potential_revenue": [
        ("Hammer", D("120.0000")), ("Saw", D("15.0000")), ("Hose", D("285.0000")), ("Pen", D("2.1050")),
        ("Pen", D("12.0300")), ("Rope", None),
    ],
}

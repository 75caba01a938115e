"""A made-up warehouse in which one product carries a third of all order lines and one
customer a third of all orders, written to Parquet so that SQL can read it too."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import SparkSession

from shoplake.sources.tables import SPECS


def write_skewed_warehouse(spark: SparkSession, folder: str, lines: int = 30_000, seed: int = 5) -> None:
    rng = random.Random(seed)
    products = 300
    customers = 200
    rows: dict[str, list] = {name: [] for name in SPECS}
    for c in range(20):
        rows["categories"].append((f"cat{c}", f"Category {c % 7}"))
    for p in range(products):
        rows["products"].append(
            (f"p{p}", f"Product {p % 250}", f"cat{p % 21}", f"inv{p % 290}", f"d{p % 9}", Decimal(rng.randint(5, 90000)) / 100)
        )
    for i in range(290):
        rows["inventory"].append((f"inv{i}", rng.choice([0, 5, 40, 900, 120000])))
    for d in range(8):
        rows["products_discount"].append((f"d{d}", f"promo {d}", rng.choice([0, 10, 25, None, 110, -5]), None))
    for a in range(customers):
        rows["customers_address"].append((f"a{a}", f"{a} Road", rng.choice(["North", "South", "East", None]), "P"))
    for c in range(customers):
        rows["customers"].append((f"c{c}", f"Name {c % 150}", f"c{c}@example.com", None, f"a{c}"))
    rows["couriers"] = [(f"k{k}", f"Courier {k % 5}") for k in range(8)]
    orders = lines // 3
    start = dt.date(2020, 1, 1)
    for o in range(orders):
        cust = "c0" if rng.random() < 1 / 3 else f"c{rng.randrange(customers + 10)}"
        rows["shop_orders"].append((f"o{o}", cust, start + dt.timedelta(days=rng.randrange(2500))))
        rows["shipments"].append(
            (f"s{o}", f"o{o}", start + dt.timedelta(days=rng.randrange(2500)), f"k{rng.randrange(9)}", f"t{o}", "Delivered")
        )
    for i in range(lines):
        product = "p0" if rng.random() < 1 / 3 else f"p{rng.randrange(products + 5)}"
        q = rng.choice([1, 1, 2, 3, 5, 0, -1])
        rows["order_items"].append(
            (f"i{i:06d}", f"o{rng.randrange(orders + 20)}", product, q, Decimal(rng.randint(-500, 50000)) / 100)
        )
    for name, data in rows.items():
        spark.createDataFrame(data, SPECS[name].schema).write.parquet(f"{folder}/{name}.parquet")

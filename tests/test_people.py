"""Merged customers against following shared contacts one by one."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from calculated import Shop
from compare import rows, spark_rows

from shoplake.plans.people import merge_customers
from shoplake.settings import run_folder
from shoplake.sources.tables import CUSTOMERS, SHOP_ORDERS
from shoplake.sources.warehouse import Warehouse


def main_records(customers: list[dict]) -> dict:
    """{customer_id: smallest customer_id of the same person}"""
    holders = defaultdict(list)
    contacts = {}
    for c in customers:
        email, phone = (c["email"] or "").lower().strip(" "), re.sub("[^0-9]", "", c["phone"] or "")
        contacts[c["customer_id"]] = [k for k in (("email", email), ("phone", phone)) if k[1]]
        for k in contacts[c["customer_id"]]:
            holders[k].append(c["customer_id"])
    main = {}
    for start in sorted(contacts):
        waiting = [start]
        while waiting:
            one = waiting.pop()
            if one not in main:
                main[one] = start
                waiting += [other for k in contacts[one] for other in holders[k]]
    return main


def check(spark, wh, customers, orders):
    main = main_records(customers)
    records, placed = Counter(main.values()), Counter(main.get(o["customer_id"]) for o in orders)
    folder = run_folder(spark, "merge_test")
    assert spark_rows(merge_customers(spark, wh, folder)) == rows([(c, m, records[m], placed[m]) for c, m in main.items()])
    merged = wh.with_tables(**{s.name: spark.read.schema(s.schema).parquet(f"{folder}/{s.name}") for s in (CUSTOMERS, SHOP_ORDERS)})
    assert spark_rows(merged.customers) == rows([tuple(c[k] for k in CUSTOMERS.columns) for c in customers if main[c["customer_id"]] == c["customer_id"]])
    moved = [tuple({**o, "customer_id": main.get(o["customer_id"], o["customer_id"])}[k] for k in SHOP_ORDERS.columns) for o in orders]
    assert spark_rows(merged.shop_orders) == rows(moved)
    return merged


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_record_for_each_person(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    shop = Shop.load(root)
    merged = check(spark, Warehouse.load(spark, root), shop.customers, shop.shop_orders)
    again = run_folder(spark, "merge_test")
    assert all(r.customer_id == r.main_customer_id and r.records == 1 for r in merge_customers(spark, merged, again).collect())
    assert spark_rows(spark.read.schema(SHOP_ORDERS.schema).parquet(f"{again}/shop_orders")) == spark_rows(merged.shop_orders)


def test_contacts_chain_and_empty_ones_link_nothing(spark, tiny_dir):
    # Made up for this test: a long chain of people who share an email with the next and a phone number with the one before.
    chain = [(f"c{n:03}", "A", f" Mail{n // 2}@x ", f"({(n + 1) // 2}) 55", None) for n in range(40)]
    alone = [("d1", "B", " ", "none", None), ("d2", "B", "", None, None), ("d3", "B", "", "-", None)]
    customers = [dict(zip(("customer_id", "customer_name", "email", "phone", "address_id"), c)) for c in chain + alone]
    orders = [{"order_id": str(n), "customer_id": c, "order_date": None} for n, c in enumerate(["c039", "c000", "d1", None, "gone"])]
    wh = Warehouse.load(spark, tiny_dir).with_tables(
        customers=spark.createDataFrame([tuple(c[k] for k in CUSTOMERS.columns) for c in customers], CUSTOMERS.schema),
        shop_orders=spark.createDataFrame([tuple(o[k] for k in SHOP_ORDERS.columns) for o in orders], SHOP_ORDERS.schema),
    )
    check(spark, wh, customers, orders)

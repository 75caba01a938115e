"""Catalog and customer exports, and the value of what orders leave in stock, against plain calculations."""

from __future__ import annotations

from decimal import Decimal

import pytest
from calculated import Shop, product_sales
from compare import rows, spark_rows

from shoplake.plans import facts, inventory
from shoplake.settings import run_folder
from shoplake.sources.tables import ORDER_ITEMS
from shoplake.sources.warehouse import Warehouse


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def both(spark, data_dir, request):
    folder = f"{data_dir}/{request.param}"
    return Warehouse.load(spark, folder), Shop.load(folder)


def _discounted(amount, percent):
    return None if amount is None or percent is None else amount * (100 - percent) / Decimal(100)


def test_product_catalog_full(both):
    wh, shop = both
    categories, stock, discounts = shop.by("categories", "category_id"), shop.by("inventory", "inventory_id"), shop.by("products_discount", "discount_id")
    expected = []
    for p in shop.products:
        discount = discounts.get(p["discount_id"], {})
        percent = discount.get("discount_percent")
        expected.append(
            (
                p["product_id"],
                p["product_name"],
                categories.get(p["category_id"], {}).get("category_name"),
                stock.get(p["inventory_id"], {}).get("stock_quantity"),
                discount.get("discount_name"),
                percent,
                p["price"],
                _discounted(p["price"], percent),
            )
        )
    assert spark_rows(facts.product_catalog_full(wh)) == rows(expected)


def test_customer_directory(both):
    wh, shop = both
    addresses, expected = shop.by("customers_address", "address_id"), []
    for c in shop.customers:
        address = addresses.get(c["address_id"], {})
        expected.append((*(c[k] for k in ("customer_id", "customer_name", "email", "phone")), *(address.get(k) for k in ("address_line", "city", "province"))))
    assert spark_rows(facts.customer_directory(wh)) == rows(expected)


def test_potential_revenue_after_orders(both):
    wh, shop = both
    orders, products = shop.by("shop_orders", "order_id"), shop.by("products", "product_id")
    level, discounts = {r["inventory_id"]: r["stock_quantity"] for r in shop.inventory}, shop.by("products_discount", "discount_id")
    lines = [x for x in shop.order_items if x["product_id"] in products]
    dated = lambda x: orders[x["order_id"]]["order_date"].toordinal() if x["order_id"] in orders else 10**7  # undated lines come last
    for line in sorted(lines, key=lambda x: (dated(x), x["order_item_id"])):
        key = products[line["product_id"]]["inventory_id"]
        if key in level:
            level[key] = max(0, level[key] - line["quantity"])
    sold = {products[x["product_id"]]["product_name"] for x in lines}
    sales = {name: total for name, _, total in product_sales(shop)}
    expected = [
        (p["product_name"], None if percent is None else _discounted(level[p["inventory_id"]] * p["price"], percent) + sales[p["product_name"]])
        for p in shop.products
        if p["product_name"] in sold and p["inventory_id"] in level and p["discount_id"] in discounts
        for percent in [discounts[p["discount_id"]]["discount_percent"]]
    ]
    assert spark_rows(inventory.potential_revenue_after_orders(wh)) == rows(expected)


def test_stored_facts_hold_every_line(spark, both):
    wh, shop = both
    stored = facts.write_order_line_facts(spark, wh, run_folder(spark, "facts"))
    assert spark_rows(stored.select("order_item_id", "quantity", "price")) == rows([(x["order_item_id"], x["quantity"], x["price"]) for x in shop.order_items])
    empty = wh.with_tables(order_items=spark.createDataFrame([], ORDER_ITEMS.schema))
    assert facts.write_order_line_facts(spark, empty, run_folder(spark, "facts")).count() == 0

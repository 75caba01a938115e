"""Reports worked out in plain Python from the rows of the tables, for comparison with the jobs."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

TABLES = "categories products inventory products_discount customers customers_address couriers shop_orders shipments order_items".split()


class Shop:
    """Each table as a list of dicts."""

    def __init__(self, tables: dict[str, list[dict]]):
        self.__dict__.update(tables)

    @classmethod
    def load(cls, folder: str) -> Shop:
        return cls({t: pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t in TABLES})

    def by(self, table: str, key: str) -> dict:
        return {row[key]: row for row in getattr(self, table)}


def _sold(shop: Shop) -> dict:
    """{product_id: [units, sales]}"""
    out = defaultdict(lambda: [0, Decimal(0)])
    for line in shop.order_items:
        out[line["product_id"]][0] += line["quantity"]
        out[line["product_id"]][1] += line["price"]
    return out


def _top(totals: dict, n: int) -> list[tuple]:
    """(name, total, rank) at the n highest different totals."""
    ranks = {v: i + 1 for i, v in enumerate(sorted(set(totals.values()), reverse=True)[:n])}
    return [(k, v, ranks[v]) for k, v in totals.items() if v in ranks]


def product_sales(shop: Shop) -> list[tuple]:
    sold, out = _sold(shop), defaultdict(lambda: [0, Decimal(0)])
    for p in shop.products:
        units, sales = sold.get(p["product_id"], (0, 0))
        out[p["product_name"]][0] += units
        out[p["product_name"]][1] += sales
    return [(name, *v) for name, v in out.items()]


def customer_order_counts(shop: Shop) -> list[tuple]:
    customers = shop.by("customers", "customer_id")
    names = (customers[o["customer_id"]]["customer_name"] for o in shop.shop_orders if o["customer_id"] in customers)
    return list(Counter(names).items())


def _line_customers(shop: Shop):
    """(line, customer) for lines whose order and customer exist."""
    orders, customers = shop.by("shop_orders", "order_id"), shop.by("customers", "customer_id")
    for line in shop.order_items:
        order = orders.get(line["order_id"])
        if order and order["customer_id"] in customers:
            yield line, customers[order["customer_id"]]


def customer_revenue(shop: Shop) -> list[tuple]:
    out = {c["customer_name"]: Decimal(0) for c in shop.customers}
    for line, customer in _line_customers(shop):
        out[customer["customer_name"]] += line["price"]
    return list(out.items())


def top_couriers(shop: Shop) -> list[tuple]:
    shipped, used = Counter(s["courier_id"] for s in shop.shipments if s["courier_id"] and s["order_id"]), Counter()
    for courier in shop.couriers:  # a repeated courier row counts again
        if shipped[courier["courier_id"]]:
            used[courier["courier_name"]] += shipped[courier["courier_id"]]
    return _top(used, 1)


def top_categories(shop: Shop) -> list[tuple]:
    sold, categories, out = _sold(shop), shop.by("categories", "category_id"), defaultdict(Decimal)
    for p in shop.products:
        if p["product_id"] in sold and p["category_id"] in categories:
            out[categories[p["category_id"]]["category_name"]] += sold[p["product_id"]][1]
    return _top(out, 1)


def best_sellers(shop: Shop) -> list[tuple]:
    units = {name: n for name, n, _ in product_sales(shop)}
    return [row for row in _top(units, 3) if row[1] != 0]


def _by_city(shop: Shop) -> dict:
    addresses, products, out = shop.by("customers_address", "address_id"), shop.by("products", "product_id"), defaultdict(Decimal)
    for line, customer in _line_customers(shop):
        if customer["address_id"] in addresses and line["product_id"] in products:
            out[addresses[customer["address_id"]]["city"], products[line["product_id"]]["product_name"]] += line["price"]
    return out


def city_product_revenue(shop: Shop) -> list[tuple]:
    return [(*key, v) for key, v in _by_city(shop).items()]


def best_product_per_city(shop: Shop) -> list[tuple]:
    totals, best = _by_city(shop), {}
    for (city, _), v in totals.items():
        best[city] = max(v, best.get(city, v))
    return [(city, name, v) for (city, name), v in totals.items() if city is not None and v == best[city]]


def city_revenue(shop: Shop) -> list[tuple]:
    addresses, out = shop.by("customers_address", "address_id"), defaultdict(Decimal)
    for line, customer in _line_customers(shop):
        if customer["address_id"] in addresses:
            out[addresses[customer["address_id"]]["city"]] += line["price"]
    return list(out.items())


def monthly_sales_all_years(shop: Shop) -> list[tuple]:
    orders, out = shop.by("shop_orders", "order_id"), defaultdict(Decimal)
    for line in shop.order_items:
        if order := orders.get(line["order_id"]):
            out[order["order_date"].year, order["order_date"].month] += line["price"]
    return [(*month, v) for month, v in out.items()]


def product_sales_by_id(shop: Shop) -> list[tuple]:
    sold = _sold(shop)
    return [(p["product_id"], p["product_name"], *sold.get(p["product_id"], (0, Decimal(0)))) for p in shop.products]


def customer_revenue_by_id(shop: Shop) -> list[tuple]:
    out = Counter()
    for line, customer in _line_customers(shop):
        out[customer["customer_id"]] += line["price"]
    return [(c["customer_id"], c["customer_name"], out[c["customer_id"]]) for c in shop.customers]


def unsold_products(shop: Shop) -> list[tuple]:
    sold = _sold(shop)
    return [(p["product_id"], p["product_name"], p["price"]) for p in shop.products if p["product_id"] not in sold]


def customers_without_orders(shop: Shop) -> list[tuple]:
    ordered = {o["customer_id"] for o in shop.shop_orders}
    return [(c["customer_id"], c["customer_name"], c["email"]) for c in shop.customers if c["customer_id"] not in ordered]


def orders_without_shipment(shop: Shop) -> list[tuple]:
    shipped = {s["order_id"] for s in shop.shipments}
    return [(o["order_id"], o["customer_id"], o["order_date"]) for o in shop.shop_orders if o["order_id"] not in shipped]


def category_sales_ranking(shop: Shop) -> list[tuple]:
    sold, categories, out = _sold(shop), shop.by("categories", "category_id"), defaultdict(Decimal)
    for p in shop.products:
        if p["product_id"] in sold and p["category_id"] in categories:
            out[categories[p["category_id"]]["category_name"]] += sold[p["product_id"]][1]
    return _top(out, len(out))


def courier_ranking(shop: Shop) -> list[tuple]:
    couriers, used = shop.by("couriers", "courier_id"), Counter()
    for s in shop.shipments:
        if s["courier_id"] in couriers:
            used[couriers[s["courier_id"]]["courier_name"]] += s["order_id"] is not None
    return _top(used, len(used))


def stock_value_report(shop: Shop) -> list[tuple]:
    stock, discounts, out = shop.by("inventory", "inventory_id"), shop.by("products_discount", "discount_id"), []
    for p in shop.products:
        if p["inventory_id"] in stock and p["discount_id"] in discounts:
            units, percent = stock[p["inventory_id"]]["stock_quantity"], discounts[p["discount_id"]]["discount_percent"]
            out.append((p["product_id"], p["product_name"], units, None if percent is None else units * p["price"] * (100 - percent) / 100))
    return out


def shipment_lead_times(shop: Shop) -> list[tuple]:
    orders, couriers, days = shop.by("shop_orders", "order_id"), shop.by("couriers", "courier_id"), defaultdict(list)
    for s in shop.shipments:
        if s["order_id"] in orders and s["courier_id"] in couriers:
            days[couriers[s["courier_id"]]["courier_name"]].append((s["shipment_date"] - orders[s["order_id"]]["order_date"]).days)
    mean = lambda v: (Decimal(sum(v)) / len(v)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return [(name, len(v), mean(v), max(v), sum(d < 0 for d in v)) for name, v in days.items()]


def discount_usage(shop: Shop) -> list[tuple]:
    sold, discounts, out = _sold(shop), shop.by("products_discount", "discount_id"), defaultdict(lambda: [0, 0, Decimal(0)])
    for p in shop.products:
        if p["discount_id"] in discounts:
            units, sales = sold.get(p["product_id"], (0, 0))
            row = out[discounts[p["discount_id"]]["discount_name"]]
            row[:] = row[0] + 1, row[1] + units, row[2] + sales
    return [(name, *v) for name, v in out.items()]


CALCULATED = {
    f.__name__: f
    for f in (
        product_sales,
        product_sales_by_id,
        customer_order_counts,
        customer_revenue,
        customer_revenue_by_id,
        customers_without_orders,
        top_couriers,
        courier_ranking,
        top_categories,
        category_sales_ranking,
        best_sellers,
        unsold_products,
        stock_value_report,
        orders_without_shipment,
        shipment_lead_times,
        discount_usage,
        monthly_sales_all_years,
        city_revenue,
        city_product_revenue,
        best_product_per_city,
    )
}

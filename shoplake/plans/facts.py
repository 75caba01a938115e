"""Denormalized exports: the order-line fact table, the catalog and the customer directory.

Dimensions are widened first (products with categories, orders with customers
and addresses, one row per key), then the line table is joined to them once
per key with left joins, so no line is lost or repeated. The joins on product
and customer keys are salted, since one product or customer may carry a large
share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.money import discounted
from shoplake.operators.joins import hot_keys, salted_join
from shoplake.sources.warehouse import Warehouse

FACT_COLUMNS = (
    "order_item_id",
    "order_id",
    "order_date",
    "customer_id",
    "customer_name",
    "city",
    "province",
    "product_id",
    "product_name",
    "category_name",
    "quantity",
    "price",
)


def customer_directory(wh: Warehouse) -> DataFrame:
    """Each customer with contact data and address (address columns NULL when it is missing)."""
    return wh.customers.join(wh.customers_address, "address_id", "left").select(
        "customer_id", "customer_name", "email", "phone", "address_line", "city", "province"
    )


CUSTOMER_DIRECTORY_SQL = """
SELECT c.customer_id, c.customer_name, c.email, c.phone, a.address_line, a.city, a.province
FROM customers c LEFT JOIN customers_address a ON c.address_id = a.address_id
"""


def product_catalog_full(wh: Warehouse) -> DataFrame:
    """Each product with category, stock, discount and exact discounted unit price."""
    return (
        wh.products.join(wh.categories, "category_id", "left")
        .join(wh.inventory, "inventory_id", "left")
        .join(wh.products_discount, "discount_id", "left")
        .select(
            "product_id",
            "product_name",
            "category_name",
            "stock_quantity",
            "discount_name",
            "discount_percent",
            "price",
            discounted(F.col("price"), F.col("discount_percent")).alias("discounted_price"),
        )
    )


PRODUCT_CATALOG_FULL_SQL = """
SELECT p.product_id, p.product_name, c.category_name, i.stock_quantity, d.discount_name,
       d.discount_percent, p.price,
       CAST(p.price * (100 - d.discount_percent) / 100 AS DECIMAL(38,4)) AS discounted_price
FROM products p
LEFT JOIN categories c ON p.category_id = c.category_id
LEFT JOIN inventory i ON p.inventory_id = i.inventory_id
LEFT JOIN products_discount d ON p.discount_id = d.discount_id
"""


def order_line_facts(wh: Warehouse) -> DataFrame:
    """Each order line with its order, customer, address, product and category."""
    product_dim = wh.products.select("product_id", "product_name", "category_id").join(
        wh.categories, "category_id", "left"
    ).drop("category_id")
    customer_dim = wh.customers.select("customer_id", "customer_name", "address_id").join(
        wh.customers_address.select("address_id", "city", "province"), "address_id", "left"
    ).drop("address_id")
    order_dim = salted_join(wh.shop_orders, customer_dim, "customer_id", hot_keys(wh.shop_orders, "customer_id"), "left")
    lines = wh.order_items.join(order_dim, "order_id", "left")
    return salted_join(lines, product_dim, "product_id", hot_keys(wh.order_items, "product_id"), "left").select(*FACT_COLUMNS)


ORDER_LINE_FACTS_SQL = """
SELECT oi.order_item_id, oi.order_id, o.order_date, o.customer_id, c.customer_name, a.city,
       a.province, oi.product_id, p.product_name, cat.category_name, oi.quantity, oi.price
FROM order_items oi
LEFT JOIN shop_orders o ON oi.order_id = o.order_id
LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN customers_address a ON c.address_id = a.address_id
LEFT JOIN products p ON oi.product_id = p.product_id
LEFT JOIN categories cat ON p.category_id = cat.category_id
"""


def write_order_line_facts(spark: SparkSession, wh: Warehouse, out_dir: str) -> DataFrame:
    """Stores the fact table under ``out_dir`` partitioned by order year and returns it as stored.

    Lines without an order land in the ``order_year=__HIVE_DEFAULT_PARTITION__`` folder.
    """
    facts = order_line_facts(wh).withColumn("order_year", F.year("order_date"))
    # Rebalancing gathers each year in as few files as its size needs, and splits a large year.
    facts.hint("rebalance", "order_year").write.partitionBy("order_year").parquet(out_dir)
    return spark.read.schema(facts.schema).parquet(out_dir).select(*FACT_COLUMNS)


def sales_cube(wh: Warehouse) -> DataFrame:
    """Units and revenue by month, category and city, with the subtotals of every combination and the grand total.

    ``by_month``, ``by_category`` and ``by_city`` tell which columns a row is for; the others are NULL.
    Lines are summed by all three columns first, so that only those sums are repeated for the subtotals.
    """
    keys = {"month": "by_month", "category_name": "by_category", "city": "by_city"}
    lines = order_line_facts(wh).withColumn("month", F.trunc("order_date", "month"))
    sums = lines.groupBy(*keys).agg(F.sum("quantity").alias("units"), F.sum("price").alias("revenue"))
    return sums.cube(*keys).agg(
        *((F.grouping(key) == 0).alias(name) for key, name in keys.items()),
        F.sum("units").alias("units_sold"),
        F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"),
    ).select(*keys.values(), *keys, "units_sold", "total_revenue")


SALES_CUBE_SQL = f"""
WITH facts AS ({ORDER_LINE_FACTS_SQL}),
lines AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category_name, city, quantity, price FROM facts)
SELECT GROUPING(month) = 0 AS by_month, GROUPING(category_name) = 0 AS by_category, GROUPING(city) = 0 AS by_city,
       month, category_name, city, SUM(quantity) AS units_sold, SUM(price) AS total_revenue
FROM lines GROUP BY CUBE (month, category_name, city)
"""

"""What customers buy together, how they come back, and what discounts sell.

Like the reports, these jobs sum the line table on the key it arrives with before they join anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.plans.reports import MONEY, sales_by_order, sales_by_product
from shoplake.sources.warehouse import Warehouse

#: Upper ends of the discount bands, in percent, with their names.
DISCOUNT_BANDS = {0: "0", 10: "1-10", 25: "11-25", 50: "26-50", 100: "over 50"}


def discount_bands(wh: Warehouse) -> DataFrame:
    """Units and revenue per band of the discount that each product has now: [discount_band, units_sold, total_revenue].

    A discount without a percent is the band NULL; percentages below 0 or above 100 are "out of range".
    """
    percent = F.col("discount_percent")
    band = F.when(percent < 0, "out of range")
    for end, name in DISCOUNT_BANDS.items():
        band = band.when(percent <= end, name)
    return (
        sales_by_product(wh.order_items)
        .join(wh.products.select("product_id", "discount_id"), "product_id")
        .groupBy("discount_id")
        .agg(F.sum("quantity").alias("quantity"), F.sum("sales").alias("sales"))
        .join(wh.products_discount.select("discount_id", "discount_percent"), "discount_id")
        .groupBy(band.when(percent > 100, "out of range").alias("discount_band"))
        .agg(F.sum("quantity").cast("long").alias("units_sold"), F.sum("sales").cast(MONEY).alias("total_revenue"))
    )


def customer_retention(wh: Warehouse) -> DataFrame:
    """Customers and revenue per month of the first order and months since.

    [cohort_month, months_since, customers, total_revenue]. Orders of unknown customers don't count;
    orders without lines do, with no revenue.
    """
    monthly = (
        wh.shop_orders.select("order_id", "customer_id", F.trunc("order_date", "month").alias("month"))
        .join(sales_by_order(wh.order_items), "order_id", "left")
        .groupBy("customer_id", "month")
        .agg(F.sum("sales").alias("sales"))
        .join(wh.customers.select("customer_id"), "customer_id", "left_semi")
    )
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    return (
        monthly.join(first, "customer_id")
        .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .agg(F.count("*").alias("customers"), F.coalesce(F.sum("sales"), F.lit(0)).cast(MONEY).alias("total_revenue"))
    )


def products_bought_together(wh: Warehouse) -> DataFrame:
    """Pairs of product names that share orders: [product_a, product_b, orders_together, orders_a, orders_b].

    Returned lines (no units above 0) and lines without an order don't count. Repeated lines and
    namesakes count once for each order.
    """
    bought = (
        wh.order_items.where("quantity > 0 AND order_id IS NOT NULL")
        .select("order_id", "product_id")
        .join(wh.products.select("product_id", "product_name"), "product_id")
        .select("order_id", "product_name")
        .distinct()
    )
    orders = bought.groupBy("product_name").agg(F.count("*").alias("orders"))
    first, second = (bought.withColumnRenamed("product_name", name) for name in ("product_a", "product_b"))
    pairs = first.join(second, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    for side in ("a", "b"):
        pairs = pairs.join(orders.select(F.col("product_name").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b")

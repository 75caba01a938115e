"""Approximate reports with bounded memory per task.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which merge:
products bought are sketched per customer first, then customer sketches are
unioned per city, so neither a busy customer nor a large city is ever held
as a set. Quantiles use ``percentile_approx``; heavy hitters use the
Misra-Gries summary of :mod:`shoplake.operators.sketches`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.sketches import frequent_items
from shoplake.plans import reports
from shoplake.settings import ensure_checkpoint_dir
from shoplake.sources.warehouse import Warehouse

# log2 of the HLL register count: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
# Counters per partition of the heavy-hitter summary: estimates are low by at most weight/(k+1).
HEAVY_HITTER_COUNTERS = 4000
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(wh: Warehouse) -> DataFrame:
    """Approximate number of distinct ordering customer ids per (year, month) of order date."""
    return wh.shop_orders.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K)).cast("double").alias("customers_estimate")
    )


DISTINCT_CUSTOMERS_BY_MONTH_SQL = """
SELECT CAST(YEAR(order_date) AS INTEGER) AS year, CAST(MONTH(order_date) AS INTEGER) AS month,
       CAST(COUNT(DISTINCT customer_id) AS DOUBLE) AS customers_estimate
FROM shop_orders GROUP BY 1, 2
"""


def approx_distinct_products_by_city(wh: Warehouse) -> DataFrame:
    """Approximate number of distinct product ids bought per customer city (NULL city its own group)."""
    per_customer = (
        wh.order_items.select("order_id", "product_id")
        .join(wh.shop_orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id")
        .agg(F.hll_sketch_agg("product_id", HLL_LG_K).alias("sketch"))
    )
    return (
        per_customer.join(reports.customer_cities(wh), "customer_id")
        .groupBy("city")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("products_estimate"))
    )


DISTINCT_PRODUCTS_BY_CITY_SQL = """
SELECT ca.city, CAST(COUNT(DISTINCT oi.product_id) AS DOUBLE) AS products_estimate
FROM customers c JOIN customers_address ca ON c.address_id = ca.address_id
JOIN shop_orders o ON c.customer_id = o.customer_id
JOIN order_items oi ON o.order_id = oi.order_id
GROUP BY ca.city
"""


def approx_customer_revenue_quantiles(
    wh: Warehouse, percentiles: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Approximate percentiles of revenue per customer record (zeros included)."""
    revenue = reports.customer_revenue_by_id(wh).select(F.col("total_revenue").cast("double").alias("r"))
    return revenue.agg(
        F.percentile_approx("r", list(percentiles), QUANTILE_ACCURACY).alias("values")
    ).select(
        F.posexplode("values").alias("i", "revenue")
    ).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in percentiles]), F.col("i") + 1).alias("percentile"),
        "revenue",
    )


def approx_best_sellers(
    spark: SparkSession, wh: Warehouse, support: float = 0.01, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Product names selling at least ``support`` of all units, with estimated units sold.

    One pass over the units sold per product builds per-partition summaries (at most ``counters``
    names each); the summaries are checkpointed, and names whose estimate reaches three quarters
    of ``support`` are returned, so every name at ``support`` is present and none below half of it.
    """
    sold = wh.order_items.groupBy("product_id").agg(F.sum("quantity").alias("quantity"))
    named = sold.join(wh.products.select("product_id", "product_name"), "product_id")
    ensure_checkpoint_dir(spark)
    summary = frequent_items(named, "product_name", "quantity", counters).checkpoint(eager=True)
    total = summary.agg(F.sum("weight")).first()[0] or 0
    threshold = 0.75 * support * total
    return (
        summary.where(F.col("item").isNotNull())
        .groupBy(F.col("item").alias("product_name"))
        .agg((F.sum("positive") - F.sum("negative")).cast("double").alias("qty_sold_estimate"))
        .where(F.col("qty_sold_estimate") >= threshold)
    )

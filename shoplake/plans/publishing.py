"""The nightly run: all reports of the shop as tables that other tools can query."""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans import reports
from shoplake.sources.warehouse import Warehouse, unregister

PUBLISHED = (
    reports.product_catalog,
    reports.product_sales,
    reports.customer_order_counts,
    reports.top_categories,
    reports.out_of_stock,
    reports.best_sellers,
    reports.customer_revenue,
    reports.monthly_sales,
    reports.top_couriers,
    reports.stock_check,
    reports.product_revenue,
    reports.category_monthly_sales,
    reports.city_revenue,
    reports.best_product_per_city,
    reports.potential_revenue,
)


def publish_reports(spark: SparkSession, wh: Warehouse, out_dir: str, database: str = "shop_reports", as_of: dt.date | None = None) -> DataFrame:
    """Stores every report of ``wh`` below the new folder ``out_dir`` and points the tables of ``database`` there.

    The tables change only when all reports are written, so a failed run leaves the earlier ones in place.
    ``as_of`` is the day whose year ``monthly_sales`` covers, by default today. Returns [report_name, row_count].
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{out_dir}/_database'")
    schemas = {}
    # Most reports begin with one of these totals; Spark finds them in their plans and sums the lines only once.
    totals = [t.persist(StorageLevel.DISK_ONLY) for t in (reports.sales_by_product(wh.order_items), reports.sales_by_customer(wh))]
    try:
        for report in PUBLISHED:
            made = (partial(report, as_of=as_of) if report is reports.monthly_sales else report)(wh)
            made.write.parquet(f"{out_dir}/{report.__name__}")
            schemas[report.__name__] = made.schema
    finally:
        for t in totals:
            t.unpersist()
    for name, schema in schemas.items():
        unregister(spark, f"{database}.{name}")
        spark.catalog.createTable(f"{database}.{name}", path=f"{out_dir}/{name}", source="parquet", schema=schema)
    counts = (spark.table(f"{database}.{n}").agg(F.count("*").alias("row_count")).select(F.lit(n).alias("report_name"), "row_count") for n in schemas)
    return reduce(DataFrame.union, counts)

"""Orders, lines and shipments stored for the joins and filters that reports need most.

All three tables are bucketed by ``order_id``, so that joining them moves no rows, and partitioned by the
year of the order, so that a report on one year reads that year's files only, of the lines as well. Both
cost one join and one shuffle when the tables are written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources.tables import ORDER_ITEMS, SHIPMENTS, SHOP_ORDERS
from shoplake.sources.warehouse import Warehouse, unregister

YEAR = "order_year"


def store_by_order(spark: SparkSession, wh: Warehouse, out_dir: str, database: str = "shop_by_order", buckets: int | None = None) -> Warehouse:
    """``wh`` with its orders, lines and shipments read from new tables of ``database`` below ``out_dir``.

    They have the column ``order_year`` besides their own; it is NULL for rows without an order. ``buckets``
    is the number of tasks that a join will have; by default that of shuffles. An earlier registration of
    these external tables is repointed to the new files.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{out_dir}/_database'")
    years = wh.shop_orders.select("order_id", F.year("order_date").alias(YEAR))
    stored = {}
    for spec in (SHOP_ORDERS, ORDER_ITEMS, SHIPMENTS):
        name, rows = f"{database}.{spec.name}", wh.table(spec.name).select(*spec.columns)
        unregister(spark, name)
        dated = rows.withColumn(YEAR, F.year("order_date")) if spec is SHOP_ORDERS else rows.join(years, "order_id", "left")
        # Each task writes one bucket; rows without an order are spread over all tasks.
        dealt = dated.select(*spec.columns, YEAR).repartition(buckets, F.coalesce("order_id", spec.key))
        dealt.write.partitionBy(YEAR).bucketBy(buckets, "order_id").sortBy("order_id").option("path", f"{out_dir}/{spec.name}").saveAsTable(name)
        stored[spec.name] = spark.table(name)
    return wh.with_tables(**stored)


def of_years(table: DataFrame, first: F.Column, last: F.Column) -> DataFrame:
    """The rows whose order is from these years, or all rows of a table that doesn't tell."""
    return table.where(F.col(YEAR).between(first, last)) if YEAR in table.columns else table


def rows_by_year(wh: Warehouse) -> DataFrame:
    """[table_name, order_year, row_count] of the tables that :func:`store_by_order` wrote."""
    tables = (wh.table(s.name).select(F.lit(s.name).alias("table_name"), YEAR) for s in (SHOP_ORDERS, ORDER_ITEMS, SHIPMENTS))
    return reduce(DataFrame.union, tables).groupBy("table_name", YEAR).agg(F.count("*").alias("row_count"))

"""Continuous order placement and customer sign-up from request streams.

Every request is assessed on its own against the static lookup tables, exactly as in a batch, so repeated
submissions are each placed. One stream appends the assessed requests to a table; further streams read
that table and append the new orders, shipments, lines, customers, addresses and rejects to theirs. Spark
records in each table which files belong to it, so every row is there once, also after a stop. Keys
derive from the stream's batch id and the request id and are stored before anything refers to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.plans import ingest, ordering
from shoplake.sources.tables import CUSTOMERS, CUSTOMERS_ADDRESS, ORDER_ITEMS, SHIPMENTS, SHOP_ORDERS
from shoplake.sources.warehouse import Warehouse
from shoplake.streaming.aggregates import STOCK, levels_of
from shoplake.streaming.tables import append, appended, stream_table

OUTCOMES = "request_id bigint, outcome string"
REJECTS = "request_id bigint, reason string"
STATUSES = "request_id bigint, status string"


def _assessed(rows: DataFrame, folder: str, available_now: bool) -> tuple[StreamingQuery, DataFrame]:
    """Appends the assessed requests to the table ``assessed``, and gives that table as a stream."""
    query = append(rows, folder, "assessed", available_now)
    if not available_now:
        query.processAllAvailable()  # until then there may be no table to read
    return query, stream_table(rows.sparkSession, f"{folder}/assessed", rows.schema)


def stream_place_orders(wh: Warehouse, requests: DataFrame, folder: str, batch_id: str, available_now: bool = True) -> list[StreamingQuery]:
    """Places streamed order requests: appends orders, shipments, lines and rejects, and lowers live stock."""
    first, assessed = _assessed(ordering.with_new_keys(ordering.assess(wh, requests), batch_id), folder, available_now)
    accepted = assessed.where(F.col("outcome") == ordering.ACCEPTED)
    tables = {
        "shop_orders": accepted.select(*SHOP_ORDERS.columns),
        "shipments": accepted.select(*SHIPMENTS.columns),
        "order_items": accepted.withColumn("price", F.col("line_total")).select(*ORDER_ITEMS.columns),
        "rejects": assessed.where(F.col("outcome") != ordering.ACCEPTED).select("request_id", F.col("outcome").alias("reason")),
    }
    rest = [append(rows, folder, name, available_now) for name, rows in tables.items()]
    return [first, *rest, STOCK.keep(accepted.where("inventory_id is not null"), folder, available_now)]


def placed_stock_levels(spark: SparkSession, wh: Warehouse, folder: str) -> DataFrame:
    """Current level of every stock row reached by a placed request (returns credited first)."""
    return levels_of(wh, STOCK.read(spark, folder))


def stream_order_request_rejects(wh: Warehouse, requests: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Quarantines rejected order requests as they arrive."""
    return append(ordering.order_request_rejects(wh, requests), folder, "rejects", available_now)


def stream_add_customers(requests: DataFrame, folder: str, batch_id: str, available_now: bool = True) -> list[StreamingQuery]:
    """Adds streamed sign-up requests: appends customers, addresses and rejects."""
    first, assessed = _assessed(ingest.assess_customer_requests(requests, batch_id), folder, available_now)
    accepted = assessed.where(F.col("status") == ingest.ACCEPTED)
    tables = {
        "customers": accepted.select(*CUSTOMERS.columns),
        "customers_address": accepted.select(*CUSTOMERS_ADDRESS.columns),
        "rejects": assessed.where(F.col("status") != ingest.ACCEPTED).select("request_id", F.col("status").alias("reason")),
    }
    return [first, *(append(rows, folder, name, available_now) for name, rows in tables.items())]


def outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return appended(spark, folder, "assessed", OUTCOMES)


def rejects(spark: SparkSession, folder: str) -> DataFrame:
    return appended(spark, folder, "rejects", REJECTS)


def statuses(spark: SparkSession, folder: str) -> DataFrame:
    return appended(spark, folder, "assessed", STATUSES)

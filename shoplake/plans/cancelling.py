"""Cancelled and returned orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.keys import request_key
from shoplake.plans.ordering import ACCEPTED, stock_after_lines
from shoplake.sources.tables import ORDER_ITEMS
from shoplake.sources.warehouse import Warehouse


def assess_cancellations(cancels: DataFrame, placed: DataFrame) -> DataFrame:
    """``cancels`` (request_id, order_request_id, received_at) with the order they reverse and a ``status``.

    ``placed`` holds the assessed order requests with their new keys. The first request for an
    order counts; the order is only refunded once.
    """
    first = cancels.groupBy("order_request_id").agg(F.min(F.struct("received_at", "request_id"))["request_id"].alias("first_request"))
    orders = placed.select(
        F.col("request_id").alias("order_request_id"), "outcome", "order_id", "product_id", "inventory_id", "quantity", "line_total"
    ).join(first, "order_request_id")
    status = (
        F.when(F.col("outcome").isNull(), "unknown_order")
        .when(F.col("outcome") != ACCEPTED, "not_placed")
        .when(F.col("request_id") != F.col("first_request"), "already_cancelled")
        .otherwise(ACCEPTED)
    )
    return cancels.select("request_id", "order_request_id", "received_at").join(orders, "order_request_id", "left").withColumn("status", status)


def cancel_orders(spark: SparkSession, wh: Warehouse, cancels: DataFrame, placed: DataFrame, batch_id: str, out_dir: str) -> DataFrame:
    """Refunds cancelled orders and puts their units back into the stock of ``wh``.

    Writes below ``out_dir`` one reversing row for ``order_items`` per accepted request, the new
    ``inventory`` snapshot (levels are bigint) and the ``rejects`` with their reason. Keys derive from ``batch_id`` and
    the request id, so a retried batch gets the same ones. Returns [request_id, status, quantity, refund].
    """
    assess_cancellations(cancels, placed).write.parquet(f"{out_dir}/cancellations")
    assessed = spark.read.parquet(f"{out_dir}/cancellations")
    accepted = assessed.where(F.col("status") == ACCEPTED)
    lines = accepted.select(
        "request_id",
        request_key("cancelled_item", batch_id, F.col("request_id")).alias("order_item_id"),
        "order_id",
        "product_id",
        "inventory_id",
        (-F.col("quantity")).alias("quantity"),
        (-F.col("line_total")).cast("decimal(18,2)").alias("price"),
    )
    lines.select(*ORDER_ITEMS.columns).write.parquet(f"{out_dir}/order_items")
    # Several very large orders put back into one stock row exceed the range of an int.
    stock = wh.inventory.withColumn("stock_quantity", F.col("stock_quantity").cast("bigint"))
    stock_after_lines(wh.with_tables(inventory=stock), lines).write.parquet(f"{out_dir}/inventory")
    assessed.where(F.col("status") != ACCEPTED).select("request_id", F.col("status").alias("reason")).write.parquet(f"{out_dir}/rejects")
    done = F.col("status") == ACCEPTED
    return assessed.select("request_id", "status", F.when(done, F.col("quantity")).alias("quantity"), F.when(done, F.col("line_total")).alias("refund"))

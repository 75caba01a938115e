"""The state of every order while orders, lines and shipments arrive as separate streams.

The three streams are read as one, whose rows say what they add to their order. All that is known of an
order is then one row of running totals, whichever part of it comes first and however late the rest is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.streaming.totals import Totals

SHIPMENT = "struct<shipment_date:date,shipment_id:string,status:string>"
TRACKED = Totals(
    "order_id string",
    f"order_date date, units bigint, order_total decimal(38,2), shipments bigint, last {SHIPMENT}",
    lambda: (F.max("order_date"), F.sum("quantity"), F.sum("price"), F.count("shipment"), F.max("shipment")),
)
_PARTS = {"order_date": "date", "quantity": "int", "price": "decimal(18,2)", "shipment": SHIPMENT}


def stream_order_tracking(orders: DataFrame, lines: DataFrame, shipments: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Follows the orders of three streams. A line or shipment before its order waits for it without a time limit."""
    sources = (orders, lines, shipments.withColumn("shipment", F.struct("shipment_date", "shipment_id", "status")))
    rows = [s.select("order_id", *((F.col(c) if c in s.columns else F.lit(None)).cast(t).alias(c) for c, t in _PARTS.items())) for s in sources]
    return TRACKED.keep(reduce(DataFrame.union, rows).where("order_id is not null"), folder, available_now)


def tracked_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every order that has arrived, with its units, total, number of shipments and latest shipment."""
    zero = lambda c, t: F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)
    return TRACKED.read(spark, folder).where("order_date is not null").select(
        "order_id",
        "order_date",
        zero("units", "bigint"),
        zero("order_total", "decimal(28,2)"),
        "shipments",
        F.col("last.shipment_date").alias("last_shipment_date"),
        F.col("last.status").alias("last_status"),
    )

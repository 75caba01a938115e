"""Stock replenishment as a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.operators.joins import hot_keys, salted_join
from shoplake.sources.warehouse import Warehouse
from shoplake.streaming.tables import append, appended
from shoplake.streaming.totals import Totals

ADDED = Totals("inventory_id string", "units_added bigint", lambda: (F.sum("quantity"),))
REJECTS = "request_id bigint, reason string"


def has_units() -> Column:
    """Whether a replenishment has a positive quantity."""
    return F.coalesce(F.col("quantity") > 0, F.lit(False))


def stream_restock(wh: Warehouse, requests: DataFrame, folder: str, stored: DataFrame, available_now: bool = True) -> list[StreamingQuery]:
    """Adds up the streamed replenishments (request_id, inventory_id, quantity) per stock row.

    A request without a positive quantity, or for no known stock row, goes to the table ``rejects``.
    ``stored`` are replenishments that are there already; they tell which stock rows are the busy ones.
    """
    known = wh.inventory.select("inventory_id", F.lit(True).alias("known"))
    checked = salted_join(requests, known, "inventory_id", hot_keys(stored, "inventory_id"), "left")
    reason = F.when(~has_units(), "no_quantity").when(F.col("known").isNull(), "unknown_stock_row")
    return [
        ADDED.keep(requests.where(has_units() & F.col("inventory_id").isNotNull()), folder, available_now),
        append(checked.select("request_id", reason.alias("reason")).where("reason is not null"), folder, "rejects", available_now),
    ]


def restocked_levels(spark: SparkSession, wh: Warehouse, folder: str) -> DataFrame:
    """[inventory_id, units_added, stock_quantity] of every replenished stock row."""
    return wh.inventory.join(ADDED.read(spark, folder), "inventory_id").select(
        "inventory_id", "units_added", (F.col("stock_quantity") + F.col("units_added")).alias("stock_quantity")
    )


def restock_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """[request_id, reason] of every rejected replenishment."""
    return appended(spark, folder, "rejects", REJECTS)

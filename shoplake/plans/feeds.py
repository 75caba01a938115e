"""Working through all request feeds of the shop together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.stock import levels_by_move
from shoplake.plans import ingest, ordering
from shoplake.plans.cancelling import assess_cancellations
from shoplake.plans.reports import MONEY, sales_by_order
from shoplake.sources.tables import SPECS
from shoplake.sources.warehouse import Warehouse
from shoplake.streaming.restock import has_units


def load_requests(
    spark: SparkSession, wh: Warehouse, products: DataFrame, customers: DataFrame, orders: DataFrame, batch_id: str, out_dir: str
) -> Warehouse:
    """The warehouse after three request feeds: new products, then new customers, then orders for any of them.

    New rows, rejects and the new stock snapshot are written below ``out_dir``, one folder for each feed.
    """

    def added(feed: str, *tables: str) -> dict[str, DataFrame]:
        return {t: spark.read.schema(SPECS[t].schema).parquet(f"{out_dir}/{feed}/{t}") for t in tables}

    ingest.add_products(spark, products, batch_id, f"{out_dir}/products")
    wh = wh.with_appended(**added("products", "categories", "inventory", "products", "products_discount"))
    ingest.add_customers(spark, customers, batch_id, f"{out_dir}/customers")
    wh = wh.with_appended(**added("customers", "customers", "customers_address"))
    ordering.place_orders(spark, wh, orders, batch_id, f"{out_dir}/orders")
    return ordering.after_placement(spark, wh, f"{out_dir}/orders")


def customer_activity(wh: Warehouse) -> DataFrame:
    """Orders and revenue per customer name, zero for names without: [customer_name, total_order, total_revenue]."""
    per_customer = (
        wh.shop_orders.select("order_id", "customer_id")
        .join(sales_by_order(wh.order_items), "order_id", "left")
        .groupBy("customer_id")
        .agg(F.count("*").alias("orders"), F.sum("sales").alias("sales"))
    )
    return (
        wh.customers.select("customer_id", "customer_name")
        .join(per_customer, "customer_id", "left")
        .groupBy("customer_name")
        .agg(
            F.coalesce(F.sum("orders"), F.lit(0)).alias("total_order"),
            F.coalesce(F.sum("sales"), F.lit(0)).cast(MONEY).alias("total_revenue"),
        )
    )


def stock_ledger(wh: Warehouse, placed: DataFrame, cancels: DataFrame, restocks: DataFrame) -> DataFrame:
    """Every movement of every stock row, with the level before and after it.

    ``placed`` holds the assessed order requests with their new keys. Movements apply by
    received_at, then kind (cancel, order, restock), then request_id.
    """
    accepted = F.col("status") == ordering.ACCEPTED
    kinds = {
        "order": placed.where(F.col("outcome") == ordering.ACCEPTED).withColumn("change", -F.col("quantity")),
        "cancel": assess_cancellations(cancels, placed).where(accepted).withColumn("change", F.col("quantity")),
        "restock": restocks.where(has_units()).withColumn("change", F.col("quantity")),
    }
    moves = None
    for kind, rows in kinds.items():
        rows = rows.select(F.lit(kind).alias("kind"), "request_id", "inventory_id", "received_at", F.col("change").cast("long"))
        moves = rows if moves is None else moves.unionByName(rows)
    return levels_by_move(wh.inventory, moves, "inventory_id", "stock_quantity", ["received_at", "kind", "request_id"])

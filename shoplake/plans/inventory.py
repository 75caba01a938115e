"""Stock after order lines: every line lowers its product's stock, applied to whole tables.

Lines reach a stock row through their product's ``inventory_id``. They apply
one at a time with a floor of zero, taken by ascending order date of their
order (lines without an order last), then by ``order_item_id``. The ordered
fold is the two-level run summary of :mod:`shoplake.operators.stock`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.joins import hot_keys, salted_join
from shoplake.operators.stock import apply_moves
from shoplake.plans import reports
from shoplake.sources.tables import INVENTORY
from shoplake.sources.warehouse import Warehouse


def stock_moves(wh: Warehouse, items: DataFrame | None = None) -> DataFrame:
    """Order lines keyed by stock row: [inventory_id, order_date, order_item_id, quantity]."""
    items = wh.order_items if items is None else items
    products = wh.products.select("product_id", "inventory_id").where(F.col("inventory_id").isNotNull())
    lines = items.select("order_item_id", "order_id", "product_id", "quantity").join(
        wh.shop_orders.select("order_id", "order_date"), "order_id", "left"
    )
    return salted_join(lines, products, "product_id", hot_keys(items, "product_id")).select(
        "inventory_id", "order_date", "order_item_id", "quantity"
    )


def apply_inventory(wh: Warehouse, items: DataFrame | None = None) -> DataFrame:
    """New level of every stock row after all order lines; unreached rows keep their level."""
    return apply_moves(
        wh.inventory,
        stock_moves(wh, items),
        key="inventory_id",
        level="stock_quantity",
        order_by=[F.col("order_date"), F.col("order_item_id")],
    )


def write_inventory_snapshot(spark: SparkSession, wh: Warehouse, out_dir: str) -> DataFrame:
    """Stores the snapshot after all order lines in the new folder ``out_dir`` and returns it."""
    apply_inventory(wh).write.parquet(out_dir)
    return spark.read.schema(INVENTORY.schema).parquet(out_dir)


def oversold_stock_rows(wh: Warehouse) -> DataFrame:
    """Stock rows whose ordered quantity exceeds the opening stock, with the shortfall."""
    per_product = wh.order_items.groupBy("product_id").agg(F.sum("quantity").alias("ordered"))
    per_row = (
        wh.products.select("product_id", "inventory_id")
        .join(per_product, "product_id")
        .groupBy("inventory_id")
        .agg(F.sum("ordered").alias("quantity_ordered"))
    )
    return (
        wh.inventory.join(per_row, "inventory_id")
        .where(F.col("quantity_ordered") > F.col("stock_quantity"))
        .select(
            "inventory_id",
            F.col("stock_quantity").alias("opening_stock"),
            "quantity_ordered",
            (F.col("quantity_ordered") - F.col("stock_quantity")).alias("shortfall"),
        )
    )


OVERSOLD_STOCK_ROWS_SQL = """
WITH ordered AS (
  SELECT p.inventory_id, SUM(oi.quantity) AS q
  FROM order_items oi JOIN products p ON oi.product_id = p.product_id GROUP BY 1)
SELECT i.inventory_id, i.stock_quantity AS opening_stock, o.q AS quantity_ordered,
       o.q - i.stock_quantity AS shortfall
FROM inventory i JOIN ordered o ON i.inventory_id = o.inventory_id
WHERE o.q > i.stock_quantity
"""


def out_of_stock_after_orders(wh: Warehouse, snapshot: DataFrame | None = None) -> DataFrame:
    """Products whose stock row is at zero once all order lines are applied."""
    snapshot = apply_inventory(wh) if snapshot is None else snapshot
    empty = snapshot.where(F.col("stock_quantity") == 0).select("inventory_id")
    return (
        wh.products.select("product_name", "inventory_id")
        .join(empty, "inventory_id")
        .select("product_name", F.lit(reports.OUT_OF_STOCK).alias("stock"))
    )


def potential_revenue_after_orders(wh: Warehouse, snapshot: DataFrame | None = None) -> DataFrame:
    """Potential revenue with stock taken from the snapshot after all order lines."""
    snapshot = apply_inventory(wh) if snapshot is None else snapshot
    return reports.potential_revenue(wh, inventory=snapshot)

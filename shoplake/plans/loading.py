"""A warehouse that grows by exports which overlap with what it already holds.

Orders, shipments, order lines and stock levels are tables of the catalog. A load writes its new rows and
the parts of the stock that they change to a folder of its own, and then adds them as partitions. It
counts from the moment its order lines are added, which is the last step: a stock row remembers its level
before the latest load that changed it, and that level holds until the lines of this load are there. So a
load that breaks off changes no level, and the next one adds what is missing.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.joins import possibly_in
from shoplake.operators.stock import level_after, run_summary
from shoplake.plans.inventory import stock_moves
from shoplake.settings import ensure_checkpoint_dir
from shoplake.sources.tables import INVENTORY, ORDER_ITEMS, SHIPMENTS, SHOP_ORDERS
from shoplake.sources.warehouse import Warehouse, unregister

#: Tables that exports add to, order lines last.
GROWING = (SHOP_ORDERS, SHIPMENTS, ORDER_ITEMS)
#: Parts of the stock table; a load rewrites those it changes.
PARTS = 256


def create_store(spark: SparkSession, wh: Warehouse, out_dir: str, database: str = "shop_store") -> None:
    """Stores the orders, shipments, lines and stock of ``wh`` as tables of ``database`` that exports can be loaded into.

    External tables of an earlier store are repointed to the new files.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{out_dir}/_database'")
    tables = {s.name: (wh.table(s.name).select(*s.columns, F.lit("first").alias("load")), "load") for s in GROWING}
    part = F.pmod(F.xxhash64("inventory_id"), F.lit(PARTS)).cast("int").alias("part")
    unchanged = F.lit(None).cast("int").alias("level_before"), F.lit(None).cast("string").alias("changed_by")
    tables[INVENTORY.name] = wh.inventory.select("inventory_id", "stock_quantity", *unchanged, part).repartition("part"), "part"
    for name, (rows, partition) in tables.items():
        unregister(spark, f"{database}.{name}")
        rows.write.partitionBy(partition).option("path", f"{out_dir}/{name}").saveAsTable(f"{database}.{name}")


def stock_levels(spark: SparkSession, database: str = "shop_store") -> DataFrame:
    """[inventory_id, stock_quantity, part] after all loads that are complete."""
    loads = spark.sql(f"SHOW PARTITIONS {database}.order_items")
    complete = F.col("changed_by").isNull() | F.col("partition").isNotNull()
    return (
        spark.table(f"{database}.inventory")
        .join(F.broadcast(loads), F.concat(F.lit("load="), "changed_by") == F.col("partition"), "left")  # a row for each load
        .select("inventory_id", F.when(complete, F.col("stock_quantity")).otherwise(F.col("level_before")).alias("stock_quantity"), "part")
    )


def stored_sales(spark: SparkSession, wh: Warehouse, database: str = "shop_store") -> Warehouse:
    """``wh`` with the orders, shipments, lines and stock levels of the store."""
    tables = {s.name: spark.table(f"{database}.{s.name}").select(*s.columns) for s in GROWING}
    return wh.with_tables(**tables, inventory=stock_levels(spark, database).select(*INVENTORY.columns))


def _new_rows(exported: DataFrame, stored: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """One row for each key that isn't stored, and the number of exported and known rows."""
    # Stored keys are filtered where they lie; few besides those of the export are joined.
    near = possibly_in(stored.select(key), exported.select(key), key).where("_possible")
    known = near.select(key, F.lit(True).alias("_known"))
    marked = exported.join(known, key, "left").checkpoint()  # else the stored keys are read again for the counts
    counts = marked.agg(F.count("*").alias("exported"), F.count("_known").alias("known"))
    return marked.where("_known is null").dropDuplicates([key]).drop("_known"), counts


def load_sales(spark: SparkSession, wh: Warehouse, export: Mapping[str, DataFrame], out_dir: str, database: str = "shop_store") -> DataFrame:
    """Adds the rows of ``export`` that the store doesn't hold yet, and lowers the stock by the new order lines.

    ``export`` has the tables shop_orders, shipments and order_items; ``wh`` tells the stock row of each product. The
    new lines apply one at a time by order date, then line id, to the stored levels. Everything is written below the
    new folder ``out_dir``, with a ``report`` of the exported, known and added rows of each table. Returns
    [inventory_id, new_lines, units, stock_quantity] for the stock rows that new lines reach.

    Loading the same export again adds nothing, whether the first attempt was completed or not. Loads must
    not run at the same time.
    """
    ensure_checkpoint_dir(spark)
    load, added, report = uuid.uuid4().hex, {}, []
    for spec in GROWING:
        new, counts = _new_rows(export[spec.name].select(*spec.columns), spark.table(f"{database}.{spec.name}"), spec.key)
        new.write.parquet(f"{out_dir}/{spec.name}")
        added[spec.name] = spark.read.schema(spec.schema).parquet(f"{out_dir}/{spec.name}")
        report.append((spec.name, *counts.first(), added[spec.name].count()))
    spark.createDataFrame(report, "table_name string, exported long, known long, added long").coalesce(1).write.parquet(f"{out_dir}/report")

    lines = added["order_items"]
    orders = spark.table(f"{database}.shop_orders").select(*SHOP_ORDERS.columns).union(added["shop_orders"])
    orders = possibly_in(orders, lines.select("order_id"), "order_id").where("_possible").drop("_possible")
    stock_moves(wh.with_tables(shop_orders=orders), lines).where("inventory_id is not null").write.parquet(f"{out_dir}/moves")
    moves = spark.read.parquet(f"{out_dir}/moves")
    per_row = run_summary(moves, "inventory_id", [F.col("order_date"), F.col("order_item_id")]).join(
        moves.groupBy("inventory_id").agg(F.count("*").alias("new_lines")), "inventory_id"
    )
    levels = stock_levels(spark, database)
    level = level_after(F.col("stock_quantity"), F.col("total"), F.col("peak")).cast("int")
    levels.join(per_row, "inventory_id").select(
        "inventory_id", "new_lines", F.col("total").alias("units"), level.alias("stock_quantity"), "part"
    ).write.parquet(f"{out_dir}/changes")
    changes = spark.read.parquet(f"{out_dir}/changes")

    parts = [r.part for r in changes.select("part").distinct().collect()]  # PARTS at most
    new_level = changes.select("inventory_id", F.col("stock_quantity").alias("new_level"))
    changed = F.col("new_level").isNotNull()
    levels.where(F.col("part").isin(parts)).join(new_level, "inventory_id", "left").select(
        "inventory_id",
        F.coalesce("new_level", "stock_quantity").alias("stock_quantity"),
        F.when(changed, F.col("stock_quantity")).alias("level_before"),
        F.when(changed, F.lit(load)).alias("changed_by"),
        "part",
    ).repartition("part").write.partitionBy("part").parquet(f"{out_dir}/inventory")
    for part in parts:
        spark.sql(f"ALTER TABLE {database}.inventory PARTITION (part={part}) SET LOCATION '{out_dir}/inventory/part={part}'")
    for name, _, _, rows in report:
        if rows:
            spark.sql(f"ALTER TABLE {database}.{name} ADD PARTITION (load='{load}') LOCATION '{out_dir}/{name}'")
    return changes.drop("part")

"""Data-quality jobs: declared constraints, quarantine, dangling links, ambiguous names.

Parquet tables enforce no key, NOT NULL or width constraint, so these checks
run in bulk instead: each table is scanned once, with every rule counted in
the same aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.settings import ensure_checkpoint_dir
from shoplake.sources.tables import SPECS, WAREHOUSE_TABLES, TableSpec
from shoplake.sources.warehouse import Warehouse

VALID = "valid"
QUARANTINED = "quarantined"

# Implied parent-child links: (child table, child column, parent table).
LINKS: tuple[tuple[str, str, str], ...] = (
    ("products", "category_id", "categories"),
    ("products", "inventory_id", "inventory"),
    ("products", "discount_id", "products_discount"),
    ("customers", "address_id", "customers_address"),
    ("shop_orders", "customer_id", "customers"),
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
    ("shipments", "courier_id", "couriers"),
    ("shipments", "order_id", "shop_orders"),
)


def _too_long(col: str, width: int) -> Column:
    # char_length counts characters (code points), trailing spaces included; NULL never violates.
    return F.coalesce(F.char_length(F.col(col)) > width, F.lit(False))


def table_violations(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Violation counts of one table: [table_name, column_name, rule, violations].

    Rows are first counted per key value (a partial aggregate), then summed: rows minus
    non-NULL key groups is the primary-key violation count.
    """
    per_key = [F.count("*").alias("_rows")]
    totals = [F.sum("_rows").alias("_rows"), F.count(spec.key).alias("_keys")]
    checks: list[tuple[str, str, Column]] = [
        (spec.key, "primary_key", F.col("_rows") - F.col("_keys"))
    ]
    for i, c in enumerate(spec.not_null):
        per_key.append(F.count_if(F.col(c).isNull()).alias(f"_nn{i}"))
        totals.append(F.sum(f"_nn{i}").alias(f"_nn{i}"))
        checks.append((c, "not_null", F.col(f"_nn{i}")))
    for i, (c, w) in enumerate(spec.widths.items()):
        per_key.append(F.count_if(_too_long(c, w)).alias(f"_len{i}"))
        totals.append(F.sum(f"_len{i}").alias(f"_len{i}"))
        checks.append((c, "max_length", F.col(f"_len{i}")))
    entries = F.array(
        *[
            F.struct(
                F.lit(spec.name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.coalesce(v, F.lit(0)).cast("bigint").alias("violations"),
            )
            for c, rule, v in checks
        ]
    )
    return df.groupBy(spec.key).agg(*per_key).agg(*totals).select(F.inline(entries))


def check_constraints(wh: Warehouse) -> DataFrame:
    """One row per declared constraint of the ten tables, with its violation count (zeros included)."""
    out = None
    for spec in WAREHOUSE_TABLES:
        part = table_violations(spec, wh.table(spec.name))
        out = part if out is None else out.unionByName(part)
    return out


def tag_invalid(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Adds ``_reason``: 'not_null', 'too_long', 'duplicate_key' or NULL for a valid row.

    Among rows passing the first two rules that share a key, exactly one stays valid: the one
    read first. Its scan position is found with a per-key minimum (a partial aggregate) and
    joined back on (key, position), so a key held by many rows is never gathered in one task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    null_rule = F.lit(False)
    for c in spec.not_null:
        null_rule = null_rule | F.col(c).isNull()
    long_rule = F.lit(False)
    for c, w in spec.widths.items():
        long_rule = long_rule | _too_long(c, w)
    tagged = df.withColumns(
        {
            "_reason": F.when(null_rule, "not_null").when(long_rule, "too_long"),
            "_pos": F.monotonically_increasing_id(),
        }
    ).checkpoint()  # positions are given once, whatever the rows come from
    first = (
        tagged.where(F.col("_reason").isNull())
        .groupBy(spec.key)
        .agg(F.min("_pos").alias("_pos"))
        .withColumn("_keep", F.lit(True))
    )
    # Rejected rows never match a kept position, so they keep their first reason.
    return tagged.join(first, [spec.key, "_pos"], "left").select(
        *spec.columns,
        F.when(F.col("_reason").isNotNull(), F.col("_reason"))
        .when(F.col("_keep"), F.lit(None).cast("string"))
        .otherwise(F.lit("duplicate_key"))
        .alias("_reason"),
    )


def quarantine_invalid_rows(spark: SparkSession, wh: Warehouse, out_dir: str) -> DataFrame:
    """Splits every table into valid and quarantined rows and stores both under ``out_dir``.

    Each table is written once, partitioned by outcome: ``out_dir/<table>/outcome=valid`` and
    ``outcome=quarantined`` (with a ``reason`` column). Returns [table_name, row_key, reason] for
    the quarantined rows, read back from what was stored.
    """
    out = None
    for spec in WAREHOUSE_TABLES:
        tagged = tag_invalid(spec, wh.table(spec.name))
        (
            tagged.withColumnRenamed("_reason", "reason")
            .withColumn("outcome", F.when(F.col("reason").isNull(), VALID).otherwise(QUARANTINED))
            .write.partitionBy("outcome")
            .parquet(f"{out_dir}/{spec.name}")
        )
        schema = f"{spec.key} string, reason string, outcome string"  # stated, as an empty table stores no file
        stored = spark.read.schema(schema).parquet(f"{out_dir}/{spec.name}").where(F.col("outcome") == QUARANTINED)
        part = stored.select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.key).cast("string").alias("row_key"),
            "reason",
        )
        out = part if out is None else out.unionByName(part)
    return out


def orphan_references(wh: Warehouse) -> DataFrame:
    """NULL and dangling references per implied link.

    Each child table is scanned once: its reference columns are unpivoted into (link, value)
    pairs and counted per pair (a partial aggregate, so a value referenced by a third of the rows
    becomes one row). Each parent table's keys are read once, and one join on
    (parent table, value) finds the dangling values of every link.
    """
    spark = wh.products.sparkSession
    links = spark.createDataFrame(list(LINKS), "child_table string, child_column string, parent_table string")
    per_value = None
    for child in dict.fromkeys(c for c, _, _ in LINKS):
        pairs = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(child).alias("child_table"),
                        F.lit(col).alias("child_column"),
                        F.lit(parent).alias("parent_table"),
                        F.col(col).alias("value"),
                    )
                    for c, col, parent in LINKS
                    if c == child
                ]
            )
        )
        part = wh.table(child).select(pairs.alias("p")).select("p.*")
        per_value = part if per_value is None else per_value.unionByName(part)
    counts = per_value.groupBy("child_table", "child_column", "parent_table", "value").agg(
        F.count("*").alias("n")
    )
    parent_keys = None
    for parent in dict.fromkeys(p for _, _, p in LINKS):
        keys = wh.table(parent).select(F.lit(parent).alias("parent_table"), F.col(SPECS[parent].key).alias("value"))
        parent_keys = keys if parent_keys is None else parent_keys.unionByName(keys)
    parent_keys = parent_keys.distinct().withColumn("_found", F.lit(True))
    per_link = (
        counts.join(parent_keys, ["parent_table", "value"], "left")
        .groupBy("child_table", "child_column", "parent_table")
        .agg(
            F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_refs"),
            F.sum(F.when(F.col("value").isNotNull() & F.col("_found").isNull(), F.col("n"))).alias(
                "dangling_refs"
            ),
        )
    )
    # Every link gets a row, zeros included, even when its child table is empty.
    return links.join(per_link, ["child_table", "child_column", "parent_table"], "left").select(
        "child_table",
        "child_column",
        "parent_table",
        F.coalesce("null_refs", F.lit(0)).cast("bigint").alias("null_refs"),
        F.coalesce("dangling_refs", F.lit(0)).cast("bigint").alias("dangling_refs"),
    )


def ambiguous_names(wh: Warehouse) -> DataFrame:
    """Customer, product and courier names held by two or more rows of their table."""
    out = None
    for table, col in (("customers", "customer_name"), ("products", "product_name"), ("couriers", "courier_name")):
        part = (
            wh.table(table)
            .groupBy(F.col(col).alias("name"))
            .agg(F.count("*").alias("matches"))
            .where(F.col("matches") >= 2)
            .select(F.lit(table).alias("table_name"), "name", "matches")
        )
        out = part if out is None else out.unionByName(part)
    return out


def deduplicate_order_items(spark: SparkSession, wh: Warehouse, out_dir: str) -> DataFrame:
    """Keeps one copy of each repeated order line, stores the result under ``out_dir``, returns it."""
    wh.order_items.distinct().write.parquet(out_dir)
    return spark.read.schema(SPECS["order_items"].schema).parquet(out_dir)


"""Loading, clustering and bulk onboarding of warehouse rows.

Writers validate whole request tables first and write each table's new rows
to a new folder; generated keys derive from the batch and request ids, so a
retried batch writes the same rows with the same keys. Nothing already
stored is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.keys import request_key, uuid_from
from shoplake.operators.joins import broadcast_up_to
from shoplake.sources.tables import (
    CATEGORIES,
    COURIERS,
    CUSTOMERS,
    CUSTOMERS_ADDRESS,
    INVENTORY,
    PRODUCTS,
    PRODUCTS_DISCOUNT,
    SPECS,
    WAREHOUSE_TABLES,
)
from shoplake.plans import inventory
from shoplake.sources.warehouse import Warehouse, read_table, unregister

ACCEPTED = "accepted"
NULL_VALUE = "null_value"
TOO_LONG = "too_long"
DUPLICATE_KEY = "duplicate_key"


def _longer(col: str, width: int) -> Column:
    return F.coalesce(F.char_length(F.col(col)) > width, F.lit(False))


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def _row_counts(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in frames.items():
        part = df.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------------------
# Loading and clustering


def load_warehouse(spark: SparkSession, root: str, out_dir: str, database: str = "shop") -> DataFrame:
    """Reads the ten raw tables with their declared types and stores them as tables of ``database``.

    Each table is written unchanged (repeated rows included) to ``out_dir/<table>`` and registered
    as an external table ``database.<table>``. An earlier registration of the same external table
    is repointed to the new files; a managed table of that name is refused. Returns
    [table_name, row_count] of the stored tables.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{out_dir}/_database'")
    stored = {}
    for spec in WAREHOUSE_TABLES:
        path = f"{out_dir}/{spec.name}"
        read_table(spark, root, spec.name).write.parquet(path)
        name = f"{database}.{spec.name}"
        unregister(spark, name)
        spark.catalog.createTable(name, path=path, source="parquet", schema=spec.schema)
        stored[spec.name] = spark.table(name)
    return _row_counts(spark, stored)


def cluster_table(spark: SparkSession, df: DataFrame, keys: list[str], tiebreak: str, path: str) -> DataFrame:
    """Rewrites ``df`` to the new folder ``path`` ordered on ``keys`` (then ``tiebreak``).

    Rows are range-partitioned on the keys followed by ``tiebreak``, so a run of equal lookup
    keys (e.g. a very popular product) is split across files instead of landing in one; Parquet
    min/max statistics then let a filter on the leading key skip files and row groups.
    """
    order = [*keys, tiebreak]
    df.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def cluster_tables(spark: SparkSession, wh: Warehouse, out_dir: str) -> DataFrame:
    """Rewrites every table that has lookup keys, ordered on those keys, under ``out_dir``.

    Returns [table_name, row_count] of the rewritten tables.
    """
    stored = {
        spec.name: cluster_table(spark, wh.table(spec.name), list(spec.sort_keys), spec.key, f"{out_dir}/{spec.name}")
        for spec in WAREHOUSE_TABLES
        if spec.sort_keys
    }
    return _row_counts(spark, stored)


# ---------------------------------------------------------------------------
# Plain inserts


def insert_rows(
    spark: SparkSession,
    wh: Warehouse,
    table: str,
    rows: DataFrame,
    out_dir: str,
    batch_id: str | None = None,
) -> DataFrame:
    """Stores ``rows`` as additions to ``table`` in the new folder ``out_dir``; stored rows stay as they are.

    ``wh.with_appended(**{table: result})`` is the warehouse that includes them.

    ``rows`` may carry any subset of the table's columns; omitted columns are NULL. A missing key
    is generated: from ``batch_id`` and the row's ``request_id`` when both are given (stable on
    retry), otherwise a random UUID fixed by this single write. Rows violating the table's
    NOT NULL or width rules (or repeating a key, stored or in this batch) are not appended; they go to
    ``out_dir/_rejected`` with a reason. Inserting order lines also stores the stock snapshot
    after them in ``out_dir/inventory``. Returns the appended rows as stored.
    """
    spec = SPECS[table]
    if batch_id is not None and "request_id" in rows.columns:
        generated = request_key(table, batch_id, F.col("request_id"))
    else:
        generated = F.uuid()
    key = F.col(spec.key) if spec.key in rows.columns else F.lit(None)
    filled = rows.select(
        F.coalesce(key.cast("string"), generated).alias(spec.key),
        *[
            (F.col(c) if c in rows.columns else F.lit(None)).cast(spec.schema[c].dataType).alias(c)
            for c in spec.columns[1:]
        ],
    )
    nulls = _any([F.col(c).isNull() for c in spec.not_null])
    long = _any([_longer(c, w) for c, w in spec.widths.items()])
    checked = filled.select(
        *spec.columns,
        F.when(nulls, NULL_VALUE).when(long, TOO_LONG).alias("_reason"),
        F.monotonically_increasing_id().alias("_row"),
    )
    checked.write.parquet(f"{out_dir}/_assessed")
    checked = spark.read.schema(checked.schema).parquet(f"{out_dir}/_assessed")
    # The stored keys are filtered by those of the batch where they lie; none else are shuffled.
    batch_keys = broadcast_up_to(checked.select(spec.key).distinct())
    stored_keys = wh.table(table).select(spec.key).join(batch_keys, spec.key, "left_semi").distinct().withColumn("_stored", F.lit(True))
    assessed = checked.join(stored_keys, spec.key, "left").withColumn("_reason", F.coalesce("_reason", F.when(F.col("_stored"), DUPLICATE_KEY)))
    first = assessed.where(F.col("_reason").isNull()).groupBy(spec.key).agg(F.min("_row").alias("_first"))
    assessed = assessed.join(first, spec.key, "left").withColumn(
        "_reason", F.coalesce("_reason", F.when(F.col("_row") != F.col("_first"), DUPLICATE_KEY))
    )
    assessed.where(F.col("_reason").isNotNull()).select(
        *spec.columns, F.col("_reason").alias("reason")
    ).write.parquet(f"{out_dir}/_rejected")
    assessed.where(F.col("_reason").isNull()).select(*spec.columns).write.parquet(f"{out_dir}/{table}")
    added = spark.read.schema(spec.schema).parquet(f"{out_dir}/{table}")
    if table == "order_items":
        # New order lines lower stock as they are inserted: the snapshot after them is stored too.
        inventory.apply_inventory(wh, added).write.parquet(f"{out_dir}/inventory")
    return added


# ---------------------------------------------------------------------------
# Couriers


def new_couriers(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Couriers named in requests but missing from the table, with generated keys.

    A name qualifies when it is non-NULL, at most 50 characters and equal to no stored name
    (exact comparison). Its key derives from the name alone, so re-running is stable.
    """
    width = COURIERS.widths["courier_name"]
    names = (
        requests.select("courier_name")
        .where(F.col("courier_name").isNotNull() & (F.char_length("courier_name") <= width))
        .distinct()
    )
    return names.join(wh.couriers.select("courier_name"), "courier_name", "left_anti").select(
        uuid_from("courier", F.col("courier_name")).alias("courier_id"), "courier_name"
    )


def register_couriers(spark: SparkSession, wh: Warehouse, requests: DataFrame, out_dir: str) -> DataFrame:
    """Appends the missing couriers to a copy of the courier table in ``out_dir/couriers``.

    Returns the new rows [courier_id, courier_name].
    """
    return insert_rows(spark, wh, "couriers", new_couriers(wh, requests), out_dir)


# ---------------------------------------------------------------------------
# Customers


def customer_request_status(requests: DataFrame) -> Column:
    """'null_value', 'too_long' or 'accepted' for a sign-up request."""
    nulls = _any([F.col(c).isNull() for c in ("customer_name", "email")])
    widths = {**CUSTOMERS.widths, **CUSTOMERS_ADDRESS.widths}
    long = _any([_longer(c, w) for c, w in widths.items()])
    return F.when(nulls, NULL_VALUE).when(long, TOO_LONG).otherwise(ACCEPTED)


def assess_customer_requests(requests: DataFrame, batch_id: str) -> DataFrame:
    """Adds ``status`` and the new customer and address keys to every sign-up request."""
    rid = F.col("request_id")
    return requests.withColumns(
        {
            "status": customer_request_status(requests),
            "customer_id": request_key("customer", batch_id, rid),
            "address_id": request_key("address", batch_id, rid),
        }
    )


def write_customer_rows(assessed: DataFrame, out_dir: str) -> None:
    """Writes customers, addresses and rejects of assessed sign-up requests below ``out_dir``."""
    accepted = assessed.where(F.col("status") == ACCEPTED)
    accepted.select(*CUSTOMERS.columns).write.parquet(f"{out_dir}/customers")
    accepted.select(*CUSTOMERS_ADDRESS.columns).write.parquet(f"{out_dir}/customers_address")
    assessed.where(F.col("status") != ACCEPTED).select(
        "request_id", F.col("status").alias("reason")
    ).write.parquet(f"{out_dir}/rejects")


def add_customers(spark: SparkSession, requests: DataFrame, batch_id: str, out_dir: str) -> DataFrame:
    """Adds one customer and one address per valid sign-up request (no deduplication).

    Writes ``customers``, ``customers_address`` and ``rejects`` below ``out_dir`` and returns
    [request_id, status] for every request.
    """
    assess_customer_requests(requests, batch_id).write.parquet(f"{out_dir}/assessed")
    assessed = spark.read.parquet(f"{out_dir}/assessed")
    write_customer_rows(assessed, out_dir)
    return assessed.select("request_id", "status")


# ---------------------------------------------------------------------------
# Products

PRODUCT_OUTPUT = (
    "product_name",
    "category_name",
    "price",
    "stock_quantity",
    "discount_name",
    "discount_percent",
    "deleted_at",
)


def product_request_status(requests: DataFrame) -> Column:
    """'null_value', 'too_long' or 'accepted' for a product onboarding request."""
    nulls = _any([F.col(c).isNull() for c in ("product_name", "category_name", "price", "quantity")])
    long = _any([_longer(c, 100) for c in ("product_name", "category_name", "discount_name")])
    return F.when(nulls, NULL_VALUE).when(long, TOO_LONG).otherwise(ACCEPTED)


def add_products(spark: SparkSession, requests: DataFrame, batch_id: str, out_dir: str) -> DataFrame:
    """Adds a category record, a stock row, a product and a discount row per valid request.

    Nothing is reused: an existing category name gets another record. Writes the four tables and
    ``rejects`` below ``out_dir``; returns the stored values of every accepted request, read back
    by joining the four new tables on their new keys.
    """
    rid = F.col("request_id")
    assessed = requests.withColumns(
        {
            "status": product_request_status(requests),
            "category_id": request_key("category", batch_id, rid),
            "inventory_id": request_key("inventory", batch_id, rid),
            "product_id": request_key("product", batch_id, rid),
            "discount_id": request_key("discount", batch_id, rid),
            "stock_quantity": F.col("quantity"),
        }
    )
    assessed.write.parquet(f"{out_dir}/assessed")
    assessed = spark.read.parquet(f"{out_dir}/assessed")
    accepted = assessed.where(F.col("status") == ACCEPTED)
    for spec in (CATEGORIES, INVENTORY, PRODUCTS, PRODUCTS_DISCOUNT):
        accepted.select(*spec.columns).write.parquet(f"{out_dir}/{spec.name}")
    assessed.where(F.col("status") != ACCEPTED).select(
        "request_id", F.col("status").alias("reason")
    ).write.parquet(f"{out_dir}/rejects")

    stored = {
        s.name: spark.read.schema(s.schema).parquet(f"{out_dir}/{s.name}")
        for s in (CATEGORIES, INVENTORY, PRODUCTS, PRODUCTS_DISCOUNT)
    }
    return (
        stored["products"]
        .join(stored["categories"], "category_id")
        .join(stored["inventory"], "inventory_id")
        .join(stored["products_discount"], "discount_id")
        .select(*PRODUCT_OUTPUT)
    )


ADD_CUSTOMERS_SQL = """
SELECT request_id, CASE
  WHEN customer_name IS NULL OR email IS NULL THEN 'null_value'
  WHEN length(customer_name) > 100 OR length(email) > 100 OR length(city) > 100 OR length(phone) > 20
       OR length(address_line) > 255 OR length(province) > 20 THEN 'too_long'
  ELSE 'accepted' END AS status
FROM customer_requests
"""

REGISTER_COURIERS_SQL = """
SELECT DISTINCT courier_name FROM order_requests r
WHERE courier_name IS NOT NULL AND length(courier_name) <= 50
  AND NOT EXISTS (SELECT 1 FROM couriers c WHERE c.courier_name = r.courier_name)
"""


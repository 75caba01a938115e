"""Upkeep of the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources.tables import CATEGORIES, PRODUCTS
from shoplake.sources.warehouse import Warehouse


def consolidate_categories(spark: SparkSession, wh: Warehouse, out_dir: str) -> DataFrame:
    """Merges category records of equal name and points their products to the one that stays.

    The smallest id of a name stays. Writes new ``categories`` and ``products`` tables below
    ``out_dir``; products without a category, or with an unknown one, stay as they are. Returns
    [category_name, category_id, merged_records, products] for every name.
    """
    merged = wh.categories.groupBy("category_name").agg(F.min("category_id").alias("kept"), F.count("*").alias("merged_records"))
    same_name = F.col("category_name").eqNullSafe(F.col("name"))
    moved = (
        wh.categories.join(merged.select(F.col("category_name").alias("name"), "kept"), same_name)
        .groupBy("category_id")
        .agg(F.min("kept").alias("kept"))
    )
    merged.select(F.col("kept").alias("category_id"), "category_name").select(*CATEGORIES.columns).write.parquet(f"{out_dir}/categories")
    products = wh.products.join(moved, "category_id", "left").withColumn("category_id", F.coalesce("kept", "category_id"))
    products.select(*PRODUCTS.columns).write.parquet(f"{out_dir}/products")

    stored = spark.read.schema(PRODUCTS.schema).parquet(f"{out_dir}/products")
    counts = stored.groupBy("category_id").agg(F.count("*").alias("products"))
    return (
        merged.withColumnRenamed("kept", "category_id")
        .join(counts, "category_id", "left")
        .select("category_name", "category_id", "merged_records", F.coalesce("products", F.lit(0)).alias("products"))
    )

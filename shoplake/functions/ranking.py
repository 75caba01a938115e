"""Dense ranking of aggregated values, highest first, keeping every tie.

Ranks are taken over the *distinct* values only.

* With a rank limit ``n`` the top ``n`` distinct values are found with a
  per-partition top-k (no global sort of the input), so at most ``n`` values
  reach a single task; they are ranked there and joined back.
* Without a limit the distinct values are range-partitioned in descending
  order and ranked within their partition; each partition's offset is the
  number of values in the partitions before it (one row per partition, a
  table bounded by the partition count), so no task holds all values.

Rows whose value is NULL are never returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.settings import ensure_checkpoint_dir


def _top_values(values: DataFrame, value: str, rank: str, n: int) -> DataFrame:
    top = values.orderBy(F.col(value).desc()).limit(n)
    return top.withColumn(rank, F.dense_rank().over(Window.orderBy(F.col(value).desc())))


def _all_values(values: DataFrame, value: str, rank: str) -> DataFrame:
    # Range bounds come from a sample and may differ between two evaluations, so the partition of
    # each value is stored before ranks and offsets are derived from it.
    ensure_checkpoint_dir(values.sparkSession)
    ranged = values.repartitionByRange(F.col(value).desc()).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(F.col(value).desc()))
    )
    sizes = local.groupBy("_part").agg(F.count("*").alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return local.join(offsets, "_part").select(
        value, (F.col("_offset") + F.col("_local")).cast("int").alias(rank)
    )


def dense_rank_desc(df: DataFrame, value: str, rank: str = "rank", n: int | None = None) -> DataFrame:
    """Adds ``rank`` = dense rank of ``value`` (highest first); keeps ranks <= ``n`` when given."""
    values = df.select(value).where(F.col(value).isNotNull()).distinct()
    ranked = _all_values(values, value, rank) if n is None else _top_values(values, value, rank, n)
    return df.join(ranked, value, "inner")

"""Choosing a join by the measured size of its small side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else as it is.

    For narrow tables that are cheap to count, such as stored totals per group. Beyond the limit
    Spark joins by a shuffle and splits skewed partitions itself.
    """
    return F.broadcast(df) if len(df.select(F.lit(1)).head(rows + 1)) <= rows else df


def hash_sample(rows: DataFrame, size: int, *key: str) -> DataFrame:
    """About ``size`` rows, and never more: those whose ``key`` columns have the smallest hashes.

    The same rows come out at every evaluation. Only one number reaches the driver.
    """
    order = F.xxhash64(*key, F.lit(5))
    last = rows.select(order.alias("h")).orderBy("h").limit(size).agg(F.max("h")).first()[0]
    return rows.where(order <= F.lit(last)).limit(size)

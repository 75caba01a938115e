"""Bounded-memory summaries used by the approximate reports.

``frequent_items`` is a weighted Misra-Gries summary. Every partition keeps
at most ``k`` counters while it streams its Arrow batches: counts are added,
and whenever more than ``k`` keys are held the (k+1)-th largest count is
subtracted from all of them and non-positive counters are dropped. A
partition's counter for a key then underestimates the key's weight by at
most W/(k+1), W being the partition's total weight; summed over partitions,
a key's estimate is low by at most (total weight)/(k+1). Positive and
negative weights (returns) are summarised separately and subtracted.
Per-partition summaries are merged by an ordinary Spark aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("item", T.StringType()),
        T.StructField("positive", T.LongType()),
        T.StructField("negative", T.LongType()),
        T.StructField("weight", T.LongType()),
    ]
)


def _prune(counters: pd.Series, k: int) -> pd.Series:
    if len(counters) <= k:
        return counters
    cut = counters.nlargest(k + 1).iloc[-1]
    kept = counters[counters > cut] - cut
    return kept


def _summarize(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pos = pd.Series(dtype="int64")
        neg = pd.Series(dtype="int64")
        weight = 0
        for pdf in batches:
            w = pdf["weight"].astype("int64")
            weight += int(w.sum())
            up = w > 0
            down = w < 0
            if up.any():
                pos = _prune(pos.add(w[up].groupby(pdf["item"][up]).sum(), fill_value=0), k)
            if down.any():
                neg = _prune(neg.add((-w[down]).groupby(pdf["item"][down]).sum(), fill_value=0), k)
        items = pos.index.union(neg.index)
        out = pd.DataFrame(
            {
                "item": items.astype(object),
                "positive": pos.reindex(items, fill_value=0).astype("int64").to_numpy(),
                "negative": neg.reindex(items, fill_value=0).astype("int64").to_numpy(),
                "weight": 0,
            }
        )
        total = pd.DataFrame({"item": [None], "positive": [0], "negative": [0], "weight": [weight]})
        yield pd.concat([out, total], ignore_index=True)

    return run


def frequent_items(df: DataFrame, item: str, weight: str, k: int) -> DataFrame:
    """Per-partition Misra-Gries summaries of ``weight`` per ``item``.

    Returns [item, positive, negative, weight]: counter rows (item not NULL) and one row per
    partition with the partition's total ``weight`` (item NULL). Rows with a NULL item are ignored.
    """
    src = df.select(F.col(item).alias("item"), F.col(weight).cast("bigint").alias("weight")).where(
        F.col("item").isNotNull() & F.col("weight").isNotNull()
    )
    return src.mapInPandas(_summarize(k), SUMMARY_SCHEMA)

"""Exact ranks of all rows of a table by parallel sorting with regular samples.

Every partition is sorted where it lies. Rows at regular distances in these runs show how the keys
are spread, and every so many of them, in order, become splitters. Rows then move to the segment
between their two splitters, segments are sorted on their own, and a row's rank is its place in the
segment plus the sizes of all segments before. No task holds more than about its share of the rows,
however many of them have equal keys.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.settings import ensure_checkpoint_dir

#: Sampled keys that reach the driver, about.
SAMPLES = 100_000
_LAST = (1 << 63) - 1


def with_rank(rows: DataFrame, order: Sequence[str], rank: str = "rank", samples: int = SAMPLES) -> DataFrame:
    """``rows`` with their place, from 1, in ascending order of the whole-number columns ``order``.

    Nulls come last. Rows with equal keys get different ranks in no particular order. An empty table
    gives no rows. A column named like ``rank`` is replaced.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    columns = [c for c in rows.columns if c != rank]
    keys = [f"_key{i}" for i in range(len(order) + 1)]
    runs = (
        rows.select(*columns, *(F.coalesce(F.col(c).cast("long"), F.lit(_LAST)).alias(k) for c, k in zip(order, keys)))
        .withColumn(keys[-1], F.monotonically_increasing_id())  # tells rows with equal keys apart
        .sortWithinPartitions(*keys)
        .checkpoint()
    )
    gap = max(1, runs.count() // samples)

    def regular(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            yield batch.take(pa.array(np.arange((gap // 2 - seen) % gap, len(batch), gap)))
            seen += len(batch)

    found = runs.select(keys).mapInArrow(regular, ", ".join(f"{k} long" for k in keys)).toArrow()
    sample = np.stack([found[k].to_numpy() for k in keys])
    sample = sample[:, np.lexsort(sample[::-1])]
    segments = int(spark.conf.get("spark.sql.shuffle.partitions"))
    splitters = sample[:, np.linspace(0, sample.shape[1], segments + 1).astype(int)[1:-1]] if sample.size else sample

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = np.concatenate([splitters, np.stack([batch[k].to_numpy() for k in keys])], axis=1)
            merged = np.lexsort(both[::-1])
            passed = np.empty(len(merged), np.int64)
            passed[merged] = np.cumsum(merged < splitters.shape[1])
            yield batch.append_column("_segment", pa.array(passed[splitters.shape[1] :]))

    schema = T.StructType([*runs.schema, T.StructField("_segment", T.LongType())])
    placed = runs.mapInArrow(place, schema)
    before = Window.orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)  # one row for each segment
    sizes = placed.groupBy("_segment").count().select("_segment", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_segment").orderBy(*keys))
    return placed.withColumn("_inside", inside).join(F.broadcast(sizes), "_segment").select(*columns, (F.col("_before") + F.col("_inside")).alias(rank))

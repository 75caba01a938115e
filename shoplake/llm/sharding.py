"""Contiguous shards of nearly equal byte size.

Documents are ordered by id and laid end to end; the line is cut at equal byte targets. Positions
on it are prefix sums in two levels: every range partition adds up its own documents, the totals
of the partitions (one row each) give each partition's offset, and a document's place is the
offset plus the bytes before it in its partition. No task sees more than one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.settings import ensure_checkpoint_dir


def document_size(text) -> F.Column:
    """UTF-8 bytes of the text plus one for its separator; a null text counts as empty."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shard_by_bytes(docs: DataFrame, shards: int = 16) -> DataFrame:
    """[doc_id, size, text_crc32, shard, slot] for every row of ``docs`` (needs doc_id and text).

    Shards hold consecutive ids. A document belongs to the shard in which its middle byte falls,
    so a shard misses the equal share by at most half a document at either end. ``slot`` numbers
    the documents of a shard from 0 without gaps.

    Null ids come first, repeated ids stand next to each other and keep one slot each, an empty
    table gives no rows, and other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    order = ["doc_id", "text_crc32", "size"]
    text = F.coalesce("text", F.lit(""))
    # Range bounds come from a sample and may differ between two evaluations, so the partition of
    # each document is stored before anything is derived from it.
    rows = (
        docs.select("doc_id", document_size(F.col("text")).alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
        .repartitionByRange(*order)
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    before, everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    totals = rows.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("part_bytes").over(everything).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy(*order)
    middle = 2 * (F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))) - F.col("size")
    placed = rows.join(offsets, "part").select(
        *order,
        F.floor(middle * shards / (2 * F.col("all_bytes"))).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(inside) - 1).alias("place"),
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first_place"))  # one row for each shard
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first_place")).alias("slot")
    )

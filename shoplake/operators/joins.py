"""Row-level joins whose big side may concentrate on a few keys.

A product can carry a third of all order lines and a customer a third of all
orders. Joining such rows to their dimension by hashing the key alone sends a
hot key's rows to one task. :func:`hot_keys` finds, from a sample of a stored
table's key column, the keys that hold more than one task's share of the rows;
there are fewer of them than tasks. :func:`salted_join` spreads their rows over
as many salts as they fill tasks and repeats only their dimension rows once per
salt. NULL keys match nothing and are spread over all tasks. Other keys join as
usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_FRACTION = 0.01


def _tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(table: DataFrame, key: str, fraction: float = SAMPLE_FRACTION, seed: int = 17) -> DataFrame:
    """[key, _salts] for the keys of ``table`` that hold more than one task's share of its rows.

    Reads only the key column, and is evaluated here, once: both sides of a join must agree on the
    salts. Give a stored table, not the result of a join.
    """
    counts = table.select(key).sample(fraction=fraction, seed=seed).groupBy(key).agg(F.count("*").alias("_n"))
    rows = counts.agg(F.sum("_n")).first()[0] or 0
    share = max(rows / _tasks(table), 10.0)  # below that a sample says nothing about a key
    hot = counts.where(F.col(key).isNotNull() & (F.col("_n") > share)).select(key, F.ceil(F.col("_n") / share).cast("int").alias("_salts"))
    return table.sparkSession.createDataFrame(hot.collect(), hot.schema)  # fewer rows than tasks


def salted_join(big: DataFrame, small: DataFrame, key: str, hot: DataFrame, how: str = "inner") -> DataFrame:
    """``big.join(small, key, how)`` with the ``hot`` keys (see :func:`hot_keys`) spread over several tasks.

    ``small`` must hold at most one row per key (a dimension). ``how`` is 'inner' or 'left'.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    salts = F.when(F.col(key).isNull(), _tasks(big)).otherwise(F.coalesce("_salts", F.lit(1)))
    big_salted = big.join(hot, key, "left").withColumn("_salt", F.pmod(row_hash, salts).cast("int")).drop("_salts")
    small_salted = (
        small.join(hot, key, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
        .drop("_salts")
    )
    return big_salted.join(small_salted, [key, "_salt"], how).drop("_salt")


def broadcast_up_to(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``df``, a stored table or cheap to count, marked for broadcast if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def possibly_in(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with the column ``_possible``: false only where no row of ``keys`` has the same ``key``; NULL equals NULL.

    For picking few of many rows without shuffling them all, before an exact join or grouping. ``keys``, stored or cheap to
    count, are broadcast as a bitmap of hashes, about 4 bytes for each key; of the other rows some 3% are marked as well.
    """
    bits = min(max(32 * keys.count(), 2**20), 2**31)  # 256 MB at most; beyond that more rows are marked
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    bucket, position = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmaps = (
        keys.select(bucket.alias("_bucket"), position.alias("_position"))
        .repartition("_bucket")  # moves the positions, not a bitmap from every task
        .groupBy("_bucket")
        .agg(F.bitmap_construct_agg("_position").alias("_bits"))
    )
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    marked = F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
    return rows.join(F.broadcast(bitmaps), bucket == F.col("_bucket"), "left").select(*rows.columns, marked.alias("_possible"))

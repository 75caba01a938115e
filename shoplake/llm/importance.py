"""Drawing the documents that look most like a target collection.

Every word of a text falls into one of a fixed number of buckets by its hash. A bucket's gain is the
log ratio of its share in the target to its share in the documents, and a document weighs the sum
of the gains of its words. Adding a Gumbel-distributed number to each weight and taking the highest
sums draws documents without replacement, with chances that follow the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.learning import apply, types
from shoplake.llm.ranks import with_rank
from shoplake.llm.words import ALPHANUMERIC, LOWER, Words, crc32, slices

BUCKETS = 10_000


def _buckets(texts: pa.Array, buckets: int) -> tuple[Words, np.ndarray]:
    words = Words.of(texts, ALPHANUMERIC, LOWER)
    return words, (crc32(words.data, words.starts, words.ends) % np.uint32(buckets)).astype(np.int64)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many words of the ``text`` column fall into each bucket; ``buckets`` numbers reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for start, stop in slices(batch["text"]):
                total += np.bincount(_buckets(batch["text"].slice(start, stop - start), buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "n": total[used]})

    found = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in ``target`` and ``source``, rounded down."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target))) for s, t in zip(source.tolist(), target.tolist())])


def weigh(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """[doc_id, n_features, weight] of every row of ``docs``, against the texts of ``target``."""
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))

    def run(texts: pa.Array) -> dict[str, np.ndarray]:
        words, bucket = _buckets(texts, buckets)
        sums = np.concatenate([[0], np.cumsum(gain[bucket])])
        return {"n_features": words.counts, "weight": np.diff(sums[words.first])}

    return apply(docs, types(docs, ["doc_id"]), {"n_features": "long", "weight": "long"}, run)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024, buckets: int = BUCKETS) -> DataFrame:
    """[doc_id, n_features, weight, score, rank] of every row of ``docs`` (whole-number doc_id, text).

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn: those with
    the highest ``score``, ties to the smaller doc_id. Their ``rank`` counts from 1; it is null for all
    others. The random part of a score is a hash of ``seed`` and doc_id, so every run draws the same.

    A null text has no words and weighs 0. Rows with equal ids are scored and ranked each; a null id
    counts as the largest. An empty target makes rare words weigh more; empty ``docs`` give no rows.
    """
    draw = F.conv(F.substring(F.sha2(F.encode(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), "UTF-8"), 256), 1, 8), 16, 10)
    luck = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / F.lit(float(1 << 32)))))
    scored = weigh(docs, target, buckets).withColumn("score", F.col("weight") + luck)
    known = F.col("n_features") >= least_words
    ranked = with_rank(scored.withColumn("_order", F.when(known, -F.col("score"))), ["_order", "doc_id"])
    drawn = ranked.where(known).count() * percent // 100
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))

"""Removing passages that occur more than once in a corpus, by seed and extend.

A passage counts as repeated if ``length`` consecutive words of it stand anywhere else. Seeds are
winnowed anchors: of every ``length``-word window, the smallest hash of its ``ANCHOR``-word runs is
kept, so two equal windows always keep an anchor at the same place. Documents meet on equal
anchors, and a seed is extended both ways in two steps:

* as far as any window through the anchor can reach: where this whole region is equal, all of it
  is repeated. That settles copies and shared passages, at one row for each anchor;
* otherwise window by window, for one example of each different region around an anchor.

Neither step lists pairs: equal regions and equal windows are counted by hash (128 bits in all),
so a passage in a third of all documents costs as much for each of them as any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.words import Windows, Words, mix, slices
from shoplake.settings import ensure_checkpoint_dir

#: Words in an anchor. Shorter anchors are fewer, longer ones meet by chance less often.
ANCHOR = 8
_PLACE = np.uint64(28)  # low bits that hold a word's place while minima are taken


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    span = 1
    while 2 * span <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(words: Words, length: int) -> tuple[np.ndarray, ...]:
    """(anchor hash, region hash, row, region start, region length) of every winnowed anchor.

    Starts count words from the beginning of the row's text.
    """
    hashes = words.hashes()
    n = len(hashes)
    if n < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int32, np.int32))
    windows = Windows(hashes)
    at = np.arange(n - ANCHOR + 1)
    runs = windows.hashes(at, at + ANCHOR)
    # The smallest hash wins, and the leftmost of equal ones.
    least = _sliding_minimum((runs >> _PLACE << _PLACE) | at.astype(np.uint64), length - ANCHOR + 1)
    whole = words.rows[: n - length + 1] == words.rows[length - 1 :]
    at = np.unique((least[whole] & ((np.uint64(1) << _PLACE) - np.uint64(1))).astype(np.int64))
    rows = words.rows[at]
    start = np.maximum(at + ANCHOR - length, words.first[rows])
    end = np.minimum(at + length, words.first[rows + 1])
    region = mix(windows.hashes(start, end) ^ (at - start).astype(np.uint64))
    return runs[at].view(np.int64), region.view(np.int64), rows, (start - words.first[rows]).astype(np.int32), (end - start).astype(np.int32)


def _covered(n: int, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which of n words lie in one of the spans."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + sizes, -1)
    return np.cumsum(edges[:-1]) > 0


def _spans(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """(starts, sizes) for each row of an array<struct<start, size>> column; nulls are empty."""
    offsets = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
    flat = column.flatten()
    starts, sizes = flat.field("start").to_numpy(), flat.field("size").to_numpy()
    return [(starts[a:b], sizes[a:b]) for a, b in zip(offsets, offsets[1:])]


def _each(make: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    """Runs ``make`` over slices of bounded text size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                yield make(batch.slice(start, stop - start))

    return run


def remove_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """[doc_id, n_words, n_removed, kept_text] for every row of ``docs`` (needs doc_id and text).

    Words are what stands between ASCII white space, compared as they are. A word goes if it lies
    in a window of ``length`` words that also starts elsewhere, in another document or in the same
    one; all windows are judged on the input. What is left is joined by single spaces.

    A null text has no words. Repeated rows, and rows that share a doc_id, are documents of their
    own and count as copies of each other if their texts are equal. Other columns are ignored; an
    empty table gives no rows.
    """
    if length <= ANCHOR:
        raise ValueError(f"length must be more than {ANCHOR}")
    ensure_checkpoint_dir(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    # What is repeated depends on the text alone, so equal texts may share an entry.
    keyed = docs.select("doc_id", "text", F.coalesce(F.xxhash64("doc_id"), F.lit(0)).alias("k1"), F.xxhash64("text").alias("k2"))
    keys = ["k1", "k2"]

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        anchor, region, rows, start, size = anchors(Words.of(batch["text"]), length)
        k1, k2 = (batch[k].to_numpy()[rows] for k in keys)
        return pa.record_batch({"k1": k1, "k2": k2, "anchor": anchor, "region": region, "start": start, "size": size})

    seeds = keyed.mapInArrow(_each(find), "k1 long, k2 long, anchor long, region long, start int, size int")
    shared = seeds.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    seeds = seeds.join(shared, "anchor").checkpoint()  # most anchors stand in one place only
    span = F.struct("start", "size")
    regions = seeds.groupBy("anchor", "region").agg(F.count("*").alias("n"), F.min(F.struct("k1", "k2", "start", "size")).alias("example"))
    equal = seeds.join(regions.where("n > 1").select("anchor", "region"), ["anchor", "region"]).select(*keys, "start", "size")
    several = regions.groupBy("anchor").agg(F.count("*").alias("m")).where("m > 1").select("anchor")
    unequal = regions.join(several, "anchor").select("example.*").groupBy(*keys).agg(F.collect_set(span).alias("spans"))

    def extend(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(batch["text"])
        hashes = words.hashes()
        starts = np.concatenate(
            [np.zeros(0, np.int64)]
            + [
                words.first[row] + np.flatnonzero(_covered(int(words.counts[row]) + 1, s, z - length + 1))
                for row, (s, z) in enumerate(_spans(batch["spans"]))
            ]
        )
        one, two = (Windows(hashes, which).hashes(starts, starts + length).view(np.int64) for which in (0, 1))
        rows = words.rows[starts] if len(starts) else starts
        k1, k2 = (batch[k].to_numpy()[rows] for k in keys)
        return pa.record_batch({"k1": k1, "k2": k2, "one": one, "two": two, "start": (starts - words.first[rows]).astype(np.int32)})

    # The same columns as in the last join, so that the texts are shuffled once for all.
    windows = keyed.join(unequal, keys).select("doc_id", "text", *keys, "spans").mapInArrow(_each(extend), "k1 long, k2 long, one long, two long, start int")
    twice = windows.groupBy("one", "two").agg(F.count("*").alias("n")).where("n > 1").select("one", "two")
    extended = windows.join(twice, ["one", "two"]).select(*keys, "start", F.lit(length).alias("size"))
    repeated = equal.union(extended).groupBy(*keys).agg(F.collect_set(span).alias("spans"))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        total, removed, kept = [], [], []
        for text, (starts, sizes) in zip(batch["text"], _spans(batch["spans"])):
            words = (text.as_py() or "").encode().split()
            total.append(len(words))
            if len(starts):
                words = list(compress(words, ~_covered(len(words), starts, sizes)))
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(kept, pa.string())}
        )

    return (
        keyed.join(repeated, keys, "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(_each(cut), f"doc_id {kind}, n_words long, n_removed long, kept_text string")
    )

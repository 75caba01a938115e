"""Near-duplicate documents by SimHash, compared with bit-sliced counters.

A fingerprint has 64 bits; a bit is set if more than half of the document's shingle hashes have
it. Documents are linked when their fingerprints differ in at most ``distance`` bits.

Equal fingerprints are merged first. The 64 bits are then cut into ``distance + 2`` parts: two
linked fingerprints agree in at least two parts, so each pair of parts gives one table of blocks
that are equal in both, and every link lies inside a block of some table. A block of more than
``BLOCK`` fingerprints is split, and its pieces meet pair by pair in blocks of their own.

Inside a block, bit i of all fingerprints is stored as one row of machine words. XORing a row with
itself shifted by k compares every fingerprint with its k-th successor, 64 pairs a word; the
differing bits are added up in carry-save counters that overflow beyond the allowed distance, and
a comparison ends as soon as no pair is left within it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.components import connected_components
from shoplake.settings import ensure_checkpoint_dir

BITS = 64
#: Fingerprints in a piece of a block; two pieces meet in one task.
BLOCK = 4096
#: Rows of complete blocks that are compared at once.
ROWS_AT_ONCE = 1 << 17
#: Rows of bits added between two looks at whether any pair is left.
STEP = 8
SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The unsigned fingerprint of a text: ASCII letters lower-cased, words between ASCII white space.

    A text with fewer words than a shingle is one shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths).tolist(), ends[min(shingle, len(words)) - 1 :].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts, ends)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """[doc_id, print]: each document's fingerprint as a signed long."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "print": pa.array(prints.view(np.int64))})

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, print long")


def _find(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of a[i] and b[i]; ``parent`` points every row to its group's first row."""
    while len(a):
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        np.minimum.at(parent, high, low)
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]
        apart = parent[a] != parent[b]
        a, b = a[apart], b[apart]


def groups_within(blocks: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """For each row the first row of its group; rows are linked within a block (equal ``blocks``).

    Rows of a block must stand together. Pairs that are already in one group are not compared.
    """
    n = len(prints)
    _, first, sizes = np.unique(blocks, return_index=True, return_counts=True)
    by_size = np.argsort(-sizes, kind="stable")  # large blocks first: the rows still busy stay a prefix
    first, sizes = first[by_size], sizes[by_size]
    ends = np.cumsum(sizes)
    order = np.repeat(first - (ends - sizes), sizes) + np.arange(n)
    end = np.repeat(ends, sizes)
    prints = prints[order]
    # planes[i] holds bit i of every fingerprint, 64 of them to a word, with spare words at the end.
    width = n // 64 + 2
    planes = np.zeros((BITS, width * 8), np.uint8)
    for i in range(BITS):
        packed = np.packbits((prints >> np.uint64(i)).astype(np.uint8) & 1, bitorder="little")
        planes[i, : len(packed)] = packed
    planes = planes.view("<u8")
    counters = max(1, int(distance).bit_length())
    spare = (1 << counters) - 1 - distance  # so that a counter overflows at distance + 1
    parent = np.arange(n)
    for k in range(1, int(sizes[0]) if n else 0):
        busy = int(ends[np.searchsorted(-sizes, -k, side="left") - 1])  # rows of blocks larger than k
        rows = busy - k
        open_pairs = (np.arange(rows) + k < end[:rows]) & (parent[:rows] != parent[k:busy])
        if not open_pairs.any():
            continue
        words = rows // 64 + 1
        left = np.zeros(words * 8, np.uint8)
        packed = np.packbits(open_pairs, bitorder="little")
        left[: len(packed)] = packed
        left = left.view("<u8").copy()
        count = [np.full(words, ~np.uint64(0) if spare >> c & 1 else np.uint64(0)) for c in range(counters)]
        skip, shift = divmod(k, 64)
        for at in range(0, BITS, STEP):
            some = planes[at : at + STEP]
            moved = some[:, skip : skip + words] >> np.uint64(shift)
            if shift:
                above = some[:, skip + 1 : skip + 1 + words] << np.uint64(64 - shift)
                moved[:, : above.shape[1]] |= above
            for carry in some[:, :words][:, : moved.shape[1]] ^ moved:
                for c in count:
                    c ^= carry
                    carry = carry & ~c
                left &= ~carry  # an overflow: too many bits differ
            if not left.any():
                break
        else:
            a = np.flatnonzero(np.unpackbits(left.view(np.uint8), bitorder="little")[:rows])
            _find(parent, a, a + k)
    out = np.empty(n, np.int64)
    out[order] = order[parent]
    return out


def _blocks(prints: DataFrame, distance: int) -> DataFrame:
    """[block, print, first_id] with every pair of linkable fingerprints in some block."""
    parts = distance + 2
    edges = [round(i * BITS / parts) for i in range(parts + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    tables = [(x | y) - (1 << 64 if (x | y) >> 63 else 0) for x, y in combinations(masks, 2)]
    keyed = prints.withColumn("mask", F.explode(F.array(*map(F.lit, tables)))).withColumn("key", F.col("print").bitwiseAND(F.col("mask")))
    sizes = keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    pieces = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("print"), F.col("pieces"))
    return (
        keyed.join(sizes, ["mask", "key"])
        .withColumn("pieces", pieces)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
        .select(F.xxhash64("mask", "key", F.least("own", "other"), F.greatest("own", "other")).alias("block"), "print", "first_id")
    )


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """[a, b]: links that connect all fingerprints of ``prints`` (print, first_id) within ``distance``.

    Of a group that meets in one block, each member is linked to one of them only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compare(rows: np.ndarray) -> pa.RecordBatch:
            head = groups_within(rows[0], rows[1].view(np.uint64), distance)
            linked = np.flatnonzero(head != np.arange(len(head)))
            return pa.record_batch({"a": pa.array(rows[2][linked]), "b": pa.array(rows[2][head[linked]])})

        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([batch[c].to_numpy() for c in ("block", "print", "first_id")])], axis=1)
            if held.shape[1] >= ROWS_AT_ONCE:
                cut = int(np.searchsorted(held[0], held[0, -1]))  # the last block may go on
                if cut:
                    yield compare(np.ascontiguousarray(held[:, :cut]))
                    held = held[:, cut:]
        if held.shape[1]:
            yield compare(np.ascontiguousarray(held))

    return _blocks(prints, distance).repartition("block").sortWithinPartitions("block").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """[doc_id, fingerprint, component_id] for every row of ``docs`` (needs a whole-number doc_id and text).

    ``fingerprint`` has 16 hex digits. ``component_id`` is the smallest doc_id that can be reached
    over links, the document itself included. Null and blank texts have fingerprint zero, which
    links like any other. A row without a doc_id gets the component of its fingerprint and links
    nothing itself (null if no row with that fingerprint has an id). Repeated rows stay; other
    columns are ignored; an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs.withColumn("doc_id", F.col("doc_id").cast("long")), shingle).checkpoint()
    merged = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    found = connected_components(links(merged.where("first_id is not null"), distance))
    groups = merged.join(found, F.col("first_id") == F.col("node"), "left").select("print", F.coalesce("component", "first_id").alias("component_id"))
    return rows.join(groups, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")

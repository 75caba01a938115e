"""Finding benchmark items inside training documents.

The items form an inverted index with BM25 weights, each divided by the item's score for its own
text, so that an item found whole scores 1 whatever its length. Every document is cut into
overlapping passages, and every passage is a query for all items above a threshold. Passages are at
least twice as long as the items looked for; items more than twice as long as others have an index and
passages of their own, so that a short item isn't found by words that stand far apart. As in block-max WAND, a sum of upper bounds decides what is scored at
all: first the largest weight of each query term, then its largest weight in each block of items;
only blocks that can still reach the threshold are looked at item by item. Passages go through
these tests in bulk. What is retrieved counts as a leak if the passage also holds most words of
the item's question and of its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.words import ALPHANUMERIC, LOWER, Words, slices
from shoplake.settings import ensure_checkpoint_dir

K1, B = 1.2, 0.75
#: Items in a block of the index.
BLOCK = 32
#: Postings of an index that one pass over the documents carries; more items take more passes.
POSTINGS = 2_000_000
#: Bounds of (passage, block) pairs that are held at once.
GRID = 1 << 21
#: Words between the starts of two passages, at least.
STEP = 64


def _expand(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which range, position) for every position of the ranges [start, stop)."""
    sizes = stop - start
    which = np.repeat(np.arange(len(sizes)), sizes)
    return which, np.arange(len(which)) + np.repeat(start - (np.cumsum(sizes) - sizes), sizes)


@dataclass(frozen=True)
class Index:
    """Postings by term (``item``, ``weight``), their maxima by term and block, and the items' parts."""

    terms: np.ndarray
    first: np.ndarray
    item: np.ndarray
    weight: np.ndarray
    block_first: np.ndarray
    block: np.ndarray
    block_weight: np.ndarray
    largest: np.ndarray
    part: np.ndarray
    ids: np.ndarray
    step: int

    @classmethod
    def of(cls, postings: pa.Table) -> Index:
        """From rows of term, item, weight, part (1 question, 2 answer, 3 both), item_id and n_words."""
        term, item, weight, part, ids, size = (postings[c].to_numpy() for c in ("term", "item", "weight", "part", "item_id", "n_words"))
        _, where, item = np.unique(item, return_index=True, return_inverse=True)
        term = term.view(np.uint64)
        order = np.lexsort((item, term))
        item, weight, part = item[order], weight[order], part[order]
        terms, first = np.unique(term[order], return_index=True)
        at = np.repeat(np.arange(len(terms)), np.diff(np.append(first, len(item))))
        blocks = int(item.max()) // BLOCK + 1
        keys, block_first = np.unique(at * blocks + item // BLOCK, return_index=True)
        return cls(
            terms,
            np.append(first, len(item)),
            item,
            weight,
            np.searchsorted(keys, np.arange(len(terms) + 1) * blocks),
            keys % blocks,
            np.maximum.reduceat(weight, block_first),
            np.maximum.reduceat(weight, first),
            part,
            ids[where],
            max(STEP, int(size.max())),
        )

    def passages(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(passage, term) pairs in order, without repeats, and the row of each passage."""
        hashes = words.hashes()
        known = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        here = np.flatnonzero(self.terms[known] == hashes)
        rows = words.rows[here]
        # Passage p of a row covers its steps p and p + 1; a row has one for each step.
        steps = words.counts // self.step + 1
        base = np.cumsum(steps) - steps
        step = base[rows] + (here - words.first[rows]) // self.step
        earlier = step > base[rows]
        keys = np.concatenate([step * len(self.terms) + known[here], (step[earlier] - 1) * len(self.terms) + known[here][earlier]])
        keys = np.unique(keys)
        return keys // len(self.terms), keys % len(self.terms), np.repeat(np.arange(len(steps)), steps)

    def search(self, passage: np.ndarray, term: np.ndarray, threshold: float) -> tuple[np.ndarray, ...]:
        """(passage, item, score, share of the question's words, of the answer's) of all hits."""
        none = np.zeros(0, np.int64)
        reach = np.bincount(passage, self.largest[term]) if len(passage) else none
        live = np.flatnonzero(reach >= threshold)
        blocks = (len(self.ids) - 1) // BLOCK + 1
        parts = [(none, none, *[none.astype(float)] * 3)]
        for some in np.array_split(live, len(live) * blocks // GRID + 1):
            if len(some):
                start, stop = np.searchsorted(passage, [some[0], some[-1] + 1])
                place = np.searchsorted(some, passage[start:stop])
                mine = some[np.minimum(place, len(some) - 1)] == passage[start:stop]
                at, *found = self._score(place[mine], term[start:stop][mine], len(some), blocks, threshold)
                parts.append((some[at], *found))
        return tuple(map(np.concatenate, zip(*parts)))

    def _score(self, passage: np.ndarray, term: np.ndarray, n: int, blocks: int, threshold: float) -> tuple[np.ndarray, ...]:
        which, at = _expand(self.block_first[term], self.block_first[term + 1])
        bound = np.bincount(passage[which] * blocks + self.block[at], self.block_weight[at], n * blocks)
        open_blocks = bound >= threshold
        busy = open_blocks.reshape(n, blocks).any(axis=1)[passage]
        passage, term = passage[busy], term[busy]
        which, at = _expand(self.first[term], self.first[term + 1])
        wanted = open_blocks[passage[which] * blocks + self.item[at] // BLOCK]
        which, at = which[wanted], at[wanted]
        items = len(self.ids)
        hits, pair = np.unique(passage[which] * items + self.item[at], return_inverse=True)
        score = np.bincount(pair, self.weight[at], len(hits))
        shares = []
        for part in (1, 2):
            own = (self.part & part) > 0
            size = np.bincount(self.item[own], minlength=items)[hits % items]
            shares.append(np.where(size > 0, np.bincount(pair, own[at], len(hits)) / np.maximum(size, 1), 1.0))
        good = score >= threshold
        return tuple(a[good] for a in (hits // items, hits % items, score, *shares))


def index_postings(items: DataFrame) -> DataFrame:
    """The inverted index of ``items`` (item_id, question, answer), as a table of weighted postings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [Words.of(batch[c], ALPHANUMERIC, LOWER) for c in ("question", "answer")]
            rows = np.concatenate([w.rows for w in parts])
            terms = np.concatenate([w.hashes() for w in parts]).view(np.int64)
            part = np.repeat([1, 2], [len(w.rows) for w in parts])
            yield pa.record_batch({"item": batch["item"].to_numpy()[rows], "item_id": batch["item_id"].to_numpy()[rows], "term": terms, "part": part})

    items = items.where("item_id is not null").select(
        F.xxhash64("item_id", "question", "answer").alias("item"), F.col("item_id").cast("long"), "question", "answer"
    ).distinct()
    words = items.mapInArrow(run, "item long, item_id long, term long, part long")
    counts = words.groupBy("item", "item_id", "term").agg(F.count("*").alias("tf"), F.bit_or("part").alias("part")).checkpoint()
    sizes = counts.groupBy("item").agg(F.sum("tf").alias("n_words"))
    n, mean = sizes.agg(F.count("*"), F.avg("n_words")).first()
    used = counts.groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log(1 + (F.lit(n) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    saturated = F.col("tf") * (K1 + 1) / (F.col("tf") + K1 * (1 - B + B * F.col("n_words") / F.lit(mean or 1.0)))
    weighted = counts.join(sizes, "item").join(used, "term").withColumn("weight", idf * saturated)
    own = weighted.groupBy("item").agg(F.sum("weight").alias("own"))
    return weighted.join(own, "item").select("item", "item_id", "term", "part", "n_words", (F.col("weight") / F.col("own")).alias("weight")).checkpoint()


def leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.7, overlap: float = 0.8) -> DataFrame:
    """[doc_id, item_id, score, question_overlap, answer_overlap]: benchmark items found in ``docs``.

    ``docs`` needs doc_id and text; ``items`` has a whole-number item_id, question and answer. Each
    document and item appears once, with its best passage. An item counts if it scores
    ``threshold`` of its own score and the passage has the share ``overlap`` of the different words
    of both parts; a part without words asks for nothing.

    Null texts and items without words match nothing, items without an id are left out, rows with
    equal ids are reported once, and without items or documents there are no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id long, score double, question_overlap double, answer_overlap double"
    doublings = F.greatest(F.lit(0), F.ceil(F.log2(F.col("n_words") / STEP)))
    postings = index_postings(items).withColumn("length", doublings)
    sizes = postings.groupBy("length").count().collect()  # a row for each doubling of the items' length
    passes = [(length, number, -(-size // POSTINGS)) for length, size in sizes for number in range(-(-size // POSTINGS))]
    found = docs.sparkSession.createDataFrame([], schema)
    for length, number, n in passes:
        chosen = (F.col("length") == length) & (F.pmod(F.xxhash64("item"), F.lit(n)) == number)
        index = Index.of(postings.where(chosen).toArrow())
        shared = docs.sparkSession.sparkContext.broadcast(index)  # at most about POSTINGS rows

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                for start, stop in slices(batch["text"]):
                    part = batch.slice(start, stop - start)
                    passage, term, rows = index.passages(Words.of(part["text"], ALPHANUMERIC, LOWER))
                    at, item, score, question, answer = index.search(passage, term, threshold)
                    both = (question >= overlap) & (answer >= overlap)
                    at, item, score, question, answer = (a[both] for a in (at, item, score, question, answer))
                    yield pa.record_batch(
                        {"doc_id": part["doc_id"].take(pa.array(rows[at])), "item_id": index.ids[item], "score": score, "question_overlap": question, "answer_overlap": answer}
                    )

        found = found.union(docs.select("doc_id", "text").mapInArrow(run, schema))
    best = F.max(F.struct("score", "question_overlap", "answer_overlap")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")

"""A learned quality score: boosted trees over statistics of the text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplake.llm import trees
from shoplake.llm.learning import apply, gather, labelled_texts, per_row, types
from shoplake.llm.words import ALPHANUMERIC, Windows, Words, byte_table

#: Labelled documents that the trees are fitted on, at most.
SAMPLE = 20_000
_CLASSES = [
    byte_table(test)
    for test in (
        lambda b: 0x61 <= b <= 0x7A,
        lambda b: 0x41 <= b <= 0x5A,
        lambda b: 0x30 <= b <= 0x39,
        lambda b: b == 0x0A,
        lambda b: b >= 0x80,
        lambda b: chr(b) in ".,;:?'\"()-",
        lambda b: chr(b) == "!",
        lambda b: chr(b) in "|",
        lambda b: chr(b) in "#*$%&<>{}[]\\/=+_~^@",
    )
]


def _distinct(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """How many different hashes each row has."""
    keys = np.sort((rows.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=n_rows)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text; a null or empty text has all zeros."""
    words = Words.of(texts)
    n, size, count = len(words.counts), np.diff(words.offsets), words.counts
    per_byte, per_word = 1 / np.maximum(size, 1), 1 / np.maximum(count, 1)
    hashes = words.hashes()
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
    columns = [per_row(table[words.data], words.offsets) * per_byte for table in _CLASSES]
    columns += [np.log1p(size), np.log1p(count), (size - count) * per_word]
    columns += [per_row(again, words.first) * per_word, _distinct(hashes, words.rows, n) * per_word]
    start = np.flatnonzero(words.rows[2:] == words.rows[:-2]) if len(hashes) > 2 else np.zeros(0, np.int64)
    triples = np.bincount(words.rows[start], minlength=n) if len(start) else np.zeros(n)
    columns.append(_distinct(Windows(hashes).hashes(start, start + 3), words.rows[start], n) / np.maximum(triples, 1))
    columns.append(per_row(~ALPHANUMERIC[words.data[words.ends - 1]], words.first) * per_word)
    columns.append(per_row(_CLASSES[1][words.data[words.starts]], words.first) * per_word)
    return np.column_stack(columns)


def score(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """[doc_id, quality_score] for every row of ``docs`` (needs doc_id and text).

    ``labels`` (doc_id, quality: 1 good, 0 bad) marks some of the documents. The score is the probability of label 1. Null and empty texts get the score of an
    empty text; repeated rows are scored each; without labels every score is 0.5.
    """
    model = trees.fit(*gather(labelled_texts(docs, labels, "quality", sample), statistics))
    return apply(docs, types(docs, ["doc_id"]), {"quality_score": "double"}, lambda texts: {"quality_score": model.probability(statistics(texts))})

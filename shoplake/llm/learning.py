"""Learning a document score from labels and applying it to every document.

Used by the classifiers of this package: features are numpy arrays made from slices of text, a
model is fitted on the driver on a bounded sample of labelled documents, and scoring is one pass
over the table without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.bounds import hash_sample
from shoplake.llm.words import slices
from shoplake.settings import ensure_checkpoint_dir

Features = Callable[[pa.Array], np.ndarray]


def remainder(doc_id, divisor: int) -> F.Column:
    """crc32 of the id as text, modulo ``divisor``; splits documents into learned and held out."""
    return F.pmod(F.crc32(F.encode(F.coalesce(doc_id.cast("string"), F.lit("")), "UTF-8")), F.lit(divisor))


def apply(docs: DataFrame, keep: dict[str, str], new: dict[str, str], make: Callable[[pa.Array], dict[str, np.ndarray]]) -> DataFrame:
    """The ``keep`` columns (name: type) of every row, with the ``new`` ones that ``make`` derives from the text.

    A new column replaces a kept one of the same name.
    """
    keep = {c: t for c, t in keep.items() if c not in new}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                yield pa.record_batch({c: part[c] for c in keep} | {c: pa.array(v) for c, v in make(part["text"]).items()})

    schema = ", ".join(f"`{c}` {t}" for c, t in (keep | new).items())
    return docs.select(*{**keep, "text": ""}).mapInArrow(run, schema)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """[y, text] of up to ``size`` labelled documents, stored for repeated use.

    ``labels`` has doc_id and the ``label`` column (0 or 1). Rows without an id or a label are left
    out; an id with several labels counts as 1 if one of them is.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("double").alias("y"))
    chosen = F.broadcast(hash_sample(known, size, "doc_id"))  # at most ``size`` rows
    found = docs.select("doc_id", "text").join(chosen, "doc_id").select("y", "text").limit(size)
    return found.repartition(docs.sparkSession.sparkContext.defaultParallelism).checkpoint()


def gather(texts: DataFrame, features: Features) -> tuple[np.ndarray, np.ndarray]:
    """The features and labels of a bounded sample from :func:`labelled_texts`."""
    rows = apply(texts, {"y": "double"}, {"x": "array<double>"}, lambda t: {"x": list(features(t).astype(np.float64))}).toArrow()
    x = rows["x"].combine_chunks().flatten().to_numpy() if len(rows) else np.zeros(0)
    return x.reshape(-1, features(pa.array([""])).shape[1]), rows["y"].to_numpy() if len(rows) else np.zeros(0)


def types(docs: DataFrame, columns: Iterable[str]) -> dict[str, str]:
    """{column: type} for :func:`apply`."""
    return {c: docs.schema[c].dataType.simpleString() for c in columns}


def per_row(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``marks`` between consecutive offsets."""
    sums = np.zeros(len(marks) + 1)
    np.cumsum(marks, out=sums[1:])
    return np.diff(sums[offsets])

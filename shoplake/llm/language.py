"""The language of a text: the nearest of several centroids per language.

Texts become normalised TF-IDF vectors of hashed letter trigrams. The vectors of each language are
clustered, because one language has several kinds of text, and a document gets the language of the
centroid with the largest cosine. One that lies further from its centroid than nearly all learned
documents did is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.bounds import broadcast_if_small
from shoplake.llm.learning import apply, types
from shoplake.llm.words import LOWER, byte_table, slices, text_bytes
from shoplake.settings import ensure_checkpoint_dir

#: Documents learned from, over all languages together, and at least for each language.
SAMPLE = 3_000
LEAST = 10
CLUSTERS = 3
DIMENSIONS = 1 << 12
#: Rows whose vectors are held at once.
ROWS = 512
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = np.where(byte_table(lambda b: b >= 0x80 or chr(b).isalpha()), LOWER, 0x20).astype(np.uint64)


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """Dampened counts of hashed trigrams, one row for each text; everything but letters is a space."""
    data, offsets = text_bytes(texts)
    letters = _LETTERS[data]
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    if len(letters) < 3:
        return np.zeros((len(texts), DIMENSIONS), np.float32)
    codes = letters[:-2] << np.uint64(16) | letters[1:-1] << np.uint64(8) | letters[2:]
    hashed = (codes * _SPREAD >> np.uint64(64 - 12)).astype(np.int64)  # 12 bits: DIMENSIONS
    whole = rows[:-2] == rows[2:]
    counts = np.bincount(rows[:-2][whole] * DIMENSIONS + hashed[whole], minlength=len(texts) * DIMENSIONS)
    return np.log1p(counts.reshape(-1, DIMENSIONS)).astype(np.float32)


def normalised(vectors: np.ndarray) -> np.ndarray:
    length = np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    return vectors / np.maximum(length, 1e-9)


@dataclass(frozen=True)
class Centroids:
    languages: list[str]
    weight: np.ndarray
    centre: np.ndarray
    reach: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, languages: np.ndarray, clusters: int = CLUSTERS, rounds: int = 8) -> Centroids:
        """Clusters the vectors of each language by spherical k-means; ``reach`` is the least usual cosine."""
        weight = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
        names, centres, reach = [], [], []
        for name in np.unique(languages):
            own = normalised(counts[languages == name] * weight)
            centre = own[np.linspace(0, len(own) - 1, min(clusters, len(own))).astype(int)]
            for _ in range(rounds):
                nearest = (own @ centre.T).argmax(axis=1)
                centre = normalised(np.stack([own[nearest == c].sum(axis=0) if (nearest == c).any() else centre[c] for c in range(len(centre))]))
            cosine = own @ centre.T
            nearest = cosine.argmax(axis=1)
            for c in range(len(centre)):
                near = cosine[nearest == c, c]
                names.append(str(name))
                centres.append(centre[c])
                reach.append(np.quantile(near, 0.005) if len(near) else 1.0)
        return cls(names, weight, np.array(centres, np.float32).reshape(-1, DIMENSIONS), np.array(reach))

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(index of the nearest centroid, its cosine) for each text."""
        parts = [normalised(trigram_counts(texts.slice(i, ROWS)) * self.weight) @ self.centre.T for i in range(0, len(texts), ROWS)]
        cosine = np.concatenate(parts)
        return cosine.argmax(axis=1), np.clip(cosine.max(axis=1), 0, 1).astype(float)


def learn(docs: DataFrame, sample: int = SAMPLE) -> Centroids | None:
    """Centroids of every language, from about ``sample`` rows (lang, text) or ``LEAST`` for each language.

    Rows without a language or a text are left out; None if no row is left.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = docs.where("lang is not null and text is not null")
    totals = known.groupBy("lang").count().checkpoint()
    languages = totals.count()
    if not languages:
        return None
    share = max(sample / languages, LEAST)
    chances = totals.select("lang", (F.lit(share) / F.col("count")).alias("chance"))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                for first in range(start, stop, ROWS):
                    part = batch.slice(first, min(ROWS, stop - first))
                    counts = trigram_counts(part["text"])
                    yield pa.record_batch({"lang": part["lang"], "counts": pa.array([c.astype(np.float16).tobytes() for c in counts], pa.binary())})

    chosen = known.join(broadcast_if_small(chances), "lang").where(F.rand(9) < F.col("chance")).select("lang", "text")
    rows = chosen.mapInArrow(vectors, "lang string, counts binary").toArrow()
    if not len(rows):
        return None
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.float16).astype(np.float32).reshape(-1, DIMENSIONS)
    return Centroids.fit(counts, np.array(rows["lang"].to_pylist()))


def identify(docs: DataFrame, learn_from: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """[doc_id, nearest_lang, cosine, rejected] for every row of ``docs`` (needs doc_id and text).

    Learns from ``learn_from`` (lang, text). A null text, or one without a letter, is "und" with
    cosine 0 and rejected, as is every text when there is nothing to learn from. Repeated rows are
    judged each; other columns are ignored.
    """
    model = learn(learn_from, sample)
    docs = docs.withColumn("lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    blank = (F.lit("und").alias("nearest_lang"), F.lit(0.0).alias("cosine"), F.lit(True).alias("rejected"))
    if model is None:
        return docs.select("doc_id", *blank)

    def judge(texts: pa.Array) -> dict[str, np.ndarray]:
        at, cosine = model.nearest(texts)
        return {"nearest_lang": np.array(model.languages, object)[at], "cosine": cosine, "rejected": cosine < model.reach[at]}

    found = apply(docs, types(docs, ["doc_id", "lettered"]), {"nearest_lang": "string", "cosine": "double", "rejected": "boolean"}, judge)
    return found.select("doc_id", *(F.when(F.col("lettered"), F.col(name)).otherwise(value).alias(name) for name, value in zip(("nearest_lang", "cosine", "rejected"), (F.lit("und"), F.lit(0.0), F.lit(True)))))

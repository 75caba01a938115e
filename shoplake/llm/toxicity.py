"""A calibrated toxicity score: boosted trees over features of abusive writing.

Two fixed lexicons, of insults and of belittling words, and one of learned word stems feed the features.
A learned stem stands in more toxic documents than chance explains, and before different words, so that
copies of one document teach nothing. It weighs as much as it raises the odds, and a text's density of
such weights counts, since abuse in some languages only shows in how often ordinary stems come up.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm import trees
from shoplake.llm.learning import apply, gather, labelled_texts, per_row, types
from shoplake.llm.words import LOWER, Words, byte_table, mix, slices, word_hash

#: Labelled documents that the trees and the calibration are fitted on, at most.
SAMPLE = 20_000
#: Words that insult a person, and words that belittle someone or something.
INSULTS = """
    idiot moron loser scum clown trash fool jerk creep imbecile bastard vermin filth parasite coward
    trottel versager abschaum dummkopf crétin imbécile ordure minable imbécil basura idiota
""".split()
BELITTLING = """
    stupid pathetic worthless disgusting dumb useless ugly disgraceful repulsive vile contemptible
    dumm wertlos widerlich stupide inutile dégoûtant estúpido inútil asqueroso
""".split()
SECOND_PERSON = "you your yours yourself du dich dir dein deine ihr euch tu toi ton ta te vous votre tú ti tus usted ustedes".split()
#: Signs that stand in for letters.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: A word's stems are its first so many bytes.
STEMS = (4, 5, 6)
#: Parts of the labelled documents, each of which is scored by what the others teach.
PARTS = 3
#: Documents with the usual share of toxic ones that a stem is taken to have besides its own.
PRIOR = 10
#: How near an insult a second person counts, in words.
NEAR = 5

_LETTER = byte_table(lambda b: b >= 0x80 or chr(b).isalpha())
_DISGUISED = byte_table(lambda b: b >= 0x80 or chr(b).isalpha() or chr(b) in STAND_INS)
_FOLD = LOWER.copy()
for _sign, _letter in STAND_INS.items():
    _FOLD[ord(_sign)] = ord(_letter)
_UPPER = byte_table(lambda b: 0x41 <= b <= 0x5A)
_LOUD = byte_table(lambda b: chr(b) in "!?")
_MARK = byte_table(lambda b: 0x21 <= b < 0x7F and not chr(b).isalnum())


def _lexicon(words: list[str]) -> np.ndarray:
    return np.sort(np.array([word_hash(w) for w in words], np.uint64))


_INSULTS, _BELITTLING, _SECOND_PERSON = map(_lexicon, (INSULTS, BELITTLING, SECOND_PERSON))


def _places(hashes: np.ndarray, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each hash is in the sorted ``lexicon``, and where."""
    if not len(lexicon):
        return np.zeros(len(hashes), bool), np.zeros(len(hashes), int)
    at = np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)
    return lexicon[at] == hashes, at


def _among(hashes: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    return _places(hashes, lexicon)[0]


def _stems(words: Words, size: int) -> np.ndarray:
    return replace(words, ends=np.minimum(words.ends, words.starts + size)).hashes()


class Stems(NamedTuple):
    """Hashes of learned stems, in order, and their weights."""

    hashes: np.ndarray
    weights: np.ndarray

    def weigh(self, words: Words) -> np.ndarray:
        """The weight of each word: that of its heaviest stem, or 0."""
        out = np.zeros(len(words.rows))
        for size in STEMS:
            known, at = _places(_stems(words, size), self.hashes)
            out[known] = np.maximum(out[known], self.weights[at[known]])
        return out


def learn_stems(texts: DataFrame) -> list[Stems]:
    """The stems that mark toxic documents, from labelled ``texts`` (y, text, part), which are a bounded sample.

    First those learned without part 0, 1 and 2 of the texts, then those of all texts.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                words = Words.of(part["text"], _LETTER, LOWER)
                following = np.append(words.hashes()[1:], np.uint64(0))[: len(words.rows)]
                for size in STEMS:
                    long = np.flatnonzero(words.ends - words.starts >= size) if size > STEMS[0] else np.arange(len(words.rows))
                    stems = _stems(words, size)[long]
                    _, once = np.unique(mix(words.rows[long].astype(np.uint64)) ^ stems, return_index=True)  # once for each document
                    y = part["y"].to_numpy()[words.rows[long][once]]
                    yield pa.record_batch({"stem": stems[once].view(np.int64), "following": following[long][once].view(np.int64), "y": y, "part": part["part"].to_numpy()[words.rows[long][once]]})

    seen = F.col("part")
    counted = [F.count_if((seen == k) & (F.col("y") == y)).alias(f"{name}{k}") for name, y in (("toxic", 1), ("clean", 0)) for k in range(PARTS)]
    uses = texts.mapInArrow(pairs, "stem long, following long, y double, part int").groupBy("stem", "following").agg(*counted)
    chosen = [[p for p in range(PARTS) if p != k] for k in range(PARTS + 1)]
    total = lambda name, parts: sum((F.col(f"{name}{p}") for p in parts), F.lit(0))
    stems = uses.groupBy("stem").agg(
        *(F.sum(f"{name}{k}").alias(f"{name}{k}") for name in ("toxic", "clean") for k in range(PARTS)),
        *(F.count_if(total("toxic", parts) > 0).alias(f"contexts{k}") for k, parts in enumerate(chosen)),
    ).checkpoint()
    documents = texts.agg(*counted).first()
    return [
        _marked(
            stems.select("stem", F.least(total("toxic", parts), F.col(f"contexts{k}")).alias("toxic"), total("clean", parts).alias("clean")),
            sum(documents[f"toxic{p}"] for p in parts),
            sum(documents[f"clean{p}"] for p in parts),
        )
        for k, parts in enumerate(chosen)
    ]


def _marked(stems: DataFrame, toxic: int, clean: int) -> Stems:
    """Those of ``stems`` (stem, toxic, clean) that stand in more toxic documents than chance explains."""
    if not toxic or not clean:
        return Stems(np.zeros(0, np.uint64), np.zeros(0))
    share = toxic / (toxic + clean)
    n = F.col("toxic") + F.col("clean")
    excess = (F.col("toxic") - n * share) / F.sqrt(n * share * (1 - share))  # in standard deviations
    odds = (F.col("toxic") + PRIOR * share) / (F.col("clean") + PRIOR * (1 - share)) * ((1 - share) / share)
    found = stems.where((F.col("toxic") >= 5) & (excess > 5)).select("stem", F.log(odds).alias("weight")).toArrow()
    hashes = found["stem"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Stems(hashes[order], found["weight"].to_numpy()[order])


def features(texts: pa.Array, stems: Stems) -> np.ndarray:
    """One row for each text: lexicon densities, second-person proximity, capitals, marks, disguise."""
    words = Words.of(texts, _LETTER, LOWER)
    hashes = words.hashes()
    insults, belittling, you = (_among(hashes, lexicon) for lexicon in (_INSULTS, _BELITTLING, _SECOND_PERSON))
    learned = stems.weigh(words)
    hits = np.flatnonzero(insults | belittling | (learned > 1))
    spoken = np.concatenate([[0], np.cumsum(you)])
    own = words.rows[hits]
    near = spoken[np.minimum(hits + NEAR + 1, words.first[own + 1])] > spoken[np.maximum(hits - NEAR, words.first[own])]
    aimed = np.bincount(own[near], minlength=len(words.counts))
    hidden = Words.of(texts, _DISGUISED)
    plain = np.concatenate([[0], np.cumsum(~_LETTER[hidden.data])])
    mixed = (plain[hidden.ends] > plain[hidden.starts]) & (plain[hidden.ends] - plain[hidden.starts] < hidden.ends - hidden.starts)
    hidden.data = _FOLD[hidden.data]
    hashes = hidden.hashes()
    disguised = (_among(hashes, _INSULTS) | _among(hashes, _BELITTLING)) & mixed
    raw = Words.of(texts).data
    size, count = np.diff(words.offsets), words.counts
    per_byte, per_word = 1 / np.maximum(size, 1), 1 / np.maximum(count, 1)
    n_hits = np.bincount(own, minlength=len(count)) + per_row(disguised, hidden.first)
    return np.column_stack(
        [
            per_row(insults, words.first) * per_word,
            per_row(belittling, words.first) * per_word,
            per_row(learned, words.first) * per_word,
            np.log1p(n_hits),
            n_hits * per_word,
            per_row(disguised, hidden.first) * per_word,
            per_row(mixed, hidden.first) * per_word,
            aimed * per_word,
            per_row(you, words.first) * per_word,
            per_row(_UPPER[raw], words.offsets) * per_byte,
            per_row(_LOUD[raw], words.offsets) * per_byte,
            per_row(_MARK[raw], words.offsets) * per_byte,
            np.log1p(count),
        ]
    )


def score(docs: DataFrame, labels: DataFrame, keep: Sequence[str] = ("doc_id",), sample: int = SAMPLE) -> DataFrame:
    """The ``keep`` columns and ``toxicity_score`` for every row of ``docs`` (needs doc_id and text).

    ``labels`` (doc_id, toxic: 1 or 0) marks some of the documents. The sampled ones are dealt into three
    parts, copies together. Stems learned from two parts give the features of the third, so that no
    document's features know its own label; the trees are fitted on these. In the same way trees fitted
    on two parts score the third, and isotonic regression on these scores turns margins into probabilities.

    Null and empty texts get the score of an empty text; repeated rows are scored each; without
    labels every score is 0.5. A column named toxicity_score is replaced.
    """
    texts = labelled_texts(docs, labels, "toxic", sample).withColumn("part", F.pmod(F.xxhash64("text"), F.lit(PARTS)).cast("int"))
    *without, stems = learn_stems(texts)
    rows = [gather(texts.where(F.col("part") == k), lambda t, own=own: features(t, own)) for k, own in enumerate(without)]
    x, y = (np.concatenate(a) for a in zip(*rows))
    third = np.repeat(range(PARTS), [len(r[1]) for r in rows])
    unseen = np.zeros(len(y))
    for k in range(PARTS):
        unseen[third == k] = trees.fit(x[third != k], y[third != k]).probability(x[third == k])
    calibrated = trees.Isotonic.fit(unseen, y)
    model = trees.fit(x, y)
    return apply(docs, types(docs, keep), {"toxicity_score": "double"}, lambda t: {"toxicity_score": calibrated(model.probability(features(t, stems)))})


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.7) -> DataFrame:
    """``docs`` without the documents that score ``limit`` or more; their columns stay as they are."""
    names = {c: c if c in ("doc_id", "text") else f"_kept{i}" for i, c in enumerate(docs.columns)}
    kept = docs.select(*(F.col(c).alias(n) for c, n in names.items()))
    return score(kept, labels, keep=list(names.values())).where(F.col("toxicity_score") < limit).select(*(F.col(n).alias(c) for c, n in names.items()))

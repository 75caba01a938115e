"""Grouping the spelling variants of words.

A rare word that differs by one letter from a much more frequent one is most likely a variant of it. To
find such pairs without comparing all words, the letters of a word, repeats included, are seen as a
vector of zeros and ones; one edit changes at most two of its places. With the places in four parts, at
least two parts are then equal, so every choice of two parts makes a signature, and near words share one.
An edit also leaves the first or the last half of a word as it was, and signatures carry that half, which
keeps words of the same letters in another order apart. What shares a signature is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.words import LOWER, Words, byte_table, slices
from shoplake.settings import ensure_checkpoint_dir

PARTS = 4
_ASCII_LETTER = byte_table(lambda b: b < 0x80 and chr(b).isalpha())


def latin_letters(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to A-Z, a-z or a character from U+00C0 to U+00FF."""
    lead = data == 0xC3
    follows = np.zeros(len(data), bool)
    follows[1:] = lead[:-1]
    return _ASCII_LETTER[data] | lead | follows


def word_counts(docs: DataFrame, least_length: int = 6) -> DataFrame:
    """[word, n] of every word of the ``text`` column with at least ``least_length`` letters; A-Z count as a-z."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                words = Words.of(batch["text"].slice(start, stop - start), latin_letters, LOWER)
                leads = np.concatenate([[0], np.cumsum(words.data == 0xC3)])
                long = (words.ends - words.starts) - (leads[words.ends] - leads[words.starts]) >= least_length
                _, where, n = np.unique(words.hashes()[long], return_index=True, return_counts=True)
                data = words.data.tobytes()
                found = [data[a:b] for a, b in zip(words.starts[long][where].tolist(), words.ends[long][where].tolist())]
                yield pa.record_batch({"word": pa.array(found, pa.binary()).cast(pa.string()), "n": n.astype(np.int64)})

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _in_part(number: int) -> Callable[[Column], Column]:
    return lambda letter: F.ascii(letter) % PARTS == number


def signatures(word: Column) -> Column:
    """The signatures of ``word``, as an array: two words one edit apart have one in common."""
    letters = F.array_sort(F.split(word, ""))
    parts = [F.array_join(F.filter(letters, _in_part(i)), "") for i in range(PARTS)]
    size = F.length(word)
    halves = []
    for shorter in (size, size - 1):  # the shorter word of a pair, or this one, sets where the halves meet
        first = F.floor(shorter / 2).cast("int")
        halves += [(shorter, F.lit(0), F.substring(word, F.lit(1), first)), (shorter, F.lit(1), F.substring(word, size - (shorter - first) + 1, size))]
    return F.array(*(F.xxhash64(*half, F.lit(i * PARTS + j), parts[i], parts[j]) for half in halves for i, j in combinations(range(PARTS), 2)))


def near_pairs(words: DataFrame) -> DataFrame:
    """[word, n, other, other_n]: every two different words of ``words`` (word, n) one edit apart, both ways round."""
    signed = words.withColumn("signature", F.explode(signatures(F.col("word"))))
    other = signed.select("signature", F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = (F.col("word") < F.col("other")) & (F.levenshtein("word", "other", 1) == 1)
    pairs = signed.join(other, (signed["signature"] == other["signature"]) & near).select("word", "n", "other", "other_n").distinct()
    return pairs.withColumn("way", F.explode(F.array(F.lit(True), F.lit(False)))).select(
        *(F.when(F.col("way"), F.col(a)).otherwise(F.col(b)).alias(a) for a, b in (("word", "other"), ("n", "other_n"), ("other", "word"), ("other_n", "n")))
    )


def follow(forms: DataFrame, ratio: int) -> DataFrame:
    """[word, root] for every row of ``forms`` (word, form): the last word reached from form to form.

    Counts grow by ``ratio`` with every step, which bounds the steps; each round doubles those taken.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    for _ in range(math.ceil(math.log2(63 / math.log2(ratio)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return roots


def variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """[word, n, n_near, form, form_n, root] of every word in the ``text`` column of ``docs``.

    Words are runs of Latin letters, with at least ``least_length`` letters and ``least_count`` uses (n).
    ``n_near`` counts the words one inserted, deleted or replaced letter away. The most frequent of them
    (ties: the first in code-point order) is the word's ``form`` if it is used at least ``ratio`` times as
    often, else there is none. ``root`` is where following the forms ends: the word itself without one.

    Null texts have no words, repeated rows count each, other columns are ignored, and texts without
    such words give no rows. ``ratio`` must be over 1.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = word_counts(docs, least_length).where(F.col("n") >= least_count).checkpoint()
    best = F.min(F.struct((-F.col("other_n")).alias("order"), F.col("other").alias("form"), F.col("other_n").alias("form_n")))
    near = near_pairs(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    near = near.select("word", "n_near", F.when(F.col("best.form_n") >= ratio * F.col("n"), F.col("best")).alias("best")).checkpoint()
    roots = follow(near.where("best is not null").select("word", "best.form"), ratio)
    return (
        words.join(near, "word", "left")
        .join(roots, "word", "left")
        .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "best.form", "best.form_n", F.coalesce("root", "word").alias("root"))
    )

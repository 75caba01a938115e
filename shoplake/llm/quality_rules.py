"""Quality rules that compare a document's histograms with those of its language.

Two histograms describe a document: how its characters fall into classes, and how its words are
divided among the most common words of its language and all others. The same histograms over all documents of a language are
that language's reference. Running prose lies close to the reference; tables, shouting, symbol
noise and word lists do not. Closeness is the Jensen-Shannon distance (0: equal, 1: disjoint).
Short documents have ragged histograms, so each comparison needs a minimum length.

Everything is a Spark expression: one pass measures the documents, a sum per language gives the
references, and the distances are arithmetic on the stored measures.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.bounds import broadcast_if_small
from shoplake.settings import ensure_checkpoint_dir

#: Frequent function words of each language, the support of its common-word histogram.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "que", "une"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "del", "se", "las"),
}
SLOTS = max(map(len, COMMON_WORDS.values()))
#: Character classes besides "everything else", which is mostly lower-case letters.
CLASSES = {
    "upper": r"\p{Lu}",
    "digit": r"\p{Nd}",
    "space": r"[\x20\x09-\x0D]",
    "symbol": r"[#*$%&|<>]",
    "mark": r"[.,;:!?'\"()\-]",
}
WORD = r"[^\x20\x09-\x0D]+"
GRAM = 8


@dataclass(frozen=True)
class Limits:
    """When a document is rejected."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_class_distance: float = 0.3
    min_chars: int = 200
    max_common_distance: float = 0.21
    min_compared: int = 100


def repeated_words(docs: DataFrame) -> DataFrame:
    """Replaces ``_words`` by n_words and n_repeat_words, the words inside 8-word windows found twice or more.

    Windows are compared by hash within each document. Only documents that do repeat a window
    sort their windows to find which words are covered.
    """
    near = "(j > 0 and _sorted[j - 1].h = e.h) or (j < size(_sorted) - 1 and _sorted[j + 1].h = e.h)"
    hashes = ", ".join(f"_hashes[i + {k}]" for k in range(GRAM))
    return (
        docs.withColumn("_hashes", F.expr("transform(_words, w -> xxhash64(w))"))
        .withColumn("n_words", F.size("_hashes").cast("long"))
        .withColumn("_grams", F.expr(f"if(n_words < {GRAM}, array(), transform(sequence(0, size(_hashes) - {GRAM}), i -> xxhash64({hashes})))"))
        .withColumn("_repeats", F.size("_grams") > F.size(F.array_distinct("_grams")))
        .withColumn("_sorted", F.expr("if(_repeats, sort_array(transform(_grams, (g, i) -> struct(g as h, i as at))), null)"))
        .withColumn("_starts", F.expr(f"sort_array(transform(filter(_sorted, (e, j) -> {near}), e -> e.at))"))
        .withColumn("_covers", F.expr(f"transform(_starts, (s, j) -> if(j < size(_starts) - 1, least({GRAM}, _starts[j + 1] - s), {GRAM}))"))
        .withColumn("n_repeat_words", F.expr("coalesce(aggregate(_covers, 0L, (a, c) -> a + c), 0L)"))
        .drop("_hashes", "_grams", "_repeats", "_sorted", "_starts", "_covers", "_words")
    )


def measure(docs: DataFrame) -> DataFrame:
    """The counts of every document that the rules use, without its text."""
    text = F.col("_text")
    common = F.create_map(*(x for lang, words in COMMON_WORDS.items() for x in (F.lit(lang), F.lit(list(words)))))
    counted = (
        docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("_text"))
        .withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)))
        .select(
            "doc_id",
            "lang",
            F.length(text).cast("long").alias("n_chars"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.array(*(F.regexp_count(text, F.lit(p)).cast("long") for p in CLASSES.values())).alias("classes"),
            F.array_remove(F.split(text, CLASSES["space"] + "+"), "").alias("_words"),
            F.coalesce(F.try_element_at(common, F.col("lang")), F.array().cast("array<string>")).alias("_list"),
        )
        .withColumn("_common", F.expr("filter(_words, w -> array_contains(_list, w))"))
        .withColumns({"n_common": F.size("_common"), "common": F.expr("transform(_list, r -> cast(size(filter(_common, w -> w = r)) as long))")})
        .drop("_list", "_common")
    )
    return repeated_words(counted)


def histogram(counts: Column) -> Column:
    """An array of counts as shares that add up to 1 (all 0 where nothing was counted)."""
    whole = F.greatest(F.aggregate(counts, F.lit(0).cast("long"), lambda a, c: a + c), F.lit(1))
    return F.transform(counts, lambda c: c / whole)


def js_distance(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance between two arrays of shares, with base-2 logarithms."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + F.coalesce(b, F.lit(0.0))))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda s, t: s + t) / 2))


def judge(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row for each row of ``docs`` (needs doc_id, text and lang; other columns are ignored).

    Result: doc_id, the counts n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words,
    class_distance and common_distance to the reference of the document's language,
    ``base_failed`` (too few words, or too many inside repeated passages) and ``kept``.

    A null text counts as empty and fails for length. Documents without a language are compared
    with one another; a language without a list of common words has no such comparison. Repeated
    rows are judged each. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    other = F.col("n_chars") - F.aggregate("classes", F.lit(0).cast("long"), lambda a, c: a + c)
    n_classes = len(CLASSES) + 1
    rows = measure(docs).withColumn("classes", F.concat("classes", F.array(other)))
    rows = rows.withColumn("common", F.concat(F.array(F.col("n_words") - F.col("n_common")), "common")).checkpoint()
    sums = lambda name, n: F.array(*(F.coalesce(F.sum(F.get(name, F.lit(i))), F.lit(0)) for i in range(n)))
    references = rows.groupBy("lang").agg(sums("classes", n_classes).alias("_classes"), sums("common", SLOTS + 1).alias("_common"))
    references = references.select(
        F.col("lang").alias("_lang"), histogram(F.col("_classes")).alias("_class_ref"), histogram(F.col("_common")).alias("_common_ref")
    )
    judged = (
        rows.join(broadcast_if_small(references), F.col("lang").eqNullSafe(F.col("_lang")))
        .withColumn("class_distance", js_distance(histogram(F.col("classes")), F.col("_class_ref")))
        .withColumn("common_distance", js_distance(histogram(F.col("common")), F.col("_common_ref")))
        .withColumn(
            "base_failed",
            (F.col("n_words") < limits.min_words) | (100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")),
        )
    )
    odd_characters = (F.col("n_chars") >= limits.min_chars) & (F.col("class_distance") > limits.max_class_distance)
    odd_words = (F.col("n_words") >= limits.min_compared) & (F.col("common_distance") > limits.max_common_distance)
    count = lambda name: F.col("classes")[list(CLASSES).index(name)]
    return judged.select(
        "doc_id",
        "n_words",
        (F.col("n_chars") - count("space")).alias("word_chars"),
        count("symbol").alias("n_symbols"),
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~odd_characters & ~odd_words).alias("kept"),
        "class_distance",
        "common_distance",
        "n_common",
    )

"""Corpus jobs: each takes a Spark session and the folder that holds the tables.

``root`` holds ``documents.parquet`` (doc_id, text, lang, source), and for the jobs that learn or
compare also ``labels.parquet`` (doc_id, quality, toxic) and ``benchmark.parquet`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import contamination, content, importance, language, mixture, quality_model, quality_rules, sharding, simhash, spelling, substrings, tokens, toxicity
from shoplake.llm.learning import remainder
from shoplake.settings import run_folder


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def byte_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 16 contiguous shards of nearly equal byte size."""
    placed = sharding.shard_by_bytes(read(spark, root, "documents"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document's calibrated weight in the mixture, and how often it was drawn."""
    docs = read(spark, root, "documents").withColumn("topic", mixture.topic_of(F.col("text")))
    return mixture.mix(docs).select("doc_id", "source", "lang", "topic", "n_tokens", "weight", "probability", "copies", "selected")


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and the verdict of the quality rules."""
    return quality_rules.judge(read(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its near-duplicate group."""
    return simhash.near_duplicates(read(spark, root, "documents"), shingle=3, distance=3)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies in repeated 35-word passages, and a digest of the rest."""
    cut = substrings.remove_repeats(read(spark, root, "documents"), length=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))


def _held_out(divisor: int, value: int) -> F.Column:
    return (remainder(F.col("doc_id"), divisor) == value).alias("held_out")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's learned quality score; a fifth of the labels is held out."""
    labels = read(spark, root, "labels").where(~_held_out(5, 0))
    scores = quality_model.score(read(spark, root, "documents"), labels)
    return scores.select("doc_id", _held_out(5, 0), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's calibrated toxicity score; a third of the labels is held out."""
    labels = read(spark, root, "labels").where(~_held_out(3, 1))
    scores = toxicity.score(read(spark, root, "documents"), labels)
    return scores.select("doc_id", _held_out(3, 1), F.col("toxicity_score").alias("score"), (F.col("toxicity_score") >= 0.7).cast("int").alias("predicted"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out."""
    docs = read(spark, root, "documents")
    found = language.identify(docs, docs.where(~_held_out(4, 2)))
    return found.select("doc_id", _held_out(4, 2), F.col("nearest_lang").alias("lang_pred"), F.col("cosine").alias("score"), "rejected")


def target_draw(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark's wording, and the ranks of the tenth that is drawn by it."""
    return importance.resample(read(spark, root, "documents"), read(spark, root, "benchmark"), percent=10)


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page in ``pages.parquet`` (page_id, url, html)."""
    return content.main_text(read(spark, root, "pages")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Words with the much more frequent word that they are probably a variant of."""
    return spelling.variants(read(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how well it matches."""
    return contamination.leaks(read(spark, root, "documents"), benchmark_items(spark, root))


def benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark table with each text split into a question and its last sentence, the answer."""
    last = r"[^.!?\n]*[.!?]*\s*$"
    text = F.col("text")
    return read(spark, root, "benchmark").select("item_id", F.regexp_replace(text, last, "").alias("question"), F.regexp_extract(text, last, 0).alias("answer"))


def stored_tokens(spark: SparkSession, root: str, docs: DataFrame | None = None) -> DataFrame:
    """Writes the token ids of every document to a new folder and describes what the files hold.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    folder = tokens.qualified(spark, run_folder(spark, "tokens"))
    tokens.write(read(spark, root, "documents") if docs is None else docs, folder, definition, end_id=1)
    return tokens.read(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )

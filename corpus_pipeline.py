"""Raw documents to token files, in five stages.

Toxic documents go; of each group of near duplicates the one with the smallest id stays; documents
that hold a benchmark item go; the rest is drawn, rare kinds repeatedly, to balance sources,
languages and topics; what is drawn is written as token ids. Every stage is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import contamination, jobs, mixture, simhash, toxicity
from shoplake.settings import run_folder


def set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns that no stage reads under names that no stage gives to its own; their order stays."""
    used = ("doc_id", "text", "source", "lang")
    return docs.select(*(F.col(c).alias(c if c in used else f"column {n}") for n, c in enumerate(docs.columns)))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose toxicity score is 0.7 or more."""
    return toxicity.drop_toxic(docs, jobs.read(spark, sf_dir, "labels"), limit=0.7)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group linked by fingerprints (3-word shingles, up to 3 bits apart).

    Rows are told apart by a number stored with them, because ids may be missing or repeated. The
    row with the smallest id stays; one without an id stays only if no row of its group has any.
    """
    folder = f"{run_folder(spark, 'numbered')}/rows"
    plain = set_aside(docs)
    plain.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle=3, distance=3)
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(plain.columns).toDF(*docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in which a benchmark item was found.

    Only the text decides, so its hash stands in for ids, which may be missing or repeated.
    """
    text_hash = F.xxhash64("text")
    found = contamination.leaks(docs.select(text_hash.alias("doc_id"), "text"), jobs.benchmark_items(spark, sf_dir))
    leaked = found.select(F.col("doc_id").alias("_hash")).distinct()
    plain = set_aside(docs)
    return plain.withColumn("_hash", text_hash).join(leaked, "_hash", "left_anti").select(plain.columns).toDF(*docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws documents, some repeatedly, so that sources, languages and topics reach their wanted shares of the tokens."""
    plain = set_aside(docs)
    mixed = mixture.mix(plain.withColumn("topic", mixture.topic_of(F.col("text"))))
    return mixture.drawn(mixed).select(plain.columns).toDF(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token files and returns, for each document, where its ids lie and their checksum."""
    return jobs.stored_tokens(spark, sf_dir, docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", balance_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents below ``sf_dir``; returns the result of the last one."""
    folder = run_folder(spark, "corpus")
    docs = jobs.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

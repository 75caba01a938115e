"""Sampling documents so that sources, languages and topics reach wanted shares of the tokens.

The tokens of every (source, language, topic) combination are counted once. Iterative proportional
fitting then rakes these cell totals: each sweep scales them to the source shares, then to the
language shares, then to the topic shares, until all three hold. A cell's raked total over its
real total is the calibrated weight of its documents: how often each one is drawn on average. The
mixture is as large as the input, so cells above their wanted share lose some documents and cells
below it repeat theirs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.bounds import broadcast_if_small
from shoplake.settings import ensure_checkpoint_dir

MARGINS = ("source", "lang", "topic")
#: Patterns that tell what a text is about, first match first; every other text is "general".
#: The one for contact data (an address with @, or a phone number) looks for its signs first, which
#: spares a trial at every word.
TOPICS = {
    "legal": r"(?i)licen[cs]e|copyright|all rights reserved",
    "contact": r"[@+](?:(?<=[\w.]@)[\w.]|(?<=\+)\d[\d ()-]{6})",
    "tabular": r"\|[^\n|]+\|",
}


def token_count(text: Column) -> Column:
    """Words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def topic_of(text: Column) -> Column:
    """The first of ``TOPICS`` that matches the whole text, or "general" (also for a null text)."""
    return F.coalesce(*(F.when(text.rlike(pattern), name) for name, pattern in TOPICS.items()), F.lit("general"))


def rake(cells: DataFrame, targets: Mapping[str, Column], sweeps: int = 5) -> DataFrame:
    """``cells`` (margin columns and ``tokens``) with ``raked``, whose margins match ``targets``.

    ``targets`` gives, for each margin column, the wanted total of its value as a column of
    ``cells``. Only proportions count: each margin may have a unit of its own.
    """
    out = cells.withColumn("raked", F.col("tokens").cast("double"))
    for _ in range(sweeps):
        for margin, total in targets.items():
            out = out.withColumn("raked", F.col("raked") * total / F.sum("raked").over(Window.partitionBy(margin)))
    return out


def mix(docs: DataFrame, power: float = 0.9, sweeps: int = 5, seed: int = 11) -> DataFrame:
    """Every row of ``docs`` with ``n_tokens``, ``weight``, ``probability``, ``copies`` and ``selected``.

    ``docs`` needs doc_id, text, source, lang and topic; columns of the five result names are
    replaced, other columns stay. Wanted shares are the natural ones raised to ``power``.
    ``weight`` is the mean number of copies, scaled so that the mixture has as many tokens as
    ``docs``. A document gets the whole part of its weight in ``copies``, and one more with the
    chance of the rest; it is ``selected`` if it has any, which has the given ``probability``. The
    draw is a hash of doc_id, text and seed: it gives the same answer whenever and wherever it is
    repeated, and repeated rows share their fate.

    A null source, language or topic is a value of its own. Documents without tokens carry no
    weight in any share; they are kept once. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.drop("weight", "probability", "copies", "selected").withColumn("n_tokens", token_count(F.col("text")))
    cells = docs.where("n_tokens > 0").groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    # A power below 1 gives small sources, languages and topics more than their natural share.
    wanted = {m: F.pow(F.sum("tokens").over(Window.partitionBy(m)).cast("double"), F.lit(power)) for m in MARGINS}
    raked = rake(cells.withColumns({f"{m}_total": total for m, total in wanted.items()}), {m: F.col(f"{m}_total") for m in MARGINS}, sweeps)
    raked = raked.select(*(F.col(m).alias(f"_{m}") for m in MARGINS), "raked", "tokens").checkpoint()
    scale = raked.agg(F.sum("tokens") / F.sum("raked")).first()[0]
    weights = raked.select(*(f"_{m}" for m in MARGINS), (F.col("raked") / F.col("tokens") * F.lit(scale)).alias("weight"))
    same_cell = [F.col(m).eqNullSafe(F.col(f"_{m}")) for m in MARGINS]
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) / F.lit(float(1 << 53))
    whole = F.floor("weight")
    return (
        docs.join(broadcast_if_small(weights), same_cell, "left")
        .drop(*(f"_{m}" for m in MARGINS))
        .withColumn("probability", F.when(F.col("n_tokens") > 0, F.least("weight", F.lit(1.0))).otherwise(1.0))
        .withColumn("copies", F.when(F.col("n_tokens") > 0, whole + (draw < F.col("weight") - whole).cast("long")).otherwise(1).cast("int"))
        .withColumn("selected", F.col("copies") > 0)
    )


def drawn(mixed: DataFrame) -> DataFrame:
    """The mixture itself: every row of ``mixed``, a result of ``mix``, as often as its ``copies`` say."""
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col("copies")))).drop("_copy")

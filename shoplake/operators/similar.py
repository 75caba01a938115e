"""Nearest stored texts by edit distance, without comparing every pair.

A text that lies within ``r`` edits of another shares with it at least one of any ``r + 1`` pieces that
the other is cut into, nearly in the same place (Li et al., Pass-Join, 2011), and two of any ``r + 2``.
Known texts are cut into pieces, the texts asked for offer every substring that could be one, and an
equi-join finds the candidates. The search starts with equal texts and widens step by step for those that
have found nothing yet, so most texts are settled while pieces are long and candidates few. Up to
``PAIRED_EDITS`` two pieces must agree: single pieces of short texts such as names are shared by too many.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.settings import ensure_checkpoint_dir

#: A known text is similar up to one edit for so many characters of the text asked for.
CHARACTERS_PER_EDIT = 5
#: Searches up to so many edits ask for two equal pieces.
PAIRED_EDITS = 3


def _whole(value: Column) -> Column:
    return F.floor(value).cast("int")


def _most_edits(radius: int) -> Column:
    """Edits that a known text of ``size`` characters can be away from any text asked for."""
    return F.least(F.lit(radius), _whole(F.col("size") / (CHARACTERS_PER_EDIT - 1)))


def _with_pieces(df: DataFrame, radius: int) -> DataFrame:
    """Each row once for every piece of a known text of ``size`` characters: [..., edits, piece, start, width]."""
    start, stop = (_whole((F.col("piece") + n) * F.col("size") / (F.col("edits") + 1)) for n in (0, 1))
    return (
        df.withColumn("edits", _most_edits(radius))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("edits"))))
        .withColumns({"start": start, "width": stop - start})
    )


def _two_pieces(df: DataFrame, edits: int) -> DataFrame:
    """Each row once for every two of the ``edits + 2`` pieces of a known text of ``size`` characters, as ``p``."""
    cut = [_whole(F.col("size") * n / (edits + 2)) for n in range(edits + 3)]
    pairs = [
        F.struct(F.lit(i * (edits + 2) + j).alias("pair"), *[v.alias(k) for n, at in ((1, i), (2, j)) for k, v in ((f"start{n}", cut[at]), (f"width{n}", cut[at + 1] - cut[at]))])
        for i, j in combinations(range(edits + 2), 2)
    ]
    return df.withColumn("p", F.explode(F.array(*pairs)))


def _paired_candidates(asked: DataFrame, known: DataFrame, kind: str, edits: int) -> DataFrame:
    """[kind, text, match] for all pairs that can be within ``edits`` edits; some come more than once."""
    # Characters that the text asked for is longer by, and how far its two equal pieces have moved.
    reach = range(-edits, edits + 1)
    moves = [(n, a, b) for n, a, b in product(reach, reach, reach) if abs(a) + abs(b - a) + abs(n - b) <= edits]
    moved = F.broadcast(asked.sparkSession.createDataFrame(moves, "longer int, move1 int, move2 int"))
    length = F.char_length("text")
    known = known.select(kind, F.col("text").alias("match"), F.char_length("text").alias("size"))
    sizes = asked.select(kind, F.explode(F.sequence(length - edits, length + edits)).alias("size")).distinct()
    known = known.join(F.broadcast(sizes), [kind, "size"], "left_semi")
    asked = asked.select(kind, "text").crossJoin(moved).withColumn("size", length - F.col("longer"))
    asked = asked.join(F.broadcast(known.select(kind, "size").distinct()), [kind, "size"], "left_semi")

    def signed(df: DataFrame, text: str, *move: Column) -> DataFrame:
        parts = [F.col(text).substr(F.col(f"p.start{n}") + m + 1, F.col(f"p.width{n}")) for n, m in enumerate(move, 1)]
        return df.select(kind, text, F.xxhash64("size", "p.pair", *parts).alias("parts"))

    offered = _two_pieces(asked, edits).where("p.start1 + move1 >= 0 and p.start2 + move2 >= 0")
    offered = signed(offered, "text", F.col("move1"), F.col("move2")).distinct()
    # Spark can't tell how many pieces a text makes, and would take them for few enough to broadcast.
    return offered.hint("merge").join(signed(_two_pieces(known, edits), "match", F.lit(0), F.lit(0)), [kind, "parts"]).select(kind, "text", "match")


def _candidates(asked: DataFrame, known: DataFrame, kind: str, radius: int) -> DataFrame:
    """[kind, text, match] for all pairs that can be within ``radius`` edits; some come more than once."""
    length = F.char_length("text")
    allowed = F.least(F.lit(radius), _whole(length / CHARACTERS_PER_EDIT))
    sizes = asked.select(kind, "text", F.explode(F.sequence(length - allowed, length + allowed)).alias("size"))
    known = known.select(kind, F.col("text").alias("match"), length.alias("size"))
    known = known.join(F.broadcast(sizes.select(kind, "size").distinct()), [kind, "size"], "left_semi")
    sizes = sizes.join(F.broadcast(known.select(kind, "size").distinct()), [kind, "size"], "left_semi")
    pieces = _with_pieces(known, radius).select(
        kind, "match", "size", "piece", F.col("match").substr(F.col("start") + 1, F.col("width")).alias("part")
    )
    # Edits before the piece move it, and so do those behind it, seen from the other end.
    behind, longer = F.col("edits") - F.col("piece"), length - F.col("size")
    first = F.greatest(F.lit(0), F.col("start") - F.col("piece"), F.col("start") + longer - behind)
    last = F.least(length - F.col("width"), F.col("start") + F.col("piece"), F.col("start") + longer + behind)
    parts = (
        _with_pieces(sizes, radius)
        .withColumns({"first": first, "last": last})
        .where("first <= last")
        .withColumn("at", F.explode(F.sequence("first", "last")))
        .select(kind, "text", "size", "piece", F.col("text").substr(F.col("at") + 1, F.col("width")).alias("part"))
        .distinct()
    )
    return parts.hint("merge").join(pieces, [kind, "size", "piece", "part"]).select(kind, "text", "match")  # not to be broadcast either


def nearest_texts(asked: DataFrame, known: DataFrame, kind: str) -> DataFrame:
    """[kind, text, match, distance]: for every text of ``asked`` the ``known`` texts of its kind that are nearest.

    Both tables have the columns ``kind`` names and ``text``. The distance counts code points to insert, delete or
    replace. Texts farther away than a fifth of the length of the text asked for don't count, all ties do, and texts
    without a match are left out. Null texts match nothing.
    """
    ensure_checkpoint_dir(asked.sparkSession)
    key = [kind, "text"]
    left = asked.select(*key).where("text is not null").distinct()
    known = known.select(*key).where("text is not null").distinct().checkpoint()
    found = left.join(known, key).select(*key, F.col("text").alias("match"), F.lit(0).alias("distance")).checkpoint()
    done, radius = found, 0
    tasks = int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        left = left.join(done, key, "left_anti").where(F.char_length("text") >= CHARACTERS_PER_EDIT * (radius + 1)).checkpoint()
        if left.isEmpty():
            return found
        radius = radius + 1 if radius < PAIRED_EDITS else 2 * radius + 1
        candidates = _paired_candidates if radius <= PAIRED_EDITS else _candidates
        # Few texts, but each offers many pieces; dealt by text, equal ones are dropped where they arise.
        near = (
            candidates(left.repartition(tasks, *key), known, kind, radius)
            .withColumn("distance", F.levenshtein("text", "match", radius))
            .where((F.col("distance") >= 0) & (F.col("distance") * CHARACTERS_PER_EDIT <= F.char_length("text")))
            .distinct()
            .checkpoint()
        )
        done = near.join(near.groupBy(*key).agg(F.min("distance").alias("distance")), [*key, "distance"]).select(found.columns)
        found = found.union(done)

"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.settings import ensure_checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to its smallest neighbour or itself."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """[node, component] for every node of ``links`` (a, b): the smallest node it can reach.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which never gather a
    component in one place, until every component is a star around its smallest node. Each round
    is written to the checkpoint folder. Links with a null end and links of a node to itself are
    ignored; repeated links and an empty table are fine.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select("a", "b").where("a <> b")
    before = None
    while True:
        edges = _small_star(_large_star(edges)).where("a <> b").distinct().checkpoint()
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before or state[0] == 0:
            break
        before = state
    centres = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres.select("node", F.col("node").alias("component")))

"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``: integers),
    where ``component`` is the smallest node that can be reached.

    Alternates the large-star and the small-star step until the edges stay the
    same: each node's neighbours are tied to the smallest node among them, first
    those above the node, then those below it.  A node's smallest neighbour is
    an aggregate with partial results, so a node with very many neighbours is
    never collected.  Every round is written to the checkpoint folder.
    """
    checkpoint_dir(edges.sparkSession)
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs, before = pairs.distinct().checkpoint(), None
    while True:
        # Pairs are (larger, smaller).  A pair of every star stays as it is, so equal
        # digests mean that nothing moved.
        after = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if after == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                pairs.select("b", "b").distinct()
            )
        before = after
        pairs = _small_star(_large_star(pairs)).checkpoint()


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.union(pairs.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    tied = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return tied.distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    smallest = pairs.groupBy("a").agg(F.min("b").alias("least"))
    tied = pairs.join(smallest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return tied.union(smallest).distinct()

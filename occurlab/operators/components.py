"""Connected components of a graph given as links, by repeated star contraction.

Each half round links every node to the smallest node around it, first on the side of its larger
neighbours, then among its smaller ones; the links end as stars around the smallest node of each
component. Rows stay as few as the links given, and the number of rounds grows with the logarithm
of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occurlab.session import materialize


def _contract(links: DataFrame, larger_side: bool) -> DataFrame:
    """``links`` (a > b). Large-star: link larger neighbours to the smallest node in reach.
    Small-star: link a node and its smaller neighbours to the smallest of them."""
    if larger_side:
        around = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = around.filter("b > a")
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.union(least.select("a", F.col("a").alias("b")))
    # Written first, so that both sides of the join are plain reads and a node with very many
    # links can be split over tasks.
    joined = moved.join(materialize(least), "a")
    return joined.filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph with links ``a``-``b``: one row per node that isn't the smallest of
    its component, as ``node`` and ``component`` (the smallest node). Repeated links, loops and
    either direction are fine."""
    links = materialize(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = found
        links = materialize(_contract(links, larger_side=True))
        links = materialize(_contract(links, larger_side=False))

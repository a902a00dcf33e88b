"""Connected components of a large undirected graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge: node, component.

    ``edges`` has long columns ``a`` and ``b``. Each pass hangs every node's larger
    neighbours, then its smaller ones, on the least neighbour; the number of passes grows
    with the logarithm of the longest path. No node's neighbours are gathered in one place.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        large = stored(large.distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.greatest("b", "m").alias("a"), F.col("m").alias("b")).where("a <> b").union(least.select("a", F.col("m").alias("b")))
        small = stored(small.distinct(), "links")
        roots = small.select(F.col("b").alias("a")).distinct()
        if not small.join(roots, "a", "left_semi").take(1) and small.count() == small.select("a").distinct().count():
            return small.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("a", "a"))
        links = small

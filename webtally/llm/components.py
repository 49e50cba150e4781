"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.llm.common import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (a, b: long).

    A component is named by its smallest node.  Two steps alternate: every node
    links its larger neighbours to its smallest one, then its smaller neighbours
    and itself.  The graph shrinks to stars in a number of rounds that grows with
    the logarithm of its size.  Each round is written to the shared folder, and
    minima are taken before rows move, so a node with very many links is no burden.
    """
    links = written(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "components")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = (both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        larger = larger.filter("a != b").distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = written(smaller.union(smallest.select("a", "m")).distinct(), "components")
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state:
            break
        state = after
    centres = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        centres.select("node", F.col("node").alias("component")))

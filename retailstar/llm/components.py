"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``(node, root)``, where root is the component's smallest node.

    ``links`` has two columns of one comparable type; direction, repeats and
    self-links do not matter, and links with a NULL end are ignored. Links are
    rewired in turns: each node passes its smallest neighbour first to its
    larger, then to its smaller neighbours, until every component is a star
    around its smallest node. That takes a number of turns that grows with the
    logarithm of the component size, and no node's neighbours are ever
    gathered in one row.
    """
    a, b = links.columns
    edges = _downward(links.select(F.col(a).alias("u"), F.col(b).alias("v")))
    state = None
    while True:
        edges = stored(_small_star(_large_star(edges)))
        seen = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if seen == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        state = seen


def _downward(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"), (F.col("u") != F.col("v")).alias("ok")) \
        .where("ok").select("u", "v").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least.hint("merge"), "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _downward(moved.unionByName(least.select("u", F.col("m").alias("v"))))

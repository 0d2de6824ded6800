"""Connected components of links between rows, found by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.llm.tables import not_too_large, stored


def _large_star(links: DataFrame, count: int) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest id among the node and its neighbours."""
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(links.select("b", "a"))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(not_too_large(lowest, count), "u").filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame, count: int) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of these."""
    lowest = links.groupBy("a").agg(F.min("b").alias("m"))
    others = links.join(not_too_large(lowest, count), "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.unionAll(lowest.select("a", F.col("m").alias("b"))).distinct()


def _stars(links: DataFrame) -> bool:
    """Whether every node either has one smaller neighbour or only larger ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("low"), F.lit(0).alias("high")).unionAll(links.select("b", F.lit(0), F.lit(1)))
    return not ends.groupBy("node").agg(F.sum("low").alias("low"), F.max("high").alias("high")).filter("low + high > 1").limit(1).count()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every id in `links`; a component is named by its smallest id.

    `links` has two columns of ids. Alternating large-star and small-star steps shrink every component to a star
    in a number of steps that grows with the logarithm of its size, and no step gathers a node's neighbours.
    Links with a null end or from a node to itself are left out.
    """
    first, second = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"), (first != second).alias("x"))
    links = stored(links.filter("x").select("a", "b").distinct(), "links")
    while not _stars(links):
        count = links.count()
        links = stored(_small_star(_large_star(links, count), count), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)

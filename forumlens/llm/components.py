"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges ``(a, b)`` with the smallest node it can reach.

    Returns ``(node, component)``, one row per node that has an edge to another.
    Each round points the neighbours of every node at the smallest of them,
    first the larger ones and then the smaller ones, which keeps components
    whole and ends with one star per component after about log(diameter)
    rounds. Minima are combined before the shuffle, and no node's neighbours are
    ever gathered in one place.
    """
    stars = stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = _summary(stars)
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        stars = stored(smaller.distinct(), "edges")
        now = _summary(stars)
        if now == seen:
            break
        seen = now
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _summary(edges: DataFrame) -> tuple:
    """Edge count and a sum of hashes, which change whenever the edges do."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

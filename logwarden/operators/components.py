"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _anew(edges: DataFrame, name: str) -> Column:
    """The same key, but unknown to the planner as an earlier partitioning, so a hot key can be split in a join."""
    same = F.concat(name, F.lit("")) if edges.schema[name].dataType.simpleString() == "string" else \
        F.col(name).bitwiseXOR(F.lit(0).cast("long"))
    return same.alias(name)


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Adds to each edge (u, v) the smallest of u and all its v, as m."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(smallest.select(_anew(edges, "u"), F.least("u", "m").alias("m")), "u")


def _step(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star contraction; edges point from larger to smaller ids."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    small = _with_smallest(large.distinct())
    return (small.select("u", F.col("m").alias("v"))
            .union(small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))
            .distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every id that has an edge: ``node, component`` (the smallest id reachable).

    ``edges`` holds two columns of bigint or of text, in any direction, repeats and
    loops allowed; ids without a link to another id don't appear. Alternating star
    contractions halve path lengths each round and never add edges, so the work
    stays linear per round; rounds are cut with checkpoints. Hot hubs are
    pre-aggregated, and the joins that follow can split them.
    """
    first, second = edges.columns
    edges = (edges.select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v"))
             .where("u > v").distinct().checkpoint())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()
        state = now
        edges = _step(edges).checkpoint()

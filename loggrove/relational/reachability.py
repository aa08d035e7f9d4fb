"""Reachability and shortest path lengths in a directed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loggrove.relational.joins import lookup_join
from loggrove.session import materialize_as_table

_STRIDE_GROWTH_FACTOR = 4


def all_pairs_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return each vertex ``a``, every other vertex ``b`` it reaches, and the minimum ``n_hops``.

    Runs a breadth-first search from all vertices at once. Cycles are allowed. Only the frontier,
    the pairs at exactly the current search depth, is extended: first by one edge, and later by
    known paths of up to about a quarter of that depth, so long paths need few iterations. Each
    iteration writes only its new pairs to shared storage.
    """
    n_hops = col("n_hops")
    edges = edges.select("a", "b").filter(col("a") != col("b")).distinct()
    known_pairs = frontier = materialize_as_table(edges.withColumn("n_hops", lit(1)))
    search_depth = 1
    while not frontier.isEmpty():
        stride = 1 + search_depth // _STRIDE_GROWTH_FACTOR
        extensions = known_pairs.filter(n_hops <= stride).toDF("via", "b", "n_hops")
        new_pairs = materialize_as_table(
            lookup_join(
                frontier.select("a", col("b").alias("via")), extensions, ["via"]
            )
            .filter(col("a") != col("b"))
            .groupBy("a", "b")
            .agg((search_depth + F.min(n_hops)).alias("n_hops"))
            .join(known_pairs, ["a", "b"], "left_anti")
        )
        search_depth += stride
        known_pairs = known_pairs.union(new_pairs)
        frontier = new_pairs.filter(n_hops == search_depth)
    return known_pairs

"""Connected components by hooking and shortcutting (Liu and Tarjan, SOSA 2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from loggrove.session import IterationTable

_EDGES_PER_FILE = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``vertex`` on an edge (``a``, ``b``), ignoring self-loops.

    A component's ID is its smallest vertex. Edges are directed from the larger to the smaller
    endpoint, and a vertex's parent is the smallest vertex it points to. Each iteration redirects
    parent edges to the grandparent, and all other edges to the parents of their endpoints. Path
    lengths halve, the edge count never grows, and each component converges to a star.

    Each iteration is written to a table on shared storage. This survives executor loss, and since
    both sides of each join are plain scans, adaptive query execution can split the skewed
    partitions of high-degree vertices.
    """
    edge_table = IterationTable()
    parent_table = IterationTable()
    a, b = col("a"), col("b")
    next_edges = edges.filter(a != b).select(
        greatest(a, b).alias("a"), least(a, b).alias("b"), lit(True).alias("has_moved")
    )

    while True:
        edges = edge_table.replace(next_edges)
        if edges.filter(col("has_moved")).isEmpty():
            roots = edges.select(b.alias("a"), b).distinct()
            return edges.select(a, b).union(roots).toDF("vertex", "component")

        n_files = 1 + edges.count() // _EDGES_PER_FILE
        parents = edges.groupBy(a.alias("vertex")).agg(F.min(b).alias("parent"))
        parents = parent_table.replace(parents.coalesce(n_files))

        new_a = when(b == col("parent_of_a"), a).otherwise(col("parent_of_a"))
        new_b = coalesce("parent_of_b", b)
        next_edges = (
            edges.join(parents.toDF("a", "parent_of_a"), "a")
            .join(parents.toDF("b", "parent_of_b"), "b", "left")
            .select(
                greatest(new_a, new_b).alias("a"),
                least(new_a, new_b).alias("b"),
                ((new_a != a) | (new_b != b)).alias("has_moved"),
            )
            .filter(a != b)
            .groupBy("a", "b")
            .agg(F.max("has_moved").alias("has_moved"))
            .coalesce(n_files)
        )

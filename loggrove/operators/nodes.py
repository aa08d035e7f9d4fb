"""Conversions between routed log lines, forks and the node table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from loggrove.functions import paths
from loggrove.settings import Settings


def explode_path_nodes(df: DataFrame, from_depth: Column | int = 0) -> DataFrame:
    """Explode each row into one row per node along its ``path``, including the last node.

    ``path`` and ``depth`` are set to those of the visited node. The original values are kept as
    ``last_path`` and ``last_depth``.
    """
    return (
        df.withColumnsRenamed({"path": "last_path", "depth": "last_depth"})
        .withColumn("depth", explode(sequence(lit(from_depth), "last_depth")))
        .withColumn("path", paths.ancestor_path(col("last_path"), col("depth")))
    )


def roll_up_line_counts(
    routed_lines: DataFrame, by: Sequence[str], **conditions: Column
) -> DataFrame:
    """Return each node's ``line_count`` and the number of its lines meeting each condition."""
    counts = {"line_count": F.count("*")} | {
        name: count_if(condition) for name, condition in conditions.items()
    }
    node_keys = [*by, "path", "depth"]
    terminal_counts = routed_lines.groupBy(*node_keys).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return (
        explode_path_nodes(terminal_counts)
        .groupBy(*node_keys)
        .agg(*(F.sum(name).alias(name) for name in counts))
    )


def build_node_table(
    forks: DataFrame, by: Sequence[str], settings: Settings
) -> DataFrame:
    """Build the node table without a shuffle: one row per root and per child of a fork."""
    root_node = struct(lit(paths.ROOT).alias("segment"), "line_count")
    node_structs = when(
        col("depth") == 0, array_append("children", root_node)
    ).otherwise(col("children"))
    segment = col("node.segment")
    is_child = segment != paths.ROOT
    pf = when(is_child, col("node.line_count") / col("line_count"))
    is_optional = (segment == paths.END) & (pf > settings.column("theta4"))
    is_end = (segment == paths.END) & ~is_optional & (pf > settings.column("theta5"))
    return forks.withColumn("node", explode(node_structs)).select(
        *by,
        concat("path", segment).alias("path"),
        when(is_child, col("path")).alias("parent_path"),
        (col("depth") + is_child.cast("int")).alias("depth"),
        paths.segment_kind(segment).alias("kind"),
        paths.segment_token(segment).alias("token"),
        "node.line_count",
        pf.alias("pf"),
        is_optional.alias("is_optional"),
        is_end.alias("is_end"),
    )


def collect_children(nodes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ``path``, ``depth`` and ``children`` of each internal node in a node table."""
    child = struct(paths.last_segment(col("path")).alias("segment"), "line_count")
    return (
        nodes.filter(col("parent_path").isNotNull())
        .groupBy(
            *by, col("parent_path").alias("path"), (col("depth") - 1).alias("depth")
        )
        .agg(collect_list(child).alias("children"))
    )


def with_child_counts(nodes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ``path``, ``depth``, ``line_count`` and ``n_children`` of every node.

    Each node emits one row for its own path and one for its parent's. Unlike a self-join, this
    scans the nodes only once.
    """
    is_self = col("named") == col("path")
    return (
        nodes.withColumn("named", explode(array("path", "parent_path")))
        .filter(col("named").isNotNull())
        .groupBy(*by, col("named").alias("path"))
        .agg(
            *(
                F.max(when(is_self, col(name))).alias(name)
                for name in ("depth", "line_count")
            ),
            count_if(~is_self).alias("n_children"),
        )
    )


def get_leaf_nodes(nodes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ``path`` and ``line_count`` of each leaf node."""
    leaves = with_child_counts(nodes, by).filter(col("n_children") == 0)
    return leaves.select(*by, "path", "line_count")

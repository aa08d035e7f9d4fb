"""Compact trees by merging sibling words that have similar subtrees.

A low-cardinality field, such as an HTTP method, splits a tree into duplicates of one log format.
Merging replaces those words with a ``choice`` node with a segment like ``/(GET|POST)`` and unions
their subtrees. ``match_lines`` accepts the merged trees: every line that matched before still
matches, and the line counts are summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    length,
    lit,
    size,
    struct,
    substr,
    transform,
    when,
)

from loggrove.dataset import LOG_DOCS_SCHEMA, PER_APP_LEARNER
from loggrove.functions import paths
from loggrove.operators.nodes import explode_path_nodes
from loggrove.relational.joins import null_safe_join, lookup_join
from loggrove.session import materialize, materialize_as_table
from loggrove.sources.documents import with_origin


def merge_branches(
    nodes: DataFrame, by: Sequence[str], threshold: float = 0.8
) -> DataFrame:
    """Merge sibling words whose subtree paths have a Jaccard similarity of at least ``threshold``.

    Returns ``path``, ``parent_path``, ``depth``, ``kind``, the ``words`` that a node accepts,
    ``line_count``, and ``n_merged``: the number of input nodes it represents. Forks are processed
    top-down, across all trees at once, until no merges remain.
    """
    nodes = nodes.select(
        *by, "path", "depth", "line_count", lit(1).cast("long").alias("n_merged")
    )
    while True:
        nodes = materialize_as_table(nodes)
        merges = materialize(
            _filter_topmost_merges(
                materialize(_find_similar_branches(nodes, by, threshold)), by
            )
        )
        if merges.isEmpty():
            return _derive_node_columns(nodes, by)
        nodes = _apply_merges(nodes, merges, by)


def merge_similar_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-app trees and merge sibling words with similar subtrees into choice nodes."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return merge_branches(PER_APP_LEARNER.nodes(docs), PER_APP_LEARNER.by)


def _explode_by_branch(nodes: DataFrame) -> DataFrame:
    """Emit one row per node and enclosing branch (``path``), with the relative path in ``rest``."""
    relative_path = substr("last_path", length("path") + 1)
    return explode_path_nodes(nodes.filter(col("depth") > 0), 1).withColumn(
        "rest", relative_path
    )


def _find_similar_branches(
    nodes: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    """Return the branches to merge, each with the ``merged_path`` that replaces its ``path``.

    Comparisons are limited to the few children of one fork that share a relative path. A branch is
    grouped with its first similar sibling. Branches that already contain a choice are skipped, so
    that choices never overlap. Branches also stay separate if they *conflict*: at the same position
    one has a variable and the other has literals. Merging them would make matching ambiguous.
    """
    path = col("path")
    depth = col("depth")
    fork_keys = [*by, "fork", "depth"]
    parent_nodes = (
        nodes.filter(depth > 0)
        .groupBy(*by, paths.ancestor_path(path, depth - 1).alias("path"))
        .agg(bool_or(path.endswith(paths.VARIABLE)).alias("has_variable"))
    )
    overlaps = (
        _explode_by_branch(null_safe_join(nodes, parent_nodes, [*by, "path"], "left"))
        .withColumn("fork", paths.ancestor_path(path, depth - 1))
        .withColumn("segment", paths.last_segment(path))
        .filter(~col("segment").isin(paths.VARIABLE, paths.END))
        .groupBy(*fork_keys, "rest")
        .agg(collect_list(struct("segment", "has_variable")).alias("holders"))
        .withColumn("one", explode("holders"))
        .withColumn("other", explode("holders"))
        .groupBy(
            *fork_keys,
            col("one.segment").alias("segment"),
            col("other.segment").alias("sibling"),
        )
        .agg(
            count("*").alias("n"),
            bool_or(col("rest").contains(paths.CHOICE)).alias("is_settled"),
            count_if(col("one.has_variable") != col("other.has_variable")).alias(
                "n_clashes"
            ),
        )
    )
    subtree_size = when(
        (col("segment") == col("sibling")) & ~col("is_settled"), col("n")
    )
    sizes = [
        F.max(subtree_size).over(Window.partitionBy(*fork_keys, side))
        for side in ("segment", "sibling")
    ]
    sibling = col("sibling")
    has_conflict = col("n_clashes") > 0
    compatible_members = F.filter(
        "members", lambda member: ~arrays_overlap(member["foes"], "members.segment")
    )
    choice = paths.choice_segment(
        flatten(transform("segments", paths.accepted_vote_segments))
    )
    return (
        overlaps.repartition(*fork_keys)
        .withColumn("similarity", col("n") / (sizes[0] + sizes[1] - col("n")))
        .groupBy(*fork_keys, "segment")
        .agg(
            F.min(
                when((col("similarity") >= threshold) & ~has_conflict, sibling)
            ).alias("leader"),
            collect_list(
                when(has_conflict & (sibling < col("segment")), sibling)
            ).alias("foes"),
        )
        .filter(col("leader").isNotNull())
        .groupBy(*fork_keys, "leader")
        .agg(collect_list(struct("segment", "foes")).alias("members"))
        .withColumn("segments", compatible_members["segment"])
        .filter(size("segments") > 1)
        .withColumn("merged_path", concat("fork", choice))
        .withColumn("segment", explode("segments"))
        .select(*fork_keys, concat("fork", "segment").alias("path"), "merged_path")
    )


def _filter_topmost_merges(merges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep only the merges that are not nested inside another branch being merged."""
    ancestors = explode_path_nodes(merges.select(*by, "path", "depth")).filter(
        col("depth") < col("last_depth")
    )
    nested = lookup_join(
        ancestors, merges.select(*by, "path"), [*by, "path"], "left_semi"
    )
    nested = nested.select(*by, col("last_path").alias("path"))
    return null_safe_join(merges, nested, [*by, "path"], "left_anti")


def _apply_merges(nodes: DataFrame, merges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Move merged branches under their choice node, and sum the counts of duplicate paths."""
    targets = merges.select(*by, "path", "merged_path")
    path_mapping = lookup_join(
        _explode_by_branch(nodes), targets, [*by, "path"]
    ).select(
        *by,
        col("last_path").alias("path"),
        concat("merged_path", "rest").alias("new_path"),
    )
    return (
        null_safe_join(nodes, path_mapping, [*by, "path"], "left")
        .groupBy(*by, coalesce("new_path", "path").alias("path"), "depth")
        .agg(
            F.sum("line_count").alias("line_count"), F.sum("n_merged").alias("n_merged")
        )
    )


def _derive_node_columns(nodes: DataFrame, by: Sequence[str]) -> DataFrame:
    path, depth = col("path"), col("depth")
    segment = paths.last_segment(path)
    kind = when(segment.startswith(paths.CHOICE), "choice").otherwise(
        paths.segment_kind(segment)
    )
    literals = F.filter(
        paths.accepted_vote_segments(segment),
        lambda vote: vote.startswith(paths.LITERAL),
    )
    words = transform(literals, paths.segment_token)
    return nodes.select(
        *by,
        "path",
        when(depth > 0, paths.ancestor_path(path, depth - 1)).alias("parent_path"),
        "depth",
        kind.alias("kind"),
        words.alias("words"),
        "line_count",
        "n_merged",
    )

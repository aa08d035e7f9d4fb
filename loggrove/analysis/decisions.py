"""Diagnostics for tree learning: token votes, split decisions and dropped lines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from loggrove.dataset import LOG_DOCS_SCHEMA, PER_APP_LEARNER, PER_POD_LEARNER
from loggrove.functions import paths
from loggrove.operators import votes
from loggrove.operators.learning import TreeLearner
from loggrove.operators.nodes import explode_path_nodes, roll_up_line_counts
from loggrove.relational.joins import lookup_join
from loggrove.session import materialize
from loggrove.settings import TreeSettings
from loggrove.sources.documents import with_origin


def explode_tokens_by_depth(docs: DataFrame, learner: TreeLearner) -> DataFrame:
    """Return one row per line and ``depth`` at which it could vote, regardless of tree shape."""
    depth, n_tokens = col("depth"), size("tokens")
    max_depth = least(n_tokens + 1, learner.settings.column("max_levels"))
    return (
        learner.at_roots(docs, ["log_id"])
        .withColumn("tokens", learner.tokenizer.tokens())
        .withColumn("depth", explode(sequence(lit(0), max_depth)))
        .filter(depth > 0)
        .select(
            "log_id",
            depth,
            coalesce(get("tokens", depth - 1), lit(paths.END_TOKEN)).alias("token"),
            greatest(n_tokens - depth, lit(0)).alias("tokens_left"),
        )
    )


def compute_vote_frequencies(docs: DataFrame, learner: TreeLearner) -> DataFrame:
    """Compute ``n_votes``, ``pf`` and ``is_frequent`` per node and ``token``.

    ``depth`` is the depth of the vote, one level below the node.
    """
    output_columns = {
        "token": paths.segment_token(col("segment")),
        "depth": col("depth") + 1,
    }
    frequencies = votes.with_path_frequencies(learner.votes(docs), learner.settings)
    return frequencies.withColumns(output_columns).drop("segment")


def summarize_votes(docs: DataFrame, learner: TreeLearner) -> DataFrame:
    """Return ``frequent_tokens`` and the frequent and rare vote shares for each node with votes."""
    tokens = sort_array(transform(col("frequent.segment"), paths.segment_token))
    summaries = votes.summarize_votes(learner.votes(docs), learner.by, learner.settings)
    return summaries.withColumn("frequent_tokens", tokens)


def explain_variable_nodes(docs: DataFrame, learner: TreeLearner) -> DataFrame:
    """Return each variable node with its merge ``reason``, END vote count and value count."""
    parents = summarize_votes(docs, learner).filter(
        votes.should_merge_to_variable(learner.settings)
    )
    n_frequent = size("frequent")
    reason = (
        when(n_frequent == 0, "none_frequent")
        .when(n_frequent == 1, "weak_single")
        .otherwise("weak_branch")
    )
    return parents.select(
        *learner.by,
        concat("path", lit(paths.VARIABLE)).alias("path"),
        reason.alias("reason"),
        col("n_votes").alias("line_count"),
        "n_end_votes",
        "n_values",
    )


def explain_value_nodes(forks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return literal and END nodes with their fork's branch count, mass and dropped line count."""
    return (
        forks.withColumn("n_kept", _sum_child_line_counts())
        .withColumn("child", explode("children"))
        .filter(col("child.segment") != paths.VARIABLE)
        .select(
            *by,
            concat("path", "child.segment").alias("path"),
            paths.segment_token(col("child.segment")).alias("token"),
            "child.line_count",
            (col("child.line_count") / col("line_count")).alias("pf"),
            size("children").alias("n_branches"),
            (col("n_kept") / col("line_count")).alias("branch_mass"),
            (col("n_votes") - col("n_kept")).alias("n_dropped"),
        )
    )


def compute_subtree_statistics(forks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the node count, leaf count, height and dropped line count of every node's subtree.

    Each fork is exploded into rows for itself and its ancestors, plus its children so that leaves
    appear in the output. A single aggregation then replaces a bottom-up traversal.
    """
    path, depth = col("path"), col("depth")
    ancestor_paths = transform(
        sequence(lit(0), depth), lambda level: paths.ancestor_path(path, level)
    )
    child_paths = transform(
        col("children.segment"), lambda segment: concat(path, segment)
    )
    contributions = forks.select(
        *by,
        "depth",
        size("children").alias("n_children"),
        (col("n_votes") - _sum_child_line_counts()).alias("n_lost"),
        concat(ancestor_paths, child_paths).alias("targets"),
    ).select("*", posexplode("targets").alias("level", "path"))

    def subtree_contribution(value: Column) -> Column:
        return when((col("level") <= depth) & (col("n_children") > 0), value).otherwise(
            0
        )

    return contributions.groupBy(*by, "path").agg(
        (F.sum(subtree_contribution(col("n_children"))) + 1).alias("n_nodes"),
        (F.sum(subtree_contribution(col("n_children") - 1)) + 1).alias("n_leaves"),
        F.max(subtree_contribution(depth + 1 - col("level"))).alias("height"),
        F.sum(subtree_contribution(col("n_lost"))).alias("n_dropped"),
    )


def compute_line_routes(docs: DataFrame, learner: TreeLearner) -> DataFrame:
    """Return one row per line and consumed ``token``, with the ``path`` of the child it reaches."""
    placed_lines = learner.place(docs, ["log_id", "tokens"])
    clamped_lines = placed_lines.withColumn("depth", least("depth", size("tokens")))
    return explode_path_nodes(clamped_lines.filter(col("depth") > 0), 1).select(
        "log_id",
        "depth",
        element_at("tokens", col("depth")).alias("token"),
        "path",
        (size("tokens") - col("depth")).alias("tokens_left"),
    )


def get_last_votes(
    docs: DataFrame, learner: TreeLearner, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each placed line with the ``depth`` and ``token`` of its last vote.

    ``is_finished`` is true if that vote was for the end of the line.
    """
    depth = col("depth") + (~col("is_matched")).cast("int")
    token = get("tokens", depth - 1)
    vote_columns = {
        "depth": depth,
        "token": coalesce(token, lit(paths.END_TOKEN)),
        "is_finished": token.isNull(),
    }
    return (
        learner.place(docs, [*keep, "tokens"]).withColumns(vote_columns).drop("tokens")
    )


def count_lines_per_level(docs: DataFrame, learner: TreeLearner) -> DataFrame:
    """Count the entering, finished, pruned and continuing lines per tree and depth."""
    by = learner.by
    last_votes = get_last_votes(docs, learner).filter(col("depth") > 0)
    last_votes = last_votes.groupBy(
        *by, col("depth").alias("last"), "is_finished", "is_matched"
    ).count()
    is_last = col("depth") == col("last")
    is_finished = col("is_finished")

    def count_lines_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        last_votes.withColumn("depth", explode(sequence(lit(1), "last")))
        .groupBy(*by, "depth")
        .agg(
            F.sum("count").alias("n_entering"),
            count_lines_if(is_last & is_finished).alias("n_finished"),
            count_lines_if(is_last & ~is_finished & ~col("is_matched")).alias(
                "n_pruned"
            ),
        )
        .withColumn(
            "n_continuing", col("n_entering") - col("n_finished") - col("n_pruned")
        )
    )


def find_dropped_lines(docs: DataFrame, learner: TreeLearner) -> DataFrame:
    """Return the lines dropped during learning, with the rejected token and its share ``pf``."""
    node_key = [*learner.by, "path"]
    is_dropped = ~col("is_matched")
    # Aggregate matched lines into counts, but keep a row for each dropped line.
    last_vote_counts = materialize(
        get_last_votes(docs, learner, ["log_id"])
        .groupBy(
            *node_key,
            (col("depth") - is_dropped.cast("int")).alias("depth"),
            *(when(is_dropped, col(name)).alias(name) for name in ("log_id", "token")),
        )
        .agg(count("*").alias("n_lines"))
    )
    dropped = last_vote_counts.filter(col("token").isNotNull()).withColumn(
        "depth", col("depth") + 1
    )
    node_counts = (
        explode_path_nodes(last_vote_counts)
        .groupBy(*node_key)
        .agg(
            F.sum("n_lines").alias("line_count"),
            count_if(
                col("token").isNotNull() & (col("path") == col("last_path"))
            ).alias("n_lost"),
        )
    )
    rejected_votes = dropped.groupBy(*node_key, "token").agg(
        F.sum("n_lines").alias("n_votes")
    )
    frequencies = lookup_join(
        rejected_votes, node_counts.filter(col("n_lost") > 0), node_key
    ).select(*node_key, "token", (col("n_votes") / col("line_count")).alias("pf"))
    repeated_log_ids = explode(array_repeat("log_id", col("n_lines").cast("int")))
    return lookup_join(
        dropped.withColumn("log_id", repeated_log_ids).drop("n_lines"),
        frequencies,
        [*node_key, "token"],
    )


def count_truncated_lines(docs: DataFrame, learner: TreeLearner) -> DataFrame:
    """Return every node with ``n_cut``, the number of lines truncated there by the depth limit."""
    max_depth = learner.settings.column("max_levels")
    nodes = roll_up_line_counts(
        learner.place(docs, ["tokens"]), learner.by, n_cut=size("tokens") > max_depth
    )
    return nodes.withColumn(
        "n_cut", when(col("depth") == max_depth, col("n_cut")).otherwise(0)
    )


def next_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the votes for each token at each node of every pod's tree."""
    return path_frequency(spark, data_dir).drop("pf", "is_frequent")


def path_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's relative frequency at its node and whether it counts as frequent."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    frequencies = compute_vote_frequencies(docs, PER_POD_LEARNER)
    return frequencies.select(
        "pod_uid", "path", "token", "depth", "n_votes", "pf", "is_frequent"
    )


def frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent tokens, which are the candidates for literal nodes and branches."""
    return (
        path_frequency(spark, data_dir).filter(col("is_frequent")).drop("is_frequent")
    )


def branch_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's frequent tokens and the vote shares of its frequent and rare tokens."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return summarize_votes(docs, PER_POD_LEARNER).select(
        "pod_uid",
        "path",
        "line_count",
        "n_votes",
        "frequent_tokens",
        "frequent_mass",
        "rare_mass",
    )


def active_lines_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entering, finished, pruned and continuing lines per pod and depth."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return count_lines_per_level(docs, PER_POD_LEARNER)


def route_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's path through its pod's tree, with one row per consumed token."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return compute_line_routes(docs, PER_POD_LEARNER)


def prune_rare_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines pruned as rare during learning, with the last node each one reached."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    dropped = find_dropped_lines(docs, PER_POD_LEARNER)
    return dropped.select("log_id", "pod_uid", "path", "depth", "token", "pf")


def drop_finished_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that run out of tokens during learning, and whether their END has a node."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    last_votes = get_last_votes(docs, PER_POD_LEARNER, ["log_id"])
    return last_votes.filter(col("is_finished")).select(
        "log_id", "pod_uid", "path", "depth", "is_matched"
    )


def variable_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variable nodes of each pod's tree, with their merge reason and value count."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return explain_variable_nodes(docs, PER_POD_LEARNER)


def fixed_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes where a single value dominates, with the number of lines dropped at each."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    nodes = explain_value_nodes(PER_POD_LEARNER.forks(docs), PER_POD_LEARNER.by)
    return nodes.filter(col("n_branches") == 1).drop("n_branches", "branch_mass")


def branch_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the child nodes of every fork that has more than one child."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    nodes = explain_value_nodes(PER_POD_LEARNER.forks(docs), PER_POD_LEARNER.by)
    return nodes.filter(col("n_branches") > 1).drop("n_dropped")


def end_of_line_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the END nodes, using thresholds that allow an end to be optional, final or neither."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    learner = replace(PER_POD_LEARNER, settings=TreeSettings(theta4=0.6, theta5=0.4))
    end_nodes = learner.nodes(docs).filter(col("kind") == "end")
    return end_nodes.select(
        "pod_uid", "path", "line_count", "pf", "is_optional", "is_end"
    )


def depth_limited_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-pod trees limited to four levels, with counts of truncated lines."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    learner = replace(PER_POD_LEARNER, settings=TreeSettings(max_levels=4))
    return count_truncated_lines(docs, learner)


def subtree_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and dropped line count of every subtree in each app's tree."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return compute_subtree_statistics(PER_APP_LEARNER.forks(docs), PER_APP_LEARNER.by)


def next_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's next token at each level, or the end marker if it has none left."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return explode_tokens_by_depth(docs, PER_APP_LEARNER)


def _sum_child_line_counts() -> Column:
    return aggregate("children.line_count", lit(0).cast("long"), lambda acc, x: acc + x)

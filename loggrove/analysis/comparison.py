"""Compare trees across time, releases and apps."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lag, lit, when

from loggrove.dataset import (
    LOG_DOCS_SCHEMA,
    PER_APP_LEARNER,
    PODS_SCHEMA,
    SECOND_WEEK_START,
)
from loggrove.functions import paths
from loggrove.functions.times import timestamp_ntz_literal
from loggrove.operators.learning import TreeLearner
from loggrove.operators.nodes import get_leaf_nodes
from loggrove.relational.joins import null_safe_join, lookup_join
from loggrove.relational.similarity import find_similar_pairs, cluster_similar_sets
from loggrove.session import materialize
from loggrove.sources.documents import with_origin

_RELEASE_KEY = ("app", "image_tag")


def drift(docs: DataFrame, learner: TreeLearner, cutoff: datetime) -> DataFrame:
    """Learn trees before and from ``cutoff``, and label each node as added, removed or kept."""
    period_learner = replace(learner, by=[*learner.by, "is_new"])
    dated_docs = docs.filter(col("ts").isNotNull()).withColumn(
        "is_new", col("ts") >= timestamp_ntz_literal(cutoff)
    )
    nodes = materialize(
        period_learner.nodes(dated_docs).select(
            *period_learner.by, "path", "line_count"
        )
    )
    root_counts = nodes.filter(col("path") == paths.ROOT).select(
        *period_learner.by, col("line_count").alias("root_count")
    )

    def pivot_by_period(value: Column, name: str) -> tuple[Column, Column]:
        old, new = (
            F.max(when(col("is_new") == is_new, value)) for is_new in (False, True)
        )
        return old.alias(f"old_{name}"), new.alias(f"new_{name}")

    change_type = (
        when(count("*") == 2, "kept")
        .when(F.max("is_new"), "added")
        .otherwise("removed")
    )
    return (
        lookup_join(nodes, root_counts, period_learner.by)
        .groupBy(*learner.by, "path")
        .agg(
            change_type.alias("drift"),
            *pivot_by_period(col("line_count"), "count"),
            *pivot_by_period(col("line_count") / col("root_count"), "share"),
        )
    )


def diff_release_templates(
    docs: DataFrame, pods: DataFrame, learner: TreeLearner = TreeLearner()
) -> DataFrame:
    """Return the leaves added or removed in each release's tree relative to the previous release.

    A release is an app and image tag from ``pods`` with at least one log line. Releases are ordered
    by their earliest pod creation time.
    """
    pods = pods.filter(col("app").isNotNull() & col("image_tag").isNotNull())
    lines = lookup_join(
        docs.select("pod_uid", "log_id", "message"),
        pods.select("pod_uid", *_RELEASE_KEY),
        ["pod_uid"],
    )
    leaves = materialize(
        get_leaf_nodes(replace(learner, by=_RELEASE_KEY).nodes(lines), _RELEASE_KEY)
    )

    release_window = Window.partitionBy("app").orderBy("since", "image_tag")
    release_starts = pods.groupBy(*_RELEASE_KEY).agg(F.min("created_at").alias("since"))
    upgrades = (
        null_safe_join(
            release_starts,
            leaves.select(*_RELEASE_KEY).distinct(),
            _RELEASE_KEY,
            "left_semi",
        )
        .withColumn("previous_tag", lag("image_tag").over(release_window))
        .filter(col("previous_tag").isNotNull())
        .select(*_RELEASE_KEY, "previous_tag")
        .withColumn("tree_tag", explode(array("image_tag", "previous_tag")))
    )
    change_type = when(F.max("tree_tag") == col("image_tag"), "added").otherwise(
        "removed"
    )
    leaves = leaves.withColumnRenamed("image_tag", "tree_tag")
    return (
        lookup_join(leaves, upgrades, ["app", "tree_tag"])
        .groupBy(*_RELEASE_KEY, "previous_tag", "path")
        .agg(
            when(count("*") == 1, change_type).alias("drift"),
            F.max("line_count").alias("line_count"),
        )
        .filter(col("drift").isNotNull())
    )


def find_similar_parsers(nodes: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return app pairs whose literal tokens have a Jaccard similarity of at least ``threshold``."""
    literal_tokens = nodes.filter(
        col("app").isNotNull() & (col("kind") == "literal")
    ).select("app", "token")
    pairs = find_similar_pairs(literal_tokens.toDF("owner", "item"), threshold)
    return pairs.withColumnsRenamed({"a": "app_a", "b": "app_b"})


def cluster_apps_by_format(nodes: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Cluster apps transitively by shared formats, labelling each cluster by its smallest app name.

    A format is a leaf path with at least one literal token. Two apps are linked if the Jaccard
    similarity of their formats is at least ``threshold``.
    """
    leaves = materialize(get_leaf_nodes(nodes.filter(col("app").isNotNull()), ["app"]))
    formats = leaves.filter(col("path").contains(paths.LITERAL)).select("app", "path")
    clusters = cluster_similar_sets(formats.toDF("owner", "item"), threshold)
    clusters = materialize(clusters.withColumnRenamed("owner", "app"))
    cluster_summaries = clusters.groupBy("group").agg(
        F.min("app").alias("name"), count("*").alias("size")
    )
    apps = leaves.select("app").distinct()
    return apps.join(
        lookup_join(clusters, cluster_summaries, ["group"]), "app", "left"
    ).select(
        "app",
        coalesce("name", "app").alias("family"),
        coalesce("size", lit(1)).alias("family_size"),
    )


def tree_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes added, removed and kept in each app's tree from one week to the next."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return drift(docs, PER_APP_LEARNER, SECOND_WEEK_START)


def release_template_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log templates added or removed by each app release."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    pods = spark.read.schema(PODS_SCHEMA).parquet(f"{data_dir}/pods.parquet")
    return diff_release_templates(docs, pods)


def similar_app_parsers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of apps whose trees share most of their literal tokens."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return find_similar_parsers(PER_APP_LEARNER.nodes(docs))


def app_format_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of apps that have log formats in common and could share a parser."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return cluster_apps_by_format(PER_APP_LEARNER.nodes(docs))

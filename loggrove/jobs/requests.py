"""Process a batch of tree build requests, each an index pattern and a field filter, in one job."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    like,
    lit,
    startswith,
    struct,
    when,
)

from loggrove.dataset import LOG_DOCS_SCHEMA, TREE_REQUESTS_SCHEMA
from loggrove.functions import paths
from loggrove.operators.learning import TreeLearner
from loggrove.operators.nodes import build_node_table
from loggrove.relational.joins import lookup_join
from loggrove.session import materialize, new_scratch_path
from loggrove.sources.documents import (
    matches_index_pattern,
    to_like_pattern,
    extract_literal_prefix,
    with_origin,
)
from loggrove.sources.tables import StoredTable

MATCH_FIELDS = (
    "kubernetes.namespace",
    "kubernetes.pod.uid",
    "kubernetes.pod.name",
    "kubernetes.node.name",
    "kubernetes.labels.app",
)

_MATCH_KEY = ("match_field", "match_value")
_MAX_PUSHDOWN_BUILDS = 64


def process_build_requests(
    docs: DataFrame,
    requests: DataFrame,
    folder: str,
    learner: TreeLearner = TreeLearner(),
) -> DataFrame:
    """Write a tree per valid request to ``folder``/trees, and invalid ones to ``folder``/rejected.

    ``requests`` has ``request_id``, ``index_pattern``, ``match_field`` and ``match_value``.
    Duplicate requests share one build, and a request that matches no lines gets a root-only tree.
    Returns the nodes.
    """
    spark = docs.sparkSession
    match_field = col("match_field")
    is_valid = match_field.isNull() | match_field.isin(*MATCH_FIELDS)
    reason = concat(lit("unknown match field "), match_field)
    rejected = requests.filter(~is_valid).withColumn("reason", reason)
    StoredTable(spark, f"{folder}/rejected").replace(rejected)

    build_keys = ["index_pattern", *_MATCH_KEY]
    match_value = when(match_field.isNotNull(), col("match_value"))
    valid_requests = requests.filter(is_valid).withColumn("match_value", match_value)
    builds = materialize(
        valid_requests.groupBy(*build_keys).agg(F.min("request_id").alias("build_id"))
    )

    learner = replace(learner, by=["build_id"])
    forks = materialize(learner.forks(_join_docs_to_builds(docs, builds)))
    request_builds = lookup_join(valid_requests, builds, build_keys).select(
        "request_id", "build_id"
    )
    forks = (
        request_builds.join(forks, "build_id", "left")
        .fillna({"path": paths.ROOT, "depth": 0, "line_count": 0})
        .withColumn("children", coalesce("children", array()))
    )
    nodes = build_node_table(forks, ["request_id"], learner.settings)
    return StoredTable(spark, f"{folder}/trees").publish(
        nodes.sortWithinPartitions("request_id")
    )


def read_requested_tree(spark: SparkSession, folder: str, request_id: int) -> DataFrame:
    """Read one request's stored nodes. Files are sorted by request, which enables data skipping."""
    return (
        StoredTable(spark, f"{folder}/trees")
        .read()
        .filter(col("request_id") == request_id)
    )


def requested_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a tree for every valid build request."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    requests = spark.read.schema(TREE_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/tree_requests.parquet"
    )
    folder = new_scratch_path(spark, "requests")
    nodes = process_build_requests(docs, requests, folder)
    return nodes.select("request_id", "path", "depth", "line_count")


def _join_docs_to_builds(docs: DataFrame, builds: DataFrame) -> DataFrame:
    """Return one row per document and matching build.

    Documents are unpivoted to one row per match field, so finding their builds is an equi-join, and
    only those builds' index patterns are evaluated. With few builds, their predicates are also
    pushed down as one filter, which lets the scan skip irrelevant indexes and row groups.
    """
    build_rows = builds.limit(_MAX_PUSHDOWN_BUILDS + 1).collect()
    if len(build_rows) <= _MAX_PUSHDOWN_BUILDS:
        pushdown_filter = lit(False)
        for build in build_rows:
            matches_field = (
                col(build.match_field) == build.match_value
                if build.match_field
                else True
            )
            pushdown_filter |= (
                matches_index_pattern(col("index_name"), build.index_pattern)
                & matches_field
            )
        docs = docs.filter(pushdown_filter)

    def to_join_key(field: str | None, value: Column) -> Column:
        return struct(lit(field).alias("match_field"), value.alias("match_value"))

    join_keys = [
        to_join_key(None, lit(None)),
        *(to_join_key(name, col(name)) for name in MATCH_FIELDS),
    ]
    unpivoted_docs = docs.select(
        "log_id", "index_name", "message", inline(array(*join_keys))
    )
    pattern = col("index_pattern")
    can_match = col("match_field").isNull() | col("match_value").isNotNull()
    satisfiable_builds = builds.filter(can_match).withColumns(
        {"like": to_like_pattern(pattern), "prefix": extract_literal_prefix(pattern)}
    )
    # Spark recompiles a non-constant LIKE pattern for every row, so plain prefixes use startswith.
    matches_index = coalesce(
        startswith("index_name", "prefix"), like("index_name", "like")
    )
    return lookup_join(unpivoted_docs, satisfiable_builds, _MATCH_KEY).filter(
        matches_index
    )

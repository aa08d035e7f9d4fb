"""Assign ids to parser tree nodes, and write the trees as reports and nested JSON models."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    format_string,
    get,
    lit,
    regexp_replace,
    repeat,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from loggrove.dataset import (
    CONTAINER_INDEX_PATTERN,
    LOG_DOCS_SCHEMA,
    PER_APP_LEARNER,
    PER_POD_LEARNER,
    WATCHED_POD_UID,
)
from loggrove.functions import paths
from loggrove.operators.learning import TreeLearner
from loggrove.operators.nodes import with_child_counts
from loggrove.relational.joins import null_safe_join
from loggrove.relational.sequences import OrderedGroups
from loggrove.session import materialize, new_scratch_path
from loggrove.sources.documents import POD_FIELD, FileSource, Selection, with_origin
from loggrove.sources.tables import StoredTable

# Formats of a node label (id, token, count, bracketed child ids) and a report line (level, label).
LABEL_FORMAT = "Node:%d %s %d %s"
REPORT_LINE_FORMAT = "(%d,%s)"


def number_nodes(nodes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a zero-based, breadth-first ``node_id`` per tree, with END before words in byte order."""
    return _order_breadth_first(nodes, by).rows().drop("_place")


def with_child_ids(nodes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``path``, ``depth``, ``token``, ``line_count``, ``node_id`` and sorted ``child_ids``.

    Breadth-first numbering orders children by parent, so the running sum of child counts is the id
    of each node's last child, and no join is needed.
    """
    n_children = col("n_children")
    last_child_id = col("last_child")
    ordered = _order_breadth_first(with_child_counts(nodes, by), by)
    numbered = ordered.with_running_sum("last_child", n_children).rows()
    child_ids = when(
        n_children > 0, sequence(last_child_id - n_children + 1, last_child_id)
    ).otherwise(array())
    token = paths.segment_token(paths.last_segment(col("path")))
    return numbered.select(
        *by,
        "path",
        "depth",
        token.alias("token"),
        "line_count",
        "node_id",
        child_ids.alias("child_ids"),
    )


def with_parent_and_child_ids(nodes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ``with_child_ids`` columns plus ``parent_id``, which is null for a root."""
    numbered = materialize(with_child_ids(nodes, by))
    edges = numbered.select(*by, "node_id", explode("child_ids"))
    return null_safe_join(
        numbered, edges.toDF(*by, "parent_id", "node_id"), [*by, "node_id"], "left"
    )


def child_tokens(forks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each fork's ``child_tokens`` and ``child_counts``, sorted by descending line count.

    Ties are ordered with END first, then by token.
    """

    def to_sort_key(child: Column) -> Column:
        token = paths.segment_token(child.segment).alias("token")
        line_count = child.line_count.alias("line_count")
        return struct(-child.line_count, child.segment != paths.END, token, line_count)

    return forks.withColumn(
        "children", sort_array(transform("children", to_sort_key))
    ).select(
        *by,
        "path",
        col("children.token").alias("child_tokens"),
        col("children.line_count").alias("child_counts"),
    )


def node_label() -> Column:
    """Format a node and its child ids as a label, such as ``Node:1 a 10 [ 2 3 ]``."""
    child_ids = concat_ws(
        " ", lit("["), col("child_ids").cast("array<string>"), lit("]")
    )
    return format_string(LABEL_FORMAT, "node_id", "token", "line_count", child_ids)


def level_report(nodes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``node_id``, ``level``, ``label`` and ``report_line`` for every internal node."""
    return (
        with_child_ids(nodes, by)
        .filter(size("child_ids") > 0)
        .select(
            *by, "node_id", col("depth").alias("level"), node_label().alias("label")
        )
        .withColumn("report_line", format_string(REPORT_LINE_FORMAT, "level", "label"))
    )


def build_nested_models(nodes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Serialize each tree as one JSON document in which every node lists its ``children``.

    Depth-first order avoids recursion: before opening its own object, each node closes the objects
    still open at its depth or deeper, which follows from the previous node's depth.
    """
    node_json = to_json(struct("kind", "token", "line_count"))
    opening = regexp_replace(node_json, r"\}\z", ',"children":[').alias("opening")
    fragment = struct(paths.sort_key(col("path")), "depth", opening)

    def serialize_node(node: Column, index: Column) -> Column:
        n_to_close = get("parts", index - 1).depth - node.depth + 1
        closing = when(n_to_close > 0, concat(repeat(lit("]}"), n_to_close), lit(",")))
        return concat_ws("", closing, node.opening)

    body = array_join(transform("parts", serialize_node), "")
    closing_brackets = repeat(lit("]}"), element_at("parts", -1).depth + 1)
    return (
        nodes.groupBy(*by)
        .agg(
            count("*").alias("n_nodes"),
            F.max("depth").alias("max_depth"),
            F.max("line_count").alias("line_count"),
            sort_array(collect_list(fragment)).alias("parts"),
        )
        .withColumn("model_json", concat(body, closing_brackets))
        .drop("parts")
    )


class Source(Protocol):
    """A source of log documents, such as files, exports or a live search cluster."""

    def read(self, spark: SparkSession, selection: Selection) -> DataFrame:
        """Return the documents that match ``selection``."""


def write_selection_report(
    spark: SparkSession,
    source: Source,
    selection: Selection,
    folder: str,
    learner: TreeLearner = TreeLearner(),
) -> DataFrame:
    """Learn one tree from the selected documents and store its report as text, level by level.

    Returns the rows of the report.
    """
    if learner.by:
        raise ValueError("A text report shows one tree; use store_reports for several")
    report = materialize(level_report(learner.nodes(source.read(spark, selection)), []))
    StoredTable(spark, folder, "text").replace(
        report.orderBy("node_id").select("report_line")
    )
    return report


def store_reports(nodes: DataFrame, by: Sequence[str], folder: str) -> DataFrame:
    """Write the reports of multiple trees, sorted by tree key and node id, and read them back."""
    report = materialize(level_report(nodes, by))
    return StoredTable(nodes.sparkSession, folder).publish(
        report.orderBy(*by, "node_id")
    )


def write_models(nodes: DataFrame, by: Sequence[str], folder: str) -> DataFrame:
    """Write one JSON line per tree, with its keys, its size and its nested ``model``."""
    models = materialize(build_nested_models(nodes, by))
    header = to_json(struct(*by, "n_nodes", "max_depth"), {"ignoreNullFields": "false"})
    json_line = concat(
        regexp_replace(header, r"\}\z", ',"model":'), "model_json", lit("}")
    )
    StoredTable(nodes.sparkSession, folder, "text").replace(models.select(json_line))
    return models


def pod_tree_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watched pod's tree from the container indexes, as a text report level by level."""
    source = FileSource(f"{data_dir}/log_docs.parquet", schema=LOG_DOCS_SCHEMA)
    selection = Selection(CONTAINER_INDEX_PATTERN, POD_FIELD, WATCHED_POD_UID)
    report = write_selection_report(
        spark, source, selection, new_scratch_path(spark, "report")
    )
    return report.select("node_id", "level", "report_line")


def node_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense ids to the nodes of every pod's tree, with parent and child ids."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    numbered = with_parent_and_child_ids(
        PER_POD_LEARNER.nodes(docs), PER_POD_LEARNER.by
    )
    return numbered.select("pod_uid", "path", "node_id", "parent_id", "child_ids")


def node_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the child tokens of each internal node in every pod's tree, most frequent first."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    forks = PER_POD_LEARNER.forks(docs)
    return child_tokens(forks, PER_POD_LEARNER.by)


def internal_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-leaf nodes of every pod's tree."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    forks = PER_POD_LEARNER.forks(docs).filter(col("n_votes") > 0)
    n_children = size("children").alias("n_children")
    return forks.select("pod_uid", "path", "depth", "line_count", n_children)


def node_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-line label for every node of every pod's tree, including leaves."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    numbered = with_child_ids(PER_POD_LEARNER.nodes(docs), PER_POD_LEARNER.by)
    return numbered.select("pod_uid", "node_id", node_label().alias("label"))


def tree_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the level-order report of every pod's tree."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    nodes = PER_POD_LEARNER.nodes(docs)
    folder = new_scratch_path(spark, "report")
    return store_reports(nodes, PER_POD_LEARNER.by, folder).select(
        "pod_uid", "node_id", "level", "label"
    )


def export_parser_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each app's tree as one nested JSON document, for parsers outside Spark."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    nodes = PER_APP_LEARNER.nodes(docs)
    return write_models(nodes, PER_APP_LEARNER.by, new_scratch_path(spark, "models"))


def _order_breadth_first(nodes: DataFrame, by: Sequence[str]) -> OrderedGroups:
    keyed = nodes.withColumn("_place", paths.sort_key(col("path")))
    is_non_root = (col("depth") > 0).cast("int")
    return OrderedGroups.of(keyed, by, ["depth", "_place"]).with_running_sum(
        "node_id", is_non_root
    )

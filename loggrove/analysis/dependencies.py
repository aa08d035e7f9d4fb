"""Infer the app dependency graph from request ids to show how far a failure can propagate.

A successful request flows from caller to callee, so the order in which apps first log it gives the
call direction. Failed requests are excluded from this, as errors propagate in reverse. To tolerate
clock skew, an edge is kept only if more requests follow it than the reverse edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    explode,
    get,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from loggrove.analysis.workflows import REQUEST_ID_PATTERN
from loggrove.dataset import LOG_DOCS_SCHEMA
from loggrove.functions.tokens import Tokenizer
from loggrove.relational.reachability import all_pairs_shortest_paths
from loggrove.session import materialize_as_table
from loggrove.sources.documents import with_origin


def build_dependency_map(
    docs: DataFrame,
    pattern: str = REQUEST_ID_PATTERN,
    tokenizer: Tokenizer = Tokenizer(),
) -> DataFrame:
    """Pair each ``app`` with every other app it ``depends_on``, directly or transitively.

    ``n_hops`` is the shortest path length, ``n_direct`` counts the successful requests that go
    directly from the app to its dependency, and ``n_failed_together`` counts the requests for which
    both wrote to stderr. The call graph may contain cycles. Each request is counted once, even if
    its lines are duplicated. Documents with a null message, app or timestamp are ignored.
    """
    routes = materialize_as_table(count_request_routes(docs, pattern, tokenizer))
    route_apps = routes.select("*", posexplode("apps").alias("position", "a"))
    edges = materialize_as_table(
        route_apps.filter(~col("has_failed"))
        .groupBy("a", get("apps", col("position") + 1).alias("b"))
        .agg(F.sum("n_requests").alias("n_direct"))
        .filter(col("b").isNotNull())
    )
    co_failures = (
        route_apps.filter(col("has_failed"))
        .withColumn("b", explode("apps"))
        .groupBy("a", "b")
        .agg(F.sum("n_requests").alias("n_failed_together"))
    )
    edges_with_reverse = edges.join(edges.toDF("b", "a", "n_back"), ["a", "b"], "left")
    call_edges = edges_with_reverse.filter(col("n_direct") > zeroifnull("n_back"))
    return (
        all_pairs_shortest_paths(call_edges)
        .join(edges, ["a", "b"], "left")
        .join(co_failures, ["a", "b"], "left")
        .fillna(0, ["n_direct", "n_failed_together"])
        .withColumnsRenamed({"a": "app", "b": "depends_on"})
    )


def count_request_routes(
    docs: DataFrame, pattern: str, tokenizer: Tokenizer
) -> DataFrame:
    """Count the requests (``n_requests``) for each distinct route through two or more ``apps``.

    A successful request's route lists its apps ordered by their first log line. If ``has_failed``
    is true, the route lists the apps in which the request failed. Lines are pre-aggregated by
    request and app, so a request id that appears on many lines does not cause skew.
    """
    app_entry = struct("first_line", "app")
    ordered_apps = sort_array(collect_list(app_entry))["app"]
    failed_apps = sort_array(collect_list(when(col("has_failed"), col("app"))))
    has_failed = bool_or("has_failed")
    return (
        docs.dropna(subset=["message", "app", "ts"])
        .withColumn("request", explode(tokenizer.tokens_like(pattern)))
        .groupBy("request", "app")
        .agg(
            F.min(struct("ts", "log_id")).alias("first_line"),
            bool_or(col("log_stream").eqNullSafe("stderr")).alias("has_failed"),
        )
        .groupBy("request")
        .agg(
            when(has_failed, failed_apps).otherwise(ordered_apps).alias("apps"),
            has_failed.alias("has_failed"),
        )
        .filter(size("apps") > 1)
        .groupBy("apps", "has_failed")
        .agg(count("*").alias("n_requests"))
    )


def app_dependency_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return direct and transitive app dependencies, and how often each pair fails together."""
    docs = spark.read.schema(LOG_DOCS_SCHEMA).parquet(
        f"{data_dir}/incident_docs.parquet"
    )
    return build_dependency_map(with_origin(docs))

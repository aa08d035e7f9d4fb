"""Profile a log collection before any parse trees are learned."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    length,
    lit,
    posexplode,
    size,
)

from loggrove.dataset import (
    CONTAINER_INDEX_PATTERN,
    LOG_DOCS_SCHEMA,
    PER_APP_LEARNER,
    PODS_SCHEMA,
    WATCHED_POD_UID,
)
from loggrove.functions.tokens import Tokenizer
from loggrove.operators.learning import TreeLearner
from loggrove.session import new_scratch_path
from loggrove.sources.documents import (
    POD_FIELD,
    FileSource,
    Selection,
    require_message,
    with_origin,
    write_by_index,
)

# A frequent-items sketch overcounts by at most this factor * input size / sketch capacity.
_SKETCH_ERROR_FACTOR = 3.5


def summarize_indexes(docs: DataFrame) -> DataFrame:
    """Return the document count, distinct pod count and time range of each index."""
    return docs.groupBy("index_name").agg(
        count("*").alias("n_docs"),
        count_distinct("pod_uid").alias("n_pods"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def count_lines_per_pod(docs: DataFrame, pods: DataFrame) -> DataFrame:
    """Count documents, null messages and root-node lines for each pod in ``docs`` or ``pods``."""
    doc_rows = docs.select("pod_uid", col("message").isNull().alias("is_missing"))
    inventory_rows = pods.select("pod_uid", lit(None).alias("is_missing"))
    return (
        doc_rows.unionByName(inventory_rows)
        .groupBy("pod_uid")
        .agg(
            count("is_missing").alias("n_docs"),
            count_if("is_missing").alias("n_missing"),
            count_if(~col("is_missing")).alias("line_count"),
            bool_or(col("is_missing").isNull()).alias("is_listed"),
        )
    )


def estimate_frequent_tokens(
    docs: DataFrame, learner: TreeLearner, error: float = 0.01
) -> DataFrame:
    """Estimate which tokens occur at a given position in more than ``theta1`` of a tree's lines.

    Runs in a single scan, with one fixed-size mergeable sketch per position. There are no false
    negatives, and ``est_count`` overestimates by at most ``error`` times the tree's ``n_lines``.
    """
    min_frequency = learner.settings.theta1
    if not 0 < error < min_frequency:
        raise ValueError(
            f"error must lie between 0 and theta1 ({min_frequency}), not {error}"
        )
    top_k = math.ceil(1 / (min_frequency - error))
    capacity = math.ceil(_SKETCH_ERROR_FACTOR / error)
    sketch_args = lit(top_k), lit(max(top_k, capacity))
    sketches = [
        call_function("approx_top_k", get("tokens", position), *sketch_args)
        for position in range(learner.settings.max_levels)
    ]
    return (
        require_message(docs, learner.strict)
        .select(*learner.by, learner.tokenizer.tokens().alias("tokens"))
        .groupBy(*learner.by)
        .agg(count("*").alias("n_lines"), array(*sketches).alias("positions"))
        .select(
            *learner.by, "n_lines", posexplode("positions").alias("position", "top")
        )
        .select("*", inline("top").alias("token", "est_count"))
        .filter(
            col("token").isNotNull()
            & (col("est_count") / col("n_lines") > min_frequency)
        )
        .withColumn("token_no", col("position") + 1)
        .select(*learner.by, "token_no", "token", "n_lines", "est_count")
    )


def index_pattern_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents partitioned by index, then summarize only the container indexes."""
    docs = spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    scratch_path = new_scratch_path(spark, "indexes")
    write_by_index(docs, scratch_path)
    source = FileSource(scratch_path, schema=docs.schema.toDDL())
    return summarize_indexes(
        with_origin(source.read(spark, Selection(CONTAINER_INDEX_PATTERN)))
    )


def field_match_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents whose pod matches ``WATCHED_POD_UID``."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    selection = Selection(match_field=POD_FIELD, match_value=WATCHED_POD_UID)
    selected = selection.apply(docs)
    return selected.select("log_id", "ts", "index_name", "message")


def root_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents and null messages per pod, including pods with no logs."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    pods = spark.read.schema(PODS_SCHEMA).parquet(f"{data_dir}/pods.parquet")
    return count_lines_per_pod(docs, pods)


def message_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the log ID and message text of every document with a non-null message."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return require_message(docs).select("log_id", "message")


def strip_ignored_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip braces and quotes from each message and count the characters removed."""
    lines = message_project(spark, data_dir).withColumn("stripped", Tokenizer().strip())
    n_deleted = length("message") - length("stripped")
    return lines.select("log_id", "stripped", n_deleted.alias("n_deleted"))


def tokenize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stripped text, tokens and token count of each message."""
    tokenizer = Tokenizer()
    return (
        message_project(spark, data_dir)
        .select(
            "log_id",
            tokenizer.strip().alias("stripped"),
            tokenizer.tokens().alias("tokens"),
        )
        .withColumn("n_tokens", size("tokens"))
    )


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the likely literal tokens at each position of each app's lines using sketches."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    frequent_tokens = estimate_frequent_tokens(docs, PER_APP_LEARNER)
    return frequent_tokens.withColumnRenamed("n_lines", "app_lines")

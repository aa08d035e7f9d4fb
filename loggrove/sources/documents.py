"""Read and filter log documents from any Spark data source."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    like,
    lit,
    raise_error,
    regexp_replace,
    replace,
    substring_index,
    when,
)

POD_FIELD = "kubernetes.pod.uid"
APP_FIELD = "kubernetes.labels.app"
ORIGIN_SCHEMA = (
    "struct<namespace: string, pod: struct<uid: string, name: string>,"
    " node: struct<name: string>, labels: struct<app: string>>"
)

# Sort order of the lines within a pod's log.
LINE_SORT_KEYS = ("ts", "log_offset", "log_id")

# Documents that match on these columns are duplicate deliveries of the same line.
LINE_DEDUP_KEYS = ("pod_uid", "ts", "log_offset", "message")


@dataclass(frozen=True)
class Selection:
    """A document filter on an index pattern and, optionally, a field value.

    Attributes:
        index_pattern: ``*`` matches any sequence of characters; one trailing ``/`` is ignored.
        match_field: A dotted path such as ``kubernetes.pod.uid``; ``None`` disables this filter.
        match_value: The exact value to match in that field. Null never matches.
    """

    index_pattern: str = "*"
    match_field: str | None = None
    match_value: str | None = None

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the matching documents. Both predicates are pushed down to file scans."""
        if self.index_pattern != "*":
            docs = docs.filter(
                matches_index_pattern(col("index_name"), self.index_pattern)
            )
        if self.match_field is not None:
            docs = docs.filter(col(self.match_field) == lit(self.match_value))
        return docs


@dataclass(frozen=True)
class FileSource:
    """Log documents stored in any file format that Spark supports."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    schema: str | None = None

    def read(
        self, spark: SparkSession, selection: Selection = Selection()
    ) -> DataFrame:
        """Read the documents that match ``selection``."""
        docs = spark.read.load(self.path, self.format, self.schema, **self.options)
        return selection.apply(docs)


def write_by_index(docs: DataFrame, path: str) -> None:
    """Write documents to a new directory, partitioned by index to allow partition pruning.

    Rebalancing keeps the file count low for small indices and splits large ones across tasks.
    """
    docs.hint("rebalance", "index_name").write.partitionBy("index_name").parquet(path)


def with_origin(docs: DataFrame) -> DataFrame:
    """Extract the nested pod and app fields into the columns ``pod_uid`` and ``app``."""
    return docs.withColumns({"pod_uid": col(POD_FIELD), "app": col(APP_FIELD)})


def has_pod_and_timestamp() -> Column:
    """Return whether a line has the pod and timestamp needed to order it within a pod's log."""
    return col("pod_uid").isNotNull() & col("ts").isNotNull()


def require_message(docs: DataFrame, strict: bool = False) -> DataFrame:
    """Cast ``message`` to string. Drop rows where it is null, or fail the job if ``strict``."""
    message = col("message").cast("string")
    if strict:
        missing_error = raise_error("A log document has no message")
        return docs.withColumn("message", coalesce(message, missing_error))
    return docs.filter(col("message").isNotNull()).withColumn("message", message)


def to_like_pattern(index_pattern: Column) -> Column:
    """Convert an index pattern to the equivalent SQL ``LIKE`` pattern."""
    trimmed = regexp_replace(index_pattern, r"/\z", "")
    return replace(regexp_replace(trimmed, r"[\\%_]", r"\\$0"), lit("*"), lit("%"))


def extract_literal_prefix(index_pattern: Column) -> Column:
    """Return the prefix of a ``prefix*`` pattern, or null for any other pattern."""
    is_prefix_pattern = index_pattern.rlike(r"\A[^*]*\*/?\z")
    return when(is_prefix_pattern, substring_index(index_pattern, "*", 1))


def matches_index_pattern(index_name: Column, index_pattern: Column | str) -> Column:
    """Return whether the full index name matches a pattern (case-sensitive).

    A literal pattern is constant-folded during planning, so it prunes partitions and row groups.
    """
    return like(index_name, to_like_pattern(lit(index_pattern)))

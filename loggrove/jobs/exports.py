"""Jobs that validate index exports, learn trees from them and upsert their documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from loggrove.dataset import (
    CONTAINER_INDEX_PATTERN,
    LOG_DOCS_SCHEMA,
    LOG_EXPORTS_SCHEMA,
)
from loggrove.jobs.report import store_reports
from loggrove.operators.learning import TreeLearner
from loggrove.relational.joins import lookup_join
from loggrove.session import materialize, new_scratch_path
from loggrove.sources.documents import Selection, with_origin
from loggrove.sources.exports import (
    DOCUMENT_COLUMNS,
    OK,
    ExportSource,
    parse_export_lines,
    get_latest_versions,
    write_json_lines,
)
from loggrove.sources.tables import StoredTable


class InvalidExportError(ValueError):
    """Raised when strict validation finds invalid export lines."""


def validate_lines(lines: DataFrame, folder: str, strict: bool = False) -> DataFrame:
    """Route export lines to ``folder``/clean or ``folder``/quarantine, and count them by verdict.

    ``lines`` has ``file_name``, ``line_no`` and ``body``, and is deduplicated before validation.
    In strict mode, invalid lines raise an error after the quarantine table is written, leaving the
    clean table unchanged.
    """
    spark = lines.sparkSession
    columns = ["file_name", "line_no", "body"]
    parsed = parse_export_lines(lines.select(*columns).distinct())
    validated = materialize(parsed.select(*columns, "verdict"))
    invalid_lines = validated.filter(col("verdict") != OK)
    quarantine = StoredTable(spark, f"{folder}/quarantine")
    quarantine.replace(invalid_lines)
    if strict and not invalid_lines.isEmpty():
        raise InvalidExportError(
            f"{invalid_lines.count()} unusable lines, see {quarantine.folder}"
        )
    valid_lines = validated.filter(col("verdict") == OK).select("body")
    StoredTable(spark, f"{folder}/clean", "text").replace(valid_lines)
    return validated.groupBy("file_name", "verdict").agg(
        count("*").alias("n_lines"), F.min("line_no").alias("first_line_no")
    )


def split_valid_invalid(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse export lines once and return the valid documents and the invalid lines."""
    is_valid = col("verdict") == OK
    parsed = with_origin(parse_export_lines(lines)).withColumn(
        "body", when(~is_valid, col("body"))
    )
    parsed = materialize(parsed.select(*lines.columns, "verdict", *DOCUMENT_COLUMNS))
    invalid_lines = parsed.filter(~is_valid).select(*lines.columns, "verdict")
    return parsed.filter(is_valid).select(*DOCUMENT_COLUMNS), invalid_lines


def learn_from_exports(
    spark: SparkSession,
    input_folder: str,
    index_pattern: str,
    output_folder: str,
    learner: TreeLearner = TreeLearner(by=["pod_uid"]),
) -> DataFrame:
    """Build the quarantine, nodes and report tables from raw export files, and return the nodes."""
    docs, invalid_lines = split_valid_invalid(ExportSource(input_folder).lines(spark))
    StoredTable(spark, f"{output_folder}/quarantine").replace(invalid_lines)
    selected_docs = materialize(
        Selection(index_pattern).apply(get_latest_versions(docs))
    )
    nodes = StoredTable(spark, f"{output_folder}/nodes").publish(
        learner.nodes(selected_docs)
    )
    store_reports(nodes, learner.by, f"{output_folder}/report")
    return nodes


class DocumentStore:
    """A Parquet table of the latest version of each document, fully rewritten on every merge."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = StoredTable(spark, folder)

    def load(self, docs: DataFrame) -> None:
        """Initialize the table with ``docs`` at version 1. Document ids must be unique."""
        initial_docs = docs.withColumn("doc_version", lit(1).cast("long"))
        self._table.replace(
            initial_docs.select(*DOCUMENT_COLUMNS, lit("inserted").alias("outcome"))
        )

    def merge(self, exported_docs: DataFrame) -> DataFrame:
        """Upsert exported documents, replacing a stored document only with a higher version.

        Returns the whole table with this merge's ``outcome``: inserted, updated or kept.
        """
        valid_docs = with_origin(exported_docs).filter(
            col("log_id").isNotNull() & col("message").isNotNull()
        )
        stored_versions = self.read().select(
            "log_id", col("doc_version").alias("stored_version")
        )
        outcome = when(col("stored_version").isNull(), "inserted").otherwise("updated")
        changes = materialize(
            get_latest_versions(valid_docs)
            .join(stored_versions, "log_id", "left")
            .filter(
                col("stored_version").isNull()
                | (col("doc_version") > col("stored_version"))
            )
            .select(*DOCUMENT_COLUMNS, outcome.alias("outcome"))
        )
        unchanged = lookup_join(
            self.read(), changes.select("log_id"), ["log_id"], "left_anti"
        )
        return self._table.publish(
            unchanged.withColumn("outcome", lit("kept")).unionByName(changes)
        )

    def read(self) -> DataFrame:
        """Return the stored documents."""
        return self._table.read().select(*DOCUMENT_COLUMNS)


def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents from JSON Lines export files, with null for any unparseable field."""
    lines = spark.read.schema(LOG_EXPORTS_SCHEMA).parquet(
        f"{data_dir}/log_exports.parquet"
    )
    export_dir = new_scratch_path(spark, "exports")
    write_json_lines(lines, export_dir)
    return with_origin(ExportSource(export_dir).read(spark)).select(
        "log_id", "doc_version", "ts", "index_name", "pod_uid", "app", "message"
    )


def validate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the export lines that would fail a build, and count verdicts per file."""
    lines = spark.read.schema(LOG_EXPORTS_SCHEMA).parquet(
        f"{data_dir}/log_exports.parquet"
    )
    return validate_lines(lines, new_scratch_path(spark, "checked"))


def export_to_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store per-pod trees and their reports from raw export files."""
    lines = spark.read.schema(LOG_EXPORTS_SCHEMA).parquet(
        f"{data_dir}/log_exports.parquet"
    )
    export_dir = new_scratch_path(spark, "exports")
    write_json_lines(lines, export_dir)
    nodes = learn_from_exports(
        spark, export_dir, CONTAINER_INDEX_PATTERN, new_scratch_path(spark, "trees")
    )
    return nodes.select("pod_uid", "path", "depth", "kind", "line_count")


def upsert_exported_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a later export into the stored documents and return the resulting table."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    lines = spark.read.schema(LOG_EXPORTS_SCHEMA).parquet(
        f"{data_dir}/log_exports.parquet"
    )
    export_dir = new_scratch_path(spark, "exports")
    write_json_lines(lines, export_dir)
    store = DocumentStore(spark, new_scratch_path(spark, "documents"))
    store.load(docs)
    return store.merge(ExportSource(export_dir).read(spark))

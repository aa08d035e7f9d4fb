"""Log documents exported from an index as JSON Lines files."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    when,
)

from loggrove.functions.times import parse_iso_utc
from loggrove.functions.tokens import ASCII_WHITESPACE
from loggrove.relational.sequences import OrderedGroups
from loggrove.sources.documents import ORIGIN_SCHEMA, FileSource, Selection

EXPORT_SCHEMA = (
    "log_id bigint, doc_version bigint, ts timestamp_ntz, index_name string,"
    f" kubernetes {ORIGIN_SCHEMA}, message string"
)
EXPORT_COLUMNS = ("log_id", "doc_version", "ts", "index_name", "kubernetes", "message")
DOCUMENT_COLUMNS = ("log_id", "doc_version", "ts", "index_name", "pod_uid", "message")

OK = "ok"
_NON_OBJECT_VERDICTS = ("blank", "malformed")

# JSON timestamps are strings and may include a time zone.
_JSON_SCHEMA = EXPORT_SCHEMA.replace("timestamp_ntz", "string")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Columns that break ties between records with the same version, in priority order.
_TIE_BREAKERS = ("message", "pod_uid", "index_name", "ts")


@dataclass(frozen=True)
class ExportSource:
    """A directory of exported documents, in JSON Lines or another format with ``EXPORT_SCHEMA``."""

    path: str
    format: str = "json"
    options: Mapping[str, str] = field(default_factory=dict)

    def lines(self, spark: SparkSession, streaming: bool = False) -> DataFrame:
        """Read the ``file_name`` and raw ``body`` of every line."""
        reader = spark.readStream if streaming else spark.read
        raw_lines = reader.options(**self.options).text(self.path, lineSep="\n")
        return raw_lines.select("_metadata.file_name", col("value").alias("body"))

    def numbered_lines(self, spark: SparkSession) -> DataFrame:
        """Like ``lines``, but with the full file path and a 1-based ``line_no``."""
        raw_lines = spark.read.options(**self.options).text(self.path, lineSep="\n")
        with_position = raw_lines.select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("body"),
        )
        lines_by_file = OrderedGroups.of(
            with_position, ["file_name"], ["block", "position"]
        )
        numbered = lines_by_file.with_running_sum("line_no", lit(1)).rows()
        return numbered.select("file_name", "line_no", "body")

    def read(
        self, spark: SparkSession, selection: Selection = Selection()
    ) -> DataFrame:
        """Read the matching documents, skipping lines that are not a single JSON object."""
        if self.format != "json":
            source = FileSource(self.path, self.format, self.options, EXPORT_SCHEMA)
            return source.read(spark, selection)
        parsed = parse_export_lines(self.lines(spark)).filter(
            ~col("verdict").isin(*_NON_OBJECT_VERDICTS)
        )
        return selection.apply(parsed.select(*EXPORT_COLUMNS))


def write_json_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the ``body`` column as JSON Lines files.

    Embedded line feeds are replaced with carriage returns. JSON treats the two alike, and this
    keeps each body on a single line.
    """
    single_line_body = replace("body", lit("\n"), lit("\r"))
    lines.select(single_line_body).write.mode(mode).text(path)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``body`` into ``EXPORT_COLUMNS`` and add a validation ``verdict``.

    The verdict is ``blank``, ``malformed``, ``no_id``, ``no_message`` or ``ok``. Missing or
    unparseable fields are null; a non-string message is kept as its JSON text.
    """
    doc = when(_is_single_json_object(col("body")), from_json("body", _JSON_SCHEMA))
    verdict = (
        when(btrim("body", lit(ASCII_WHITESPACE)) == "", "blank")
        .when(col("_doc").isNull(), "malformed")
        .when(col("log_id").isNull(), "no_id")
        .when(col("message").isNull(), "no_message")
        .otherwise(OK)
    )
    # ``explode`` blocks predicate pushdown, which would otherwise parse each line again.
    return (
        lines.withColumn("_doc", explode(array(doc)))
        .select("*", "_doc.*")
        .withColumns({"ts": parse_iso_utc(col("ts")), "verdict": verdict})
        .drop("_doc")
    )


def get_latest_versions(docs: DataFrame) -> DataFrame:
    """Return ``DOCUMENT_COLUMNS`` for the latest version of each document.

    A null version counts as 1. Ties are broken by content, so delivery order does not matter.
    """
    latest = docs.groupBy("log_id").agg(F.max(build_version_sort_key()).alias("newest"))
    return latest.select("log_id", "newest.*").select(*DOCUMENT_COLUMNS)


def build_version_sort_key() -> Column:
    """Build a struct of a document's non-ID fields, whose maximum is the record to keep."""
    return struct(coalesce("doc_version", lit(1)).alias("doc_version"), *_TIE_BREAKERS)


def _is_single_json_object(text: Column) -> Column:
    """Return whether ``text`` is exactly one well-formed JSON object.

    ``from_json`` ignores content after the first value and tolerates syntax errors in the fields
    it reads. Here it reads none of the input's fields and must reach a sentinel appended after the
    input. The sentinel name is randomized per plan, so the input cannot contain or spoof it.
    """
    sentinel = f"end_{uuid.uuid4().hex}"
    wrapped = concat(lit("["), text, lit(f',{{"{sentinel}":true}}]'))
    parsed = from_json(
        wrapped, f"array<struct<{sentinel}: boolean>>", _STRICT_JSON_OPTIONS
    )
    return parsed == array(
        *(struct(lit(value).alias(sentinel)) for value in (None, True))
    )

"""Streaming ingestion jobs that validate and deduplicate documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, sha2, struct, to_json, unhex, when

from loggrove.dataset import LOG_DOCS_SCHEMA, LOG_EXPORTS_SCHEMA
from loggrove.functions.times import to_zoned
from loggrove.session import new_scratch_path
from loggrove.sources.documents import LINE_DEDUP_KEYS, with_origin
from loggrove.sources.exports import (
    DOCUMENT_COLUMNS,
    OK,
    parse_export_lines,
    build_version_sort_key,
)
from loggrove.streaming.base import (
    ROCKSDB_STATE_STORE_CONF,
    AppendJob,
    UpsertJob,
    replay_documents,
    replay_exports,
)


class ExportIngestJob(UpsertJob):
    """Keeps the latest version of each document from a stream of raw export lines.

    A single streaming aggregation handles valid and invalid lines, so each is parsed only once.
    Valid documents are grouped by ``log_id``; each invalid line is its own grouping key.
    """

    def __init__(self, lines: DataFrame, folder: str) -> None:
        is_valid = col("verdict") == OK
        log_id = when(is_valid, col("log_id")).alias("log_id")
        invalid_line = when(~is_valid, struct(*lines.columns, "verdict")).alias(
            "unusable"
        )
        latest = F.max(when(is_valid, build_version_sort_key())).alias("newest")
        versions = (
            with_origin(parse_export_lines(lines))
            .groupBy(log_id, invalid_line)
            .agg(latest, count("*").alias("n_deliveries"))
            .select("log_id", "newest.*", "unusable", "n_deliveries")
        )
        super().__init__(versions, folder, ["log_id", "unusable"])

    def result(self) -> DataFrame:
        return (
            super().result().filter(col("unusable").isNull()).select(*DOCUMENT_COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        """Return the raw invalid lines with their file name, verdict and ``n_deliveries``."""
        invalid_lines = super().result().filter(col("unusable").isNotNull())
        return invalid_lines.select("unusable.*", "n_deliveries")


class LineDeduplicationJob(AppendJob):
    """Deduplicates lines that the log shipper delivered more than once.

    The state holds a 32-byte digest per line. By default it never expires, so duplicates are
    dropped no matter how late they arrive. ``forget_after``, such as ``"3 days"``, sets a watermark
    that limits the state to lines ingested within that interval.
    """

    conf = ROCKSDB_STATE_STORE_CONF

    def __init__(
        self, docs: DataFrame, folder: str, forget_after: str | None = None
    ) -> None:
        # JSON preserves nulls and field boundaries; casting to string preserves microseconds.
        dedup_key = to_json(
            array(*(col(name).cast("string") for name in LINE_DEDUP_KEYS))
        )
        digest = unhex(sha2(dedup_key, 256)).alias("digest")
        hashed = _deduplicate_arrow_batches(
            docs.select(*LINE_DEDUP_KEYS, "log_id", "ingested_at", digest)
        )
        if forget_after is None:
            deduplicated = hashed.dropDuplicates(["digest"])
        else:
            with_arrival = hashed.withColumn("arrival", to_zoned(col("ingested_at")))
            watermarked = with_arrival.withWatermark("arrival", forget_after)
            deduplicated = watermarked.dropDuplicatesWithinWatermark(["digest"])
        super().__init__(deduplicated.select(*LINE_DEDUP_KEYS, "log_id"), folder)


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the export files as a stream and return the latest version of each document."""
    lines = spark.read.schema(LOG_EXPORTS_SCHEMA).parquet(
        f"{data_dir}/log_exports.parquet"
    )
    return replay_exports(
        lines, new_scratch_path(spark, "stream"), ExportIngestJob
    ).result()


def stream_dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log documents as a stream and return the deduplicated lines."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    docs = docs.select("log_id", "ingested_at", *LINE_DEDUP_KEYS)
    return replay_documents(
        docs, new_scratch_path(spark, "stream"), LineDeduplicationJob
    ).result()


def _deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Keep one row per digest in each Arrow batch.

    Streaming deduplication has no map-side step, so a heavily duplicated line would otherwise send
    all of its rows to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch["digest"]
            yield batch.take(pc.index_in(digests.unique(), digests))

    return df.mapInArrow(deduplicate, df.schema)

"""Streaming jobs that monitor how well live log lines match stored trees.

Each job takes ``match_results``, the output of ``match_lines`` on a stream of documents. By default
there is no watermark, so late lines are always counted.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from loggrove.dataset import LOG_DOCS_SCHEMA, PER_APP_LEARNER
from loggrove.functions.times import MICROS_PER_MINUTE, from_zoned, to_zoned
from loggrove.jobs.stored_trees import build_first_week_trees
from loggrove.operators.matching import MATCHED, MISMATCH, NO_TREE, match_lines
from loggrove.operators.nodes import explode_path_nodes
from loggrove.relational.joins import null_safe_join
from loggrove.session import new_scratch_path
from loggrove.sources.documents import has_pod_and_timestamp, with_origin
from loggrove.streaming.base import (
    AppendJob,
    JobFactory,
    StreamJob,
    UpsertJob,
    replay_documents,
)
from loggrove.streaming.state import track_burst_updates

_STREAM_COLUMNS = (
    "log_id",
    "ingested_at",
    "ts",
    "app",
    "pod_uid",
    "log_offset",
    "message",
)


class MismatchAlertJob(AppendJob):
    """Appends an alert for each line that does not match its tree or has no tree."""

    def __init__(self, match_results: DataFrame, folder: str) -> None:
        super().__init__(match_results.filter(col("status") != MATCHED), folder)


class MismatchRateJob(UpsertJob):
    """Maintains each app's mismatch rate over sliding event-time windows.

    Setting ``max_delay``, such as ``"3 days"``, adds a watermark. Expired windows are evicted from
    the state store but remain in the output table, and lines that arrive for them are dropped.
    """

    def __init__(
        self,
        match_results: DataFrame,
        folder: str,
        window_duration: str = "1 hour",
        slide_duration: str = "15 minutes",
        max_delay: str | None = None,
    ) -> None:
        evaluated = match_results.filter(col("status") != NO_TREE).withColumn(
            "ts", to_zoned(col("ts"))
        )
        if max_delay is not None:
            evaluated = evaluated.withWatermark("ts", max_delay)
        window_start = from_zoned(col("window.start")).alias("window_start")
        rates = (
            evaluated.groupBy("app", window("ts", window_duration, slide_duration))
            .agg(
                count("*").alias("n_lines"),
                count_if(col("status") == MISMATCH).alias("n_mismatched"),
            )
            .select("app", window_start, "n_lines", "n_mismatched")
            .withColumn("mismatch_rate", col("n_mismatched") / col("n_lines"))
        )
        super().__init__(rates, folder, ["app", "window_start"])


class NodeHitCountJob(UpsertJob):
    """Counts the live lines that traverse each node of the stored per-app trees in ``nodes``."""

    def __init__(self, match_results: DataFrame, folder: str, nodes: DataFrame) -> None:
        hits = (
            explode_path_nodes(match_results.filter(col("status") != NO_TREE))
            .groupBy("app", "path")
            .agg(count("*").alias("n_hits"), F.max("ts").alias("last_hit_ts"))
        )
        super().__init__(hits, folder, ["app", "path"])
        self._nodes = nodes.select("app", "path", "line_count")

    def result(self) -> DataFrame:
        return null_safe_join(
            self._nodes, super().result(), ["app", "path"], "left"
        ).fillna({"n_hits": 0})


class MismatchBurstJob(UpsertJob):
    """Sessionizes each pod's mismatches into bursts, so that one incident raises one alert.

    A late line can extend a burst or merge two, and session windows cannot retract results once
    emitted. Each pod's bursts are therefore kept in the state store, and each micro-batch upserts
    the ones it updated or retracted. Bursts below ``min_lines`` are stored too, as they may grow.
    """

    def __init__(
        self,
        match_results: DataFrame,
        folder: str,
        max_gap_micros: int = 5 * MICROS_PER_MINUTE,
        min_lines: int = 3,
    ) -> None:
        mismatches = match_results.filter(
            (col("status") == MISMATCH) & has_pod_and_timestamp()
        )
        bursts = track_burst_updates(mismatches, max_gap_micros)
        super().__init__(bursts, folder, ["pod_uid", "first_ts"])
        self._min_lines = max(min_lines, 1)

    def result(self) -> DataFrame:
        return super().result().filter(col("n_lines") >= self._min_lines)


def stream_mismatch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every live line that does not match the first week's trees."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return _run_monitor(*build_first_week_trees(docs), MismatchAlertJob).select(
        "log_id",
        "app",
        "pod_uid",
        "status",
        "path",
        "fail_depth",
        "fail_token",
        "message",
    )


def stream_mismatch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's mismatch rate over sliding one-hour windows."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return _run_monitor(*build_first_week_trees(docs), MismatchRateJob)


def stream_mismatch_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pod's bursts of three or more mismatched lines."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    return _run_monitor(*build_first_week_trees(docs), MismatchBurstJob)


def stream_node_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live lines that traverse each node of the first week's trees."""
    docs = with_origin(
        spark.read.schema(LOG_DOCS_SCHEMA).parquet(f"{data_dir}/log_docs.parquet")
    )
    nodes, live_docs = build_first_week_trees(docs)
    return _run_monitor(nodes, live_docs, partial(NodeHitCountJob, nodes=nodes))


def _run_monitor(
    nodes: DataFrame, docs: DataFrame, make_monitor: JobFactory
) -> DataFrame:
    def make_job(stream: DataFrame, folder: str) -> StreamJob:
        return make_monitor(
            match_lines(stream, nodes, PER_APP_LEARNER, _STREAM_COLUMNS), folder
        )

    folder = new_scratch_path(docs.sparkSession, "stream")
    return replay_documents(docs.select(*_STREAM_COLUMNS), folder, make_job).result()

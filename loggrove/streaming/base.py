"""Base classes for streaming jobs, covering output directories, checkpoints and triggers.

A job can also be backfilled from a stored table in arrival order. The rows are written unchanged
to an input directory, one batch at a time, and the job is restarted from its checkpoint for each
batch, just as a scheduled job would be.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    percentile_approx,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loggrove.functions.times import timestamp_ntz_literal
from loggrove.session import session_conf
from loggrove.sources.exports import ExportSource, write_json_lines
from loggrove.sources.tables import BatchDirectories

# Keep state on disk and checkpoint only its changelog, for state that exceeds the heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Smaller files are not worth the overhead of a separate task.
_MIN_ROWS_PER_FILE = 5_000

JobFactory = Callable[[DataFrame, str], "StreamJob"]
"""Creates a job from an input stream and an output directory."""


class StreamJob(ABC):
    """A job that consumes ``stream`` and stores its tables and checkpoint in ``folder``.

    A job created on an earlier job's directory resumes from that job's checkpoint.
    """

    conf: ClassVar[Mapping[str, str]] = {}

    def __init__(self, stream: DataFrame, folder: str) -> None:
        self.stream = stream
        self.folder = folder

    @property
    def spark(self) -> SparkSession:
        """The stream's Spark session."""
        return self.stream.sparkSession

    @abstractmethod
    def sink(self) -> DataStreamWriter:
        """Return the configured stream writer."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output of all committed batches."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = self.sink().option("checkpointLocation", f"{self.folder}/checkpoint")
        with session_conf(self.spark, self.conf):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all currently available data, then stop."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()


class AppendJob(StreamJob):
    """Appends a stream to Parquet files with exactly-once semantics."""

    def sink(self) -> DataStreamWriter:
        return self.stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/rows"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.stream.schema).parquet(f"{self.folder}/rows")


class ForeachBatchJob(StreamJob):
    """Updates stored tables once per micro-batch. Aggregations emit only the changed groups."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, as the batch is replayed after a failure."""

    def sink(self) -> DataStreamWriter:
        return self.stream.writeStream.outputMode("update").foreachBatch(self.process)


class UpsertJob(ForeachBatchJob):
    """Upserts the output of a stateful stream keyed by ``keys``.

    Each micro-batch writes the current rows for its changed keys, tagged with ``batch_id``, to a
    separate Parquet directory. Writes never read existing rows.
    """

    conf = ROCKSDB_STATE_STORE_CONF

    def __init__(self, updates: DataFrame, folder: str, keys: Sequence[str]) -> None:
        super().__init__(updates, folder)
        self.changes = BatchDirectories(self.spark, f"{folder}/changes")
        self._keys = keys

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Replayed batches are still evaluated so Spark commits its state."""
        if self.changes.finished(batch_id):
            batch_df.write.format("noop").mode("append").save()
        self.changes.write(
            batch_df.withColumn("batch_id", lit(batch_id).cast("long")), batch_id
        )

    def result(self) -> DataFrame:
        latest = max_by(struct(*self.stream.columns), "batch_id").alias("newest")
        return self.changes.read().groupBy(*self._keys).agg(latest).select("newest.*")


def replay_documents(
    docs: DataFrame, folder: str, job_factory: JobFactory, n_batches: int = 3
) -> StreamJob:
    """Replay documents through a job in roughly equal batches, in ``ingested_at`` order.

    A time range covers only a few partitions of a stored table, so each batch is split into about
    one file per core. This lets the job process it in parallel without a shuffle.
    """
    quantiles = [batch_index / n_batches for batch_index in range(n_batches)]
    start_times, n_docs = docs.agg(
        percentile_approx("ingested_at", quantiles, 100), count("*")
    ).first()
    bounds = [
        col("ingested_at") >= timestamp_ntz_literal(start)
        for start in (start_times or [])[1:]
    ]
    n_files = n_batches * docs.sparkSession.sparkContext.defaultParallelism
    rows_per_file = max(n_docs // n_files + 1, _MIN_ROWS_PER_FILE)
    input_dir, job = f"{folder}/inbox", None
    for reached_start, reached_end in zip([lit(True), *bounds], [*bounds, lit(False)]):
        batch_df = docs.filter(reached_start & ~reached_end)
        batch_df.write.option("maxRecordsPerFile", rows_per_file).mode(
            "append"
        ).parquet(input_dir)
        if job is None:
            job = job_factory(
                docs.sparkSession.readStream.schema(docs.schema).parquet(input_dir),
                folder,
            )
        job.catch_up()
    return job


def replay_exports(
    lines: DataFrame, folder: str, job_factory: JobFactory, n_batches: int = 3
) -> StreamJob:
    """Replay export lines through a job as JSON Lines, keeping each ``file_name`` in one batch."""
    assigned_batch = pmod(xxhash64("file_name"), lit(n_batches))
    input_dir, job = f"{folder}/inbox", None
    for batch_index in range(n_batches):
        write_json_lines(
            lines.filter(assigned_batch == batch_index), input_dir, mode="append"
        )
        if job is None:
            job = job_factory(
                ExportSource(input_dir).lines(lines.sparkSession, streaming=True),
                folder,
            )
        job.catch_up()
    return job

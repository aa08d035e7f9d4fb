"""Spark session setup, size limits for choosing execution strategies, and shared scratch storage."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class SizeLimit:
    """A size limit read from the session config. It affects how work is split, never the result."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the limit configured for this session, or the default."""
        return int(spark.conf.get(self.key, str(self.default)))


SUBTREE_BYTES = SizeLimit("spark.loggrove.subtreeBytes", 64 << 20)
"""Maximum working memory for processing one node's lines within a single task."""

BROADCAST_BYTES = SizeLimit("spark.loggrove.broadcastBytes", 64 << 20)
"""Maximum measured size of a broadcast table."""

PAGE_BYTES = SizeLimit("spark.loggrove.pageBytes", 4 << 20)
"""Maximum size of a tree page, the part of a tree packed into one row for traversal."""

SEQUENCE_ROWS = SizeLimit("spark.loggrove.sequenceRows", 500_000)
"""Maximum number of rows of an ordered sequence in one window partition."""

AQE_CONF = {"spark.sql.adaptive.enabled": "true"}
"""Enables adaptive query execution, which Spark disables in a stateful stream's session."""


def create_session(master: str | None = None, **conf: str) -> SparkSession:
    """Get or create a Spark session. All jobs also work with a caller-provided session."""
    builder = (
        SparkSession.builder.appName("loggrove")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(map=conf)
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_conf(spark: SparkSession, conf: Mapping[str, object]) -> Iterator[None]:
    """Override session config values for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under the shared ``spark.checkpoint.dir``.

    Only a local session may do without that setting. It then uses the folder in the environment
    variable ``LOGGROVE_LOCAL_DIR``, or else one in its warehouse.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
        sc.setCheckpointDir(
            shared_dir or os.environ.get("LOGGROVE_LOCAL_DIR", default_dir)
        )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path on shared storage."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so they survive executor loss."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, which gives accurate size statistics and allows pruning.

    Use this in iterative algorithms. A checkpoint retains its plan's size estimate, which every
    join multiplies; within a few iterations it grows to millions of digits and stalls planning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class IterationTable:
    """A table that is recomputed on every iteration. Only the latest version is retained."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` like ``materialize_as_table``, then delete the previous version."""
        spark = rows.sparkSession
        previous_dir = self._folder
        self._folder = new_scratch_path(spark, "step")
        rows.write.parquet(self._folder)
        if previous_dir is not None:
            fs, path = resolve_hadoop_path(spark, previous_dir)
            fs.delete(path, True)
        return spark.read.schema(rows.schema).parquet(self._folder)


def resolve_hadoop_path(spark: SparkSession, uri: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for any location that Spark can access."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path

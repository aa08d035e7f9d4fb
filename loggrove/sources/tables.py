"""Versioned tables in plain directories, with atomic, non-destructive writes.

Each write goes to a new versioned subdirectory and is committed only once Spark adds the
``_SUCCESS`` marker. A failed job leaves earlier versions intact, and in-flight readers keep their
files. Each directory supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from loggrove.session import AQE_CONF, resolve_hadoop_path, session_conf

VERSION_POINTER_FILE = "CURRENT"

_PARTITION_COLUMN = "part"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# AQE coalesces by byte size, which would leave one task writing every small partition's files.
_NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@dataclass(frozen=True)
class BatchDirectories:
    """Stores one subdirectory per version, such as a micro-batch or a level of a tree build."""

    spark: SparkSession
    folder: str
    format: str = "parquet"

    def write(
        self, df: DataFrame, version: int, partition_col: Column | None = None
    ) -> str:
        """Write ``df``, optionally partitioned by ``partition_col``, and return its directory.

        Each version is written only once, so replaying a batch is idempotent.
        """
        if committed := self.finished(version):
            return committed[version]
        version_dir = f"{self.folder}/v{version:08d}-{uuid.uuid4().hex[:8]}"
        # Without AQE, Spark ignores the rebalance hint and every task writes to every partition.
        with session_conf(
            df.sparkSession,
            {} if partition_col is None else AQE_CONF | _NO_COALESCE_CONF,
        ):
            writer = df.write
            if partition_col is not None:
                rebalanced = df.withColumn(_PARTITION_COLUMN, partition_col).hint(
                    "rebalance", _PARTITION_COLUMN
                )
                writer = rebalanced.write.partitionBy(_PARTITION_COLUMN)
            writer.option(_SUCCESS_MARKER_KEY, "true").save(version_dir, self.format)
        return version_dir

    def finished(self, version: int | None = None) -> dict[int, str]:
        """Map committed versions to their directories, optionally only the given version."""
        version_glob = "[0-9]*" if version is None else f"{version:08d}"
        markers = glob_paths(self.spark, f"{self.folder}/v{version_glob}-*/_SUCCESS")
        version_dirs = [marker.removesuffix("/_SUCCESS") for marker in markers]
        return {
            int(path.rpartition("/v")[2].partition("-")[0]): path
            for path in version_dirs
        }

    def latest(self) -> int | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return max(self.finished(), default=None)

    def read(self, version: int | None = None) -> DataFrame:
        """Read all committed versions, or only the given one."""
        if version_dirs := list(self.finished(version).values()):
            return self.spark.read.load(version_dirs, self.format)
        raise FileNotFoundError(f"No finished write is in {self.folder}")

    def part_values(self, version: int) -> list[str]:
        """List a committed version's partition values (dates or numbers) without reading data."""
        paths = glob_paths(
            self.spark, f"{self.finished(version)[version]}/{_PARTITION_COLUMN}=*"
        )
        return [
            path.rpartition("=")[2]
            for path in paths
            if not path.endswith(_NULL_PARTITION)
        ]

    def read_parts(
        self, values: Iterable[object], schema: StructType, before: int
    ) -> DataFrame:
        """Read the given partitions (dates or numbers) from versions earlier than ``before``."""
        return self.spark.read.schema(schema).load(
            self._parts(values, before), self.format
        )

    def read_last_parts(
        self, values: Iterable[object], before: int
    ) -> DataFrame | None:
        """Like ``read_parts``, but only each partition's latest version; ``None`` if none exist."""
        latest_paths = {
            path.rpartition("/")[2]: path for path in self._parts(values, before)
        }
        return (
            self.spark.read.load(list(latest_paths.values()), self.format)
            if latest_paths
            else None
        )

    def _parts(self, values: Iterable[object], before: int) -> list[str]:
        pattern = (
            f"{self.folder}/v*/{_PARTITION_COLUMN}={{{','.join(map(str, values))}}}"
        )
        committed_dirs = {
            path for version, path in self.finished().items() if version < before
        }
        return [
            p
            for p in glob_paths(self.spark, pattern)
            if p.rpartition("/")[0] in committed_dirs
        ]


class StoredTable:
    """A versioned table that is fully replaced on each write.

    The ``CURRENT`` text file points to the latest version's directory, for external readers.
    """

    def __init__(
        self, spark: SparkSession, folder: str, format: str = "parquet"
    ) -> None:
        self.folder = folder
        self._versions = BatchDirectories(spark, folder, format)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents by writing ``df`` as a new version."""
        latest = self.version()
        version_dir = self._versions.write(df, 0 if latest is None else latest + 1)
        fs, path = resolve_hadoop_path(
            df.sparkSession, f"{self.folder}/{VERSION_POINTER_FILE}"
        )
        pointer_file = fs.create(path)
        pointer_file.write(f"{version_dir.rpartition('/')[2]}\n".encode())
        pointer_file.close()

    def publish(self, df: DataFrame) -> DataFrame:
        """Replace the table with ``df`` and read it back."""
        self.replace(df)
        return self.read()

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._versions.read(self.version())

    def version(self) -> int | None:
        """Return the current zero-based version, or ``None`` if nothing has been written."""
        return self._versions.latest()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and directories that match a glob."""
    fs, path = resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())

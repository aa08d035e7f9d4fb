"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import contextlib
import io
import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loggrove.dataset import SCHEMAS

START_TIME = datetime(2025, 3, 3)

DOCS_SCHEMA = (
    "log_id bigint, app string, pod_uid string, ts timestamp_ntz, ingested_at timestamp_ntz,"
    " log_stream string, log_offset bigint, message string"
)


def create_df(
    spark: SparkSession, records: Iterable[tuple | dict], schema: str
) -> DataFrame:
    """Create a JVM-backed DataFrame, so that scanning it starts no Python workers."""
    struct = StructType.fromDDL(schema)
    dicts = [
        row if isinstance(row, dict) else dict(zip(struct.names, row))
        for row in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(dicts, to_arrow_schema(struct)), struct
    )


def create_docs_df(
    spark: SparkSession, lines: list[str | dict | None], first_id: int = 0
) -> DataFrame:
    """Create log documents for one pod, one second apart, from messages or field overrides."""
    records = []
    for log_id, line in enumerate(lines, start=first_id):
        ts = START_TIME + timedelta(seconds=log_id)
        defaults = {
            "log_id": log_id,
            "app": "shop",
            "pod_uid": "p",
            "ts": ts,
            "ingested_at": ts,
        }
        records.append(
            defaults | (line if isinstance(line, dict) else {"message": line})
        )
    return create_df(spark, records, DOCS_SCHEMA)


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples, sorted by non-float values so rounding cannot affect the order."""
    if columns:
        result = result.select(list(columns))
    table = result.toArrow() if isinstance(result, DataFrame) else result
    tuples = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(tuples, key=null_safe_sort_key)


def null_safe_sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_results_equal(actual: DataFrame, expected: pa.Table) -> None:
    table = actual.toArrow()
    assert table.column_names == expected.column_names
    assert list(map(_normalize_arrow_type, table.schema.types)) == list(
        map(_normalize_arrow_type, expected.schema.types)
    )
    assert len(table) == len(expected)
    exact_cols = [field.name for field in table.schema if field.type != pa.float64()]
    float_cols = [name for name in table.column_names if name not in exact_cols]
    for actual_row, expected_row in zip(
        rows(table, *exact_cols, *float_cols), rows(expected, *exact_cols, *float_cols)
    ):
        if actual_row != expected_row:
            assert actual_row[: len(exact_cols)] == expected_row[: len(exact_cols)]
            assert actual_row[len(exact_cols) :] == pytest.approx(
                expected_row[len(exact_cols) :], rel=1e-9, abs=1e-12
            )


def load_messages_by_app(data_dir: str) -> dict[str | None, dict[int, str]]:
    statement = "SELECT kubernetes.labels.app, log_id, message FROM log_docs WHERE message NOT NULL"
    messages_by_app = defaultdict(dict)
    for app, log_id, message in rows(sql(data_dir, statement)):
        messages_by_app[app][log_id] = message
    return messages_by_app


def write_exports(file: Path, *docs: tuple) -> None:
    """Write (log_id, doc_version, message) tuples as one JSON Lines file."""
    file.parent.mkdir(exist_ok=True)
    records = [dict(zip(("log_id", "doc_version", "message"), doc)) for doc in docs]
    file.write_text("".join(f"{json.dumps(record)}\n" for record in records))


def read_stored_rows(folder: Path) -> list[dict]:
    """Read the rows of a single-version stored table in file order."""
    files = sorted(folder.glob("*/part-*.parquet"))
    return [row for file in files for row in pq.read_table(file).to_pylist()]


def get_query_plan(result: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        result.explain(mode="formatted")
    return output.getvalue()


@contextlib.contextmanager
def capture_materialized_dfs() -> Iterator[list[DataFrame]]:
    """Capture the DataFrames checkpointed or written to Parquet inside the ``with`` block."""
    captured_dfs = []
    original_checkpoint = ClassicDataFrame.checkpoint
    original_parquet = DataFrameWriter.parquet

    def checkpoint_spy(df, *args, **kwargs):
        captured_dfs.append(df.select("*"))
        return original_checkpoint(df, *args, **kwargs)

    def parquet_spy(writer, *args, **kwargs):
        captured_dfs.append(writer._df)
        return original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ClassicDataFrame, "checkpoint", checkpoint_spy)
        patch.setattr(DataFrameWriter, "parquet", parquet_spy)
        yield captured_dfs


def _normalize_arrow_type(data_type: pa.DataType) -> pa.DataType:
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type

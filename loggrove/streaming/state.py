"""Stateful streaming operators that keep custom keyed state in Spark's state store.

A micro-batch reads and writes state only for its own keys. These operators have no map-side
combine, so each pre-aggregates its input before the shuffle to limit skew from hot keys.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    lit,
    timestamp_micros,
    to_json,
    unix_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loggrove.functions.times import from_zoned, to_zoned

_NO_TIMEOUT = GroupStateTimeout.NoTimeout
_PARTIAL_BURST_SCHEMA = (
    "pod_uid string, first long, last long, n_lines long, example_log_id long"
)


def track_burst_updates(lines: DataFrame, max_gap_micros: int) -> DataFrame:
    """Emit the bursts changed by each micro-batch of a stream with ``pod_uid``, ``ts`` and ``log_id``.

    A pod's state holds all its bursts (32 bytes each), as a late line can extend any or merge two.
    A burst that no longer starts at its ``first_ts`` is retracted by a tombstone with ``n_lines`` 0.
    """
    burst_fields = ["first", "last", "n_lines", "example_log_id"]

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aggregate by pod and ``max_gap_micros`` time bucket; such lines always share a burst."""
        aggregations = [
            ("micros", "min"),
            ("micros", "max"),
            ("micros", "count"),
            ("log_id", "min"),
        ]
        for batch in batches:
            time_buckets = [batch["micros"].to_numpy() // max_gap_micros]
            bucketed = pa.table(batch).append_column("period", time_buckets)
            partial_bursts = (
                bucketed.group_by(["pod_uid", "period"])
                .aggregate(aggregations)
                .drop_columns("period")
            )
            yield from partial_bursts.rename_columns(
                ["pod_uid", *burst_fields]
            ).to_batches()

    def merge_bursts(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        stored_bursts = np.frombuffer(
            state.get[0] if state.exists else b"", "<i8"
        ).reshape(-1, len(burst_fields))
        partial_bursts = np.vstack(
            [stored_bursts, *(batch[burst_fields].to_numpy("<i8") for batch in batches)]
        )
        columns = partial_bursts[partial_bursts[:, 0].argsort()].T
        is_new_burst = (
            columns[0][1:] - np.maximum.accumulate(columns[1])[:-1] > max_gap_micros
        )
        start_indices = np.flatnonzero(np.append(True, is_new_burst))
        aggregations = zip((np.minimum, np.maximum, np.add, np.minimum), columns)
        bursts = np.column_stack(
            [ufunc.reduceat(column, start_indices) for ufunc, column in aggregations]
        )
        state.update((bursts.tobytes(),))

        before, after = (
            {row[0]: row for row in rows.tolist()} for rows in (stored_bursts, bursts)
        )
        changes = [row for start, row in after.items() if row != before.get(start)]
        changes += [
            [start, start, 0, before[start][-1]]
            for start in before.keys() - after.keys()
        ]
        yield pd.DataFrame(changes, columns=burst_fields).assign(pod_uid=key[0])

    def micros_to_timestamp(name: str) -> Column:
        return from_zoned(timestamp_micros(name)).alias(f"{name}_ts")

    micros = unix_micros(to_zoned(col("ts"))).alias("micros")
    return (
        lines.select("pod_uid", micros, col("log_id").cast("long"))
        .mapInArrow(pre_aggregate, _PARTIAL_BURST_SCHEMA)
        .groupBy("pod_uid")
        .applyInPandasWithState(
            merge_bursts, _PARTIAL_BURST_SCHEMA, "bursts binary", "update", _NO_TIMEOUT
        )
        .select(
            "pod_uid",
            micros_to_timestamp("first"),
            micros_to_timestamp("last"),
            "n_lines",
            "example_log_id",
        )
    )


def replay_immature_group_lines(
    lines: DataFrame, by: Sequence[str], mature_lines: int
) -> DataFrame:
    """Re-emit the earlier messages of each immature ``by`` group present in a micro-batch.

    A group's state buffers its messages. The batch that brings the group to ``mature_lines``
    replays them for the last time.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Collect messages by group, skipping groups this task has already sent enough to mature."""
        line_counts = Counter()
        for batch in batches:
            groups = pa.table(batch).group_by("group").aggregate([("message", "list")])
            keep_mask = []
            for group, messages in zip(
                groups["group"].to_pylist(), groups["message_list"]
            ):
                keep_mask.append(line_counts[group] < mature_lines)
                line_counts[group] += len(messages)
            yield from groups.filter(keep_mask).to_batches()

    def buffer_and_replay(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        is_immature, buffered_messages = state.get if state.exists else (True, [])
        messages = list(buffered_messages)
        for chunk in (chunk for batch in batches for chunk in batch["message_list"]):
            is_immature = is_immature and len(messages) + len(chunk) < mature_lines
            messages = [*messages, *chunk] if is_immature else []
        state.update((is_immature, messages))
        if buffered_messages:
            yield pd.DataFrame({"group": key[0], "message": buffered_messages})

    # A JSON-encoded key preserves nulls and field boundaries, and round-trips through pandas.
    group_key = to_json(array(lit(""), *(col(name).cast("string") for name in by)))
    key_values = from_json("group", "array<string>")
    key_cols = [
        key_values[i].cast(lines.schema[name].dataType).alias(name)
        for i, name in enumerate(by, 1)
    ]
    schemas = "group string, message string", "is_young boolean, messages array<string>"
    return (
        lines.select(group_key.alias("group"), "message")
        .mapInArrow(pre_aggregate, "group string, message_list array<string>")
        .groupBy("group")
        .applyInPandasWithState(buffer_and_replay, *schemas, "update", _NO_TIMEOUT)
        .select(*key_cols, "message")
    )

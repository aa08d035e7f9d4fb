"""Build complete subtrees below nodes whose lines are known to fit in a single task.

One shuffle co-locates each node's lines. All remaining levels are then computed on Arrow arrays,
many subtrees at a time, whereas Spark aggregations would need two shuffles per level.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from loggrove.functions.paths import END, ESCAPES, LITERAL, VARIABLE
from loggrove.session import SUBTREE_BYTES
from loggrove.settings import (
    Settings,
    SettingsGrid,
    TreeSettings,
    is_frequent,
    should_keep_values,
)

# Pickle these modules by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[is_frequent.__module__])

_MIN_TASK_BYTES = 2 << 20
_MAX_PARTITIONS = 200_000
_BATCH_ROWS = 20_000

_SUBTREE_COLUMN = "_subtree"
_VARIABLE_CODE = 0
_END_CODE = 1
_FIRST_WORD_CODE = 2


class _KeyGroups(NamedTuple):
    """Groups of equal keys, numbered in sorted key order.

    ``of_key`` is the group ID of each input key, ``member`` is the index of one representative
    per group, and ``size`` is the number of keys in each group.
    """

    of_key: np.ndarray
    member: np.ndarray
    size: np.ndarray


class _EdgeCounts(NamedTuple):
    """Counts per node and segment code, sorted by node."""

    node: np.ndarray
    code: np.ndarray
    count: np.ndarray


class _EncodedTokens(NamedTuple):
    """The flattened, dictionary-encoded tokens of all lines, with per-line offsets and lengths."""

    codes: np.ndarray
    segments: pa.Array
    first: np.ndarray
    count: np.ndarray


class _TreeLevel(NamedTuple):
    """One tree level: its nodes, their votes and children, and the lines that stop at it."""

    nodes: pa.Table
    segments: pa.Array
    votes: _EdgeCounts
    children: _EdgeCounts
    stayed_row: np.ndarray
    stayed_node: np.ndarray
    stayed_matched: np.ndarray


@dataclass(frozen=True)
class SmallNodes:
    """Routed ``lines`` at nodes that each fit in one task; ``load`` is the total size in bytes."""

    lines: DataFrame
    by: Sequence[str]
    tokens: Column
    settings: Settings
    load: int

    def forks(self) -> DataFrame:
        """Return the forks at and below the lines' nodes."""
        fields_ddl = (
            "line_count bigint, n_votes bigint,"
            " children array<struct<segment: string, line_count: bigint>>"
        )
        return self._grow(_build_fork_rows, fields_ddl)

    def votes(self) -> DataFrame:
        """Return the vote counts at and below the lines' nodes."""
        return self._grow(
            _build_vote_rows, "line_count bigint, segment string, n_votes bigint"
        )

    def placed(self, keep: Sequence[str]) -> DataFrame:
        """Return each line's final ``path``, ``depth``, ``is_matched`` and ``keep`` columns."""
        extra_columns = [name for name in keep if name not in self.by]
        return self._grow(_build_line_rows, "is_matched boolean", extra_columns)

    def _grow(
        self,
        build_rows: Callable[[_TreeLevel, pa.Table], pa.Table],
        fields_ddl: str,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Repartition the lines by node and apply ``build_rows`` to every subtree level."""
        node_keys = [*self.by, "path", "depth"]
        settings = self.settings

        def build_subtrees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for lines in _rebatch_by_subtree(batches):
                encoded_tokens, kept = _encode_tokens(
                    lines["tokens"].combine_chunks()
                ), lines.select(keep)
                for tree_settings, row_indices, line_nodes in _group_by_settings(
                    lines.select(node_keys), settings
                ):
                    tables = [
                        build_rows(level, kept)
                        for level in _levels(
                            row_indices, line_nodes, encoded_tokens, tree_settings
                        )
                    ]
                    result = pa.concat_tables(tables, promote_options="default")
                    yield from result.combine_chunks().to_batches(_BATCH_ROWS)

        # Tokenize after the shuffle, because raw messages are smaller than their token arrays.
        partitioned_df = (
            self.lines.withColumn(_SUBTREE_COLUMN, xxhash64(*self.by, "path"))
            .repartition(self._n_partitions(), _SUBTREE_COLUMN)
            .sortWithinPartitions(_SUBTREE_COLUMN)
            .withColumn("tokens", self.tokens)
            .select(*dict.fromkeys([*node_keys, *keep, "tokens", _SUBTREE_COLUMN]))
        )
        if isinstance(settings, SettingsGrid):
            partitioned_df = partitioned_df.withColumn(
                settings.key, col(settings.key).cast("long")
            )
        input_schema = partitioned_df.schema
        output_fields = [
            *(input_schema[n] for n in node_keys),
            *StructType.fromDDL(fields_ddl),
            *(input_schema[n] for n in keep),
        ]
        return partitioned_df.mapInArrow(build_subtrees, StructType(output_fields))

    def _n_partitions(self) -> int:
        """Return a partition count that uses the cores and rarely co-locates large subtrees."""
        spark = self.lines.sparkSession
        n_for_parallelism = min(
            spark.sparkContext.defaultParallelism, self.load // _MIN_TASK_BYTES
        )
        n_for_balance = 4 * self.load // max(SUBTREE_BYTES.of(spark), _MIN_TASK_BYTES)
        return max(1, n_for_parallelism, min(n_for_balance, _MAX_PARTITIONS))


def _rebatch_by_subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Re-split sorted batches at subtree boundaries, buffering at most a subtree and a batch."""
    buffer: list[pa.RecordBatch] = []
    last_key = None
    for batch in batches:
        keys = batch[_SUBTREE_COLUMN].to_numpy()
        if buffer and keys[-1] != last_key:
            split_index = int(np.searchsorted(keys, keys[-1]))
            yield pa.Table.from_batches(
                [*buffer, batch.slice(0, split_index)]
            ).combine_chunks()
            buffer, batch = [], batch.slice(split_index)
        buffer.append(batch)
        last_key = keys[-1]
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _group_by_settings(
    line_nodes: pa.Table, settings: Settings
) -> Iterator[tuple[TreeSettings, np.ndarray, pa.Table]]:
    """Yield each parameter set in use, with the row indices and current nodes of its lines."""
    if not isinstance(settings, SettingsGrid):
        yield settings, np.arange(len(line_nodes)), line_nodes
        return
    setting_ids = line_nodes[settings.key]
    key_index = line_nodes.column_names.index(settings.key)
    for setting_id in {
        *settings.choices,
        *setting_ids.drop_null().unique().to_pylist(),
    }:
        row_indices = np.flatnonzero(pc.equal(setting_ids, setting_id).fill_null(True))
        if len(row_indices):
            group_nodes = line_nodes.take(row_indices).set_column(
                key_index, settings.key, [np.full(len(row_indices), setting_id)]
            )
            yield settings.choices.get(
                setting_id, TreeSettings()
            ), row_indices, group_nodes


def _levels(
    row_indices: np.ndarray,
    line_nodes: pa.Table,
    tokens: _EncodedTokens,
    settings: TreeSettings,
) -> Iterator[_TreeLevel]:
    """Vote level by level in all subtrees of a table at once, until no line is left."""
    segments = tokens.segments

    # ``row_indices`` holds the lines that reached this level, and ``node_ids`` their current nodes.
    node_ids, representatives, line_counts = _group_rows(line_nodes)
    # A task's batches share one schema, so the columns must be nullable here as on deeper levels.
    nodes = pa.table(line_nodes.take(representatives).columns, line_nodes.column_names)
    while len(row_indices):
        # A line that ended at a variable is counted there but no longer votes.
        depth = nodes["depth"].to_numpy()[node_ids]
        n_tokens = tokens.count[row_indices]
        is_voter = (depth <= n_tokens) & (depth < settings.max_levels)
        vote_codes = np.full(len(row_indices), _END_CODE)
        has_token = depth < n_tokens
        vote_codes[has_token] = tokens.codes[
            (tokens.first[row_indices] + depth)[has_token]
        ]
        voter_node_ids = node_ids[is_voter]
        vote_codes = vote_codes[is_voter]

        vote_groups = _group_keys(voter_node_ids * len(segments) + vote_codes)
        votes = _EdgeCounts(
            voter_node_ids[vote_groups.member],
            vote_codes[vote_groups.member],
            vote_groups.size,
        )
        frequent_mask = is_frequent(
            votes.count, line_counts[votes.node], settings.theta1
        )
        n_frequent = np.bincount(votes.node, frequent_mask, len(nodes))
        frequent_mass = (
            np.bincount(votes.node, frequent_mask * votes.count, len(nodes))
            / line_counts
        )
        is_variable = ~should_keep_values(
            n_frequent, frequent_mass, settings.theta2, settings.theta3
        )[votes.node]

        has_child = frequent_mask | is_variable
        parent_ids = votes.node[has_child]
        child_codes = np.where(is_variable, _VARIABLE_CODE, votes.code)[has_child]
        child_groups = _group_keys(parent_ids * len(segments) + child_codes)
        child_counts = np.bincount(child_groups.of_key, votes.count[has_child]).astype(
            np.int64
        )
        children = _EdgeCounts(
            parent_ids[child_groups.member],
            child_codes[child_groups.member],
            child_counts,
        )

        vote_to_child = np.full(len(has_child), -1)
        row_to_child = np.full(len(row_indices), -1)
        vote_to_child[has_child] = child_groups.of_key
        row_to_child[is_voter] = vote_to_child[vote_groups.of_key]
        is_terminal = row_to_child < 0
        yield _TreeLevel(
            nodes=nodes.append_column("line_count", [line_counts]),
            segments=segments,
            votes=votes,
            children=children,
            stayed_row=row_indices[is_terminal],
            stayed_node=node_ids[is_terminal],
            stayed_matched=~is_voter[is_terminal],
        )
        row_indices = row_indices[~is_terminal]
        node_ids = row_to_child[~is_terminal]
        line_counts = child_counts
        nodes = _build_child_nodes(nodes, children, segments)


def _build_child_nodes(
    nodes: pa.Table, children: _EdgeCounts, segments: pa.Array
) -> pa.Table:
    parents = nodes.take(children.node)
    return (
        parents.drop_columns(["path", "depth"])
        .append_column("path", _concat(parents["path"], segments.take(children.code)))
        .append_column("depth", [parents["depth"].to_numpy() + 1])
    )


def _build_fork_rows(level: _TreeLevel, kept: pa.Table) -> pa.Table:
    nodes = level.nodes
    votes = level.votes
    children = level.children
    n_votes = np.bincount(votes.node, votes.count, len(nodes)).astype(np.int64)
    offsets = np.searchsorted(children.node, np.arange(len(nodes) + 1)).astype(np.int32)
    fields = [level.segments.take(children.code), children.count]
    structs = pa.StructArray.from_arrays(fields, ["segment", "line_count"])
    return (
        nodes.append_column("n_votes", [n_votes])
        .append_column("children", pa.ListArray.from_arrays(offsets, structs))
        .filter((n_votes > 0) | (nodes["depth"].to_numpy() == 0))
    )


def _build_vote_rows(level: _TreeLevel, kept: pa.Table) -> pa.Table:
    return (
        level.nodes.take(level.votes.node)
        .append_column("segment", level.segments.take(level.votes.code))
        .append_column("n_votes", [level.votes.count])
    )


def _build_line_rows(level: _TreeLevel, kept: pa.Table) -> pa.Table:
    result = level.nodes.drop_columns("line_count").take(level.stayed_node)
    result = result.append_column("is_matched", [level.stayed_matched])
    for name in kept.column_names:
        result = result.append_column(name, kept[name].take(level.stayed_row))
    return result


def _encode_tokens(tokens: pa.ListArray) -> _EncodedTokens:
    """Dictionary-encode the tokens of all lines and map each code to its path segment."""
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary
    for raw, escaped in ESCAPES:
        vocabulary = pc.replace_substring(vocabulary, raw, escaped)
    markers = pa.array([VARIABLE, END], vocabulary.type)
    segments = pa.concat_arrays(
        [markers, _concat(pa.scalar(LITERAL, vocabulary.type), vocabulary)]
    )
    codes = encoded.indices.to_numpy() + _FIRST_WORD_CODE
    counts = tokens.value_lengths().to_numpy()
    return _EncodedTokens(codes, segments, np.cumsum(counts) - counts, counts)


def _group_keys(keys: np.ndarray) -> _KeyGroups:
    _, group_ids, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    representatives = np.empty(len(sizes), np.int64)
    representatives[group_ids] = np.arange(len(keys))
    return _KeyGroups(group_ids, representatives, sizes)


def _group_rows(table: pa.Table) -> _KeyGroups:
    groups = _group_keys(np.zeros(len(table), np.int64))
    for column in table.columns:
        encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
        groups = _group_keys(
            groups.of_key * len(encoded.dictionary) + encoded.indices.to_numpy()
        )
    return groups


def _concat(left: pa.ChunkedArray | pa.Scalar, right: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(left, right, pa.scalar("", right.type))

"""Build the trie of shared conversation prefixes and measure the savings from prefix caching.

The trie is built by a bottom-up reduction. At each depth, the conversations that end there are
combined with the nodes carried up from below, the last turn is dropped, and equal prefixes merge
into one node. A node's conversation count, leaf count and savings are thus final when it is emitted.

One shuffle per depth would be slow, and skewed on common prefixes. Instead, conversations are
sorted by their turns and range-partitioned evenly, so every subtree is contiguous. Each task reduces
its partition through all depths. Only nodes on the paths of its first and last conversation can
span partitions. These stay *open* and are reduced again with those of the adjacent partitions.

Turns are represented as 16-byte digests, so no text is shuffled. Very long conversations are split
into bands (see ``conversation_bands``). The deeper bands are reduced once in advance, so each band
has its subtree totals and can be processed independently.
"""

from __future__ import annotations

import hashlib
import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from loggrove.llm.conversation_bands import (
    DIGEST_BYTES,
    split_into_bands,
    with_subtree_totals,
)
from loggrove.relational.joins import lookup_join
from loggrove.session import materialize_as_table, get_shuffle_partitions

NODE_COLUMNS = (
    *("conv_id", "depth", "parent_conv_id"),
    *("n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"),
)

_MERGE_FAN_IN = 256
_BATCH_ROWS = 4096

_AGGREGATE_COLUMNS = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
_OPEN_NODE_COLUMNS = (
    "turns",
    "lengths",
    "band",
    "first_end",
    "ends",
    *_AGGREGATE_COLUMNS,
)
_REDUCED_NODE_SCHEMA = pa.schema(
    dict.fromkeys(
        (*_AGGREGATE_COLUMNS, "band", "depth", "parent_conv_id", "first_end"),
        pa.int64(),
    )
    | dict.fromkeys(("turns", "key", "parent_key"), pa.binary())
    | {"lengths": pa.list_(pa.int32()), "ends": pa.string(), "ends_sha256": pa.string()}
)


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    chunk_turns: int = 200_000,
    band_turns: int = 10_000,
) -> DataFrame:
    """Return one row per distinct conversation prefix, including the empty prefix.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations`` may list extra
    ``conv_id``s; those without turns belong only to the root. A task reduces about ``chunk_turns``
    turns at a time, and a row holds up to ``band_turns``. Neither affects the output columns:

    * ``conv_id``, ``depth``: the smallest conversation id and prefix length; the node's unique key.
    * ``parent_conv_id``: the parent's ``conv_id``; null for the root.
    * ``n_convs``, ``n_children``, ``n_leaves``: the node's conversation, child and leaf counts.
    * ``saved_tokens``: the code points saved in its subtree by storing each shared turn once.
    * ``ends_sha256``: the hash of the sorted, comma-joined ids of the conversations that end here.

    A null role or text is treated as empty, and texts of any length are compared in full. A null
    ``turn`` sorts first. Every row counts as a turn, including duplicates; ties on ``turn`` are
    broken by digest. Rows with a null ``conv_id`` are dropped, and other columns are ignored.
    Empty input returns no rows, not even the root. There is no limit on how many conversations are
    identical or share a prefix, or on the number of turns in a conversation.
    """
    segments = materialize_as_table(split_into_bands(turns, conversations, band_turns))
    band, depth = col("band"), col("depth")
    if segments.where(band > 0).isEmpty():
        return build_trie_from_open_nodes(segments, chunk_turns).drop("band")

    anchors = build_trie_from_open_nodes(segments.where(band > 0), chunk_turns).where(
        depth == 1
    )
    segments = materialize_as_table(with_subtree_totals(segments, anchors))
    deep_nodes = (
        build_trie_from_open_nodes(segments.where(band > 0), chunk_turns)
        .where(depth > 1)
        .withColumn("depth", band * band_turns + depth - 1)
    )
    return (
        build_trie_from_open_nodes(segments.where(band == 0), chunk_turns)
        .unionByName(deep_nodes)
        .drop("band")
    )


def build_trie_from_open_nodes(nodes: DataFrame, chunk_turns: int) -> DataFrame:
    """Build the trie bottom-up from open nodes, returning ``NODE_COLUMNS`` plus ``band``."""
    n_ranges = get_shuffle_partitions(nodes.sparkSession)
    rounds = []
    while True:
        rounds.append(
            materialize_as_table(_reduce_range_partitions(nodes, n_ranges, chunk_turns))
        )
        if n_ranges == 1:
            break
        nodes = rounds[-1].where(col("turns").isNotNull())
        n_ranges = -(-n_ranges // _MERGE_FAN_IN)

    # Only the children of nodes that were left open still need their parent id resolved.
    closed = reduce(DataFrame.union, rounds).where(col("turns").isNull())
    parents = closed.where(col("key").isNotNull()).select(
        col("key").alias("parent_key"), col("conv_id").alias("parent_conv_id")
    )
    needs_parent = col("parent_key").isNotNull()
    resolved = lookup_join(
        closed.where(needs_parent).drop("parent_conv_id"), parents, ["parent_key"]
    )
    return (
        closed.where(~needs_parent).unionByName(resolved).select(*NODE_COLUMNS, "band")
    )


class Path:
    """A conversation's turns within one band, with their lengths and a hash key per prefix."""

    def __init__(self, turns: bytes, lengths: list[int], band: int) -> None:
        self.turns = turns
        self.lengths = lengths
        self.band = band
        self.keys = [b""]
        for start in range(0, len(turns), DIGEST_BYTES):
            hash_input = self.keys[-1] + turns[start : start + DIGEST_BYTES]
            self.keys.append(
                hashlib.blake2b(hash_input, digest_size=DIGEST_BYTES).digest()
            )


class TerminalIds:
    """Incrementally hashes the ascending ids of the conversations that end at a node.

    The ids themselves are buffered only if the node may have to be merged by a later task.
    """

    def __init__(self, keeps_ids: bool) -> None:
        self.hash = hashlib.sha256()
        self.kept = bytearray()
        self.first_kept = None
        self._keeps_ids, self._separator = keeps_ids, ""

    def add(self, first_id: int, ids: str) -> None:
        """Append comma-joined ids."""
        self.hash.update(f"{self._separator}{ids}".encode())
        self._separator = ","
        if self._keeps_ids:
            self.first_kept = self.first_kept if self.kept else first_id
            self.kept += f",{ids}".encode()


@dataclass(slots=True)
class Node:
    """A trie node for the first ``depth`` turns of ``path``, with its running aggregates."""

    path: Path
    depth: int
    conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: TerminalIds = field(default_factory=lambda: TerminalIds(keeps_ids=False))
    is_awaited: bool = False

    @property
    def key(self) -> bytes:
        """The prefix hash, which is equal for all nodes with the same turns."""
        return self.path.keys[self.depth]

    def add(
        self, conv_id: int, n_convs: int, n_children: int, n_leaves: int, saved: int
    ) -> None:
        """Merge partial aggregates into this node."""
        self.conv_id = min(self.conv_id, conv_id)
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved_tokens += saved

    def close(self) -> dict:
        """Finalize the aggregates by adding the node's own contribution, and return its row."""
        self.n_leaves = self.n_leaves or 1
        if self.depth:
            self.saved_tokens += (self.n_convs - 1) * self.path.lengths[self.depth - 1]
        return {name: getattr(self, name) for name in _AGGREGATE_COLUMNS} | {
            "band": self.path.band,
            "depth": self.depth,
            "ends_sha256": self.ends.hash.hexdigest(),
            "key": self.key if self.is_awaited else None,
        }

    def hand_on(self) -> dict:
        """Flush the partial aggregates to a row for a later task, and reset the counters."""
        row = {name: getattr(self, name) for name in _AGGREGATE_COLUMNS} | {
            "turns": self.path.turns[: self.depth * DIGEST_BYTES],
            "lengths": self.path.lengths[: self.depth],
            "band": self.path.band,
            "first_end": self.ends.first_kept,
            "ends": self.ends.kept[1:].decode(),
        }
        self.n_convs = self.n_children = self.n_leaves = self.saved_tokens = 0
        self.ends = TerminalIds(keeps_ids=True)
        return row


def finalize_nodes(nodes: dict[bytes, Node], open_keys: set[bytes]) -> Iterator[dict]:
    """Close ``nodes`` and their ancestors, deepest first, leaving only open nodes in ``nodes``."""
    nodes_by_depth = defaultdict(list)
    for node in nodes.values():
        nodes_by_depth[node.depth].append(node)

    for depth in range(max(nodes_by_depth, default=0), 0, -1):
        closed = []
        for node in nodes_by_depth.pop(depth, ()):
            if node.key in open_keys:
                continue
            row = nodes.pop(node.key).close()
            parent_key = node.path.keys[depth - 1]
            if parent_key not in nodes:
                nodes[parent_key] = Node(node.path, depth - 1, node.conv_id)
                nodes_by_depth[depth - 1].append(nodes[parent_key])
            nodes[parent_key].add(
                node.conv_id, node.n_convs, 1, node.n_leaves, node.saved_tokens
            )
            closed.append((row, nodes[parent_key]))
        for row, parent in closed:
            if parent.key in open_keys:
                parent.is_awaited = True
                yield row | {"parent_key": parent.key}
            else:
                yield row | {"parent_conv_id": parent.conv_id}
    if b"" in nodes and b"" not in open_keys:
        yield nodes.pop(b"").close()


def reduce_range(
    rows: Iterable[dict], is_final: bool, chunk_turns: int
) -> Iterator[dict]:
    """Reduce rows sorted by their turns into trie nodes, one chunk at a time.

    Yields the closed nodes. Unless ``is_final`` (a single range holds all rows), also yields the
    open nodes: those on the two partition boundaries, and those with too many ids to buffer until
    it is known whether they are on a boundary.
    """
    nodes = {}
    open_keys = set()
    path = None
    n_turns = 0
    for turns, group in itertools.groupby(rows, lambda row: row["turns"]):
        first = next(group)
        path = Path(turns, first["lengths"], first["band"])
        if not open_keys and not is_final:
            open_keys.update(path.keys)
        node = Node(
            path,
            len(path.lengths),
            first["conv_id"],
            ends=TerminalIds(keeps_ids=not is_final),
        )
        nodes[node.key] = node
        for row in itertools.chain([first], group):
            if len(node.ends.kept) >= chunk_turns:
                open_keys.update(path.keys)
                yield node.hand_on()
            node.add(*(row[name] for name in _AGGREGATE_COLUMNS))
            if row["ends"]:
                node.ends.add(row["first_end"], row["ends"])
        node.is_awaited = node.n_children > 0

        n_turns += node.depth
        if n_turns >= chunk_turns:
            yield from finalize_nodes(nodes, open_keys.union(path.keys))
            n_turns = 0
    if path:
        yield from finalize_nodes(nodes, open_keys.union(() if is_final else path.keys))
    yield from map(Node.hand_on, nodes.values())


def _reduce_range_partitions(
    nodes: DataFrame, n_ranges: int, chunk_turns: int
) -> DataFrame:
    """Range-partition the nodes and reduce each partition.

    Identical conversations can be split across partitions, so heavy duplication causes no skew.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for reduced in itertools.batched(
            reduce_range(rows, n_ranges == 1, chunk_turns), _BATCH_ROWS
        ):
            yield pa.RecordBatch.from_pylist(reduced, _REDUCED_NODE_SCHEMA)

    return (
        nodes.select(*_OPEN_NODE_COLUMNS)
        .repartitionByRange(n_ranges, "turns", "first_end")
        .sortWithinPartitions("turns", "first_end")
        .mapInArrow(reduce_partition, from_arrow_schema(_REDUCED_NODE_SCHEMA))
    )

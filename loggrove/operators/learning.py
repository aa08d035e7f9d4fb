"""Learn parser trees from log lines.

At every node, each line votes for its next token or for the end of the line. Dominant values
become children, and lines that voted for other values are left unmatched. If no value dominates,
all voting lines go to a single variable child.

Processing one level at a time would read and shuffle all lines once per level. Instead, each node
is handled by one of two strategies depending on its size, both of which give exactly the
level-by-level result: the lines of small nodes are shuffled once (``small_nodes``), and those of
large nodes are only scanned (``large_nodes``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    octet_length,
    substring,
    when,
    zeroifnull,
)

from loggrove.functions import paths
from loggrove.functions.tokens import Tokenizer
from loggrove.operators.large_nodes import (
    MATERIALIZE_THRESHOLD,
    ScanResult,
    sample_large_nodes,
    scan_large_nodes,
)
from loggrove.operators.nodes import build_node_table
from loggrove.operators.small_nodes import SmallNodes
from loggrove.operators.votes import add_vote_segments, count_votes, with_line_counts
from loggrove.relational.joins import lookup_join
from loggrove.session import SUBTREE_BYTES, materialize, materialize_as_table
from loggrove.settings import Settings, TreeSettings
from loggrove.sources.documents import require_message

_LINE_OVERHEAD_BYTES = 200


@dataclass(frozen=True)
class TreeLearner:
    """Learns one tree from the ``message`` column for each group of the ``by`` columns.

    Its methods compute input sizes eagerly and read the documents again when the result is
    evaluated, so the documents must not change in between.

    Attributes:
        by: Top-level grouping columns that identify a tree; null is treated as a regular value.
        settings: Thresholds and depth limit.
        tokenizer: Splits messages into tokens.
        strict: Fail on a document without a message instead of dropping it.
    """

    by: Sequence[str] = ()
    settings: Settings = TreeSettings()
    tokenizer: Tokenizer = Tokenizer()
    strict: bool = False

    def nodes(self, docs: DataFrame) -> DataFrame:
        """Return the trees' node table. Without ``by``, even empty input produces a root."""
        return build_node_table(self.forks(docs), self.by, self.settings)

    def forks(self, docs: DataFrame) -> DataFrame:
        """Return one row per node that received votes, with its selected children."""
        return self.forks_below(self.at_roots(docs))

    def forks_below(self, lines: DataFrame) -> DataFrame:
        """Like ``forks``, but start from the nodes that ``lines`` are already assigned to."""
        scans, small_nodes = self._divide(lines, self.by, only_forks=True)
        forks = reduce(
            DataFrame.unionByName,
            [small_nodes.forks(), *(scan.forks for scan in scans)],
        )
        if self.by or scans or small_nodes.load:
            return forks
        return lines.sparkSession.createDataFrame(
            [(paths.ROOT, 0, 0, 0, [])], forks.schema
        )

    def votes(self, docs: DataFrame) -> DataFrame:
        """Return the vote counts, with one row per node and next-token value."""
        scans, small_nodes = self._divide(self.at_roots(docs), [*self.by, "tokens"])
        if not scans:
            return small_nodes.votes()
        line_votes = add_vote_segments(
            reduce(DataFrame.unionByName, [scan.visited for scan in scans])
        )
        vote_counts = with_line_counts(
            count_votes(line_votes, self.by, self.settings), self.by
        )
        return small_nodes.votes().unionByName(
            vote_counts.filter(col("segment").isNotNull())
        )

    def place(self, docs: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Learn the trees and assign each line to its final node.

        Returns the ``by`` and ``keep_cols`` columns, the ``path`` and ``depth`` of the deepest node
        that counts the line, and ``is_matched``, which is false if the line matched no child.
        ``keep_cols`` may include ``tokens``, which avoids tokenizing the message a second time.
        """
        lines = self.at_roots(docs, keep_cols)
        keep_cols = list(dict.fromkeys([*self.by, *keep_cols]))
        scans, small_nodes = self._divide(lines, keep_cols)
        return reduce(
            DataFrame.unionByName,
            [small_nodes.placed(keep_cols), *(scan.placed for scan in scans)],
        )

    def at_roots(self, docs: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Return the documents' lines, each assigned to the root of its tree."""
        # Keep log_id if present, so that a salted join can distinguish duplicate messages.
        selected_cols = dict.fromkeys(
            [*self.by, *keep_cols, "message", *({"log_id"} & set(docs.columns))]
        )
        if reserved := selected_cols.keys() & {"path", "depth", "is_matched"}:
            raise ValueError(
                f"Rename the columns {sorted(reserved)}: the result uses these names"
            )
        return require_message(docs, self.strict).select(
            *(name for name in selected_cols if name != "tokens"),
            # The root's empty path. A literal would turn joins on it into nested loop joins.
            substring("message", 1, 0).alias("path"),
            lit(0).alias("depth"),
        )

    def _divide(
        self, lines: DataFrame, keep_cols: Sequence[str], only_forks: bool = False
    ) -> tuple[list[ScanResult], SmallNodes]:
        """Scan large nodes until all remaining open lines are at small nodes.

        Each scan resolves at least its starting nodes, so the tree depth bounds the number of
        scans. One is usually enough. A scan's sampling pass also handles that iteration's small
        nodes: it computes their forks if ``only_forks`` is set, and otherwise materializes their
        lines for later, unless there are so many that rereading them is cheaper.
        """
        tokens = self.tokenizer.tokens()
        if "tokens" not in keep_cols:
            tokens = F.slice(tokens, 1, self.settings.max_levels)
        node_keys = [*self.by, "path"]
        load = F.sum(octet_length("message") + _LINE_OVERHEAD_BYTES).alias("_load")
        task_load = col("_load") * self.settings.n_trees()
        is_large = task_load > SUBTREE_BYTES.of(lines.sparkSession)
        load_if_small = when(~is_large, task_load)

        scans, small_lines, small_load = [], [], 0
        while True:
            loads = materialize(lines.groupBy(*node_keys).agg(load))
            n_large, new_small_load, total_load = loads.agg(
                count_if(is_large), zeroifnull(F.sum(load_if_small)), F.sum(task_load)
            ).first()
            if not n_large:
                lines = reduce(DataFrame.unionByName, [*small_lines, lines])
                return scans, SmallNodes(
                    lines, self.by, tokens, self.settings, small_load + new_small_load
                )

            large_nodes = loads.filter(is_large)
            lines_with_load = small_source = lookup_join(
                lines, large_nodes, node_keys, "left"
            )
            sample = sample_large_nodes(lines_with_load)
            if new_small_load and not only_forks:
                if new_small_load <= MATERIALIZE_THRESHOLD * total_load:
                    sample = small_source = materialize_as_table(sample)
                small_lines.append(
                    small_source.filter(col("_load").isNull()).drop("_load")
                )
                sample = sample.filter(is_large)
                small_load = small_load + new_small_load
                new_small_load = 0
            scan = scan_large_nodes(
                lines_with_load,
                sample,
                large_nodes,
                tokens,
                self.settings,
                keep_cols,
                new_small_load,
                only_forks,
            )
            scans.append(scan)
            lines = scan.open_lines

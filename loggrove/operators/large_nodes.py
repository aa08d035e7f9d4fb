"""Build the subtrees of nodes with too many lines for one task, without shuffling the lines.

The votes at a node depend only on its path: they come from the lines that match that path. Votes
at many nodes can therefore be counted in one scan, provided the paths are known in advance. A
draft subtree built from a sample predicts those paths. All lines are then routed through the
draft, and each fork is computed from its full vote counts. The draft is never part of the result.
Where it mispredicts, lines reach a node that was not counted and stay open for the next iteration.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, rand, when

from loggrove.operators import votes
from loggrove.operators.nodes import explode_path_nodes, roll_up_line_counts
from loggrove.operators.routing import route_lines, is_finished
from loggrove.operators.small_nodes import SmallNodes
from loggrove.relational.joins import null_safe_join, lookup_join
from loggrove.session import SUBTREE_BYTES, materialize, materialize_as_table
from loggrove.settings import Settings

MATERIALIZE_THRESHOLD = 0.5
"""Maximum fraction of the lines to materialize during a pass in order to avoid a full rescan."""

_DRAFT_TASK_FRACTION = 0.125


class ScanResult(NamedTuple):
    """The result of one scan.

    Attributes:
        forks: The forks resolved by the scan.
        visited: One row per line and node at which the scan resolved that line's outcome.
        placed: The lines assigned to their final node.
        open_lines: The lines still at an unresolved node.
    """

    forks: DataFrame
    visited: DataFrame
    placed: DataFrame
    open_lines: DataFrame


def sample_large_nodes(lines: DataFrame) -> DataFrame:
    """Sample enough lines per large node for a draft, keeping all lines with a null ``_load``."""
    is_sampled = rand(0) * col("_load") < _get_draft_budget(lines.sparkSession)
    return lines.filter(col("_load").isNull() | is_sampled)


def scan_large_nodes(
    lines: DataFrame,
    sample: DataFrame,
    large_nodes: DataFrame,
    tokens: Column,
    settings: Settings,
    keep_cols: Sequence[str],
    small_load: int,
    only_forks: bool,
) -> ScanResult:
    """Resolve ``large_nodes`` and as many of their descendants as the drafts predict.

    ``large_nodes`` has the tree key, ``path`` and ``_load``. ``lines`` and their ``sample`` are
    assigned to these nodes and carry their node's ``_load``. Sampled lines with a null ``_load``,
    totalling ``small_load`` bytes, belong to small nodes, and only their forks are returned.
    ``only_forks`` indicates that the caller will not read the placed lines.
    """
    by = large_nodes.drop("path", "_load").columns
    line_cols = lines.drop("_load").columns
    subtree_keys = [*by, "_top"]
    loads = settings.fan_out(large_nodes).withColumnsRenamed(
        {"path": "_top", "_load": "load"}
    )
    is_large = col("_load").isNotNull()
    is_draft = col("_top").isNotNull()
    root_cols = {"_top": when(is_large, col("path")), "_top_depth": col("depth")}
    lines = lines.withColumns(root_cols)
    sample = sample.withColumns(root_cols)

    sample_load = (
        small_load + _get_draft_budget(lines.sparkSession) * large_nodes.count()
    )
    sample_forks = materialize(
        SmallNodes(sample, subtree_keys, tokens, settings, sample_load).forks()
    )
    # Tokenize before the fan-out so each message is split once, however many trees it belongs to.
    lines = settings.fan_out(lines.filter(is_large).withColumn("tokens", tokens))
    tokens = col("tokens")
    draft_routed = route_lines(
        lines, sample_forks.filter(is_draft), subtree_keys, tokens, loads
    )
    forks = materialize(_compute_exact_forks(draft_routed, subtree_keys, settings))

    # Lines in mispredicted subtrees are materialized. If they are the majority, materializing the
    # rest along with them is cheaper than another full scan.
    mispredicted = materialize(
        _find_mispredicted_subtrees(forks, subtree_keys, settings)
    )
    mispredicted_fraction = _compute_load_fraction(mispredicted, loads, subtree_keys)
    materialize_all = (
        mispredicted_fraction > 1 - MATERIALIZE_THRESHOLD and not only_forks
    )
    if materialize_all:
        mispredicted = loads.select(*subtree_keys, lit(True).alias("_is_misjudged"))

    # Lines that ended at an unresolved variable node stay open, as they count toward that node.
    is_open = votes.can_fork(settings) & ~col("at_fork")
    output_cols = [*keep_cols, "path", "depth", "is_matched"]
    other_cols = [name for name in line_cols if name not in output_cols]
    routed = (
        route_lines(
            lookup_join(lines, mispredicted, subtree_keys, "left"),
            forks,
            subtree_keys,
            tokens,
            loads,
        )
        .withColumns({"is_matched": is_finished(settings), "_is_open": is_open})
        .withColumns({name: when(is_open, col(name)) for name in other_cols})
        .select(*output_cols, *other_cols, "_top_depth", "_is_open", "_is_misjudged")
    )

    # A correct draft leaves no open lines, so its lines are only rerouted lazily, on demand.
    rerouted = routed.filter(col("_is_misjudged") & lit(mispredicted_fraction > 0))
    rerouted = materialize_as_table(rerouted)
    unmaterialized = routed.filter(
        col("_is_misjudged").isNull() & lit(not materialize_all)
    )
    routed = unmaterialized.unionByName(rerouted)
    reached_nodes = roll_up_line_counts(rerouted, by).select(*by, "path")
    valid_forks = [
        sample_forks.filter(~is_draft),
        null_safe_join(forks, mispredicted, subtree_keys, "left_anti"),
        null_safe_join(forks, reached_nodes, [*by, "path"], "left_semi"),
    ]
    return ScanResult(
        forks=reduce(DataFrame.unionByName, valid_forks)
        .filter((col("n_votes") > 0) | (col("depth") == 0))
        .drop("_top"),
        visited=explode_path_nodes(routed, col("_top_depth")).filter(
            (col("depth") < col("last_depth")) | ~col("_is_open")
        ),
        placed=routed.filter(~col("_is_open")).select(*output_cols),
        open_lines=rerouted.filter(col("_is_open")).select(*line_cols),
    )


def _get_draft_budget(spark: SparkSession) -> int:
    return int(SUBTREE_BYTES.of(spark) * _DRAFT_TASK_FRACTION)


def _compute_load_fraction(
    mispredicted: DataFrame, loads: DataFrame, subtree_keys: Sequence[str]
) -> float:
    fraction = F.sum(when(col("_is_misjudged"), col("load"))) / F.sum("load")
    return (
        null_safe_join(loads, mispredicted, subtree_keys, "left")
        .agg(fraction)
        .first()[0]
        or 0.0
    )


def _compute_exact_forks(
    draft_routed: DataFrame, by: Sequence[str], settings: Settings
) -> DataFrame:
    """Compute the forks along the lines' paths through a draft from their full vote counts.

    Where the draft predicts a variable, the values are mostly ids, so they are bucketed instead of
    shuffled individually. If that makes a fork ambiguous, its node is deferred to the next scan,
    which counts each value separately at its starting nodes.
    """
    root_depth = col("_top_depth")
    is_bucketed = ~votes.stops_at_node() & (col("depth") > root_depth)
    vote_counts = votes.count_bucketed_votes(
        draft_routed, by, settings, is_bucketed, root_depth
    )
    counts = votes.with_line_counts(vote_counts, by)
    summaries = votes.summarize_votes(counts, by, settings).filter(
        votes.is_fork_exact(settings)
    )
    return votes.decide_forks(summaries, by, settings)


def _find_mispredicted_subtrees(
    forks: DataFrame, subtree_keys: Sequence[str], settings: Settings
) -> DataFrame:
    """Return the subtrees that contain a child with no fork yet, or an orphaned fork."""
    children = forks.withColumn("segment", explode("children.segment")).withColumns(
        {"path": concat("path", "segment"), "depth": col("depth") + 1}
    )
    expected = children.filter(votes.can_fork(settings)).select(*subtree_keys, "path")
    resolved = forks.filter(col("path") != col("_top")).select(*subtree_keys, "path")
    path_counts = expected.unionByName(resolved).groupBy(*subtree_keys, "path").count()
    unmatched = path_counts.filter(col("count") == 1)
    return unmatched.select(*subtree_keys, lit(True).alias("_is_misjudged")).distinct()

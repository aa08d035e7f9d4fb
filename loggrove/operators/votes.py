"""Counting votes and deciding forks with aggregates, for nodes of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    forall,
    get,
    greatest,
    least,
    lit,
    pmod,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from loggrove.functions import paths
from loggrove.operators.nodes import explode_path_nodes
from loggrove.relational.joins import lookup_join
from loggrove.session import materialize
from loggrove.settings import Settings, is_frequent, should_keep_values

_BUCKETS_PER_CHILD = 8
_MIN_BUCKET_FRACTION = 1e-9


def add_vote_segments(visited: DataFrame) -> DataFrame:
    """Add the ``segment`` that each line votes for at each node ``along_paths``.

    It is null where the line has already ended.
    """
    return visited.withColumn(
        "segment", paths.vote_segment(col("tokens"), col("depth"))
    )


def can_fork(settings: Settings) -> Column:
    """Whether lines vote at a node: it is neither an end nor at the depth limit."""
    return (col("depth") < settings.column("max_levels")) & ~col("path").endswith(
        paths.END
    )


def stops_at_node() -> Column:
    """Whether a visiting line goes no further than this node."""
    return col("depth") == col("last_depth")


def bucket_values(
    visited: DataFrame, condition: Column, settings: Settings
) -> DataFrame:
    """Where ``condition`` holds, replace the voted segment by the number of its hash bucket.

    A position that holds an id then yields a few dozen counts instead of one per line.
    """
    n_buckets = _BUCKETS_PER_CHILD / greatest(
        settings.column("theta1"), lit(_MIN_BUCKET_FRACTION)
    )
    segment = col("segment")
    bucket = pmod(xxhash64(segment), ceil(n_buckets)).cast("string")
    pooled = when(condition & segment.isNotNull(), bucket).otherwise(segment)
    return visited.withColumn("segment", pooled)


def count_votes(visited: DataFrame, by: Sequence[str], settings: Settings) -> DataFrame:
    """``n_votes`` per node and voted ``segment``; a null segment counts lines without a vote."""
    takes_votes = can_fork(settings)
    return (
        visited.filter(takes_votes | (col("depth") == 0))
        .groupBy(
            *by, "path", "depth", when(takes_votes, col("segment")).alias("segment")
        )
        .agg(count("*").alias("n_votes"))
    )


def count_bucketed_votes(
    placed: DataFrame,
    by: Sequence[str],
    settings: Settings,
    is_pooled: Column,
    from_depth: Column | int = 0,
) -> DataFrame:
    """Like ``count_votes``, at all nodes on the ways of ``placed`` lines from ``from_depth`` on.

    A line's path already says what it voted for at every literal and at its end. So it casts a
    vote only before a variable and where it stops, and ``is_pooled`` applies to those. All other
    votes are added up from the number of lines that stop at each node.
    """
    node = [*by, "path", "depth"]
    depth = col("depth")
    segment = col("segment")
    visited = explode_path_nodes(
        placed.withColumn("_steps", split("path", "/")), from_depth
    )
    is_untold = stops_at_node() | (get("_steps", depth + 1) == paths.VARIABLE[1:])
    told_from = when(stops_at_node(), from_depth).otherwise(depth).alias("_told_from")
    counted = (
        bucket_values(add_vote_segments(visited.filter(is_untold)), is_pooled, settings)
        .groupBy(*node, when(can_fork(settings), segment).alias("segment"), told_from)
        .count()
    )
    step = paths.last_segment(paths.ancestor_path(col("last_path"), depth + 1))
    is_counted = can_fork(settings) | (depth == 0)
    return (
        explode_path_nodes(counted, col("_told_from"))
        .filter(when(stops_at_node(), is_counted).otherwise(step != paths.VARIABLE))
        .groupBy(*node, when(stops_at_node(), segment).otherwise(step).alias("segment"))
        .agg(F.sum("count").alias("n_votes"))
    )


def with_line_counts(votes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each node's ``line_count`` to its counted votes.

    A node can have a different value on every line. Its total is therefore joined on, where a
    window would gather all of them in one task.
    """
    votes, node = materialize(votes), [*by, "path"]
    return lookup_join(
        votes, votes.groupBy(*node).agg(F.sum("n_votes").alias("line_count")), node
    )


def with_path_frequencies(votes: DataFrame, settings: Settings) -> DataFrame:
    """Add each value's share ``pf`` of its node's ``line_count``, and ``is_frequent``.

    A variable also counts the lines that ended in it, so the shares below one can sum to less
    than 1.
    """
    n_votes = col("n_votes")
    line_count = col("line_count")
    frequent = is_frequent(n_votes, line_count, settings.column("theta1"))
    return votes.withColumns(
        {
            "pf": n_votes / line_count,
            "is_frequent": frequent & col("segment").isNotNull(),
        }
    )


def summarize_votes(
    votes: DataFrame, by: Sequence[str], settings: Settings
) -> DataFrame:
    """One row per node: its vote totals, its few ``frequent`` values, and the two masses."""

    def votes_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n_votes")).otherwise(0))

    value = struct("segment", col("n_votes").alias("line_count"))
    all_votes = votes_where(col("segment").isNotNull())
    frequent_votes = votes_where(col("is_frequent"))
    frequencies = with_path_frequencies(votes, settings)
    return frequencies.groupBy(*by, "path", "depth", "line_count").agg(
        all_votes.alias("n_votes"),
        votes_where(col("segment") == paths.END).alias("n_end_votes"),
        count_if(col("segment") != paths.END).alias("n_values"),
        collect_list(when(col("is_frequent"), value)).alias("frequent"),
        (frequent_votes / col("line_count")).alias("frequent_mass"),
        ((all_votes - frequent_votes) / col("line_count")).alias("rare_mass"),
    )


def is_fork_exact(settings: Settings) -> Column:
    """Whether a summary of partly pooled votes gives the fork that the exact votes would give.

    A frequent value makes its bucket frequent, so pooling can only raise the frequent mass. The
    fork is certain if no bucket is frequent, or if even the raised mass calls for a variable.
    """
    no_buckets = forall("frequent", lambda value: value.segment.startswith("/"))
    lower_threshold = least(settings.column("theta2"), settings.column("theta3"))
    return no_buckets | (col("frequent_mass") <= lower_threshold)


def should_merge_to_variable(settings: Settings) -> Column:
    """Whether the votes in a summary are merged into one variable child."""
    theta2 = settings.column("theta2")
    theta3 = settings.column("theta3")
    keeps = should_keep_values(size("frequent"), col("frequent_mass"), theta2, theta3)
    return ~keeps & (col("n_votes") > 0)


def decide_forks(
    summaries: DataFrame, by: Sequence[str], settings: Settings
) -> DataFrame:
    """Give each node its frequent values as children, or one variable that takes all voters."""
    variable = struct(
        lit(paths.VARIABLE).alias("segment"), col("n_votes").alias("line_count")
    )
    children = when(should_merge_to_variable(settings), array(variable)).otherwise(
        col("frequent")
    )
    return summaries.select(
        *by, "path", "depth", "line_count", "n_votes", children.alias("children")
    )

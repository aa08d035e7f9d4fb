"""Match new log lines against previously learned trees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, get, lit, when

from loggrove.functions import paths
from loggrove.operators.learning import TreeLearner
from loggrove.operators.nodes import collect_children
from loggrove.operators.routing import route_lines, is_finished

MATCHED = "matched"
MISMATCH = "mismatch"
NO_TREE = "no_tree"


def match_lines(
    docs: DataFrame,
    nodes: DataFrame,
    learner: TreeLearner,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Route each line of a batch or stream through its tree in ``nodes``, built by ``learner``.

    Returns the learner's ``by`` columns, the ``keep_cols`` columns, and:

    * ``status``: ``matched``, ``mismatch``, or ``no_tree`` if there is no tree for the line;
    * ``path`` and ``depth``: the last node reached, or null if there is no tree;
    * ``fail_depth`` and ``fail_token``: for a mismatch, the token that matched no child.
    """
    by = learner.by
    lines = learner.at_roots(docs, keep_cols)
    if not by:
        # Use the root as a synthetic join key for a single tree, as the join needs one to partition on.
        root_key = {"_root": paths.ancestor_path(col("path"), lit(0))}
        by = list(root_key)
        lines = lines.withColumns(root_key)
        nodes = nodes.withColumns(root_key)
    if lines.isStreaming:
        # A stream cannot be counted up front, so assume the same key skew as in the training data.
        loads = nodes.filter(col("depth") == 0).select(
            *by, col("line_count").alias("load")
        )
    else:
        loads = lines.groupBy(*by).agg(count("*").alias("load"))
    routed = route_lines(
        lines, collect_children(nodes, by), by, learner.tokenizer.tokens(), loads
    )

    depth = col("depth")
    is_matched = is_finished(learner.settings)
    has_tree = is_matched | col("at_fork") | (depth > 0)
    is_mismatch = has_tree & ~is_matched
    fail_token = coalesce(get("tokens", depth), lit(paths.END_TOKEN))
    return routed.select(
        *dict.fromkeys([*learner.by, *keep_cols]),
        when(is_matched, MATCHED)
        .when(has_tree, MISMATCH)
        .otherwise(NO_TREE)
        .alias("status"),
        when(has_tree, col("path")).alias("path"),
        when(has_tree, depth).alias("depth"),
        when(is_mismatch, depth + 1).alias("fail_depth"),
        when(is_mismatch, fail_token).alias("fail_token"),
    )

"""Route log lines through trees whose forks are already decided.

Each tree is packed into a single row, a *page*, in which every node stores the array index of its
first child. One join attaches the page to each line, so traversal is a chain of array lookups in
generated code. Trees too large for one row are split into bands of levels, with one join per band.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_repeat,
    array_size,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    explode_outer,
    flatten,
    floor,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from loggrove.functions import paths
from loggrove.relational.joins import HotKeys, null_safe_join, estimate_table_bytes
from loggrove.session import BROADCAST_BYTES, PAGE_BYTES, materialize
from loggrove.settings import Settings

_ALL_LEVELS = 1 << 30


def route_lines(
    lines: DataFrame,
    forks: DataFrame,
    by: Sequence[str],
    tokens: Column,
    tree_loads: DataFrame,
) -> DataFrame:
    """Route each line from the top of its tree to the deepest node reachable through ``forks``.

    A variable has no siblings, so traversal never backtracks. The result includes ``tokens``, the
    ``path`` and ``depth`` reached, and ``at_fork``, which is true if that node has a fork.

    Small forests are broadcast to avoid shuffling the lines. ``tree_loads`` holds the relative
    ``load`` of each tree. It is read only for larger forests, to salt their hot keys.
    """
    spark = lines.sparkSession
    segments = sort_array(col("children.segment")).alias("segments")
    forks = materialize(forks.select(*by, "path", "depth", segments))

    page_height = _ALL_LEVELS
    total_bytes, max_page_bytes, min_depth, max_depth = _measure_pages(
        forks, by, page_height
    )
    while page_height > 1 and max_page_bytes > PAGE_BYTES.of(spark):
        page_height = max(1, min(page_height, max_depth + 1) // 2)
        max_page_bytes = _measure_pages(forks, by, page_height)[1]
    pages = _pack_pages(forks, by, page_height)
    if lines.isStreaming or page_height <= max_depth:
        pages = materialize(pages)

    hot_keys = HotKeys(tree_loads) if total_bytes > BROADCAST_BYTES.of(spark) else None
    lines = lines.withColumn("at_fork", lit(False))
    n_steps = min(page_height, max_depth + 1 - min_depth)
    for band in range(min_depth // page_height, max_depth // page_height + 1):
        band_pages = pages.filter(floor(col("_node.depth") / page_height) == band)
        if hot_keys:
            joined_df = hot_keys.join(lines, band_pages, [*by, "path"], "left")
        else:
            joined_df = null_safe_join(
                lines, broadcast(band_pages), [*by, "path"], "left"
            )
        lines = _traverse_pages(joined_df.withColumn("tokens", tokens), n_steps)
        tokens = col("tokens")
    return lines


def is_finished(settings: Settings) -> Column:
    """Return whether a routed line is done voting: it has ended or reached the depth limit."""
    return (size("tokens") < col("depth")) | (
        col("depth") >= settings.column("max_levels")
    )


def _page_key(page_height: int) -> Column:
    depth = col("depth")
    return paths.ancestor_path(col("path"), depth - depth % page_height).alias("page")


def _measure_pages(forks: DataFrame, by: Sequence[str], page_height: int) -> list[int]:
    """Return the total and maximum page size in bytes, and the minimum and maximum fork depth."""
    # A page stores the full path of every child, which is about as large as the child's fork row.
    page_stats = (
        forks.withColumn("child", explode_outer("segments"))
        .groupBy(*by, _page_key(page_height))
        .agg(
            estimate_table_bytes(forks).alias("size"),
            F.min("depth").alias("top"),
            F.max("depth").alias("bottom"),
        )
    )
    summary = page_stats.agg(
        F.sum("size"), F.max("size"), F.min("top"), F.max("bottom")
    ).first()
    return [value or 0 for value in summary]


def _pack_pages(forks: DataFrame, by: Sequence[str], page_height: int) -> DataFrame:
    """Build one row per page: its root ``path`` and ``_node``, and descendants in ``_children``.

    Children are sorted by depth and path. This keeps siblings contiguous and in parent order, so a
    running count of children gives the index of each node's first child.
    """
    page_keys = [*by, "page"]
    is_child = col("segment") != ""
    page_nodes = (
        forks.withColumn("page", _page_key(page_height))
        .repartition(*page_keys)
        .withColumn("segment", explode(array_append("segments", "")))
        .groupBy(
            *page_keys,
            (col("depth") + is_child.cast("int")).alias("depth"),
            concat("path", "segment").alias("path"),
        )
        .agg(
            F.max(when(~is_child, col("segments"))).alias("segments"),
            bool_or(is_child).alias("is_child"),
        )
    )
    n_children = zeroifnull(array_size("segments"))
    parent_window = Window.partitionBy(*page_keys).orderBy(
        "depth", concat("path", lit("/"))
    )
    first_child = (F.sum(n_children).over(parent_window) - n_children).cast("int")

    # A choice segment expands to one entry per token, and ``targets`` maps each entry to its child.
    votes = transform("segments", paths.accepted_vote_segments)
    targets = flatten(
        transform(votes, lambda accepted, i: array_repeat(i + 1, size(accepted)))
    )
    has_choice = exists("segments", lambda segment: segment.startswith(paths.CHOICE))
    node = struct(
        "depth",
        "path",
        when(has_choice, flatten(votes)).otherwise(col("segments")).alias("segments"),
        when(has_choice, targets).alias("targets"),
        "first_child",
    )
    return (
        page_nodes.withColumn("first_child", first_child)
        .withColumn("node", node)
        .groupBy(*page_keys)
        .agg(
            F.min("node").alias("_node"),
            sort_array(collect_list(when(col("is_child"), col("node")))).alias(
                "_children"
            ),
        )
        .select(*by, "_node.path", "_node", "_children")
    )


def _traverse_pages(df: DataFrame, n_steps: int) -> DataFrame:
    """Descend up to ``n_steps`` levels in each line's page. Lines without a page are unchanged."""
    node, tokens = col("_node"), col("tokens")
    child_position = (
        when(node.segments.isNull() | (size(tokens) < node.depth), 0)
        .when(get(node.segments, 0) == paths.VARIABLE, 1)
        .otherwise(
            array_position(node.segments, paths.vote_segment(tokens, node.depth))
        )
    )
    entry = col("_child_no").cast("int")
    child = get(
        "_children",
        node.first_child + coalesce(get(node.targets, entry - 1), entry) - 1,
    )
    next_node = when(col("_child_no") > 0, child).otherwise(node)

    # Spark codegen starts a new method at every generator. Without one per step, the traversal
    # would be a single method too large for the JVM to JIT-compile, and many times slower.
    step = explode(array(child_position))
    for _ in range(n_steps):
        df = df.withColumn("_child_no", step).withColumn("_node", next_node)

    # A final generator keeps downstream expressions from being collapsed into the traversal. If one
    # of them lacked codegen support, the whole page would be copied into each of its input rows.
    df = df.withColumn("_node", explode(array(node)))
    updated_columns = {
        "path": coalesce(node.path, "path"),
        "depth": coalesce(node.depth, "depth"),
        "at_fork": when(node.isNull(), col("at_fork")).otherwise(
            node.segments.isNotNull()
        ),
    }
    return df.withColumns(updated_columns).drop("_node", "_children", "_child_no")

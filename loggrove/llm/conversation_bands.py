"""Represent conversations as rows of turn digests, each limited to one *band* (range) of depths.

An agent log can be a single conversation with millions of turns, so each conversation is split into
one *segment* per band. After the first band, a segment starts with an *anchor*: a synthetic turn
without text that represents all earlier turns. Segments that share an anchor therefore form the
subtree under one trie node, and all bands can be processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    desc,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from loggrove.relational.joins import lookup_join
from loggrove.relational.sequences import OrderedGroups
from loggrove.session import materialize_as_table

DIGEST_BYTES = 16

_SEGMENT_KEY = ["conv_id", "band"]
_SUBTREE_TOTAL_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
# The number of hex digits of a hash that always fit in a signed 64-bit integer.
_LANE_DIGITS = 15


def split_into_bands(
    turns: DataFrame, conversations: DataFrame | None, band_turns: int
) -> DataFrame:
    """Split conversations into segments, each an unexpanded trie node with a single member.

    ``ends`` holds the conversation id if the segment contains its last turn. A conversation that
    exactly fills its last band gets an empty segment in the next one, so that an anchor has the
    same members and the same ``conv_id`` as the node it represents.
    """
    turn_digests = materialize_as_table(_build_turn_digests(turns, conversations))
    n_turns = col("n_turns")
    turn_counts = turn_digests.groupBy("conv_id").agg(count("digest").alias("n_turns"))
    long_convs = turn_counts.filter(n_turns >= band_turns)
    single_band_cols = {"band": lit(0).cast("long"), "is_last": lit(True)}
    if long_convs.isEmpty():
        return _group_into_segments(turn_digests.withColumns(single_band_cols))

    def get_band_index(n_preceding_turns: Column) -> Column:
        return call_function("div", n_preceding_turns, lit(band_turns))

    turns_with_counts = lookup_join(turn_digests, long_convs, ["conv_id"], "left")
    numbered_turns = (
        OrderedGroups.of(
            turns_with_counts.dropna(subset=["n_turns", "digest"]),
            ["conv_id"],
            ["turn", "digest"],
        )
        .with_running_sum("place", lit(1))
        .rows()
        .withColumn("band", get_band_index(col("place") - 1))
        .withColumn("is_last", col("place") == n_turns)
    )
    last_bands = long_convs.select("conv_id", get_band_index(n_turns).alias("band"))
    segments = materialize_as_table(
        _group_into_segments(
            numbered_turns.unionByName(last_bands, allowMissingColumns=True)
        )
    )
    return _group_into_segments(
        turns_with_counts.filter(n_turns.isNull()).withColumns(single_band_cols)
    ).unionByName(_with_anchor_hashes(segments))


def with_subtree_totals(segments: DataFrame, anchors: DataFrame) -> DataFrame:
    """Add the subtree totals of all deeper bands to the segments that reach a band boundary.

    ``anchors`` holds the anchor nodes, each with the totals of its own band. These are attributed
    to the anchor's smallest ``conv_id`` and propagated through that conversation's earlier
    segments, so every ancestor node counts them exactly once.
    """
    bottom_up_window = Window.partitionBy("conv_id").orderBy(desc("band"))
    has_children = col("n_children") > 0
    # The preceding band counted the anchor's node as a leaf, even if it has children.
    n_false_leaves = has_children.cast("long")
    subtree_totals = (
        segments.filter(col("band") > 0)
        .select(*_SEGMENT_KEY)
        .join(
            anchors.filter(has_children).select(*_SEGMENT_KEY, *_SUBTREE_TOTAL_COLUMNS),
            _SEGMENT_KEY,
            "left",
        )
        .fillna(0)
        .withColumn(
            "n_leaves",
            F.sum(col("n_leaves") - n_false_leaves).over(bottom_up_window)
            + n_false_leaves,
        )
        .withColumn("saved_tokens", F.sum("saved_tokens").over(bottom_up_window))
        .withColumn("band", col("band") - 1)
    )
    return (
        segments.drop(*_SUBTREE_TOTAL_COLUMNS)
        .join(subtree_totals, _SEGMENT_KEY, "left")
        .fillna(0, _SUBTREE_TOTAL_COLUMNS)
    )


def _build_turn_digests(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return each turn's ``digest`` and ``length``, plus a placeholder row per listed conversation."""
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    # Prefix the role with its length so that the boundary between role and text is unambiguous.
    digest = _compute_digest(length(role), role, text).alias("digest")
    turn_digests = turns.select("conv_id", "turn", digest, length(text).alias("length"))
    if conversations is not None:
        turn_digests = turn_digests.unionByName(
            conversations.select("conv_id"), allowMissingColumns=True
        )
    return turn_digests.withColumn("conv_id", col("conv_id").cast("long")).dropna(
        subset="conv_id"
    )


def _group_into_segments(turn_digests: DataFrame) -> DataFrame:
    turn_struct = when(col("digest").isNotNull(), struct("turn", "digest", "length"))
    zero = lit(0).cast("long")
    return (
        turn_digests.groupBy(*_SEGMENT_KEY)
        .agg(
            sort_array(collect_list(turn_struct)).alias("steps"),
            F.max("is_last").alias("is_last"),
        )
        .select(
            *_SEGMENT_KEY,
            unhex(concat_ws("", transform("steps.digest", F.hex))).alias("turns"),
            col("steps.length").alias("lengths"),
            col("conv_id").alias("first_end"),
            when(col("is_last"), col("conv_id").cast("string"))
            .otherwise("")
            .alias("ends"),
            (zero + 1).alias("n_convs"),
            *(zero.alias(name) for name in _SUBTREE_TOTAL_COLUMNS),
        )
    )


def _with_anchor_hashes(segments: DataFrame) -> DataFrame:
    """Prepend an anchor derived from the XOR of earlier segment hashes. Only hashes are windowed."""
    preceding_window = Window.partitionBy("conv_id").orderBy("band")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    lanes = (
        substring("hash", 1 + lane * _LANE_DIGITS, _LANE_DIGITS) for lane in range(3)
    )
    prefix_xors = (
        bit_xor(conv(lane, 16, 10).cast("long")).over(preceding_window)
        for lane in lanes
    )
    anchors = (
        segments.select(
            *_SEGMENT_KEY,
            sha2(concat_ws(":", "band", F.hex("turns")), 256).alias("hash"),
        )
        .select(
            *_SEGMENT_KEY, _compute_digest(col("band"), *prefix_xors).alias("anchor")
        )
        .filter(col("band") > 0)
    )
    anchor = col("anchor")
    lengths = col("lengths")
    anchored_cols = {
        "turns": coalesce(concat(anchor, "turns"), "turns"),
        "lengths": when(anchor.isNull(), lengths).otherwise(array_prepend(lengths, 0)),
    }
    return (
        segments.join(anchors, _SEGMENT_KEY, "left")
        .withColumns(anchored_cols)
        .drop("anchor")
    )


def _compute_digest(*parts: Column) -> Column:
    return substring(unhex(sha2(concat_ws(":", *parts), 256)), 1, DIGEST_BYTES)

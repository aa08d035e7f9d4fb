"""Exact Jaccard self-joins with prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008).

The items of each set are sorted by ascending frequency. Two sets can only be similar if their
prefixes overlap, so frequent items, which would otherwise pair every set, generate no candidates.
Identical sets are deduplicated up front and compared only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from loggrove.relational.components import connected_components
from loggrove.relational.joins import lookup_join, salted_join
from loggrove.session import materialize, get_shuffle_partitions

_OWNERS_PER_BLOCK = 128


def find_similar_pairs(memberships: DataFrame, threshold: float) -> DataFrame:
    """Return owner pairs ``a`` < ``b`` with ``similarity`` >= threshold, along with ``n_shared``.

    ``memberships`` has the columns ``owner`` and ``item``; duplicate rows are ignored. To limit
    skew, each set's owners are split into blocks, and block pairs are repartitioned before they
    are exploded.
    """
    owners, sets = _deduplicate_sets(memberships)
    postings = _build_prefix_postings(sets, threshold)
    set_a, set_b = col("set_a"), col("set_b")
    candidates = _generate_candidates(postings, postings, threshold).filter(
        set_a < set_b
    )
    self_pairs = sets.filter(col("n_owners") > 1).select(
        col("set").alias("set_a"),
        col("set").alias("set_b"),
        size("items").cast("long").alias("n_shared"),
        lit(1.0).alias("similarity"),
    )
    pairs = materialize(
        _verify_candidates(candidates, sets, threshold).unionByName(self_pairs)
    )

    block_counts = sets.select(
        "set", ceil(col("n_owners") / _OWNERS_PER_BLOCK).alias("n_blocks")
    )
    blocks = materialize(
        lookup_join(owners, block_counts, ["set"])
        .groupBy("set", pmod(xxhash64("owner"), "n_blocks").alias("block"))
        .agg(collect_list("owner").alias("owners"))
    )
    n_partitions = get_shuffle_partitions(memberships.sparkSession)
    for side, block_keys in (("a", ["block_a"]), ("b", ["block_a", "block_b"])):
        side_blocks = blocks.toDF(f"set_{side}", f"block_{side}", f"owners_{side}")
        pairs = lookup_join(pairs, side_blocks, [f"set_{side}"])
        pairs = pairs.repartition(n_partitions, set_a, set_b, *block_keys)
    return (
        pairs.withColumn("a", explode("owners_a"))
        .withColumn("b", explode("owners_b"))
        .filter((set_a != set_b) | (col("a") < col("b")))
        .select(
            least("a", "b").alias("a"),
            greatest("a", "b").alias("b"),
            "n_shared",
            "similarity",
        )
    )


def cluster_similar_sets(memberships: DataFrame, threshold: float) -> DataFrame:
    """Assign each ``owner`` an opaque ``group`` ID: its connected component by similarity.

    Most edges within a component are redundant. Sets that share an item are first compared with
    one pivot set for that item; two sets that are both similar to the pivot are not compared.
    """
    owners, sets = _deduplicate_sets(memberships)
    postings = _build_prefix_postings(sets, threshold)
    pivot_sort_key = struct(col("n_from_here") / col("size"), "set")
    pivots = postings.groupBy("item").agg(F.max(pivot_sort_key)["set"].alias("pivot"))
    postings = lookup_join(postings, pivots, ["item"])
    non_pivots = postings.filter(col("set") != col("pivot"))
    pivot_edges = non_pivots.select("set", "pivot").toDF("set_a", "set_b")
    pivot_edges = materialize(_verify_candidates(pivot_edges, sets, threshold)).select(
        "set_a", "set_b"
    )

    unmatched = non_pivots.join(
        pivot_edges.toDF("set", "pivot"), ["set", "pivot"], "left_anti"
    )
    candidates = (
        _generate_candidates(postings, unmatched, threshold)
        .filter(col("set_a") != col("set_b"))
        .select(
            least("set_a", "set_b").alias("set_a"),
            greatest("set_a", "set_b").alias("set_b"),
        )
    )
    edges = pivot_edges.union(
        _verify_candidates(candidates, sets, threshold).select("set_a", "set_b")
    )

    components = connected_components(edges.toDF("a", "b"))
    return lookup_join(
        owners, components.toDF("set", "component"), ["set"], "left"
    ).select("owner", coalesce("component", "set").alias("group"))


def _deduplicate_sets(memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each owner's set hash, and the distinct sets with ``items`` sorted rarest first."""
    memberships = materialize(memberships.select("owner", "item").distinct())
    item_counts = memberships.groupBy("item").agg(count("*").alias("n_holders"))
    owner_sets = materialize(
        lookup_join(memberships, item_counts, ["item"])
        .groupBy("owner")
        .agg(
            sort_array(collect_list(struct("n_holders", "item")))["item"].alias("items")
        )
        .withColumn("set", sha2(to_json("items"), 256))
    )
    sets = owner_sets.groupBy("set").agg(
        first("items").alias("items"), count("*").alias("n_owners")
    )
    return owner_sets.select("owner", "set"), materialize(sets)


def _build_prefix_postings(sets: DataFrame, threshold: float) -> DataFrame:
    """Index each set's prefix: the items that could be its first overlap with a similar set."""
    return (
        sets.select(
            "set", size("items").alias("size"), posexplode("items").alias("at", "item")
        )
        .select("item", "set", "size", (col("size") - col("at")).alias("n_from_here"))
        .filter(col("n_from_here") / col("size") >= threshold)
    )


def _jaccard(n_shared: Column, size_a: Column, size_b: Column) -> Column:
    return n_shared / (size_a + size_b - n_shared)


def _generate_candidates(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Pair sets that share an item and could be similar if all remaining items also matched."""
    sides = [
        postings.select("item", "set", "size", "n_from_here").toDF(
            "item", f"set_{side}", f"size_{side}", f"rest_{side}"
        )
        for postings, side in ((left, "a"), (right, "b"))
    ]
    upper_bound = _jaccard(least("rest_a", "rest_b"), col("size_a"), col("size_b"))
    return (
        salted_join(*sides, ["item"])
        .filter(upper_bound >= threshold)
        .select("set_a", "set_b")
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    pairs = materialize(candidates.distinct())
    for side in "ab":
        items = sets.select("set", "items").toDF(f"set_{side}", f"items_{side}")
        pairs = lookup_join(pairs, items, [f"set_{side}"])
    similarity = _jaccard(col("n_shared"), size("items_a"), size("items_b"))
    return (
        pairs.withColumn(
            "n_shared", size(array_intersect("items_a", "items_b")).cast("long")
        )
        .select("set_a", "set_b", "n_shared", similarity.alias("similarity"))
        .filter(col("similarity") >= threshold)
    )

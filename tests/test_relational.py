from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from loggrove.relational.components import connected_components
from loggrove.relational.joins import lookup_join, salted_join
from loggrove.relational.sequences import (
    OrderedGroups,
    sample_per_group,
    top_k_per_group,
)
from loggrove.relational.similarity import find_similar_pairs, cluster_similar_sets
from loggrove.session import SEQUENCE_ROWS, get_checkpoint_root, session_conf
from loggrove.sources.tables import glob_paths
from tests.helpers import create_df, get_query_plan, rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def list_checkpoint_dirs(spark) -> set[str]:
    return set(glob_paths(spark, f"{get_checkpoint_root(spark)}/*"))


def create_skewed_df(spark, n_rows: int):
    """Create a DataFrame where half the rows have a null key and other keys have ten rows each."""
    return spark.range(n_rows).selectExpr(
        "id", "if(id % 2 = 0, NULL, id DIV 20) AS key"
    )


def collect_components(assignments: list[tuple]) -> set[frozenset]:
    members = defaultdict(set)
    for member, label in assignments:
        members[label].add(member)
    return set(map(frozenset, members.values()))


def reference_connected_components(vertices, edges) -> set[frozenset]:
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return set(components.values())


def test_lookup_join_is_null_safe_and_respects_broadcast_threshold(spark, limits):
    lookup_df = create_df(
        spark, [(None, "none"), (1, "one"), (99, "unused")], "key bigint, name string"
    )
    joined = lookup_join(create_skewed_df(spark, 100), lookup_df, ["key"], "left")
    assert Counter(rows(joined, "name")) == {("none",): 50, ("one",): 10, (None,): 40}
    assert ("SortMergeJoin" in get_query_plan(joined)) == (limits == "tight")


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = create_skewed_df(spark, 20_000)
    with session_conf(spark, NO_COALESCE_CONF):
        joined = salted_join(skewed_df, skewed_df.select("key").distinct(), ["key"])
        partition_sizes = Counter(rows(joined.select(spark_partition_id())))
    assert partition_sizes.total() == 20_000
    assert max(partition_sizes.values()) < 8000


def test_ordered_groups_match_native_window_functions(spark, limits):
    result = (
        OrderedGroups.of(create_skewed_df(spark, 400), ["key"], ["id"])
        .with_neighbours(["id"], before=2, after=1)
        .with_running_sum("total", col("id"))
        .with_running_max("mark", when(col("id") % 150 == 4, col("id")))
        .rows()
    )
    expected = spark.sql(
        """
        SELECT id, lag(id, 2) OVER w a, lag(id) OVER w b, lead(id) OVER w c, sum(id) OVER w d,
               max(if(id % 150 = 4, id, NULL)) OVER w e
        FROM {source} WINDOW w AS (PARTITION BY key ORDER BY id)
        """,
        source=create_skewed_df(spark, 400),
    )
    running_cols = "total", "mark"
    actual = result.selectExpr(
        "id", "before_2.id a", "before_1.id b", "after_1.id c", *running_cols
    )
    assert rows(actual) == rows(expected)


def test_with_neighbours_supports_offsets_larger_than_chunk_size(spark):
    with session_conf(spark, {SEQUENCE_ROWS.key: 3}):
        sequences = OrderedGroups.of(spark.range(20), [], ["id"])
    assert sequences.short.isEmpty()
    result = sequences.with_neighbours(["id"], before=4).rows()
    assert rows(result.selectExpr("id", "before_4.id far")) == [
        (n, n - 4 if n >= 4 else None) for n in range(20)
    ]


def test_top_k_applies_limit_before_shuffle(spark):
    top_df = top_k_per_group(
        create_skewed_df(spark, 40), ["key"], [desc("id")], 1, "rank"
    )
    assert rows(top_df, "key", "id") == [(None, 38), (0, 19), (1, 39)]
    assert get_query_plan(top_df).count(") WindowGroupLimit") == 2


def test_samples_are_uniform_complete_and_deterministic(spark):
    source = create_skewed_df(spark, 20_000)
    sampled = rows(
        sample_per_group(source, ["key"], "id", 400, seed=1), "id", "key", "group_size"
    )
    hot_key_rows = [row for row in sampled if row[1] is None]
    assert (len(hot_key_rows), len(sampled)) == (400, 10_400)
    assert {size for _, _, size in hot_key_rows} == {10_000}
    assert 160 < sum(row_id < 10_000 for row_id, _, _ in hot_key_rows) < 240

    same_seed_df = sample_per_group(source.repartition(7), ["key"], "id", 400, seed=1)
    other_seed_df = sample_per_group(source, ["key"], "id", 400, seed=2)
    assert (
        rows(same_seed_df, "id", "key", "group_size")
        == sampled
        != rows(other_seed_df, "id", "key", "group_size")
    )


@pytest.mark.parametrize(("limit", "is_copied"), [(100, False), (99, True)])
def test_rows_are_checkpointed_only_if_source_group_exceeds_limit(
    spark, limit, is_copied
):
    source = create_skewed_df(spark, 200)
    dirs_before = list_checkpoint_dirs(spark)
    with session_conf(spark, {SEQUENCE_ROWS.key: limit}):
        numbered = OrderedGroups.of(source, ["key"], ["id"], source).with_running_sum(
            "n", lit(1)
        )
    assert rows(numbered.rows().filter("key IS NULL"), "n") == [
        (n,) for n in range(1, 101)
    ]
    assert bool(list_checkpoint_dirs(spark) - dirs_before) == is_copied


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(200, n) for n in range(201, 230)]
        + [(7, 7)]
    )
    dirs_before = list_checkpoint_dirs(spark)
    result = connected_components(create_df(spark, edges, "a int, b int"))
    assert len(list_checkpoint_dirs(spark) - dirs_before) == 2
    assert collect_components(rows(result)) == reference_connected_components(
        itertools.chain(*edges), edges
    )


@pytest.mark.parametrize("threshold", [0.4, 0.5])
def test_similarity_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(6)
    sets = {
        n: {"common", *rng.sample("abcdefghijklmnopqrstuvwx", n % 7)} for n in range(70)
    }
    memberships = [
        (set_id, item) for set_id, items in sets.items() for item in items
    ] * 2
    memberships_df = create_df(spark, memberships, "owner int, item string")
    expected = [
        (a, b, len(sets[a] & sets[b]), similarity)
        for a, b in itertools.combinations(sets, 2)
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]
    assert rows(find_similar_pairs(memberships_df, threshold)) == expected
    clusters = collect_components(rows(cluster_similar_sets(memberships_df, threshold)))
    assert clusters == reference_connected_components(
        sets, [pair[:2] for pair in expected]
    )


def test_pairs_of_identical_sets_are_evenly_partitioned(spark):
    memberships_df = create_df(
        spark, itertools.product(range(3000), "abc"), "owner int, item string"
    )
    sizes = rows(
        find_similar_pairs(memberships_df, 0.5).groupBy(spark_partition_id()).count(),
        "count",
    )
    assert sum(size for (size,) in sizes) == 3000 * 2999 // 2
    assert len(sizes) == 4 and sizes[-1][0] < 1.5 * sizes[0][0]

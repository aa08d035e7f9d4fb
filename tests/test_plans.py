"""Check catalog queries against their reference SQL, where available, and verify query plans."""

from __future__ import annotations

import pytest

from loggrove.analysis import expected_sql as analysis_sql
from loggrove.analysis.decisions import find_dropped_lines
from loggrove.analysis.evaluation import compute_grouping_accuracy
from loggrove.catalog import QUERIES
from loggrove.dataset import PER_APP_LEARNER
from loggrove.jobs import expected_sql as jobs_sql
from loggrove.operators.parsing import parse_lines
from loggrove.session import (
    BROADCAST_BYTES,
    PAGE_BYTES,
    SEQUENCE_ROWS,
    SUBTREE_BYTES,
    session_conf,
)
from loggrove.streaming import expected_sql as streaming_sql
from tests.helpers import (
    assert_results_equal,
    create_docs_df,
    create_df,
    get_query_plan,
    sql,
    capture_materialized_dfs,
)


def get_expected_sql(name: str) -> str | None:
    return (vars(analysis_sql) | vars(jobs_sql) | vars(streaming_sql)).get(name.upper())


@pytest.mark.parametrize("name", [name for name in QUERIES if get_expected_sql(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    expected = sql(data_dir, get_expected_sql(name))
    assert len(expected) > 0
    assert_results_equal(result, expected)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in get_query_plan(result)


@pytest.mark.parametrize(
    ("name", "conf"),
    [
        ("parse_logs", {SUBTREE_BYTES.key: 400_000}),
        ("threshold_sweep", {SUBTREE_BYTES.key: 3_000_000}),
        ("identify_line_sources", {BROADCAST_BYTES.key: 0}),
        ("path_frequency", {SUBTREE_BYTES.key: 100_000}),
        ("assemble_multiline_events", {SEQUENCE_ROWS.key: 700}),
        ("node_numbering", {SEQUENCE_ROWS.key: 120}),
        ("stream_node_counts", {BROADCAST_BYTES.key: 0, PAGE_BYTES.key: 9000}),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_result_is_unchanged_when_skewed_groups_are_split(spark, data_dir, name, conf):
    with session_conf(spark, conf):
        assert_results_equal(
            QUERIES[name](spark, data_dir), sql(data_dir, get_expected_sql(name))
        )


def test_field_match_pushes_down_filter_and_prunes_nested_fields(spark, small_dir):
    plan = get_query_plan(QUERIES["field_match_filter"](spark, small_dir))
    assert "EqualTo(kubernetes.pod.uid," in plan
    assert "kubernetes:struct<pod:struct<uid:string>>" in plan


def test_index_pattern_prunes_partitions(spark, small_dir):
    plan = get_query_plan(QUERIES["index_pattern_scan"](spark, small_dir))
    filters = next(
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    )
    assert "StartsWith(index_name" in filters


def test_learning_small_trees_shuffles_once_and_reads_two_fields(spark, small_dir):
    plan = get_query_plan(QUERIES["parser_tree_per_source"](spark, small_dir))
    assert plan.count(") Exchange") == 1
    assert (
        "ReadSchema: struct<kubernetes:struct<pod:struct<uid:string>>,message:string>"
        in plan
    )


def test_threshold_sweep_explodes_lines_after_single_shuffle(spark, small_dir):
    plan = get_query_plan(QUERIES["threshold_sweep"](spark, small_dir))
    assert plan.count(") Exchange") == plan.count("regexp_extract_all") == 1
    assert (
        plan.index(") Exchange")
        < plan.index("regexp_extract_all")
        < plan.index(") Generate")
    )


def test_tuning_joins_large_label_table_to_lines_once(spark, small_dir):
    with session_conf(
        spark, {BROADCAST_BYTES.key: 0}
    ), capture_materialized_dfs() as materialized_dfs:
        result = QUERIES["tune_thresholds"](spark, small_dir)
    assert_results_equal(result, sql(small_dir, get_expected_sql("tune_thresholds")))
    log_scan_dfs = [
        df
        for df in [*materialized_dfs, result]
        if "log_docs.parquet" in str(df.inputFiles())
    ]
    assert sum("SortMergeJoin" in get_query_plan(df) for df in log_scan_dfs) == 1


def test_scoring_against_large_label_table_parses_lines_once(spark, small_dir):
    with session_conf(
        spark, {BROADCAST_BYTES.key: 0}
    ), capture_materialized_dfs() as materialized_dfs:
        result = QUERIES["parser_grouping_accuracy"](spark, small_dir)
    assert (
        sum("MapInArrow" in get_query_plan(df) for df in [*materialized_dfs, result])
        == 1
    )
    assert_results_equal(
        result, sql(small_dir, get_expected_sql("parser_grouping_accuracy"))
    )


def test_null_and_duplicate_ids_score_the_same_across_join_strategies(spark, limits):
    lines = [{"log_id": 1, "message": "a"}] * 3 + [{"log_id": 2, "message": None}] * 50
    lines += [{"log_id": log_id, "app": None, "message": ""} for log_id in (3, None)]
    docs = create_docs_df(spark, lines)
    events = [(1, "x"), (1, "y"), (1, None), (2, "x"), (3, "x"), (None, "x"), (9, "x")]
    labels = create_df(spark, events, "log_id bigint, event_name string")
    scores = compute_grouping_accuracy(
        parse_lines(docs, PER_APP_LEARNER, ["log_id"]), labels, docs
    )
    assert set(scores.collect()) == {
        (None, 1, 0, 0, 0, 0.0),
        ("shop", 6, 15, 6, 6, 12 / 21),
    }


def test_template_catalog_avoids_sort_aggregate(spark, small_dir, monkeypatch):
    monkeypatch.setattr("loggrove.relational.joins.materialize", lambda df: df)
    assert "SortAggregate" not in get_query_plan(
        QUERIES["template_catalog"](spark, small_dir)
    )


def test_find_dropped_lines_does_not_checkpoint_matched_lines(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        "loggrove.analysis.decisions.materialize",
        lambda df: materialized_dfs.append(df) or df,
    )
    dropped = find_dropped_lines(
        create_docs_df(spark, ["usual"] * 99 + ["rare"]), PER_APP_LEARNER
    )
    assert (dropped.count(), [df.count() for df in materialized_dfs]) == (1, [2])

"""Tests that sketch and sample estimates stay within their error bounds of the exact results."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict

from loggrove.analysis.inventory import approx_frequent_tokens
from loggrove.analysis.templates import template_line_sample
from loggrove.analysis.variables import (
    approx_variable_cardinality,
    approx_variable_quantiles,
)
from loggrove.dataset_sql import PARSED
from loggrove.jobs.trees import sampled_parser_trees
from tests.brute_force import learn, tokenize, match_message
from tests.helpers import load_messages_by_app, rows, sql


def test_frequent_tokens(spark, data_dir):
    messages_by_app = load_messages_by_app(data_dir)
    exact_counts = Counter(
        (app, position, token)
        for app, messages in messages_by_app.items()
        for message in messages.values()
        for position, token in enumerate(tokenize(message)[:11], start=1)
    )
    actual = rows(approx_frequent_tokens(spark, data_dir))
    frequent = {
        key
        for key, count in exact_counts.items()
        if count > len(messages_by_app[key[0]]) / 10
    }
    assert {row[:3] for row in actual} >= frequent
    for app, position, token, app_lines, estimate in actual:
        assert app_lines == len(messages_by_app[app])
        assert exact_counts[app, position, token] >= 0.09 * app_lines
        assert abs(estimate - exact_counts[app, position, token]) <= 0.01 * app_lines


def test_variable_cardinalities(spark, data_dir):
    query = f"""{PARSED}
        SELECT app, template, slot_no, ingested_at::DATE, count(*), count(DISTINCT slot_value)
        FROM slots GROUP BY 1, 2, 3, ROLLUP (4)"""
    expected = rows(sql(data_dir, query))
    actual = rows(approx_variable_cardinality(spark, data_dir))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    errors = [
        (abs(approx[5] - exact[5]), exact[5]) for approx, exact in zip(actual, expected)
    ]
    assert min(row[5] for row in actual) >= 1
    assert all(error <= max(2, 0.2 * exact) for error, exact in errors)
    assert (
        statistics.mean(error <= max(1, 0.05 * exact) for error, exact in errors)
        >= 0.95
    )


def test_variable_quantiles(spark, data_dir):
    query = rf"""{PARSED}
        SELECT app, template, slot_no, list(try_cast(slot_value AS DOUBLE)) FROM slots GROUP BY ALL
        HAVING bool_and(regexp_full_match(slot_value, '-?\d{{1,15}}(\.\d{{1,6}})?'))"""
    expected = rows(sql(data_dir, query))
    actual = rows(approx_variable_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected] != []
    for row, (*_, values) in zip(actual, expected):
        assert row[3:6] == (len(values), min(values), max(values))
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[6:], strict=True):
            assert estimate in values
            assert (
                statistics.mean(value < estimate for value in values) <= quantile + 0.01
            )
            assert (
                statistics.mean(value <= estimate for value in values)
                >= quantile - 0.01
            )


def test_sampled_trees(spark, data_dir):
    nodes_by_app = defaultdict(list)
    for node in sampled_parser_trees(spark, data_dir).collect():
        nodes_by_app[node.app].append(node)
    for app, messages in load_messages_by_app(data_dir).items():
        counts = {node.path: node.sample_count for node in nodes_by_app[app]}
        assert counts[""] == min(1000, len(messages))
        if len(messages) <= 1000:
            assert counts == learn(messages).counts
        final_path_counts = Counter(
            match_message(counts, message)[0] + "/" for message in messages.values()
        )
        for node in nodes_by_app[app]:
            exact_count = sum(
                n
                for path, n in final_path_counts.items()
                if path.startswith(node.path + "/")
            )
            assert node.app_lines == len(messages)
            assert abs(node.est_count - exact_count) <= 0.06 * len(messages)


def test_template_line_sample(spark, data_dir):
    groups = defaultdict(dict)
    query = f"{PARSED} SELECT app, template, log_id, message FROM parsed"
    for app, template, log_id, message in rows(sql(data_dir, query)):
        groups[app, template][log_id] = message
    sample = rows(template_line_sample(spark, data_dir))

    expected_keys = {
        (*key, n + 1)
        for key, lines in groups.items()
        for n in range(min(3, len(lines)))
    }
    assert {row[:3] for row in sample} == expected_keys
    assert len({row[4] for row in sample}) == len(sample) == len(expected_keys)
    is_below_median = []
    for app, template, _, n_lines, log_id, message in sample:
        lines = groups[app, template]
        assert (n_lines, message) == (len(lines), lines[log_id])
        if n_lines >= 10:
            is_below_median.append(log_id < statistics.median(lines))
    assert 0.35 <= statistics.mean(is_below_median) <= 0.65

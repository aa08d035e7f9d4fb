"""Analysis tests for edge cases that the sample tables may not contain."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql.functions import col

from loggrove.analysis.incidents import (
    cascade_root_causes,
    find_incidents,
    evaluate_incidents,
    root_cause_accuracy,
    rank_root_causes,
)
from loggrove.analysis.templates import detect_spikes
from loggrove.analysis.variables import find_numeric_outliers, profile_slot_types
from loggrove.analysis.workflows import mine_cooccurrence_rules
from loggrove.dataset import SCHEMAS
from tests.helpers import START_TIME, create_df, rows, sql

PARSED_SCHEMA = (
    "log_id bigint, app string, pod_uid string, ts timestamp_ntz, log_stream string,"
    " message string, template string, is_matched boolean, variables array<string>"
)


def create_parsed_df(spark, lines: list[dict]):
    defaults = {
        "app": None,
        "pod_uid": "p",
        "message": "",
        "template": "t",
        "is_matched": True,
    }
    records = [
        defaults
        | {"log_id": n, "ts": START_TIME + timedelta(minutes=line.get("minute", 0))}
        | line
        for n, line in enumerate(lines)
    ]
    return create_df(spark, records, PARSED_SCHEMA)


def test_count_exactly_three_stddevs_above_mean_is_not_a_spike(spark):
    def make_history(template: str, peak: int) -> list[dict]:
        hours = [*range(0, 24, 2)] * 4 + [24] * peak
        return [{"template": template, "minute": 60 * hour} for hour in hours]

    early_lines = [{"template": "too early", "minute": 23 * 60}] * 50
    spikes_df = detect_spikes(
        create_parsed_df(
            spark, make_history("at", 8) + make_history("above", 9) + early_lines
        )
    )
    assert rows(spikes_df) == [
        (None, "above", START_TIME + timedelta(days=1), 9, 2.0, 2.0)
    ]


def test_value_exactly_on_iqr_bound_is_not_an_outlier(spark, limits):
    values = [f"0.{n}" for n in range(100, 200)] + [
        "0.331",
        "0.331001",
        "-0.033",
        "-0.033001",
    ]
    lines = [
        {"variables": [value, value if n else "1e3"]} for n, value in enumerate(values)
    ]
    outliers_df = find_numeric_outliers(create_parsed_df(spark, lines))
    assert rows(outliers_df, "log_id", "slot_no", "slot_value", "q1", "q3") == [
        (101, 1, 0.331001, 0.123, 0.175),
        (103, 1, -0.033001, 0.123, 0.175),
    ]


def test_type_inference_requires_full_match_and_ascii_digits(spark):
    slots = [
        ("-1", "007"),
        ("1", "2.5"),
        ("1.2.3.4", "999.0.0.0"),
        ("12", "aF"),
        ("1", ""),
    ]
    slots += [("1", "1\u2028"), ("1", "\u0661"), ("-1", "a"), ("1.2.3.4", "1")]
    profile_df = profile_slot_types(
        create_parsed_df(spark, [{"variables": v} for v in zip(*slots)])
    )
    types = [name for _, name in rows(profile_df, "slot_no", "value_type")]
    assert types == ["integer", "decimal", "ipv4", "hex"] + ["text"] * 5


def test_cooccurrence_rules_match_brute_force_pair_counts(spark, limits):
    rng = random.Random(9)
    probabilities = dict(zip("abcdefgh", (1.0, 0.93, 0.9, 0.88, 0.5, 0.1, 0.05, 0.02)))
    windows = [
        [name for name in probabilities if rng.random() < probabilities[name]]
        for _ in range(200)
    ]
    windows += [["x", "y"]] * 9 + [["x"]]
    lines = [
        {"minute": n, "template": name}
        for n, window in enumerate(windows)
        for name in window * 2
    ]

    template_counts = Counter(itertools.chain(*windows))
    pair_counts = Counter(
        pair for window in windows for pair in itertools.permutations(window, 2)
    )
    expected = [
        (a, b, template_counts[a], n)
        for (a, b), n in pair_counts.items()
        if n >= 5 and 10 * n >= 9 * template_counts[a]
    ]
    rules_df = mine_cooccurrence_rules(create_parsed_df(spark, lines))
    assert rows(
        rules_df, "if_template", "then_template", "n_windows", "n_both"
    ) == sorted(expected)
    assert ("x", "y", 10, 9) in expected


def make_error_lines(
    app: str, first_minute: float, n_lines: int, request: int | None = None
) -> list[dict]:
    line = {"app": app, "pod_uid": f"{app}-0", "log_stream": "stderr"}
    line["message"] = "" if request is None else f"gave up on req-{request:012x}"
    return [line | {"minute": first_minute + n / 4} for n in range(n_lines)]


BACKGROUND_ERRORS = [
    make_error_lines("noisy", minute, 1)[0] for minute in range(0, 3000, 2)
]


def test_first_failing_pod_outranks_later_pods_with_more_errors(spark):
    healthy = [{"app": "web", "minute": minute / 3} for minute in range(9000)]
    cascade = (
        make_error_lines("db", 607, 8, 1)
        + make_error_lines("api", 609, 40, 1)
        + make_error_lines("web", 610, 50)
    )
    unrelated = make_error_lines("cron", 605, 60)
    colocated_pods = [
        {"pod_uid": f"{app}-0", "node_name": "n1"} for app in ("api", "web", "noisy")
    ]
    pods_df = create_df(spark, colocated_pods, SCHEMAS["pods"])

    ranked_df = rank_root_causes(
        create_parsed_df(spark, healthy + BACKGROUND_ERRORS + cascade + unrelated),
        pods_df,
    )
    assert rows(
        ranked_df, "suspect_rank", "pod_uid", "node_name", "n_apps", "incident_start"
    ) == [
        (rank, pod, node, 3, START_TIME + timedelta(minutes=607))
        for rank, pod, node in [
            (1, "db-0", None),
            (2, "api-0", "n1"),
            (3, "web-0", "n1"),
        ]
    ]


def test_concurrent_cascades_are_separate_incidents_with_all_suspects_ranked(spark):
    lines = [
        line
        for cascade_id in range(100)
        for hop in range(7)
        for line in make_error_lines(
            f"app-{cascade_id}-{hop}",
            10 * (cascade_id // 2) + hop,
            1 + hop,
            request=cascade_id,
        )
    ]
    actual = rank_root_causes(
        create_parsed_df(spark, lines + BACKGROUND_ERRORS),
        create_df(spark, [], SCHEMAS["pods"]),
    )
    actual = rows(actual, "app", "suspect_rank", "n_apps", "incident_id")
    expected = [
        (f"app-{cascade_id}-{hop}", hop + 1, 7)
        for cascade_id in range(100)
        for hop in range(7)
    ]
    assert [row[:3] for row in actual] == sorted(expected)
    assert len({row[3] for row in actual}) == 100


def test_top_suspect_usually_matches_labeled_root_cause(spark):
    dataset_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    top_suspects_df = cascade_root_causes(spark, dataset_dir).filter(
        col("suspect_rank") == 1
    )
    top_suspects = rows(top_suspects_df, "pod_uid", "incident_start", "incident_end")
    labeled_df = spark.read.parquet(f"{dataset_dir}/incident_docs.parquet").join(
        spark.read.parquet(f"{dataset_dir}/incident_reviews.parquet"), "log_id"
    )
    hits = [
        any(
            pod == top_pod and start <= ts <= end
            for top_pod, start, end in top_suspects
        )
        for pod, ts in rows(labeled_df.select("kubernetes.pod.uid", "ts").dropna())
    ]
    assert sum(hits) > 0.75 * len(hits)


def test_request_spanning_period_boundary_is_linked_and_evaluated(spark):
    cascade = make_error_lines("db", 9, 3, 1) + make_error_lines("api", 10, 2, 1)
    excluded = [cascade[0] | {"app": None}, cascade[0] | {"log_stream": "stdout"}]
    docs = create_parsed_df(
        spark, cascade + make_error_lines("cron", 5000, 1) + excluded
    )
    incidents_df = find_incidents(docs, create_df(spark, [], SCHEMAS["pods"]))
    labels_df = create_df(
        spark, [(1,), (1,), (2,), (3,), (5,), (6,), (99,)], "log_id bigint"
    )
    assert rows(evaluate_incidents(docs, incidents_df, labels_df)) == [
        *(
            (n, "db-0" if n < 3 else "api-0", 0, "db-0", 0 < n < 4, 0.5)
            for n in range(5)
        ),
        (5, "cron-0", None, None, True, 0.5),
    ]
    assert set(
        rows(evaluate_incidents(docs, incidents_df, labels_df.limit(0)), "hit_rate")
    ) == {(None,)}


def test_accuracy_report_covers_every_error_line(spark, data_dir):
    query = """
        SELECT log_id, kubernetes.labels.app FROM incident_docs
        WHERE log_stream = 'stderr' AND message NOT NULL AND ts NOT NULL
          AND kubernetes.labels.app NOT NULL AND kubernetes.pod.uid NOT NULL"""
    app_by_log_id = dict(rows(sql(data_dir, query)))
    report = sorted(root_cause_accuracy(spark, data_dir).collect())
    incidents = defaultdict(list)
    for row in report:
        incidents[row.incident_id, row.top_pod].append(row)
    assert [row.log_id for row in report] == list(app_by_log_id)

    incidents.pop((None, None))
    for (incident_id, top_pod), members in incidents.items():
        assert incident_id == members[0].log_id and top_pod in {
            row.pod_uid for row in members
        }
        assert len({app_by_log_id[row.log_id] for row in members}) >= 2
    labeled_rows = [row for row in report if row.is_blamed]
    hit_rate = sum(row.top_pod == row.pod_uid for row in labeled_rows) / len(
        labeled_rows
    )
    assert {row.hit_rate for row in report} == {hit_rate} and hit_rate >= 0.75
    assert 2 * len({row.incident_id for row in labeled_rows} - {None}) >= len(incidents)

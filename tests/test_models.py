"""Evaluate the models on rows whose labels were not used for training."""

from __future__ import annotations

import itertools
import math
import statistics
from collections import Counter
from datetime import timedelta

import pytest

from loggrove import TreeLearner, parse_lines
from loggrove.dataset import SCHEMAS, SECOND_WEEK_START
from loggrove.dataset_sql import PARSED
from loggrove.models.classifiers import (
    categorize_lines,
    line_anomaly_classifier,
    line_category_classifier,
    pod_failure_classifier,
    score_line_anomalies,
)
from loggrove.models.unsupervised import (
    cluster_lines,
    cluster_unparsed_lines,
    next_template_model,
    pod_hour_anomaly_scores,
    predict_templates,
)
from tests.helpers import START_TIME, create_docs_df, create_df, rows, sql

LABELLED_LINES_SQL = (
    "FROM log_docs LEFT JOIN line_labels USING (log_id) WHERE message IS NOT NULL"
)


def compute_roc_auc(scored: list[tuple[float, int | None]]) -> float:
    positives, negatives = (
        [score for score, label in scored if label == n] for n in (1, 0)
    )
    pairs = itertools.product(positives, negatives)
    return statistics.fmean((pos > neg) + (pos == neg) / 2 for pos, neg in pairs)


def held_out(predictions: list[tuple], ground_truth: list[tuple]) -> list[tuple]:
    """Return (prediction, label) pairs for labelled holdout rows, asserting other columns match."""
    assert [row[:-1] for row in predictions] == [row[:-1] for row in ground_truth]
    pairs = zip(predictions, ground_truth)
    return [
        (pred[-1], truth[-1])
        for pred, truth in pairs
        if truth[-2] and truth[-1] is not None
    ]


def test_line_anomaly_classifier_auc(spark, data_dir):
    actual = rows(line_anomaly_classifier(spark, data_dir))
    expected = rows(
        sql(data_dir, f"SELECT log_id, log_id % 5 = 0, is_anomaly {LABELLED_LINES_SQL}")
    )
    assert all(0 <= score <= 1 for *_, score in actual)
    assert compute_roc_auc(held_out(actual, expected)) >= 0.9


def test_line_category_classifier_accuracy(spark, data_dir):
    actual = rows(line_category_classifier(spark, data_dir))
    expected = rows(
        sql(data_dir, f"SELECT log_id, log_id % 5 = 0, category {LABELLED_LINES_SQL}")
    )
    assert all(category for *_, category in actual)
    assert (
        statistics.mean(pred == label for pred, label in held_out(actual, expected))
        >= 0.9
    )


def test_pod_failure_classifier_auc(spark, data_dir):
    query = """
        SELECT kubernetes.pod.uid AS pod, count(*), pod[1] BETWEEN '0' AND '7', any_value(failed)
        FROM log_docs LEFT JOIN pod_labels ON pod_uid = kubernetes.pod.uid
        WHERE message IS NOT NULL GROUP BY pod HAVING pod IS NOT NULL"""
    actual = rows(pod_failure_classifier(spark, data_dir))
    assert all(0 <= score <= 1 for *_, score in actual)
    assert compute_roc_auc(held_out(actual, rows(sql(data_dir, query)))) >= 0.8


@pytest.mark.parametrize(
    ("labels", "score", "category"),
    [([], 0.0, None), ([(0, None, "auth", 1), (1, None, None, None)], 1.0, "auth")],
    ids=["no labels", "one class"],
)
def test_classifiers_handle_insufficient_labels(spark, labels, score, category):
    docs = create_docs_df(spark, ["a", "", None])
    labels_df = create_df(spark, labels, SCHEMAS["line_labels"])
    assert rows(score_line_anomalies(docs, labels_df)) == [(0, score), (1, score)]
    assert rows(categorize_lines(docs, labels_df)) == [(0, category), (1, category)]


def test_pod_hour_anomaly_scores_auc(spark, data_dir):
    query = f"""
        SELECT kubernetes.pod.uid AS pod, date_trunc('hour', ts) AS start, count(*), max(is_anomaly)
        {LABELLED_LINES_SQL} AND pod IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""
    actual = pod_hour_anomaly_scores(spark, data_dir).toArrow()
    assert rows(actual.drop_columns("score")) == rows(sql(data_dir, query))
    scored = rows(actual, "score", "reviewed_anomaly")
    assert all(math.isfinite(score) for score, _ in scored)
    assert compute_roc_auc(scored) >= 0.78


def test_next_template_model_beats_most_frequent_baseline(spark, data_dir):
    query = f"""{PARSED},
        placed_lines AS (FROM parsed WHERE pod_uid IS NOT NULL AND ts IS NOT NULL),
        usual AS (
          SELECT app, mode(template) AS guess FROM placed_lines
          WHERE ts < '{SECOND_WEEK_START}' GROUP BY app
        )
        SELECT log_id, l.app, template, guess
        FROM placed_lines l JOIN usual ON l.app IS NOT DISTINCT FROM usual.app
        WHERE ts >= '{SECOND_WEEK_START}'"""
    baseline = rows(sql(data_dir, query))
    predictions = rows(next_template_model(spark, data_dir))
    assert [row[:3] for row in predictions] == [row[:3] for row in baseline]
    assert all(0 <= row[4] <= 1 for row in predictions)
    accuracy = statistics.mean(row[2] == row[3] for row in predictions)
    assert accuracy >= statistics.mean(row[2] == row[3] for row in baseline) + 0.1


def test_template_prediction_has_no_target_leakage(spark):
    parsed = parse_lines(
        create_docs_df(spark, list("aab" * 10 + "aabab")),
        TreeLearner(["app"]),
        ["pod_uid", "ts", "log_offset", "log_id"],
    )
    predictions = rows(predict_templates(parsed, START_TIME + timedelta(seconds=30)))
    assert "".join(predicted[2] for *_, predicted, _ in predictions) == "aabaa"
    assert [probability > 0.5 for *_, probability in predictions] == [True] * 4 + [
        False
    ]


def test_unparsed_line_clusters_agree_with_event_labels(spark, data_dir):
    query = f"""{PARSED}
        SELECT log_id, event_name FROM parsed LEFT JOIN line_labels USING (log_id)
        WHERE NOT is_matched"""
    actual = cluster_unparsed_lines(spark, data_dir).toArrow()
    assert rows(actual, "log_id", "event_name") == rows(sql(data_dir, query))

    def count_pairs(*columns: str) -> int:
        return sum(
            math.comb(n, 2)
            for n in Counter(rows(actual.drop_null(), *columns)).values()
        )

    true_positives = count_pairs("cluster_id", "event_name")
    assert (
        2 * true_positives / (count_pairs("cluster_id") + count_pairs("event_name"))
        >= 0.8
    )


def test_clustering_ignores_ids_and_varying_names(spark, limits):
    settings = [
        f"WARN setting {name} is outdated" for name in ("alpha", "beta", "gamma")
    ]
    others = [
        "peer 10.0.0.1 lost",
        "[error] peer 10.0.0.2 lost",
        "peer 10.0.0.3 found",
        "",
        "{}",
    ]
    clusters = [
        row[1:] for row in rows(cluster_lines(create_docs_df(spark, settings + others)))
    ]
    assert clusters == [(0, 3)] * 3 + [(3, 2)] * 2 + [(5, 1)] + [(6, 2)] * 2

"""Test rule statistics against reference counts, and isolation forest detection of junk the rules miss."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from loggrove.llm import quality_rules
from loggrove.llm.quality_rules import (
    COUNT_COLUMNS,
    IsolationForest,
    QualityFilter,
    apply_quality_rules,
)
from tests.helpers import assert_results_equal, create_df, rows

LABELS_SCHEMA = "doc_id long, quality int"


def reference_counts(text: str | None) -> dict[str, int]:
    def split_words(segment: str) -> list[str]:
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    def count_letters(word: str) -> int:
        return len(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]", word))

    words = split_words(text or "")
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbol_counts = [len(re.findall("[#*$%&|<>]", word)) for word in words]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(symbol_counts),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_closed_lines": sum(split_words(line)[-1][-1] in '.!?"' for line in lines),
        "n_letters": sum(map(count_letters, words)),
        "n_symbol_words": sum(map(bool, symbol_counts)),
        "n_letterless_words": sum(not count_letters(word) for word in words),
        "n_short_words": sum(
            len(word) <= 3 and count_letters(word) > 0 for word in words
        ),
        "n_top_word": max(Counter(words).values(), default=0),
    }


def generate_prose(rng: random.Random, n_lines: int = 20) -> str:
    """Generate synthetic text that resembles ordinary prose."""

    def generate_word() -> str:
        return "".join(rng.choices("aeinorst", k=rng.randrange(2, 9)))

    return "\n".join(
        " ".join(generate_word() for _ in range(12)) + "." for _ in range(n_lines)
    )


def test_statistics_match_reference_counts(docs, texts):
    actual = quality_rules.compute_rule_statistics(docs).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        assert {name: row[name] for name in COUNT_COLUMNS} == reference_counts(
            texts[row.doc_id]
        )


def test_texts_in_fuzzed_batches_are_counted_independently():
    rng = random.Random(5)
    fragments = [*"aab é🙂#.\n\n\t\r\v\f\x00\x1c\x85\xa0", "a b c ", "a b c\n"]
    for _ in range(300):
        batch = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) or None
            for _ in range(6)
        ]
        counts = quality_rules.compute_rule_counts(
            pa.array(["skipped", *batch], pa.string())[1:]
        )
        for index, text in enumerate(batch):
            assert {
                name: counts[name][index] for name in COUNT_COLUMNS
            } == reference_counts(text)


def test_trigram_counts_are_exact_with_millions_of_distinct_words():
    text = " ".join(map(str, range(2_200_000))) + " x 2199990 2199991 2199992 2199993"
    assert quality_rules.compute_rule_counts(pa.array(["a b c", text]))[
        "n_repeat_words"
    ].tolist() == [0, 8]


def test_base_rules_at_boundary_values(spark):
    def build_text(n_words: int, n_repeated: int) -> str:
        return " ".join(
            f"w{n}" for n in [*range(n_words - n_repeated), *range(n_repeated)]
        )

    cases = enumerate(
        [build_text(49, 0), build_text(50, 0), build_text(52, 13), build_text(51, 13)]
    )
    stats_df = quality_rules.compute_rule_statistics(
        create_df(spark, cases, "doc_id int, text string")
    )
    assert rows(stats_df, "doc_id", "base_failed") == list(
        enumerate([True, False, False, True])
    )


def test_anomaly_scores_match_recursive_tree_traversal():
    points = np.random.default_rng(1).normal(size=(500, 3))
    forest = IsolationForest.grow(points, n_trees=30, tree_points=50)
    test_points = np.vstack([points[:50], [[0, 0, 40]]])

    def path_length(tree: int, point: np.ndarray, node: int = 1) -> float:
        if node >= 64:
            return forest.lengths[tree, node - 64]
        goes_right = point[forest.features[tree, node]] > forest.cuts[tree, node]
        return path_length(tree, point, 2 * node + int(goes_right))

    expected = [
        2 ** -np.mean([path_length(tree, point) for tree in range(30)])
        for point in test_points
    ]
    assert forest.scores(test_points) == pytest.approx(expected)
    assert np.median(expected) == pytest.approx(0.5, abs=0.03)
    assert expected[-1] > max(expected[:-1])


def test_calibrated_threshold_minimizes_cost(spark):
    rng = random.Random(3)
    scored = [
        (n % 4 > 0, rng.randrange(30, 60 if n % 4 else 80) / 128) for n in range(400)
    ]

    def cost(threshold: float) -> int:
        return sum(
            3 * (x > threshold) if is_good else x <= threshold for is_good, x in scored
        )

    scored_df = create_df(spark, scored, "is_good boolean, anomaly_score double")
    best_threshold = quality_rules.calibrate_threshold(scored_df, rejection_cost=3)
    assert cost(best_threshold) == min(cost(score) for _, score in scored)


def test_rejects_junk_type_absent_from_labels(spark):
    rng = random.Random(1)
    good_texts = [generate_prose(rng, rng.randrange(8, 40)) for _ in range(400)]
    labelled_junk = [generate_prose(rng).replace(" ", "## ") for _ in range(20)]
    numeric_junk = " ".join(str(rng.randrange(10**12)) for _ in range(200))
    docs = create_df(
        spark,
        enumerate([*good_texts, *labelled_junk, numeric_junk]),
        "doc_id long, text string",
    )
    labels = create_df(
        spark, [(n, int(n < 400)) for n in range(100, 420)], LABELS_SCHEMA
    )
    accepted_df = apply_quality_rules(docs, labels).filter("kept")
    assert rows(accepted_df, "doc_id") == [(n,) for n in range(400)]


def test_identifies_most_anomalous_of_several_features():
    forest = IsolationForest.grow(np.random.default_rng(4).normal(size=(500, 3)))
    outliers = np.array([[0, 0, 40], [-9, 2, 2], [2, 9, -2]], float)
    assert forest.oddest_features(outliers, np.zeros(3)).tolist() == [2, 0, 1]


def test_every_rejected_document_has_a_reason(spark):
    rng = random.Random(7)
    good_texts = [generate_prose(rng) for _ in range(300)]
    unterminated_texts = [generate_prose(rng).replace(".", ",") for _ in range(20)]
    texts = [*good_texts, *unterminated_texts, None, "again and " * 40]
    docs = create_df(spark, enumerate(texts), "doc_id long, text string")
    labels = create_df(spark, [(n, int(n < 300)) for n in range(320)], LABELS_SCHEMA)
    actual = rows(apply_quality_rules(docs, labels), "doc_id", "kept", "reason")
    assert all(kept == (reason is None) for _, kept, reason in actual)
    reasons = [reason for _, _, reason in actual]
    assert set(reasons[300:320]) - {None} == {"low n_closed_lines per n_lines"}
    assert reasons[320:] == ["too short", "repetitive"]


def test_accuracy_on_held_out_labels(spark, small_dir):
    data_dir = small_dir.replace("sf0.001", "sf0.01")
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 2 == 0
    predictions_df = apply_quality_rules(docs, labels.filter(~is_held_out)).filter(
        "NOT base_failed"
    )
    confusion_matrix = Counter(
        rows(
            predictions_df.join(labels.filter(is_held_out), "doc_id"), "quality", "kept"
        )
    )
    assert confusion_matrix[0, False] >= max(9 * confusion_matrix[0, True], 5)
    assert confusion_matrix[1, True] >= max(49 * confusion_matrix[1, False], 100)


@pytest.mark.parametrize("qualities", [[], [1], [0], [None, 7]])
def test_falls_back_to_base_rules_without_both_label_classes(
    spark, docs, texts, qualities
):
    labels = create_df(
        spark,
        [(n, quality) for n in [None, *texts] for quality in qualities],
        LABELS_SCHEMA,
    )
    actual = apply_quality_rules(docs, labels).collect()
    assert len(actual) == len(texts)
    assert all(
        row.kept != row.base_failed and math.isfinite(row.anomaly_score)
        for row in actual
    )


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    text = generate_prose(random.Random(2))
    records = [
        (1, text, "x", "x"),
        (1, text, "x", "x"),
        (None, text, "x", "x"),
        (2, None),
    ]
    docs = create_df(
        spark, records, "doc_id long, text string, kept string, n_words string"
    )
    labels = create_df(spark, [(1, 1), (1, 1), (2, 0), (2, 1)], LABELS_SCHEMA)
    actual = rows(apply_quality_rules(docs, labels), "doc_id", "n_words", "kept")
    assert actual == [(None, 240, True), (1, 240, True), (1, 240, True), (2, 0, False)]
    assert apply_quality_rules(docs.limit(0), labels.limit(0)).collect() == []


def test_saved_filter_gives_same_results_in_streaming_and_batch(spark, tmp_path):
    rng = random.Random(6)
    input_dir = str(tmp_path / "inbox")
    model_dir = str(tmp_path / "filter")
    texts = [
        generate_prose(rng).replace(" ", " " if n < 90 else "## ") for n in range(100)
    ]
    docs = create_df(spark, enumerate([*texts, None, ""]), "doc_id long, text string")
    labels = create_df(spark, [(n, int(n < 90)) for n in range(100)], LABELS_SCHEMA)
    stats_df = quality_rules.compute_rule_statistics(docs)
    quality_filter = quality_rules.fit_quality_filter(stats_df, labels)
    quality_filter.save(spark, model_dir)

    docs.write.parquet(input_dir)
    stream_df = quality_rules.compute_rule_statistics(
        spark.readStream.schema(docs.schema).parquet(input_dir)
    )
    writer = (
        QualityFilter.load(spark, model_dir)
        .judge(stream_df)
        .writeStream.format("memory")
    )
    writer.queryName("judged").trigger(availableNow=True).start().awaitTermination()
    assert rows(spark.table("judged")) == rows(quality_filter.judge(stats_df))
    assert rows(spark.table("judged").filter("kept"), "doc_id") == [
        (n,) for n in range(90)
    ]


def test_base_statistics_match_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(quality_rules.BASE_STATISTICS_SQL).to_arrow_table()
    actual_df = quality_rules.quality_verdicts(spark, small_dir)
    assert_results_equal(actual_df.drop("kept", "anomaly_score", "reason"), expected)

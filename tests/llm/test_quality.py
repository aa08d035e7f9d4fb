"""Test the accuracy and calibration of the compression classifier on held-out labels."""

from __future__ import annotations

import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard

from loggrove.llm import quality
from tests.helpers import create_df


@pytest.fixture(scope="module")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="module")
def scores(spark, sample_dir):
    return sorted(quality.quality_scores(spark, sample_dir).collect())


def test_held_out_accuracy_and_calibration(scores, sample_dir):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pydict()
    label_by_id = dict(zip(labels["doc_id"], labels["quality"]))
    for row in scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.3)
    held_out = [row for row in scores if row.held_out and row.doc_id in label_by_id]
    assert (
        np.mean([row.predicted == label_by_id[row.doc_id] for row in held_out]) >= 0.95
    )
    assert (
        np.mean([(row.score - label_by_id[row.doc_id]) ** 2 for row in held_out]) < 0.04
    )


def test_scores_ignore_held_out_labels_and_extra_columns(
    spark, scores, sample_dir, tmp_path
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    for label in labels:
        label["quality"] ^= zlib.crc32(str(label["doc_id"]).encode()) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels[::-1]), tmp_path / "labels.parquet")
    docs = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(docs.sort_by("text"), tmp_path / "documents.parquet")
    assert sorted(quality.quality_scores(spark, str(tmp_path)).collect()) == scores


def test_end_of_long_text_affects_score(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    classifier = quality.fit_classifier(docs, labels, max_examples=300)
    labelled_rows = docs.join(labels, "doc_id").collect()
    good_text, bad_text = (
        " ".join(row.text for row in labelled_rows if row.quality == n) for n in (1, 0)
    )
    texts_df = create_df(
        spark, [(good_text[:20_000],), (good_text[:20_000] + bad_text,)], "text string"
    )
    clean_score, mixed_score = (
        row[0] for row in texts_df.select(classifier.score("text")).collect()
    )
    assert mixed_score < 0.3 < clean_score


@pytest.fixture(scope="module")
def late_junk(spark):
    """Return long synthetic documents (low-quality ones have junk only at the end) and a junk-only text."""
    rng = random.Random(3)
    prose, junk = (
        ["".join(rng.choices(s, k=9)) for _ in range(300)] for s in ("aenrst", "#$%")
    )

    def generate_text(words: list[str], n_words: int) -> str:
        return " ".join(rng.choices(words, k=n_words))

    rows = [
        (
            n,
            generate_text(prose, 3000) + generate_text(prose if n % 2 else junk, 150),
            n % 2,
        )
        for n in range(60)
    ]
    return create_df(
        spark, rows, "doc_id long, text string, quality int"
    ), generate_text(junk, 200)


def test_learns_to_detect_trailing_junk_in_long_texts(spark, late_junk):
    docs, junk_text = late_junk
    classifier = quality.fit_classifier(docs, docs.filter("doc_id >= 10"))
    held_out_df = docs.filter("doc_id < 10").union(
        create_df(spark, [(-1, junk_text, 0)], docs.schema.toDDL())
    )
    scored = held_out_df.select("quality", classifier.score("text")).collect()
    assert [score >= quality.MIN_QUALITY_SCORE for _, score in scored] == [
        label for label, _ in scored
    ]


def test_sampling_respects_limits_without_truncating_rows(late_junk):
    docs, _ = late_junk
    all_examples = {(row.text.encode(), row.quality) for row in docs.collect()}
    for max_examples, max_bytes, n_expected in [(7, 1 << 30, 7), (50, 100_000, 3)]:
        examples = quality._sample_examples(docs, docs, max_examples, max_bytes)
        assert len(examples) == n_expected and set(examples) <= all_examples


def test_scores_match_reference_dictionary_compression(docs, texts):
    dictionaries = (
        b"the and of word1 word2 word3 " * 9,
        b"ababababab !!!!!!!!!!!! aaaaaaaa" * 9,
    )
    classifier = quality.CompressionClassifier(dictionaries, 0.01, 30.0, -0.5)

    def compressed_size(data: bytes, dictionary: bytes) -> int:
        compressor = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary)
        )
        offsets = (
            np.linspace(0, len(data), math.ceil(len(data) / 2048) + 1)
            .round(6)
            .astype(int)
        )
        return sum(
            len(compressor.compress(data[start:end]))
            for start, end in zip(offsets, offsets[1:])
        )

    for text, score in docs.select("text", classifier.score("text")).collect():
        data = (text or "").encode()
        margin = (
            compressed_size(data, dictionaries[1])
            - compressed_size(data, dictionaries[0])
            + 1
        ) / (len(data) + 100)
        assert score == pytest.approx(1 / (1 + math.exp(0.5 - 30 * margin)))


@pytest.mark.parametrize(
    "labels, least",
    [
        ([], 0.5),
        ([(n, 1) for n in range(40)], 0.9),
        ([(1, 1), (1, 0), (2, None), (None, 1), (3, 1)], 0),
    ],
)
def test_handles_edge_case_texts_and_insufficient_labels(
    spark, docs, texts, labels, least
):
    classifier = quality.fit_classifier(
        docs, create_df(spark, labels, "doc_id long, quality int")
    )
    scores = dict(docs.union(docs).select("text", classifier.score("text")).collect())
    assert scores.keys() == set(texts.values()) and scores[None] == scores[""]
    assert all(least <= score <= 1 for score in scores.values())


def test_handles_empty_input(spark, docs):
    classifier = quality.fit_classifier(
        docs.limit(0), create_df(spark, [], "doc_id long, quality int")
    )
    assert docs.limit(0).select(classifier.score("text")).collect() == []

"""Tests that every pipeline stage's output is reflected in the packed sequences."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from loggrove.session import session_conf
from tests.helpers import create_df, rows

ARROW_BATCH_SIZE_KEY = corpus_pipeline.ARROW_BATCH_SETTING


@pytest.fixture(autouse=True)
def own_batch_size(spark):
    with session_conf(spark, {ARROW_BATCH_SIZE_KEY: 50_000_000}):
        yield


def test_filters_low_quality_docs_deduplicates_and_redacts_pii(
    spark, word_bpe_file, tmp_path
):
    # The smallest dataset has too few negative labels to learn every kind of low-quality text.
    sample_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    labelled_docs = (
        table.join(labels, "doc_id", join_type="inner").sort_by("doc_id").to_pylist()
    )
    words = " ".join(doc["text"] for doc in labelled_docs if doc["quality"]).split()
    words = [word for word in words if word.rstrip(".,").isalpha()]
    first_text = " ".join(words[0:3000:7])
    second_text = " ".join(words[1:3000:7])
    rng = random.Random(0)
    # Synthetic test data, including the email address.
    synthetic_texts = {
        9001: first_text,
        9002: first_text,
        9003: f"{first_text} and so on",
        9004: f"{second_text} jane [at] example [dot] com",
        9005: " ".join(word + 3 * rng.choice("#$%&*") for word in words[2:3000:7]),
        9006: None,
    }
    duplicated_rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in synthetic_texts.items()
    ] * 2
    table = pa.concat_tables(
        [table, pa.Table.from_pylist(duplicated_rows, table.schema)]
    )
    pq.write_table(
        table.append_column("score", table["lang"]), tmp_path / "documents.parquet"
    )
    pq.write_table(labels, tmp_path / "labels.parquet")

    ids_by_doc = defaultdict(list)
    original_conf = spark.conf.getAll
    for chunk in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(word_bpe_file)
    assert ids_by_doc[9001] == [*tokenizer.encode(first_text).ids, 2]
    assert ids_by_doc[9004] == [*tokenizer.encode(f"{second_text} [EMAIL]").ids, 2]
    assert ids_by_doc[9006] == [2]
    assert not {9002, 9003, 9005} & ids_by_doc.keys()
    assert spark.conf.getAll.get(ARROW_BATCH_SIZE_KEY) == original_conf.get(
        ARROW_BATCH_SIZE_KEY
    )
    assert 0.7 * len(table) < len(ids_by_doc) < 0.9 * len(table)


def test_stages_handle_long_texts_ties_duplicates_nulls_and_column_collisions(
    spark, small_dir
):
    # Synthetic test data, including the email address. The first two texts differ only at the end.
    long_text = " ".join(f"w{n}" for n in range(60_000))
    texts = {
        1: f"{long_text} x@example.com",
        2: long_text,
        3: "a b",
        4: "c d",
        5: None,
        6: "",
        None: "e f",
    }
    colliding_cols = (
        "row n_rows kept class_id load ids tail number pieces spans quality".split()
    )
    schema = ", ".join(
        [
            "doc_id long, text string, n_chars long",
            *(f"{name} int" for name in colliding_cols),
        ]
    )
    records = [
        (*doc, None, *range(len(colliding_cols)))
        for doc in [*texts.items(), (3, "a b")]
    ]
    docs = create_df(spark, records, schema)
    results = {
        name: stage(spark, docs, small_dir) for name, stage in corpus_pipeline.STAGES
    }

    filtered_rows = rows(results["quality"])
    assert (
        set(filtered_rows) <= set(records)
        and [row[0] for row in filtered_rows].count(3) == 2
    )
    assert rows(results["near_duplicates"]) == [
        records[index] for index in (6, 0, 2, 3, 4)
    ]
    expected_row = (
        1,
        f"{long_text} [EMAIL]",
        len(long_text) + 8,
        *range(len(colliding_cols)),
    )
    assert expected_row in (redacted_rows := rows(results["personal_data"])) and len(
        redacted_rows
    ) == len(records)
    token_counts = dict(results["packing"].groupBy("doc_id").sum("length").collect())
    assert token_counts.pop(1) > token_counts.pop(2) > 60_000
    assert token_counts == {3: 6, 4: 3, 5: 1, 6: 1, None: 3}


def test_stages_preserve_schema_on_empty_input(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, small_dir)
        assert result.collect() == []
        assert name == "packing" or result.dtypes == docs.dtypes

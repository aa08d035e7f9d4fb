"""Test that sketch estimates are exact for short texts and within error bounds for long ones."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from loggrove.llm import fingerprints
from loggrove.llm.fingerprints import bottom_k_sketch
from tests.helpers import create_df


def get_shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = (text or "").lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, 1))
        if tokens
    }


def words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def compute_sketch_estimates(spark, pairs, k=128):
    sketches_df = create_df(spark, pairs, "a string, b string").select(
        bottom_k_sketch("a", k).alias("a"), bottom_k_sketch("b", k).alias("b")
    )
    return sketches_df.select(
        fingerprints.estimate_jaccard_similarity("a", "b", k),
        fingerprints.estimate_containment("a", "b", k),
        fingerprints.estimate_distinct_shingles("a", k),
    ).collect()


def test_estimates_are_exact_for_short_texts(spark):
    pairs = [
        (words(0, 24), words(10, 44)),
        ("Just  THREE\nwords ", "just three words"),
        ("a a a a a a a a", "a a a a"),
        (None, " "),
        ("", "something"),
        ("something", None),
    ]
    expected = [(0.25, 0.5, 20), (1, 1, 1), (0, 0, 1), (1, 1, 0), (0, 1, 0), (0, 0, 1)]
    assert compute_sketch_estimates(spark, pairs) == expected


def test_estimates_cover_full_length_of_long_texts(spark):
    pairs = [
        (words(0, 40_000), words(20_000, 60_000)),
        (words(30_000, 40_000), words(0, 40_000)),
    ]
    estimates = compute_sketch_estimates(spark, pairs, k=1024)
    assert estimates[0] == pytest.approx((1 / 3, 0.5, 40_000), rel=0.12)
    assert estimates[1] == pytest.approx((0.25, 1, 10_000), rel=0.15)


def test_sketch_is_independent_of_partitioning(docs, texts):
    sketches = dict(
        docs.coalesce(1).select("doc_id", bottom_k_sketch("text")).collect()
    )
    assert sketches == dict(
        docs.repartition(7).select("doc_id", bottom_k_sketch("text")).collect()
    )
    for doc_id, sketch in sketches.items():
        assert sketch == sorted(set(sketch))
        assert len(sketch) == min(len(get_shingles(texts[doc_id])), 128)


def test_merged_sketches_equal_sketch_of_full_text(spark):
    rows = [("parts", words(start, start + 504)) for start in (0, 500, 500, 1000)]
    rows += [("parts", None), ("whole", words(0, 1504)), (None, "")]
    sketches_df = create_df(spark, rows, "hash string, text string").withColumn(
        "sketch", bottom_k_sketch("text")
    )
    merged_df = fingerprints.merge_sketches(sketches_df, ["hash"])
    actual = dict(
        merged_df.select("hash", fingerprints.sketch_to_hex("sketch")).collect()
    )
    assert actual["parts"] == actual["whole"] and len(actual["whole"]) == 128 * 16
    assert actual[None] == ""
    assert (
        fingerprints.merge_sketches(sketches_df.filter(lit(False)), ["hash"]).collect()
        == []
    )


@pytest.mark.parametrize("k", [1, 128])
def test_sketch_contains_k_smallest_shingle_hashes(spark, k):
    def reference_sketch(text: str | None) -> list[int]:
        shingle_hashes = []
        for shingle in get_shingles(text):
            word_hashes = [xxhash.xxh3_64_intdigest(word.encode()) for word in shingle]
            terms = (
                value * 0x9E3779B97F4A7C15 ** (4 - n)
                for n, value in enumerate(word_hashes)
            )
            shingle_hashes.append(sum(terms) % 2**64)
        return sorted(
            (
                fingerprints.splitmix64_mix(np.array(shingle_hashes, np.uint64)) >> 1
            ).tolist()
        )[:k]

    texts = [
        None,
        " ",
        "One",
        "é 🙂\n\tÉ",
        words(0, 132),
        words(0, 20_000),
        f"{words(0, 9)} " * 50,
    ]
    sketches_df = create_df(spark, zip(texts), "text string").select(
        "text", bottom_k_sketch("text", k)
    )
    assert dict(sketches_df.collect()) == {
        text: reference_sketch(text) for text in texts
    }

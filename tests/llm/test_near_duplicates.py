"""Test near-duplicate clustering against a brute-force, all-pairs reference implementation."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loggrove.llm import near_duplicates
from loggrove.llm.fingerprints import splitmix64_mix
from tests.helpers import create_df


def reference_similarity(x: Counter, y: Counter) -> float:
    weight_pair_counts = Counter((x[key], y[key]) for key in x.keys() | y.keys())
    return sum(
        n_shared
        / sum(
            n * max(a / x_weight, b / y_weight)
            for (a, b), n in weight_pair_counts.items()
        )
        for (x_weight, y_weight), n_shared in weight_pair_counts.items()
        if x_weight and y_weight
    )


def brute_force_classes(texts: dict[int, str | None]) -> dict[int, int]:
    weights = {}
    for doc_id, text in texts.items():
        words = (text or "").lower().split()
        shingle_counts = Counter(
            " ".join(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        )
        weights[doc_id] = Counter(
            {shingle: 1 + math.log(n) for shingle, n in shingle_counts.items()}
        )
    labels = {doc_id: doc_id for doc_id in texts}
    for a, b in itertools.combinations(texts, 2):
        if labels[a] != labels[b] and not weights[a].keys().isdisjoint(
            weights[b].keys()
        ):
            if reference_similarity(weights[a], weights[b]) >= 0.8 - 1e-9:
                low, high = sorted([labels[a], labels[b]])
                labels = {
                    key: low if label == high else label
                    for key, label in labels.items()
                }
    return labels


def to_weighted_arrays(counts: Counter) -> tuple[np.ndarray, np.ndarray]:
    hashes = splitmix64_mix(np.array(list(counts), np.uint64) + 1)
    return np.sort(hashes), np.array(list(counts.values()))[np.argsort(hashes)]


def build_adversarial_corpus() -> dict[int, str]:
    """Build a corpus with a transitive chain, a large cluster, borderline pairs and a shared passage."""
    rng = random.Random(3)

    def random_words(n: int) -> list[str]:
        return [f"w{rng.randrange(10**9)}" for _ in range(n)]

    def replace_word(base: list[str]) -> list[str]:
        index = rng.randrange(len(base))
        return base[:index] + random_words(1) + base[index + 1 :]

    chain = random_words(400)
    cluster_base = random_words(200)
    borderline_base = random_words(60)
    passage = random_words(60)
    boundary_base = random_words(105)
    texts = [chain[start : start + 104] for start in range(0, 290, 10)]
    texts += [replace_word(cluster_base) for _ in range(80)] + [cluster_base] * 20
    texts += [replace_word(replace_word(borderline_base)) for _ in range(90)]
    texts += [passage + random_words(rng.randrange(8, 40)) for _ in range(60)]
    texts += [
        boundary_base[:104],
        boundary_base[:84],
        boundary_base[21:104],
        boundary_base[24:],
    ]
    texts += [
        ["spam"] * 300 + random_words(10),
        ["spam"] * 200 + random_words(10),
        ["spam"] * 10 + random_words(10),
    ]
    rng.shuffle(texts)
    return {1000 + i: " ".join(text) for i, text in enumerate(texts)}


@pytest.mark.parametrize("seed", range(4))
def test_probability_jaccard_and_minhash_estimate_match_reference(seed):
    rng = random.Random(seed)
    size = [3, 30, 300, 20_000][seed]
    x = Counter({key: rng.choice([1, 1, 2, 9]) for key in range(size)})
    y = Counter({key: rng.choice([1, 1, 2, 9]) for key in range(size // 3, size + 1)})
    expected = reference_similarity(x, y)
    actual = near_duplicates.probability_jaccard(
        to_weighted_arrays(x), to_weighted_arrays(y)
    )
    assert actual == pytest.approx(expected)

    signature_x, signature_y = near_duplicates.prob_min_hash(
        [to_weighted_arrays(x), to_weighted_arrays(y)], 4096
    )
    assert (signature_x == signature_y).mean() == pytest.approx(expected, abs=0.03)
    assert np.array_equal(
        near_duplicates.prob_min_hash([to_weighted_arrays(x)], 4096)[0], signature_x
    )


def test_clusters_match_brute_force(spark, texts, limits):
    block_bytes = 40_000 if limits == "tight" else 4 << 20
    corpus = texts | build_adversarial_corpus()
    docs_df = create_df(spark, corpus.items(), "doc_id long, text string")
    actual = near_duplicates.cluster_near_duplicates(
        docs_df, block_bytes=block_bytes
    ).collect()
    expected = brute_force_classes(corpus)
    assert sorted(actual) == sorted(
        (key, label, key == label) for key, label in expected.items()
    )


def test_deduplicates_rows_and_preserves_columns_and_null_ids(spark, limits):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, "A  B", "y"),
        (3, None, None),
        (4, " ", "z"),
    ]
    docs_df = create_df(
        spark, [*rows, (None, "a b", "n")], "doc_id int, text string, kept string"
    )
    deduplicated = near_duplicates.drop_near_duplicates(docs_df).collect()
    assert Counter(map(tuple, deduplicated)) == Counter(
        [rows[0], rows[3], (None, "a b", "n")]
    )


def test_shared_repetitive_text_does_not_cause_false_duplicates():
    texts = [
        " ".join(f"{prefix}{n}" for n in range(30)) + " buy now" * 500
        for prefix in "ab"
    ]
    first, second = near_duplicates.compute_weighted_shingles(pa.array(texts))
    assert near_duplicates.probability_jaccard(first, second) < 0.3


def test_empty_input_returns_no_clusters(docs):
    assert near_duplicates.cluster_near_duplicates(docs.limit(0)).collect() == []

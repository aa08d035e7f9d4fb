"""Test that the source audit matches a dense reference over all terms, regardless of vocabulary sharding."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from loggrove.llm import source_divergence
from loggrove.llm.source_divergence import (
    audit_sources,
    iter_excess_sums,
    find_k_skyband,
)
from tests.helpers import assert_results_equal, create_df, rows
from tests.llm.conftest import EDGE_CASE_TEXTS

SCHEMA = "lang string, source string, text string, term string, n string, rank string"


def reference_audit(docs: list[tuple], top_terms: int) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freq = Counter()
    for lang, source, text in docs:
        terms = re.findall(
            r"[^\x00-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        counts[lang or ""][source or ""].update(terms)
        doc_freq.update((lang or "", term) for term in set(terms))

    def smoothed_distribution(
        term_counts: Counter, vocabulary: list[str]
    ) -> dict[str, int]:
        total = sum(term_counts[term] + 1 for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + 1) // total for term in vocabulary
        }

    report = []
    for lang, sources in counts.items():
        vocabulary = [
            term
            for (term_lang, term), n in doc_freq.items()
            if term_lang == lang and n >= 3
        ]
        q = smoothed_distribution(sum(sources.values(), Counter()), vocabulary)
        by_source = {
            source: smoothed_distribution(term_counts, vocabulary)
            for source, term_counts in sources.items()
        }
        for source, p in by_source.items():
            divergences = {
                other: sum((p[t] - r[t]) ** 2 // r[t] for t in vocabulary)
                for other, r in by_source.items()
                if other != source
            }
            overrepresented = [
                t for t in vocabulary if sources[source][t] and p[t] > q[t]
            ]
            terms = {t: (p[t] - q[t]) ** 2 // q[t] for t in overrepresented}
            for part, values, limit in (
                ("pair", divergences, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda item: (-item[1], item[0].encode())
                )
                report += [
                    (lang, source, part, *row, rank)
                    for rank, row in enumerate(ranked[:limit], 1)
                ]
    return sorted(report)


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Return a synthetic corpus with source skew, many ties, edge-case texts and groups without terms."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abZÉé￯🙂", k=3)) for _ in range(300)]
    weights = [1 / rank for rank in range(1, 301)]
    docs = [
        (
            rng.choice(["en", "en", None, ""]),
            rng.choice(["hot", "hot", "hot", "a", "b", "é", None]),
            "_1 ".join(rng.choices(words, weights, k=rng.randrange(40))),
        )
        for _ in range(400)
    ]
    docs += [("odd", source, text) for text in EDGE_CASE_TEXTS for source in "xxy"]
    docs += [
        ("en", "silent", None),
        ("en", "mute", "12 34"),
        ("rare", "a", "x"),
        ("rare", "b", ""),
    ]
    return docs + [("alone", "a", "the only source")] * 3


@pytest.mark.parametrize(("top_terms", "shard_counts"), [(200, 250_000), (3, 15)])
def test_audit_matches_dense_reference(spark, corpus, limits, top_terms, shard_counts):
    docs = create_df(spark, corpus, SCHEMA).repartition(3)
    audit_df = audit_sources(docs, top_terms, shard_counts=shard_counts)
    assert rows(audit_df) == reference_audit(corpus, top_terms)


@pytest.mark.parametrize("k", [1, 7, 200])
def test_skyband_contains_exactly_the_terms_with_fewer_than_k_dominators(k):
    rng = np.random.default_rng(k)
    n = rng.zipf(1.7, 3000)
    n_in_lang = n + rng.zipf(1.5, 3000) - 1
    n_dominators = [
        ((n[:i] >= n[i]) & (n_in_lang[:i] <= n_in_lang[i])).sum() for i in range(3000)
    ]
    skyband = find_k_skyband(n, n_in_lang, k)
    assert skyband.tolist() == [
        index for index, count in enumerate(n_dominators) if count < k
    ]
    assert len(skyband) < 2000


def test_sums_are_exact_for_counts_in_the_trillions():
    dense = np.array([[3 * 10**12, 0, 1], [0, 10**13, 0], [7, 5 * 10**11, 10**10]])
    totals = dense.sum(axis=0) + 3
    p = 1 + 10**9 * (dense.astype(object) + 1) // totals.astype(object)
    expected = [[sum((a - b) ** 2 // b) for b in p.T] for a in p.T]
    actual = iter_excess_sums(
        (dense > 0).sum(axis=1), dense.nonzero()[1], dense[dense > 0], totals
    )
    assert [sums.tolist() for sums in actual] == expected


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(create_df(spark, [], SCHEMA)).collect() == []


def test_source_divergences_match_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            source_divergence.SOURCE_DIVERGENCES_SQL
        ).to_arrow_table()
    assert_results_equal(
        source_divergence.source_divergences(spark, small_dir), expected
    )

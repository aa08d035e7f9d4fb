"""Test that the quantised tile search finds exactly the same pairs as a double-precision search."""

from __future__ import annotations

import itertools
import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from loggrove.llm import embedding_duplicates as job
from loggrove.llm.vector_blocks import (
    BlockReader,
    find_candidate_pairs,
    find_candidate_tiles,
    quantise,
)
from tests.helpers import assert_results_equal, create_df


@pytest.mark.parametrize("n_dimensions", [2, 64, 1500])
def test_candidate_pairs_have_full_recall_and_few_false_positives(n_dimensions):
    rng = np.random.default_rng(n_dimensions)
    centre = rng.standard_t(2, n_dimensions)
    noise = rng.normal(size=(1700, n_dimensions)) * rng.uniform(0.1, 0.5, (1700, 1))
    vectors = centre / np.linalg.norm(centre) + noise / math.sqrt(n_dimensions)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = np.triu(unit_vectors @ unit_vectors.T, 1)

    quantised = quantise(unit_vectors)
    is_candidate = np.zeros(cosines.shape, bool)
    rows, columns, pair_mask = find_candidate_pairs(quantised, quantised, 0.95, True)
    is_candidate[np.ix_(rows, columns)] = pair_mask
    assert is_candidate[cosines >= 0.95].all() and (cosines >= 0.95).any()
    assert cosines[is_candidate].min() > 0.8


def test_links_and_components_match_brute_force(spark, limits):
    block_rows = 7 if limits == "tight" else 1024
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    vectors = centres[rng.integers(0, 12, 250)] + rng.normal(0, 0.27, (250, 16))
    chain = [[math.cos(0.3 * step), math.sin(0.3 * step), 0] for step in range(15)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [0.0] * 16,
        [1, None, 0],
        [1, math.nan, 0],
        [math.inf, 0, 0],
    ] * 2
    embeddings = vectors.tolist() + [vectors[0].tolist()] * 30 + chain + invalid_vectors
    table = pa.table(
        {
            "vec_id": rng.permutation(len(embeddings)) * 3,
            "embedding": pa.array(embeddings, pa.list_(pa.float32())),
            "n_links": ["clash"] * len(embeddings),
        }
    )
    with duckdb.connect() as connection:
        connection.register("embeddings", table)
        expected = connection.sql(job.EMBEDDING_COMPONENTS_SQL).to_arrow_table()
    actual_df = job.find_embedding_duplicates(
        spark.createDataFrame(table), block_rows=block_rows
    )
    assert_results_equal(actual_df, expected)


def create_embeddings_df(spark, vectors: np.ndarray):
    return create_df(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )


def test_prunes_most_tiles_of_clustered_vectors_without_losing_links(spark, tmp_path):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(40, 32)).repeat(100, axis=0) + rng.normal(
        0, 0.25, (4000, 32)
    )
    manifest_df = job.write_vector_blocks(
        create_embeddings_df(spark, vectors), tmp_path.as_uri(), 64, 40_000
    )
    readers = [
        BlockReader(tmp_path.as_uri(), [name])
        for name in {row.file for row in manifest_df.collect()}
    ]
    assert sum(reader.n_rows for reader in readers) == len(vectors)

    def read_unit_vectors(reader: BlockReader, block) -> np.ndarray:
        return job.normalize_vectors(reader.vectors(block, np.arange(block.n_rows)))

    is_pruned = []
    for left, right in itertools.combinations(readers, 2):
        candidate_tiles = {
            (a.offset, b.offset) for a, b in find_candidate_tiles(left, right, 0.95)
        }
        for a, b in itertools.product(left.blocks[32], right.blocks[32]):
            is_pruned.append((a.offset, b.offset) not in candidate_tiles)
            assert (
                not is_pruned[-1]
                or (read_unit_vectors(left, a) @ read_unit_vectors(right, b).T).max()
                < 0.95
            )
    assert np.mean(is_pruned) > 0.8


@pytest.mark.parametrize(("excess", "n_links"), [(-1e-12, 2), (1e-12, 0)])
def test_single_vector_blocks_link_correctly_at_threshold_boundary(
    spark, excess, n_links
):
    angles = np.arange(19) * (math.acos(0.95) + excess)
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    actual = sorted(
        job.find_embedding_duplicates(
            create_embeddings_df(spark, vectors), block_rows=1
        ).collect()
    )
    assert {row.n_links for row in actual[1:-1]} == {n_links}


def test_handles_large_duplicate_group_split_across_panels(spark):
    vectors = np.vstack(
        [np.eye(3)[1:], np.tile([1.0, 0.1, 0], (30_000, 1)), np.eye(3)[:1]]
    )
    grouped = job.find_embedding_duplicates(
        create_embeddings_df(spark, vectors)
    ).groupBy("component_id", "n_links")
    assert sorted(grouped.count().collect()) == [
        (0, 0, 1),
        (1, 0, 1),
        (2, 30_000, 30_001),
    ]


def test_handles_ties_extreme_values_duplicate_rows_and_empty_input(spark):
    rows = [
        (1, [1, 0, 0, 0, 0]),
        (1, [1, 0, 0, 0, 0]),
        (2, [19, 6, 1, 1, 1]),
        (None, [1] * 5),
    ]
    rows += [
        (3, [19, -6, -1, -1, -1.000001]),
        (4, [1e300, 1e300]),
        (5, [1e-300, 1e-300]),
    ]
    embeddings_df = create_df(spark, rows, "vec_id int, embedding array<double>")
    assert sorted(job.find_embedding_duplicates(embeddings_df).collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
    ]
    assert job.find_embedding_duplicates(embeddings_df.limit(0)).collect() == []

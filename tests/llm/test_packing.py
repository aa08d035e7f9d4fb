"""Test that sequence packing places every token exactly once, with no gaps and little padding."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict, namedtuple

import numpy as np
import pytest
from tokenizers import Tokenizer

from loggrove.llm import packing, packing_plan
from loggrove.llm.packing_plan import PackingPlan

Piece = namedtuple("Piece", "tail start length sequence_id offset")


def get_plan_pieces(plan: PackingPlan) -> list[Piece]:
    return [
        Piece(
            (batch.tail, batch.first + n),
            batch.start,
            length,
            first_sequence_id + n,
            offset,
        )
        for batch, length, first_sequence_id, offset in plan.placements
        for n in range(batch.count)
    ]


def get_validated_sequence_lengths(pieces, window: int) -> list[int]:
    """Return sequence lengths, asserting consecutive ids, contiguous pieces and no window overflow."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) <= window
    return list(sequence_lengths.values())


@pytest.mark.parametrize("window", [4096, 101])
def test_every_token_is_packed_exactly_once(docs, texts, word_bpe_file, window):
    pieces = packing.pack_documents(
        docs, word_bpe_file, 2, window, n_classes=64
    ).collect()
    assert min(get_validated_sequence_lengths(pieces, window)[:-1]) >= 0.98 * window

    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces):
        assert (
            piece.start == len(tokens_by_doc[piece.doc_id])
            and len(piece.ids) == 4 * piece.length
        )
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(word_bpe_file)
    assert tokens_by_doc == {
        key: [*tokenizer.encode(text or "").ids, 2] for key, text in texts.items()
    }
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)


def test_documents_just_over_half_window_are_split_instead_of_padded(
    spark, word_bpe_file
):
    rows = [(doc_id, "a " * 32) for doc_id in range(300)] + [(300, "a " * 127)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = packing.pack_documents(docs_df, word_bpe_file, 2, window=64).collect()
    assert set(get_validated_sequence_lengths(pieces, 64)[:-1]) == {64}


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, word_bpe_file):
    docs_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (None, None)], "doc_id int, text string"
    )
    pieces_df = packing.pack_documents(docs_df, word_bpe_file, 2, window=8)
    [sequence] = packing.assemble_sequences(pieces_df, window=8, pad_id=9).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [2, 320, 2, 320, 2, 9, 9, 9]
    assert sequence.lengths == [1, 2, 2]
    assert packing.pack_documents(docs_df.limit(0), word_bpe_file, 2).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_repeat_counts_are_non_negative_least_squares_optimum(seed):
    sizes, multiplicities = packing_plan.enumerate_packing_strategies(24)
    assert set((sizes * multiplicities).sum(axis=1)) == {24}
    demand = np.random.default_rng(seed).integers(0, 1000, 25) * (
        np.arange(25) > 2 * seed
    )
    repeat_counts = packing_plan.solve_repeat_counts(sizes, multiplicities, demand)

    matrix = np.array(
        [np.bincount(size, size * n, 25) for size, n in zip(sizes, multiplicities)]
    )
    gradient = matrix @ (demand * np.arange(25) - repeat_counts @ matrix)
    assert repeat_counts.min() >= 0
    assert gradient.max() < 1
    assert np.abs(gradient[repeat_counts > 0]).max() < 1


@pytest.mark.parametrize("n_docs", [50, 10**4, 10**11])
def test_plan_covers_histogram_and_has_bounded_size(n_docs):
    lengths = np.random.default_rng(1).lognormal(6.3, 1, 10**5).astype(int) % 4096
    histogram = np.random.default_rng(2).multinomial(
        n_docs, np.bincount(lengths, None, 4096) / 1e5
    )
    plan = PackingPlan(histogram)

    placed_tokens = np.zeros(4096, np.int64)
    for batch, length, _, offset in plan.placements:
        assert offset + length <= 4096
        placed_tokens[batch.tail] += batch.count * length
    assert np.array_equal(placed_tokens, histogram * np.arange(4096))
    assert sum(placement.offset == 0 for placement in plan.placements) < 3 * 4096
    assert plan.n_sequences <= 1.006 * placed_tokens.sum() / 4096 + 1


@pytest.mark.parametrize(
    ("shortest", "longest", "most_cut"),
    [(1100, 1300, 0.2), (1500, 1500, 0.4), (2100, 3000, 0.55)],
)
def test_solver_packs_narrow_length_distribution(shortest, longest, most_cut):
    lengths = np.random.default_rng(3).integers(shortest, longest + 1, 10_000)
    plan = PackingPlan(np.bincount(lengths, minlength=4096))
    pieces = get_plan_pieces(plan)
    assert min(get_validated_sequence_lengths(pieces, 4096)[:-1]) >= 0.98 * 4096
    assert plan.n_solved >= 0.95 * plan.n_sequences

    placed_tokens = Counter()
    for piece in sorted(pieces):
        assert piece.start == placed_tokens[piece.tail]
        placed_tokens[piece.tail] += piece.length
    assert sorted(placed_tokens.values()) == sorted(lengths)
    assert len({piece.tail for piece in pieces if piece.start}) < most_cut * len(
        lengths
    )


def test_solver_finds_optimal_packing_where_greedy_fails():
    lengths = [51, 26, 23] * 600 + [27, 27, 23, 23] * 300
    plan = PackingPlan(np.bincount(lengths, minlength=100), max_padding=0.5)
    assert plan.n_sequences == plan.n_solved == 900
    assert len(get_plan_pieces(plan)) == len(lengths)


@pytest.mark.parametrize("seed", range(20))
def test_plan_is_no_worse_than_brute_force_packing_without_splits(seed):
    def count_next_fit_sequences(ordered_lengths: tuple[int, ...]) -> int:
        bins = [0]
        for length in ordered_lengths:
            bins[-1:] = (
                [bins[-1] + length] if bins[-1] + length <= 24 else [bins[-1], length]
            )
        return len(bins)

    lengths = np.random.default_rng(seed).integers(1, 24, 7).tolist()
    plan = PackingPlan(np.bincount(lengths, minlength=24))
    assert sum(get_validated_sequence_lengths(get_plan_pieces(plan), 24)) == sum(
        lengths
    )
    assert plan.n_sequences <= min(
        map(count_next_fit_sequences, itertools.permutations(lengths))
    )


def test_sample_corpus_has_low_padding_ratio(spark, small_dir):
    lengths = get_validated_sequence_lengths(
        packing.packed_piece_digests(spark, small_dir).collect(), 4096
    )
    assert sum(lengths[:-1]) > 0.995 * 4096 * (len(lengths) - 1)

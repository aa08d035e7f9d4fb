"""Test the prefix trie against a reference that enumerates every prefix. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from loggrove.llm import prefix_trie as trie
from loggrove.llm.conversation_bands import split_into_bands
from loggrove.llm.prefix_trie import build_prefix_trie
from loggrove.session import session_conf
from tests.helpers import create_df, rows

SCHEMA = "conv_id long, turn long, role string, text string, depth string, turns string"


def digest(*ids: int) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def build_reference_trie(conversations: dict[int, tuple]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]

    nodes = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        nodes.append(
            (
                ids[0],
                len(prefix),
                ids_by_prefix[prefix[:-1]][0] if prefix else None,
                len(ids),
                parents.count(prefix),
                len(set(subtree) - set(parents)),
                sum(
                    (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
                    for other in subtree
                    if other
                ),
                digest(
                    *(conv_id for conv_id in ids if conversations[conv_id] == prefix)
                ),
            )
        )
    return sorted(nodes)


def create_turns_df(spark, conversations: dict[int, tuple]):
    records = [
        (conv_id, 10 * turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(records)
    return create_df(spark, records, SCHEMA)


@pytest.mark.parametrize(("n_ranges", "chunk_turns"), [(1, 1), (4, 200_000), (11, 9)])
def test_trie_is_independent_of_partition_count_and_chunk_size(
    spark, monkeypatch, n_ranges, chunk_turns
):
    monkeypatch.setattr(trie, "_MERGE_FAN_IN", 3)
    rng = random.Random(n_ranges)
    messages = [
        ("user", "hi"),
        ("user", "hé🙂"),
        ("bot", "hi"),
        ("", ""),
        ("bot:h", "i"),
    ]
    conversations = {
        conv_id: tuple(rng.choices(messages, [8, 2, 1, 1, 1], k=rng.randrange(7)))
        for conv_id in rng.sample(range(-500, 5000), 400)
    }
    conversations |= dict.fromkeys(range(5, 2000, 9), (messages[0], messages[2]))
    conversations |= {7000 + n: (messages[0],) * n for n in (30, 31, 60)}

    ids_df = create_df(spark, [(conv_id,) for conv_id in conversations], "conv_id long")
    with session_conf(spark, {"spark.sql.shuffle.partitions": n_ranges}):
        actual = rows(
            build_prefix_trie(
                create_turns_df(spark, conversations), ids_df, chunk_turns
            )
        )
    assert actual == build_reference_trie(conversations)


def test_trie_matches_reference_when_conversations_branch_or_end_in_any_band(
    spark, limits
):
    rng, conversations = random.Random(8), {1000: ()}
    messages = [("user", "hi"), ("user", "hé🙂"), ("", "")]
    for conv_id in rng.sample(range(-50, 900), 120):
        base_turns = rng.choice(list(conversations.values()))
        prefix = base_turns[: len(base_turns) - rng.randrange(3)]
        conversations[conv_id] = (*prefix, *rng.choices(messages, k=rng.randrange(7)))
    # The same bands in a different order form a distinct prefix.
    a, b = (messages[0],) * 4, (messages[1],) * 4
    conversations |= {
        2000: a + b + a,
        2001: b + a + a,
        2002: a + a + b,
        2003: b + b + b,
    }

    ids_df = create_df(spark, [(conv_id,) for conv_id in conversations], "conv_id long")
    band_turns = 1 if limits == "tight" else 4
    trie_df = build_prefix_trie(
        create_turns_df(spark, conversations), ids_df, band_turns=band_turns
    )
    assert rows(trie_df) == build_reference_trie(conversations)


def test_row_size_is_bounded_for_long_conversations(spark):
    records = [(1, None, "user", "again")] * 150 + [
        (1, n, "bot", str(n)) for n in range(880)
    ]
    bands_df = split_into_bands(create_df(spark, records, SCHEMA), None, band_turns=100)
    sizes = [len(lengths) for _, lengths in rows(bands_df, "band", "lengths")]
    assert sizes == [100, *[101] * 9, 31]


def test_handles_nulls_duplicate_rows_and_long_texts(spark, limits):
    long_text = "x" * 2_000_000
    records = [
        *[
            (1, None, None, None),
            (1, 0, "user", long_text + "a"),
            (1, 0, "user", long_text + "a"),
        ],
        *[(2, -3, "", ""), (2, 5, "user", long_text + "a")],
        *[(3, 1, "", None), (3, 2, "user", long_text + "b")],
        (None, 0, "user", "lost"),
    ]
    assert rows(build_prefix_trie(create_df(spark, records, SCHEMA))) == [
        (1, 0, None, 3, 1, 2, 2_000_001, digest()),
        (1, 1, 1, 3, 2, 2, 2_000_001, digest()),
        (1, 2, 1, 2, 1, 1, 2_000_001, digest(2)),
        (1, 3, 1, 1, 0, 1, 0, digest(1)),
        (3, 2, 1, 1, 0, 1, 0, digest(3)),
    ]


def test_tied_turns_are_ordered_deterministically(spark):
    records = [(1, 0, "r", "a"), (1, 0, "r", "b"), (2, 0, "r", "b"), (2, 0, "r", "a")]
    trie_df = build_prefix_trie(create_df(spark, records, SCHEMA))
    assert rows(trie_df, "depth", "n_convs") == [(0, 2), (1, 2), (2, 2)]


def test_handles_very_deep_trie(spark):
    shared_turns = tuple(("user", f"{turn_index:05}") for turn_index in range(30_000))
    trie_df = build_prefix_trie(
        create_turns_df(spark, {4: shared_turns, 9: shared_turns[:20_000]})
    )
    assert trie_df.count() == 30_001
    assert rows(trie_df.filter("depth = 0")) == [
        (4, 0, None, 2, 1, 1, 100_000, digest())
    ]


def test_handles_empty_input(spark):
    empty_df = create_df(spark, [], SCHEMA)
    assert rows(build_prefix_trie(empty_df)) == []
    ids_df = create_df(spark, [(10,), (9,), (9,), (None,)], "conv_id int")
    assert rows(build_prefix_trie(empty_df, ids_df)) == [
        (9, 0, None, 2, 0, 1, 0, digest(9, 10))
    ]

"""Test tree matching on subtree IDs against a naive dynamic programming reference."""

from __future__ import annotations

import itertools
import random

from loggrove.llm.tree_matching import TreeMatcher


def generate_random_tree(rng: random.Random, depth: int, label: str = "div") -> tuple:
    n_children = rng.randrange(5) if depth else 0
    return label, [
        generate_random_tree(rng, depth - 1, rng.choice("aab"))
        for _ in range(n_children)
    ]


def register_tree(matcher: TreeMatcher, tree: tuple) -> int:
    nodes = [(-1, tree)]
    for index, (_, (_, children)) in enumerate(nodes):
        nodes.extend((index, child) for child in children)
    return matcher.add([(parent, label) for parent, (label, _) in nodes])[0]


def max_alignment_score(left: list, right: list, weight) -> int:
    table = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for (i, a), (j, b) in itertools.product(enumerate(left), enumerate(right)):
        table[i + 1][j + 1] = max(
            table[i][j + 1], table[i + 1][j], table[i][j] + weight(a, b)
        )
    return table[-1][-1]


def reference_match_score(a: tuple, b: tuple) -> int:
    return (
        1 + max_alignment_score(a[1], b[1], reference_match_score)
        if a[0] == b[0]
        else 0
    )


def test_random_tree_scores_match_reference():
    rng, matcher = random.Random(1), TreeMatcher()
    for _ in range(300):
        a = generate_random_tree(rng, 3)
        b = generate_random_tree(rng, 3)
        assert matcher.score(
            register_tree(matcher, a), register_tree(matcher, b)
        ) == reference_match_score(a, b)


def test_sibling_alignment_preserves_order_and_is_optimal():
    def weight(a: tuple, b: tuple) -> int:
        return reference_match_score(a[0], b[0]) + (a[1] == b[1] != 0)

    rng, matcher = random.Random(2), TreeMatcher()
    candidates = [(generate_random_tree(rng, 2), rng.randrange(3)) for _ in range(8)]
    for _ in range(300):
        left, right = (rng.choices(candidates, k=rng.randrange(9)) for _ in range(2))
        registered = (
            [(register_tree(matcher, tree), n) for tree, n in siblings]
            for siblings in (left, right)
        )
        pairs = sorted(matcher.align(*registered).items())
        assert all(j < next_j for (_, j), (_, next_j) in itertools.pairwise(pairs))
        assert sum(weight(left[i], right[j]) for i, j in pairs) == max_alignment_score(
            left, right, weight
        )

"""Simple tree matching (Yang, 1991): the maximum matching that preserves parents, order and labels.

Identical subtrees share one id and are compared once, so a table of ten thousand identical rows
costs little more than one row. Trees are traversed iteratively, and memory is linear in their size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np

FlatTree = Sequence[tuple[int, str]]
"""A (parent index, label) pair per node, with parents before children. A root's parent is -1."""


class TreeMatcher:
    """Interns subtrees as integer ids and matches them by id."""

    def __init__(self) -> None:
        self.sizes: list[int] = []
        self._subtrees: list[tuple[str, tuple[int, ...]]] = []
        self._numbers: dict[tuple, int] = {}
        self._scores: dict[tuple[int, int], int] = {}

    def add(self, tree: FlatTree) -> list[int]:
        """Register a tree and return the id of the subtree rooted at each node."""
        subtree_ids = [0] * len(tree)
        children = [[] for _ in tree]
        for node in reversed(range(len(tree))):
            parent, label = tree[node]
            subtree = label, tuple(reversed(children[node]))
            subtree_id = subtree_ids[node] = self._numbers.setdefault(
                subtree, len(self._numbers)
            )
            if subtree_id == len(self.sizes):
                self._subtrees.append(subtree)
                self.sizes.append(
                    1 + sum(self.sizes[child] for child in children[node])
                )
                self._scores[subtree_id, subtree_id] = self.sizes[subtree_id]
            if parent >= 0:
                children[parent].append(subtree_id)
        return subtree_ids

    def score(self, left_id: int, right_id: int) -> int:
        """Return the size of the maximum matching of two subtrees with the same root label."""
        scores, subtrees, stack = self._scores, self._subtrees, [(left_id, right_id)]
        while stack:
            if stack[-1] in scores:
                stack.pop()
                continue
            left, right = (subtrees[subtree_id][1] for subtree_id in stack[-1])
            pairs = (
                (i, j) for i in set(left) for j in set(right) if (i, j) not in scores
            )
            if unscored_pairs := [
                (i, j) for i, j in pairs if subtrees[i][0] == subtrees[j][0]
            ]:
                stack += unscored_pairs
            else:
                weights = {
                    i: np.array([scores.get((i, j), 0) for j in right])
                    for i in set(left)
                }
                children_score = _compute_alignment_scores(
                    map(weights.get, left), len(right)
                )[-1]
                scores[stack.pop()] = 1 + int(children_score)
        return scores[left_id, right_id]

    def align(
        self, left: list[tuple[int, int]], right: list[tuple[int, int]]
    ) -> dict[int, int]:
        """Align two sequences of same-label siblings, mapping ``left`` indices to ``right`` ones.

        Each sibling is a (subtree id, caption) pair. Equal non-zero captions count as one extra
        matched node. Ties go to the alignment that keeps the most siblings at the same index.
        """
        prefix_len = 0
        while (
            prefix_len < min(len(left), len(right))
            and left[prefix_len] == right[prefix_len]
        ):
            prefix_len += 1
        subtree_ids, captions = np.array(right, np.int64).reshape(-1, 2).T

        def compute_weights(index: int, columns: range) -> np.ndarray:
            (subtree_id, caption), right_indices = left[index], np.arange(
                columns.start, columns.stop
            )
            unique_ids, inverse = np.unique(
                subtree_ids[right_indices], return_inverse=True
            )
            scores = np.array(
                [self.score(subtree_id, other_id) for other_id in unique_ids.tolist()]
            )[inverse]
            scores += (captions[right_indices] == caption) & (caption != 0)
            return scores * (len(left) + 1) + (right_indices == index)

        suffix_pairs = _find_best_alignment(
            compute_weights, range(prefix_len, len(left)), range(prefix_len, len(right))
        )
        return {index: index for index in range(prefix_len)} | dict(suffix_pairs)


def _compute_alignment_scores(
    weights: Iterable[np.ndarray], n_columns: int
) -> np.ndarray:
    """Return, for each n, the best score for aligning all rows with the first n columns."""
    best_scores = np.zeros(n_columns + 1, np.int64)
    for row in weights:
        best_scores[1:] = np.maximum.accumulate(
            np.maximum(best_scores[1:], best_scores[:-1] + row)
        )
    return best_scores


def _find_best_alignment(
    weight_fn: Callable[[int, range], np.ndarray], rows: range, columns: range
) -> list[tuple[int, int]]:
    """Return the (row, column) pairs of an optimal alignment, using Hirschberg's algorithm."""
    if not rows or not columns:
        return []
    if len(rows) == 1:
        return [(rows[0], columns[weight_fn(rows[0], columns).argmax()])]
    upper = rows[: len(rows) // 2]
    lower = rows[len(rows) // 2 :]
    forward = _compute_alignment_scores(
        (weight_fn(row, columns) for row in upper), len(columns)
    )
    backward = _compute_alignment_scores(
        (weight_fn(row, columns)[::-1] for row in reversed(lower)), len(columns)
    )
    split = int((forward + backward[::-1]).argmax())
    return _find_best_alignment(
        weight_fn, upper, columns[:split]
    ) + _find_best_alignment(weight_fn, lower, columns[split:])

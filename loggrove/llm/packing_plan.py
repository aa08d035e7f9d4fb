"""Plan how to pack document tails into sequences, using only their length histogram.

Follows Krell et al. (2021): enumerate the packing strategies (small combinations of lengths that
fill a window), use non-negative least squares (NNLS) to find the repeat counts that best match the
histogram, round them, and pack the residuals greedily.

Some lengths cannot fill a window: three 1,200-token tails leave 496 of 4,096 tokens empty. In that
case a few of those tails are split into fillers for the others, and the problem is solved again.

The size of the plan is bounded by the window size, not the corpus size.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Keep splitting and re-solving while each round cuts the unpackable tokens to this ratio or less.
_MIN_PROGRESS_RATIO = 0.9


class PieceBatch(NamedTuple):
    """The pieces at offset ``start`` in ``count`` equal-length tails, indexed from ``first``."""

    tail: int
    first: int
    count: int
    start: int


class Placement(NamedTuple):
    """A batch of pieces of the same ``length``, placed at ``offset`` in consecutive sequences."""

    lot: PieceBatch
    length: int
    sequence: int
    offset: int


class PackingPlan:
    """Assigns ``histogram[n]`` tails of each length n >= 1 to sequences of size ``len(histogram)``.

    Every sequence except the last has a padding ratio of at most ``max_padding``. For the NNLS
    problem, lengths are rounded to the nearest of ``n_classes`` buckets; lengths that round to 0
    are used to fill the remaining space in packs.

    Attributes:
        placements: The position of every piece of every tail.
        n_sequences: The total number of sequences in the plan.
        n_solved: The number of sequences that use an NNLS strategy. The rest hold the residuals.
    """

    def __init__(
        self, histogram: np.ndarray, n_classes: int = 256, max_padding: float = 0.02
    ):
        self.placements: list[Placement] = []
        self.n_sequences = 0
        self._window = len(histogram)
        self._step = math.ceil(self._window / n_classes)
        self._least_fill = math.ceil((1 - max_padding) * self._window)
        self._class_of = (np.arange(self._window) + self._step // 2) // self._step
        self._combinations = np.hstack(
            enumerate_packing_strategies(self._window // self._step)
        )
        self._left = np.zeros(self._window, np.int64)
        self._lots: dict[int, deque[PieceBatch]] = defaultdict(deque)
        for length in (np.flatnonzero(histogram[1:]) + 1).tolist():
            self._put(length, PieceBatch(length, 0, int(histogram[length]), 0))

        prev_n_tokens = math.inf
        while True:
            # Rounding leaves about one pack per bucket. A larger residual is worth re-solving.
            while self._place_solved() > n_classes:
                pass
            unpackable = self._awkward_pieces()
            n_tokens = unpackable @ np.arange(self._window)
            if (
                n_tokens <= self._window
                or n_tokens > _MIN_PROGRESS_RATIO * prev_n_tokens
            ):
                break
            self._cut_fillers(unpackable)
            prev_n_tokens = n_tokens
        self.n_solved = self.n_sequences
        self._place_residuals()

    def _place_solved(self) -> int:
        """Build packs from the rounded NNLS solution while pieces remain, and return their count.

        The piece for a strategy's rarest bucket is chosen last, by exact length, to compensate for
        the rounding error of the other pieces.
        """
        n_before, (sizes, copies) = self.n_sequences, np.hsplit(self._combinations, 2)
        demand = np.bincount(self._class_of, self._left, self._window // self._step + 1)
        repeats = np.rint(solve_repeat_counts(sizes, copies, demand))
        for strategy in np.flatnonzero(repeats)[::-1]:
            buckets = np.repeat(sizes[strategy], copies[strategy]).tolist()
            buckets.remove(min(buckets, key=lambda size: demand[size]))
            n_needed = int(repeats[strategy])
            while n_needed:
                lengths, n_available = self._draft(self._left, buckets)
                if sum(lengths) < self._least_fill:
                    break
                self._place(lengths, min(n_needed, n_available))
                n_needed -= min(n_needed, n_available)
        return self.n_sequences - n_before

    def _awkward_pieces(self) -> np.ndarray:
        """Return the histogram of pieces that greedy packing would leave in underfilled packs."""
        remaining = self._left.copy()
        unpackable = np.zeros_like(self._left)
        while remaining.any():
            lengths, repeats = self._draft(remaining)
            np.subtract.at(remaining, lengths, repeats)
            np.add.at(unpackable, lengths, repeats * (sum(lengths) < self._least_fill))
        return unpackable

    def _cut_fillers(self, unpackable: np.ndarray) -> None:
        """Split just enough pieces of each length to fill the gaps left by the unsplit ones."""
        n_to_split, new_strategies = 0.5, set()
        for length in np.flatnonzero(unpackable).tolist():
            n_whole, gap = divmod(self._window, length)
            if n_whole * length < self._least_fill:
                n_to_split += unpackable[length] / (n_whole * (length // gap) + 1)
                self._cut(length, int(n_to_split), [gap] * (length // gap))
                n_to_split %= 1
                new_strategies.add((*self._class_of[[length, gap]], 0, n_whole, 1, 0))
        # These strategies fill a window exactly, even when their bucketed lengths do not.
        self._combinations = np.vstack([self._combinations, *sorted(new_strategies)])

    def _place_residuals(self) -> None:
        """Pack greedily, topping up underfilled packs with a prefix of the shortest other piece."""
        while self._left.any():
            lengths, repeats = self._draft(self._left)
            candidates = np.flatnonzero(
                self._left - np.bincount(lengths, minlength=self._window)
            )
            if sum(lengths) < self._least_fill and len(candidates):
                split_length = int(candidates[0])
                gap = self._window - sum(lengths)
                repeats = _count_available_packs(self._left, [*lengths, split_length])
                self._cut(split_length, repeats, [gap])
                lengths.append(gap)
            self._place(lengths, repeats)

    def _draft(
        self, histogram: np.ndarray, buckets: Sequence[int] = ()
    ) -> tuple[list[int], int]:
        """Build a candidate pack from one piece per bucket, then the longest pieces that fit.

        Returns the pack's lengths and the number of such packs available in ``histogram``.
        """
        remaining = histogram.copy()
        lengths = []
        free_space = self._window
        for size in buckets:
            min_length = size * self._step - self._step // 2
            bucket_counts = remaining[
                min_length : min(min_length + self._step, free_space + 1)
            ]
            if not bucket_counts.any():
                return [], 0
            lengths.append(min_length + int(bucket_counts.argmax()))
            remaining[lengths[-1]] -= 1
            free_space -= lengths[-1]
        while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
            length = int(candidates[-1])
            n_pieces = int(min(remaining[length], free_space // length))
            lengths += [length] * n_pieces
            remaining[length] -= n_pieces
            free_space -= n_pieces * length
        return lengths, _count_available_packs(histogram, lengths)

    def _place(self, lengths: list[int], repeats: int) -> None:
        offset = 0
        for length in sorted(lengths):
            sequence = self.n_sequences
            for batch in self._take(length, repeats):
                self.placements.append(Placement(batch, length, sequence, offset))
                sequence += batch.count
            offset += length
        self.n_sequences += repeats

    def _cut(self, length: int, count: int, parts: list[int]) -> None:
        """Split ``count`` pieces of the given ``length`` into ``parts`` plus any remainder."""
        for batch in list(self._take(length, count)):
            for part in filter(None, [*parts, length - sum(parts)]):
                self._put(part, batch)
                batch = batch._replace(start=batch.start + part)

    def _put(self, length: int, batch: PieceBatch) -> None:
        self._lots[length].append(batch)
        self._left[length] += batch.count

    def _take(self, length: int, count: int) -> Iterator[PieceBatch]:
        self._left[length] -= count
        queue = self._lots[length]
        while count > 0:
            batch = queue.popleft()
            if batch.count > count:
                queue.appendleft(
                    batch._replace(first=batch.first + count, count=batch.count - count)
                )
            yield batch._replace(count=min(batch.count, count))
            count -= batch.count


def enumerate_packing_strategies(capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """List the ways to fill ``capacity`` with three distinct sizes, or with copies of one or two.

    Returns ``(sizes, copies)``, where strategy i holds ``copies[i, j]`` pieces of ``sizes[i, j]``.
    Allowing copies matters when most documents are shorter than a third of the window.
    """
    rows = []
    for large in range(1, capacity + 1):
        for n_large in range(1, capacity // large + 1):
            gap = capacity - n_large * large
            fillers = (
                [small for small in range(1, large) if gap % small == 0] if gap else [1]
            )
            rows += [(large, small, 0, n_large, gap // small, 0) for small in fillers]
        gap = capacity - large
        for medium in range(gap // 2 + 1, min(large, gap)):
            rows.append((large, medium, gap - medium, 1, 1, 1))
    sizes, copies = np.hsplit(np.array(rows), 2)
    return sizes, copies


def solve_repeat_counts(
    sizes: np.ndarray, copies: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Solve for the non-negative strategy repeat counts that best match ``demand[size]``.

    Uses the Lawson-Hanson active-set method, so the solution has no more strategies than there are
    sizes and rounding leaves few residual tails. Errors are weighted by size, i.e. in tokens.
    """
    tokens = (sizes * copies).astype(float)
    norms = np.linalg.norm(tokens, axis=1)
    normalized = tokens / norms[:, None]
    target = demand * np.arange(len(demand))
    tolerance = 1e-7 * np.linalg.norm(target)

    active, coefs = np.empty(0, int), np.empty(0)
    columns = np.empty((0, len(demand)))
    gram = np.empty((0, 0))
    for _ in range(10 * len(demand)):
        gradient = np.einsum("ij,ij->i", normalized, (target - coefs @ columns)[sizes])
        gradient[active] = 0
        best = gradient.argmax()
        if gradient[best] <= tolerance:
            break
        active = np.append(active, best)
        coefs = np.append(coefs, 0)
        columns = np.vstack(
            [columns, np.bincount(sizes[best], normalized[best], len(demand))]
        )
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = columns @ columns[-1]

        while ((unconstrained := np.linalg.solve(gram, columns @ target)) < 0).any():
            # Step towards the unconstrained solution until a coefficient hits zero, then drop it.
            negative = np.flatnonzero(unconstrained < 0)
            step_sizes = coefs[negative] / (coefs - unconstrained)[negative]
            coefs += step_sizes.min() * (unconstrained - coefs)
            keep_mask = np.arange(len(active)) != negative[step_sizes.argmin()]
            active = active[keep_mask]
            coefs = coefs[keep_mask]
            columns = columns[keep_mask]
            gram = gram[np.ix_(keep_mask, keep_mask)]
        coefs = unconstrained

    repeats = np.zeros(len(sizes))
    repeats[active] = coefs / norms[active]
    return repeats


def _count_available_packs(histogram: np.ndarray, lengths: list[int]) -> int:
    """Return how many packs with the given ``lengths`` can be built from ``histogram``."""
    return int(
        min(
            (histogram[length] // n for length, n in Counter(lengths).items()),
            default=0,
        )
    )

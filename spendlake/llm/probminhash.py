"""Probability Jaccard similarity of texts, using frequency-weighted shingles.

The measure (Moulton and Jiang 2018) equals standard Jaccard similarity when no shingle repeats.
ProbMinHash (Ertl 2020) produces signatures whose per-register collision probability equals this similarity.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from spendlake.llm.arrays import GOLDEN_GAMMA, mix64, is_run_start
from spendlake.llm.texts import TextBuffer

_SHINGLES_PER_BATCH = 4096


@dataclass(frozen=True)
class ShingleBags:
    """The distinct shingles of a batch of texts, sorted by text and hash. Weights sum to 1 per text.

    A shingle that occurs n times has a raw weight of 1 + ln n, so a heavily repeated line cannot dominate a text.
    """

    owner: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, shingle_words: int) -> Self:
        text_idx, hashes = texts.shingles(shingle_words)
        text_range = np.arange(len(texts) + 1)
        bounds = np.searchsorted(text_idx, text_range)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        run_starts = np.flatnonzero(is_run_start(text_idx, hashes))
        weights = 1 + np.log(np.diff(run_starts, append=len(text_idx)))
        text_idx = text_idx[run_starts]
        weights /= np.bincount(text_idx, weights)[text_idx]
        return cls(
            text_idx, hashes[run_starts], weights, np.searchsorted(text_idx, text_range)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def signatures(self, registers: int) -> np.ndarray:
        """Compute ProbMinHash signatures: the hash of the earliest-arriving shingle for each text and register.

        Each shingle generates arrivals from a Poisson process whose rate is its weight, each at a random register.
        The draws are seeded only by its hash. Sampling stops once a shingle's arrival time exceeds every register's
        minimum, so most shingles of a long text are sampled only once.
        """
        min_times = np.full((len(self), registers), np.inf)
        signatures = np.zeros(min_times.size, np.uint64)
        text_idx = self.owner
        hashes = self.hashes
        weights = self.weights
        last_times = np.zeros(len(self.owner))
        num_draws = 0
        while len(text_idx):
            # Short texts need hundreds of arrivals per shingle, so increase the number of draws per iteration.
            counters = np.arange(
                num_draws + 1, num_draws + 2 + num_draws // 3, dtype=np.uint64
            )
            num_draws += len(counters)
            random_bits = mix64(hashes + (counters * GOLDEN_GAMMA)[:, None])
            intervals = (
                np.log(((random_bits >> 24).view(np.int64) + 0.5) * 0.5**40) / -weights
            )
            times = last_times + (
                np.cumsum(intervals, axis=0) if len(counters) > 1 else intervals
            )
            flat_idx = (
                text_idx * registers
                + ((random_bits & 0xFFFFFF) * registers >> 24).view(np.int64)
            ).ravel()
            np.minimum.at(min_times.reshape(-1), flat_idx, times.ravel())
            earliest_idx = np.flatnonzero(min_times.take(flat_idx) == times.ravel())
            signatures[flat_idx[earliest_idx]] = hashes[earliest_idx % len(hashes)]
            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[text_idx])
            text_idx = text_idx[active]
            hashes = hashes[active]
            weights = weights[active]
            last_times = times[-1][active]
        return signatures.reshape(min_times.shape)

    def similarity(self, left_idx: int, right_idx: int) -> float:
        """Return the exact probability Jaccard similarity of two texts: sum over i of 1 / Σ_j max(x_j/x_i, y_j/y_i)."""
        left, right = (
            slice(self.bounds[text_idx], self.bounds[text_idx + 1])
            for text_idx in (left_idx, right_idx)
        )
        positions = np.searchsorted(self.hashes[right], self.hashes[left])
        is_shared = self.hashes[right].take(positions, mode="clip") == self.hashes[left]
        x = self.weights[left][is_shared]
        y = self.weights[right][positions[is_shared]]
        # After sorting by x/y, the max is the y term for shingles up to i and the x term for all later ones.
        order = np.argsort(x / y, kind="stable")
        x, y = x[order], y[order]
        return float(
            np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
        )

    def similarity_bounds(self) -> np.ndarray:
        """Return pairwise upper bounds on similarity, computed from the weight of the shingles each pair shares.

        The bound is exact if no shingle repeats.
        """
        order = np.argsort(self.hashes)
        is_first = is_run_start(self.hashes[order])
        is_shared = ~(is_first & np.roll(is_first, -1))
        order = order[is_shared]
        column_idx = np.cumsum(is_first[is_shared]) - 1
        shared_weight = np.zeros((len(self), len(self)))
        batch_starts = np.flatnonzero(
            is_run_start(column_idx // _SHINGLES_PER_BATCH)
        ).tolist()
        for start, end in pairwise([*batch_starts, len(order)]):
            entries = order[start:end]
            batch_columns = column_idx[start:end] - column_idx[start]
            weights = np.zeros((len(self), batch_columns[-1] + 1))
            weights[self.owner[entries], batch_columns] = self.weights[entries]
            shared_weight += weights @ np.sign(weights).T
        inverse = 1 / np.maximum(shared_weight, 1e-12)
        return 1 / (inverse + inverse.T - 1)

"""SetSketch (Ertl, 2021): registers that are mergeable like HyperLogLog's and locality-sensitive like MinHash's.

Each element generates an ascending sequence of points with exponential spacings, each assigned to a random register.
A register stores its minimum point, quantized to a 16-bit logarithm. The sketch of a union is the element-wise maximum
of the sketches, and the probability that two sketches match in a register is at least their sets' Jaccard similarity.
"""

from collections.abc import Sequence

import numpy as np

BASE = 1.001
RATE = 20.0
REGISTER = np.dtype("<u2")
_GRID = np.linspace(0, 1, 33)


def splitmix64(state: np.ndarray) -> np.ndarray:
    """Apply the output function of the SplitMix64 generator."""
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> 31)


def sketch_sets(sets: Sequence[np.ndarray], num_registers: int) -> np.ndarray:
    """Return one row of registers for each set of 64-bit hashes. An empty set yields all zeros."""
    elements = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    min_points = np.full((len(sets), num_registers), np.inf)
    last_points = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        draws = np.arange(
            num_draws + 1, num_draws + max(1, num_draws // 2) + 1, dtype=np.uint64
        )
        bits = splitmix64(elements + draws[:, None] * np.uint64(0x9E3779B97F4A7C15))
        spacings = -np.log(((bits >> 24).view(np.int64) + 0.5) / 2**40) / (
            RATE * num_registers
        )
        points = last_points + (
            spacings if len(draws) == 1 else np.cumsum(spacings, axis=0)
        )
        register_indices = set_indices * num_registers + (
            (bits & 0xFFFFFF).view(np.int64) * num_registers >> 24
        )
        np.minimum.at(min_points.ravel(), register_indices.ravel(), points.ravel())
        # Stop drawing for an element once its points are too large to update any register of its set.
        active = np.flatnonzero(points[-1] < min_points.max(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        last_points = points[-1][active]
        num_draws = num_draws + len(draws)
    return (
        np.floor(1 - np.log(min_points) / np.log(BASE))
        .clip(0, np.iinfo(REGISTER).max)
        .astype(REGISTER)
    )


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


class SketchComparison:
    """Compares one sketch with several others, using the joint likelihood of a pair's registers given a similarity."""

    def __init__(
        self,
        sketch: np.ndarray,
        set_size: int,
        other_sketches: np.ndarray,
        other_sizes: np.ndarray,
    ) -> None:
        self._above = np.count_nonzero(sketch > other_sketches, axis=1)[:, None]
        self._below = np.count_nonzero(sketch < other_sketches, axis=1)[:, None]
        self._equal = len(sketch) - self._above - self._below
        self._share = (set_size / (set_size + other_sizes))[:, None]
        self._ceiling = (
            np.minimum(set_size, other_sizes) / np.maximum(set_size, other_sizes)
        )[:, None]

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        def prob_register_greater(exclusive_fraction: np.ndarray) -> np.ndarray:
            return -np.log1p(
                -np.maximum(exclusive_fraction, 1e-12) * (BASE - 1) / BASE
            ) / np.log(BASE)

        p_above = prob_register_greater(self._share - (1 - self._share) * similarity)
        p_below = prob_register_greater(1 - self._share - self._share * similarity)
        p_equal = np.maximum(1 - p_above - p_below, 1e-12)
        return (
            self._above * np.log(p_above)
            + self._below * np.log(p_below)
            + self._equal * np.log(p_equal)
        )

    def estimate(self) -> np.ndarray:
        """Return each pair's maximum-likelihood Jaccard similarity, within the bound implied by the set sizes."""
        return (
            self._ceiling[:, 0]
            * _GRID[self._log_likelihood(self._ceiling * _GRID).argmax(axis=1)]
        )

    def may_reach(self, threshold: float, risk: float) -> np.ndarray:
        """Return False where set sizes rule out the threshold, or its relative likelihood is below ``risk``."""
        estimate = self.estimate()[:, None]
        log_ratio = self._log_likelihood(
            np.minimum(self._ceiling, threshold)
        ) - self._log_likelihood(estimate)
        return (
            (self._ceiling > threshold - 1e-9)
            & ((estimate >= threshold) | (log_ratio >= np.log(risk)))
        )[:, 0]

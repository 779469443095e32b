"""Word shingling and near-duplicate search over the small set of documents in a single task."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import xxhash

from bayledger.llm import setsketch

_MAX_BANDS, _MAX_BAND_WIDTH = 36, 8
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Similarity:
    """Settings for matching documents whose ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    ``risk`` is the false-negative probability of LSH banding for a pair exactly at the threshold, and also bounds the
    probability that the sketch estimate rejects that pair. It drops quickly for more similar pairs. There are no false
    positives.
    """

    percent: int = 80
    words: int = 5
    risk: float = 1e-6

    def banding(self) -> tuple[int, int]:
        """Return the LSH band count and width, using the widest bands that satisfy ``risk`` within ``_MAX_BANDS``."""
        if 0 < self.percent <= 100:
            for width in range(_MAX_BAND_WIDTH, 0, -1):
                miss_prob = 1 - (self.percent / 100) ** width
                if miss_prob**_MAX_BANDS <= self.risk:
                    return (
                        math.ceil(math.log(self.risk, miss_prob)) if miss_prob else 1
                    ), width
        raise ValueError(
            f"bands cannot find a similarity of {self.percent}% with a risk of {self.risk}"
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes of the ASCII-lowercased text. A short text is one shingle."""
        words = text.lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        count = max(1, len(words) - self.words + 1)
        shingles = hashes[:count].copy()
        for offset in range(1, min(self.words, len(words))):
            shingles *= _HASH_MULTIPLIER
            shingles += hashes[offset : offset + count]
        shingles.sort()
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def confirm(
        self, query: np.ndarray, candidates: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Flag candidates whose exact Jaccard similarity to ``query`` meets the threshold. Sets must be non-empty."""
        sizes = np.array([len(candidate) for candidate in candidates])
        elements = np.concatenate(candidates)
        is_shared = (
            query[np.minimum(np.searchsorted(query, elements), len(query) - 1)]
            == elements
        )
        intersection_sizes = np.add.reduceat(
            is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return 100 * intersection_sizes >= self.percent * (
            len(query) + sizes - intersection_sizes
        )


@dataclass(frozen=True)
class Tile:
    """A group of documents to compare. Each field has one entry per document.

    Documents with equal ``labels`` are already in the same connected component. If ``blocks`` has two distinct values,
    only cross-block pairs are compared. A pair that appears in several tiles is handled by the one whose
    ``owned_bands`` bitmask includes the pair's first matching band.
    """

    texts: Sequence[bytes]
    registers: np.ndarray
    sizes: np.ndarray
    owned_bands: np.ndarray
    blocks: np.ndarray
    labels: np.ndarray

    def _compare(self, idx: int, candidates: np.ndarray) -> setsketch.SketchComparison:
        return setsketch.SketchComparison(
            self.registers[idx],
            self.sizes[idx],
            self.registers[candidates],
            self.sizes[candidates],
        )

    def links(self, similarity: Similarity) -> Iterator[tuple[int, int]]:
        """Yield edges that form a star graph around the first document of each component enlarged by verified matches.

        Already connected documents are skipped, so a duplicate cluster takes one pass, not an all-pairs comparison.
        """
        get_shingles = cache(lambda idx: similarity.shingles(self.texts[idx]))
        num_bands, _ = similarity.banding()
        band_values = self.registers.view(f"V{self.registers[0].nbytes // num_bands}")
        buckets = np.unique(band_values, return_inverse=True)[1].reshape(-1, num_bands)
        labels = self.labels.copy()
        is_single_block = self.blocks.min() == self.blocks.max()
        for idx in range(len(labels) - 1):
            is_eligible = (labels[idx:] != labels[idx]) & (
                is_single_block | (self.blocks[idx:] != self.blocks[idx])
            )
            candidates = idx + np.flatnonzero(is_eligible)
            band_matches = buckets[candidates] == buckets[idx]
            candidates = candidates[
                band_matches.any(axis=1)
                & (self.owned_bands[idx] >> band_matches.argmax(axis=1) & 1 == 1)
            ]
            if len(candidates):
                candidates = candidates[
                    self._compare(idx, candidates).may_reach(
                        similarity.percent / 100, similarity.risk
                    )
                ]
            if len(candidates):
                matches = candidates[
                    similarity.confirm(
                        get_shingles(idx),
                        [get_shingles(other) for other in candidates.tolist()],
                    )
                ]
                labels[np.isin(labels, labels[matches])] = labels[idx]
        roots, seen_labels = {}, set()
        for idx, (old_label, new_label) in enumerate(
            zip(self.labels.tolist(), labels.tolist(), strict=True)
        ):
            if roots.setdefault(new_label, idx) != idx and old_label not in seen_labels:
                yield idx, roots[new_label]
            seen_labels.add(old_label)

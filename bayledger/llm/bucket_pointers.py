"""NumPy kernels for ``repeated_passages``: anchor (minimizer) selection and bucket-pointer refinement.

A window is the substring of ``length`` bytes that starts at a given position. A cell is an 8-byte word.
"""

from collections.abc import Sequence

import numpy as np

CELL_BYTES = 8
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_WINDOWS_PER_BATCH = 1 << 15


def _sliding_cell_view(data: bytes) -> np.ndarray:
    return np.ndarray((len(data) - CELL_BYTES + 1,), "<u8", data, strides=(1,))


def find_anchor_runs(
    data: bytes, length: int, qgram_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split the windows of a text into runs that share an anchor. Return each run's first window and its anchor.

    A window's anchor is the position of its minimizer: the q-gram whose first cell has the lowest hash, taking the
    leftmost on ties. It depends only on the window's content, so equal windows have equal q-grams at equal offsets.
    """
    qgrams_per_window = length - qgram_length + 1
    cells = _sliding_cell_view(data)
    num_windows = len(data) - length + 1
    starts = []
    anchors = []
    prev_minimum = -1
    for batch_start in range(0, num_windows, _WINDOWS_PER_BATCH):
        stop = (
            min(batch_start + _WINDOWS_PER_BATCH, num_windows) + qgrams_per_window - 1
        )
        minima = cells[
            batch_start:stop
        ] * _HASH_MULTIPLIER & 0xFFFFFFFF00000000 | np.arange(
            batch_start, stop, dtype=np.uint64
        )
        span = 1
        while span < qgrams_per_window:
            step = min(span, qgrams_per_window - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        change_points = np.flatnonzero(minima[1:] != minima[:-1]) + 1
        if int(minima[0]) != prev_minimum:
            change_points = np.concatenate([[0], change_points])
        starts.append(batch_start + change_points)
        anchors.append((minima[change_points] & 0xFFFFFFFF).view(np.int64))
        prev_minimum = int(minima[-1])
    return np.concatenate(starts), np.concatenate(anchors)


def _run_starts(values: np.ndarray) -> np.ndarray:
    """For each entry of a sorted array, return the index at which its run of equal values starts."""
    starts = np.arange(len(values))
    starts[1:] *= values[1:] != values[:-1]
    return np.maximum.accumulate(starts)


def _duplicate_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the entries of sorted keys that equal an adjacent entry."""
    equals_prev = np.zeros(len(keys[0]) + 1, dtype=bool)
    equals_prev[1:-1] = np.logical_and.reduce([key[1:] == key[:-1] for key in keys])
    return equals_prev[1:] | equals_prev[:-1]


def refine_buckets(cells: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of a cell array by their first ``depth`` cells (Schürmann and Stoye, 2007).

    A suffix's bucket pointer is the start index of its bucket in the suffix array. Suffixes are initially bucketed by
    first cell. A bucket with a common prefix of n cells is sorted by the pointers n cells later. Pointers are updated
    in place, so each pass doubles the prefix length. Singleton buckets need no further refinement.

    Return the suffixes that still share a bucket, in sorted order, and all pointers.
    """
    suffixes = np.argsort(cells)
    keys = cells[suffixes]
    pointers = np.arange(len(cells) + depth)
    pointers[suffixes] = _run_starts(keys)
    suffixes = suffixes[_duplicate_mask(keys)]
    prefix_length = 1
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        keys = pointers[suffixes] << 32 | pointers[suffixes + step]
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        pointers[suffixes] = (keys >> 32) + _run_starts(keys) - _run_starts(keys >> 32)
        suffixes = suffixes[_duplicate_mask(keys)]
        prefix_length = prefix_length + step
    return suffixes, pointers


def find_repeated_windows(
    segments: Sequence[bytes], anchors: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the segment index and byte range of each run of windows that occur more than once in the segments.

    Segments are padded so that their anchors fall on cell boundaries. Equal windows then have the same alignment, so
    only every eighth suffix is sorted. A final refinement compares the unaligned bytes at both ends of a window.
    """
    sizes = np.array([len(segment) for segment in segments])
    left_padding = -anchors % CELL_BYTES
    right_padding = CELL_BYTES + -(left_padding + sizes) % CELL_BYTES
    padded = zip(left_padding.tolist(), segments, right_padding.tolist(), strict=True)
    data = b"".join(
        bytes(left) + segment + bytes(right) for left, segment, right in padded
    )
    padded_sizes = left_padding + sizes + right_padding
    segment_starts = np.cumsum(padded_sizes) - padded_sizes + left_padding
    cell_to_segment = np.repeat(np.arange(len(segments)), padded_sizes // CELL_BYTES)

    suffixes, pointers = refine_buckets(
        np.frombuffer(data, ">u8").astype(np.uint64), length // CELL_BYTES - 1
    )
    offsets = suffixes * CELL_BYTES - segment_starts[cell_to_segment[suffixes]]
    last_window = (sizes - length)[cell_to_segment[suffixes]]
    cells = _sliding_cell_view(data)
    is_repeated = np.zeros(len(data), dtype=bool)
    for head_length in range(CELL_BYTES):
        candidates = suffixes[
            (offsets >= head_length) & (offsets - head_length <= last_window)
        ]
        starts = candidates * CELL_BYTES - head_length
        head_mask = np.uint64(256**head_length - 1)
        unaligned_bytes = (
            cells[starts] & head_mask | cells[starts + length - CELL_BYTES] & ~head_mask
        )
        order = np.lexsort([unaligned_bytes, pointers[candidates]])
        is_repeated[
            starts[order][
                _duplicate_mask(pointers[candidates][order], unaligned_bytes[order])
            ]
        ] = True

    boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False))
    segment_ids = cell_to_segment[boundaries[::2] // CELL_BYTES]
    return (
        segment_ids,
        boundaries[::2] - segment_starts[segment_ids],
        boundaries[1::2] - 1 + length - segment_starts[segment_ids],
    )

"""Per-line statistics for a batch of texts, used by both the base rules and the line model.

A word is a run of bytes other than space and 0x09 to 0x0D. Lines end at a line feed. Lines without words are skipped.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = b".!?\"')"
FEATURES = (
    "bias",
    "length",
    "symbols",
    "symbols_by_length",
    "stutter",
    "stutter_by_length",
    "has_twin",
    "ends_sentence",
    "digits",
)


@dataclass(frozen=True)
class LineStats:
    """Parallel arrays holding each line's ``text`` index, byte range within that text, and counts."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    words: np.ndarray
    word_chars: np.ndarray
    symbols: np.ndarray
    repeated_words: np.ndarray
    digit_words: np.ndarray
    is_duplicate: np.ndarray
    has_twin: np.ndarray
    ends_sentence: np.ndarray

    def features(self) -> np.ndarray:
        """Return the (lines, ``FEATURES``) matrix. Length interactions give ratios more weight in longer lines."""
        log_length = np.log(self.words) / 4
        symbol_ratio = np.minimum(self.symbols / self.words, 1)
        # Ignore duplicated lines: all their words count as repeated, which says nothing about word-level repetition.
        repetition_ratio = self.repeated_words / self.words * ~self.has_twin
        columns = [
            np.ones(len(self.words)),
            log_length,
            symbol_ratio,
            symbol_ratio * log_length,
            repetition_ratio,
            repetition_ratio * log_length,
            self.has_twin,
            self.ends_sentence,
            self.digit_words / self.words,
        ]
        return np.column_stack(columns)


def _byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), dtype=bool
    )


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode ``values``, assigning one small integer code per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _factorize_strings(data: bytes, ends: np.ndarray) -> np.ndarray:
    offsets = pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64))
    return _factorize(
        pa.Array.from_buffers(
            pa.large_binary(), len(ends), [None, offsets, pa.py_buffer(data)]
        )
    )


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _factorize(pa.array(first * (second.max(initial=0) + 1) + second))


def _in_repeated_window(word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Whether each word lies in a window of three words that its text has more than once."""
    text_word_ids = _factorize_pairs(text_ids, word_ids)
    trigram_ids = _factorize_pairs(
        _factorize_pairs(text_word_ids[:-2], text_word_ids[1:-1]), text_word_ids[2:]
    )
    starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    mask = np.zeros(len(word_ids), dtype=bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask


def compute_line_stats(texts: Sequence[bytes]) -> LineStats:
    """Compute per-line statistics for a batch of one or more UTF-8 texts."""
    data = b"\n".join([*texts, b""])
    byte_values = np.frombuffer(data, dtype=np.uint8)
    line_ends = np.flatnonzero(byte_values == ord("\n")) + 1
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    line_text_ids = np.searchsorted(text_offsets, line_ends) - 1

    def count_per_line(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, line_ends), prepend=0)

    word_boundaries = np.flatnonzero(np.diff(_byte_mask(data, SPACES), prepend=True))
    starts = word_boundaries[::2].copy()
    ends = word_boundaries[1::2]
    word_counts = count_per_line(starts)
    cumulative_bytes = np.cumsum(ends - starts)
    word_ids = _factorize_strings(data.translate(None, SPACES), cumulative_bytes)
    is_repeated = _in_repeated_window(word_ids, np.repeat(line_text_ids, word_counts))

    line_ids = _factorize_pairs(line_text_ids, _factorize_strings(data, line_ends))
    # IDs are assigned in order of first appearance, so only a line's first occurrence raises the running maximum.
    is_duplicate = np.diff(np.maximum.accumulate(line_ids), prepend=-1) == 0

    nonblank = np.flatnonzero(word_counts)
    text_ids = line_text_ids[nonblank]
    last_word = np.cumsum(word_counts)[nonblank] - 1
    continuation_bytes = count_per_line(np.flatnonzero(byte_values & 0xC0 == 0x80))
    return LineStats(
        text=text_ids,
        start=np.concatenate([[0], line_ends])[nonblank] - text_offsets[text_ids],
        end=np.minimum(line_ends[nonblank], text_offsets[text_ids + 1] - 1)
        - text_offsets[text_ids],
        words=word_counts[nonblank],
        word_chars=np.diff(cumulative_bytes[last_word], prepend=0)
        - continuation_bytes[nonblank],
        symbols=count_per_line(np.flatnonzero(_byte_mask(data, SYMBOLS)))[nonblank],
        repeated_words=count_per_line(starts[is_repeated])[nonblank],
        digit_words=count_per_line(
            starts[_byte_mask(byte_values[starts].tobytes(), b"0123456789")]
        )[nonblank],
        is_duplicate=is_duplicate[nonblank],
        has_twin=np.bincount(line_ids)[line_ids[nonblank]] > 1,
        ends_sentence=_byte_mask(
            byte_values[ends[last_word] - 1].tobytes(), SENTENCE_ENDS
        ),
    )

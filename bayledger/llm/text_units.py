"""Split small batches of texts into units that are compared by digest: lines, paragraphs and word windows."""

import re
import unicodedata
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import xxhash

from bayledger.llm.batches import find_run_boundaries
from bayledger.llm.setsketch import splitmix64

# The trailing delimiter of each unit type. It is part of the unit and is removed with it.
UNIT_DELIMITERS = {"line": re.compile(rb"\n"), "paragraph": re.compile(rb"\n\s*\n")}
_SPACES = [
    chr(codepoint).encode() for codepoint in range(0x3001) if chr(codepoint).isspace()
]
_SHORT_WORD_BYTES = 24


def _find_word_boundaries(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(np.frombuffer(data, np.uint8) == ord("\n"))) + 1
    return boundaries[::2].copy(), boundaries[1::2].copy()


def _hash_words(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash short words in vectorized 8-byte steps, and the few long words individually."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    sizes, active = (ends - starts).view(np.uint64), slice(None)
    hashes = sizes * np.uint64(0x9E3779B97F4A7C15)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        excess_bits = 64 - 8 * np.minimum(sizes[active] - offset, 8)
        hashes[active] = splitmix64(
            hashes[active] ^ uint64_view[starts[active] + offset] << excess_bits
        )
        active = np.flatnonzero(sizes > offset + 8)
    hashes[active] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[starts[idx] : ends[idx]]) for idx in active),
        np.uint64,
    )
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


class NormalizedWords:
    """The words of a batch of texts, normalized for case, whitespace and Unicode compatibility forms (NFKC).

    Units are returned as a table with the columns ``text`` (index in the batch), ``start`` and ``end`` (byte offsets
    in the original text), ``digest`` (hash of the unit's words), ``seed`` (winnowing fingerprint, set only by
    ``stretches``) and ``short`` (whether a line or paragraph is below the minimum length).
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        # Delimit words with newlines to keep them aligned with offsets: normalization can add spaces, but not newlines.
        data = b"\n".join([b"", *texts, b""])
        for space in _SPACES:
            if space[0] in data:
                data = data.replace(space, b"\n" * len(space))
        self._texts = texts
        self._origins = np.cumsum([1, *(len(text) + 1 for text in texts[:-1])])
        self._starts, self._ends = _find_word_boundaries(data)
        normalized = (
            unicodedata.normalize("NFKC", data.decode(errors="replace"))
            .casefold()
            .encode()
        )
        starts, ends = _find_word_boundaries(normalized)
        self._hashes = _hash_words(normalized, starts, ends)
        self._bytes_before = np.cumsum(np.append(0, ends - starts + 1))

    def whole_units(
        self, delimiter: re.Pattern, min_words: int, min_bytes: int
    ) -> pa.Table:
        """Return non-blank lines or paragraphs, flagging those below both ``min_words`` and ``min_bytes`` as short.

        Byte length is measured on the normalized words joined by single spaces, so equal units get the same flag.
        """
        offsets_per_text = (
            [0, *(match.end() for match in delimiter.finditer(text)), len(text)]
            for text in self._texts
        )
        boundaries = np.concatenate(
            [
                origin + offsets
                for origin, offsets in zip(self._origins, offsets_per_text, strict=True)
            ]
        )
        word_indices = self._starts.searchsorted(boundaries)
        non_blank = np.flatnonzero(np.diff(word_indices))
        start_word = word_indices[non_blank]
        end_word = word_indices[non_blank + 1]
        is_short = (end_word - start_word < min_words) & (
            self._bytes_before[end_word] - self._bytes_before[start_word] - 1
            < min_bytes
        )
        return self._units(
            start_word,
            end_word,
            boundaries[non_blank],
            boundaries[non_blank + 1],
            short=is_short,
        )

    def stretches(self, length: int) -> pa.Table:
        """Return overlapping units that together contain every window of ``length`` words exactly once.

        A window's seed is the minimum hash of its n-grams, where n is a fifth of ``length`` (winnowing; Schleimer et
        al., 2003), so equal windows have equal seeds. A stretch is a run of consecutive windows with the same seed.
        """
        ngram_size = -(-length // 5)
        prefix_sums = np.cumsum(np.append(0, self._hashes.view(np.int64)))
        seeds = _sliding_minimum(
            prefix_sums[ngram_size:] - prefix_sums[:-ngram_size],
            length - ngram_size + 1,
        )
        text_ends = np.append(
            self._starts.searchsorted(self._origins[1:]), len(self._starts)
        )
        window_starts = np.arange(len(seeds))
        in_one_text = (
            window_starts + length
            <= np.repeat(text_ends, np.diff(text_ends, prepend=0))[: len(window_starts)]
        )
        # Single-word windows do not overlap, so merging them into a run would include the whitespace between them.
        boundaries = find_run_boundaries(
            seeds if length > 1 else window_starts, in_one_text
        )
        valid_runs = np.flatnonzero(in_one_text[boundaries[:-1]])
        start_word = boundaries[valid_runs]
        end_word = boundaries[valid_runs + 1] + length - 1
        return self._units(
            start_word,
            end_word,
            self._starts[start_word],
            self._ends[end_word - 1],
            seeds[start_word],
        )

    def windows(
        self, spans: Sequence[Sequence[Mapping[str, int]]], length: int
    ) -> pa.Table:
        """Return every window of ``length`` words within the stretches that ``spans`` lists for each text."""
        spans_by_origin = zip(self._origins.tolist(), spans, strict=True)
        byte_ranges = [
            (origin + span["start"], origin + span["end"])
            for origin, text_spans in spans_by_origin
            for span in text_spans
        ]
        word_ranges = self._starts.searchsorted(byte_ranges).tolist()
        start_word = np.concatenate(
            [np.arange(start, end - length + 1) for start, end in word_ranges]
        )
        return self._units(
            start_word,
            start_word + length,
            self._starts[start_word],
            self._ends[start_word + length - 1],
        )

    def _units(
        self,
        start_word: np.ndarray,
        end_word: np.ndarray,
        start_byte: np.ndarray,
        end_byte: np.ndarray,
        seed: np.ndarray | None = None,
        short: np.ndarray | bool = False,
    ) -> pa.Table:
        text_indices = self._origins.searchsorted(start_byte, "right") - 1
        hashes = self._hashes.tobytes()
        ranges = zip((8 * start_word).tolist(), (8 * end_word).tolist(), strict=True)
        digest = pa.array(
            [xxhash.xxh3_128_digest(hashes[low:high]) for low, high in ranges],
            pa.binary(),
        )
        positions = {
            "text": text_indices,
            "start": start_byte - self._origins[text_indices],
            "end": end_byte - self._origins[text_indices],
        }
        seeds = pa.nulls(len(text_indices), pa.int64()) if seed is None else seed
        return pa.table(
            positions
            | {
                "digest": digest,
                "seed": seeds,
                "short": np.full(len(text_indices), short),
            }
        )

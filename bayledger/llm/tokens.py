"""Tokenize texts into token ids, packed as little-endian unsigned 32-bit integers."""

import os
from array import array
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

ID_BYTES = 4
_PROBE_TEXT = "  It's 10 o'clock,\n\n\tSO\r\nnaïve words ... \x0b end \u0301here\x0c"


def pack_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class Encoder:
    """Wraps a tokenizer from the ``tokenizers`` library, loaded from its JSON definition.

    Tokenization dominates the cost of packing. If the tokenizer discards whitespace, a text's ids are the concatenated
    ids of its words, so each distinct word is encoded once and up to ``remembered_words`` are cached across batches.
    Otherwise each text is tokenized in full.
    """

    def __init__(self, definition: str, remembered_words: int = 1_500_000) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, *word_ids = self._run([_PROBE_TEXT, *_PROBE_TEXT.split()]).to_pylist()
        self._by_words = text_ids == b"".join(word_ids)
        self._remembered_words = remembered_words
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each non-null text, without adding special tokens."""
        if not self._by_words:
            return self._run(texts.to_pylist())
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _run(self, texts: list[str]) -> pa.Array:
        chunks = (texts[start : start + 256] for start in range(0, len(texts), 256))
        encode = self._tokenizer.encode_batch_fast
        encodings = (
            encoding
            for chunk in chunks
            for encoding in encode(chunk, add_special_tokens=False)
        )
        return pa.array([pack_ids(encoding.ids) for encoding in encodings], pa.binary())

    def _look_up(self, words: pa.Array) -> pa.Array:
        cached_ids = self._word_ids.take(pc.index_in(words, self._words))
        new_words = words.filter(cached_ids.is_null())
        new_ids = self._run(new_words.to_numpy(zero_copy_only=False).tolist())
        remaining_capacity = self._remembered_words - len(self._words)
        self._words = pa.concat_arrays([self._words, new_words[:remaining_capacity]])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, new_ids[:remaining_capacity]]
        )
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get their Python worker's shared encoder."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_worker_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_worker_encoder

import os
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bayledger.llm import queries
from bayledger.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_slots,
)
from bayledger.llm.tokens import Encoder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    check_and_collect,
    make_documents,
    make_document_rows,
    prose,
    make_documents_with_ids,
    write_tables,
)

TRICKY_TEXTS = [
    "It's 'll ...,  <|endoftext|>x <|endoftext|>",
    "ΟΔΟΣ İ J̌ e ́ 1234",
    "a​b﻿ \x1f\x00",
]


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def best_fit_decreasing_fills(lengths, capacity):
    """Return the sorted sequence fill levels produced by naive best-fit decreasing bin packing."""
    fills = []
    for length in sorted(lengths, reverse=True):
        best_fill = max(
            (fill for fill in fills if fill + length <= capacity), default=0
        )
        if best_fill:
            fills.remove(best_fill)
        fills.append(best_fill + length)
    return sorted(fills)


def check_contiguous_and_get_fills(placements):
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert list(fills) == list(range(len(fills)))
    return sorted(fills.values())


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    placements = [
        (
            run.first_sequence + sequence_index,
            run.offset + slot_index * run.length,
            run.length,
        )
        for run in plan_slots(histogram, 40)
        for sequence_index in range(run.sequences)
        for slot_index in range(run.each)
    ]
    assert Counter(length for _, _, length in placements) == histogram
    assert check_contiguous_and_get_fills(placements) == best_fit_decreasing_fills(
        Counter(histogram).elements(), 40
    )


def test_plan_size_is_bounded_for_large_counts():
    assert (
        len(plan_slots({length: 10**12 // length for length in range(1, 2049)}, 2048))
        < 10_000
    )
    with pytest.raises(ValueError, match="1 to 8"):
        plan_slots({9: 1}, 8)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json, remembered_words=50)
    texts = [*EDGE_CASE_TEXTS[1:], *TRICKY_TEXTS, prose(1, 300), prose(2, 300)]
    expected = [
        pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    for start in (0, 0, 4):
        assert encoder.encode(pa.array(texts)[start:]).to_pylist() == expected[start:]


def test_every_token_is_packed_once(spark, many_tasks, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *TRICKY_TEXTS,
        *(prose(n, n * 7 % 900) for n in range(150)),
        *["the"] * 400,
        prose(0, 40_000),
    ]
    texts += ["a " * count for count in (2046, 2047, 2048, 4095)]
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(ids[start : start + 2048]),
            zlib.crc32(pack_token_ids(ids[start : start + 2048])),
        )
        for doc_id, ids in enumerate(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
            for text in texts
        )
        for start in range(0, len(ids), 2048)
    ]
    rows = sorted(
        queries.packed_pieces(
            spark, write_tables(tmp_path, documents=make_document_rows(texts))
        ).collect()
    )
    assert [row[:5] for row in rows] == expected
    fills = check_contiguous_and_get_fills(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert fills == best_fit_decreasing_fills([row.length for row in rows], 2048)


def test_assembles_sequences_from_duplicate_and_null_rows(spark):
    docs = make_documents_with_ids(
        spark, (1, "a b"), (1, "a b"), (None, None)
    ).withColumn("ids", F.lit(0))
    packed = pack_pieces(
        tokenize_and_split(docs, queries.tokenizer_file(), capacity=4, end_id=7),
        capacity=4,
    )
    ids = [*Tokenizer.from_file(queries.tokenizer_file()).encode("a b").ids, 7]
    expected = [
        (0, pack_token_ids([*ids, 7]), 4, [1, None], [0, 3]),
        (1, pack_token_ids(ids), 3, [1], [0]),
    ]
    assert sorted(assemble_sequences(packed).collect()) == expected


def test_handles_extra_columns_and_empty_input(spark):
    pieces = make_documents_with_ids(spark, (1, None), (1, None)).withColumns(
        {"piece": F.lit(0), "length": F.lit(2), "offset": F.lit("old")}
    )
    assert check_and_collect(pack_pieces(pieces), "sequence_id", "offset") == [
        (0, 0),
        (0, 2),
    ]
    assert (
        pack_pieces(
            tokenize_and_split(make_documents(spark, []), queries.tokenizer_file())
        ).collect()
        == []
    )

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bayledger.llm import queries
from bayledger.llm.bucket_pointers import find_anchor_runs, refine_buckets
from bayledger.llm.repeated_passages import remove_repeated_passages
from tests.comparison import collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    check_and_collect,
    make_documents,
    apply_random_edits,
    make_document_rows,
    prose,
    make_documents_with_ids,
    write_tables,
)


def brute_force_passage_dedup(texts, length):
    """Yield the removed spans and remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[i : i + length]
        for text in encoded_texts
        for i in range(len(text) - length + 1)
    )
    for text in encoded_texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        yield [run.span() for run in re.finditer(b"\1+", removal_mask)], bytes(
            b for b, is_removed in zip(text, removal_mask) if not is_removed
        )


@settings(deadline=None)
@given(st.lists(st.integers(0, 1), min_size=1, max_size=80), st.integers(1, 12))
def test_refinement_sorts_suffixes_to_the_given_depth(symbols, depth):
    suffixes, pointers = refine_buckets(np.array(symbols, dtype=np.uint64), depth)
    prefixes = [tuple(symbols[i : i + depth]) for i in range(len(symbols))]
    assert [prefixes[i] for i in suffixes] == sorted(
        prefix for prefix in prefixes if prefixes.count(prefix) > 1
    )
    assert (
        len(set(zip(pointers, prefixes)))
        == len(set(prefixes))
        == len(set(pointers[: len(symbols)]))
    )


def test_equal_windows_have_equal_anchors():
    data = bytes(random.Random(1).choices(b"ab", weights=(9, 1), k=80_000))
    starts, anchors = find_anchor_runs(data, 32, 8)
    offsets = np.repeat(anchors, np.diff([*starts, len(data) - 31])) - np.arange(
        len(data) - 31
    )
    windows = [data[i : i + 32] for i in range(len(offsets))]
    assert (
        len(set(zip(windows, offsets))) == len(set(windows))
        and 0 <= offsets.min() <= offsets.max() <= 24
    )


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_brute_force(spark, small_dir, tmp_path, tables):
    passages = [
        prose(size, 100).replace("é", "e")[:size] for size in (199, 200, 201, 207, 208)
    ]
    padded_passages = [
        f"{'<' * (copy + 3)}{copy}{passage}{copy}"
        for passage in passages
        for copy in range(2)
    ]
    boundary_cases = [
        passages[0][:150],
        passages[0][150:] + "0",
        passages[1] + passages[2],
        "é" + passages[0],
        "©" + passages[0],
    ]
    edge_cases = [
        *EDGE_CASE_TEXTS,
        *padded_passages,
        *boundary_cases,
        "a" * 200,
        "b" * 201,
        "cd" * 101,
        "漢" * 5000,
        prose(1, 20_000),
        apply_random_edits(prose(1, 20_000), 1, 500),
    ]
    folder = (
        small_dir
        if tables == "sample"
        else write_tables(
            tmp_path,
            documents=make_document_rows(edge_cases if tables == "odd" else []),
        )
    )
    docs = sorted(collect_tuples(queries.read_table(spark, folder), "doc_id", "text"))
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            docs, brute_force_passage_dedup([text for _, text in docs], 200)
        )
    ]
    assert sorted(collect_tuples(queries.repeated_passages(spark, folder))) == expected


@pytest.mark.parametrize(("length", "bucket_segments"), [(16, 4096), (64, 3)])
def test_matches_brute_force_with_skewed_and_oversized_buckets(
    spark, many_tasks, length, bucket_segments
):
    rng = random.Random(length)
    phrases = [prose(seed, 1 + seed % 9) for seed in range(12)]
    texts = [
        str(rng.random()).join(rng.choices(phrases, k=2))
        + "".join(rng.choices(phrases, k=4))
        for _ in range(700)
    ]
    texts += [
        f"{rng.random()}{prose('hot', 12)}{rng.random()}" for _ in range(3000)
    ] + [prose("copy", 14)] * 3000
    texts += ["".join(rng.choices("ab", weights=(12, 1), k=300)) for _ in range(30)]
    deduplicated = remove_repeated_passages(
        make_documents(spark, texts), length, bucket_segments
    )
    assert [
        row[1:]
        for row in sorted(
            collect_tuples(deduplicated, "doc_id", "removed_spans", "kept_bytes")
        )
    ] == list(brute_force_passage_dedup(texts, length))


def test_handles_edge_case_rows_and_rejects_invalid_length(spark):
    repeated_text = prose(1, 60)
    unique_text = prose(2, 60)
    docs = make_documents_with_ids(
        spark,
        (1, repeated_text),
        (1, repeated_text),
        (1, unique_text),
        (None, f"{repeated_text}!"),
        (None, None),
    ).withColumn("kept_bytes", F.lit(0))
    expected = [
        (1, b""),
        (1, b""),
        (1, unique_text.encode()),
        (None, b""),
        (None, b"!"),
    ]
    assert (
        check_and_collect(remove_repeated_passages(docs), "doc_id", "kept_bytes")
        == expected
    )
    with pytest.raises(ValueError, match="multiple of 8"):
        remove_repeated_passages(docs, 50)

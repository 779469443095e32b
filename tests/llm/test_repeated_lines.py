import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bayledger.llm import queries
from bayledger.llm.repeated_lines import remove_repeated_units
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

LINE = "Thé same five words again"


def brute_force_line_dedup(texts, passage_words=50):
    seen_lines = set()
    first_doc_by_passage = {}
    results = []
    line_counts = Counter(
        tuple(line.lower().split())
        for text in texts
        for line in (text or "").split("\n")
    )
    for doc_id, data in enumerate((text or "").encode() for text in texts):
        removal_mask = bytearray(len(data))
        for line in re.finditer(rb"[^\n]*\n?", data):
            words = tuple(line[0].decode().lower().split())
            is_short_and_rare = (
                len(words) < 5
                and len(" ".join(words).encode()) < 20
                and line_counts[words] < 10
            )
            if words and words in seen_lines and not is_short_and_rare:
                removal_mask[line.start() : line.end()] = b"x" * len(line[0])
            seen_lines.add(words)
        words = list(re.finditer(rb"\S+", data))
        for window in zip(*(words[i:] for i in range(passage_words))):
            if (
                first_doc_by_passage.setdefault(
                    b" ".join(word[0] for word in window).decode().lower(), doc_id
                )
                != doc_id
            ):
                removal_mask[window[0].start() : window[-1].end()] = b"x" * (
                    window[-1].end() - window[0].start()
                )
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        results.append(
            (kept_bytes.decode(), len(spans), len(data) - len(kept_bytes), spans)
        )
    return results


def test_keeps_only_first_occurrence_of_lines_under_skew(spark, many_tasks, tmp_path):
    rng = random.Random(1)
    pool = [prose(seed, 1 + seed % 12) for seed in range(150)] + [LINE] * 100 + [""]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(pool, k=rng.randint(1, 8))) for _ in range(400)),
        prose(0, 50_000) * 2,
    ]
    result = queries.repeated_lines(
        spark, write_tables(tmp_path, documents=make_document_rows(texts)[::-1])
    )
    assert [
        row[1:] for row in sorted(collect_tuples(result))
    ] == brute_force_line_dedup(texts)


def test_duplicate_line_with_few_words_is_kept_only_if_short_and_rare(spark, tmp_path):
    # All lines are synthetic test data, including the licence line.
    removable_lines = {
        "All rights reserved.": 2,
        "这是一个没有空格的很长的句子": 2,
        "Read more": 10,
    }
    exempt_lines = {"Yes.": 9, "x" * 19: 2, f"so{' ' * 30}it is": 2, " \t": 12}
    texts = list(Counter(removable_lines | exempt_lines).elements())
    result = queries.repeated_lines(
        spark, write_tables(tmp_path, documents=make_document_rows(texts))
    )
    expected = [
        "" if text in removable_lines and text in texts[:i] else text
        for i, text in enumerate(texts)
    ]
    assert sorted(collect_tuples(result, "doc_id", "text")) == list(enumerate(expected))


@pytest.mark.parametrize(("min_occurrences", "kept"), [(2, ""), (3, "Yes.")])
def test_duplicate_rows_count_once_towards_min_occurrences(
    spark, min_occurrences, kept
):
    deduplicated = remove_repeated_units(
        make_documents_with_ids(spark, *[(1, "Yes.")] * 12, (2, "Yes.")),
        min_occurrences=min_occurrences,
    )
    assert check_and_collect(deduplicated, "doc_id", "kept_text") == [
        *[(1, "Yes.")] * 12,
        (2, kept),
    ]


def test_removes_inline_passages_at_word_boundaries_under_skew(
    spark, many_tasks, tmp_path
):
    passage = prose("passage", 50, 50)
    long_text = prose("long", 30_000, 30_000)
    texts = [
        *(
            f"{prose(i, i % 40, 99)} {passage} {prose(-i - 1, 1 + i % 7)}"
            for i in range(300)
        ),
        f"wrapped anew {prose('passage', 50, 4).replace('.', '').upper()}. yelled",
        f"one word short {passage.split(' ', 1)[1]}",
        long_text,
        apply_random_edits(long_text, 1, 300),
        "again " * 400,
        "again " * 70,
    ]
    result = sorted(
        collect_tuples(
            queries.repeated_lines(
                spark, write_tables(tmp_path, documents=make_document_rows(texts))
            )
        )
    )
    assert [row[1:] for row in result] == brute_force_line_dedup(texts)
    assert [result[i][1] for i in (0, 300, 301)] == [
        texts[0],
        "wrapped anew  yelled",
        texts[301],
    ]


@pytest.mark.parametrize("passage_words", [0, 1, 9])
def test_passage_dedup_matches_brute_force_on_two_word_vocabulary(spark, passage_words):
    rng = random.Random(passage_words)
    texts = [
        "".join(rng.choices(["a ", "é\t ", "a\n"], [9, 9, 1], k=rng.randrange(60)))
        for _ in range(60)
    ]
    deduplicated = remove_repeated_units(
        make_documents(spark, texts), passage_words=passage_words
    )
    expected = [
        (kept_text, spans)
        for kept_text, _, _, spans in brute_force_line_dedup(texts, passage_words)
    ]
    assert [
        row[1:]
        for row in sorted(
            collect_tuples(deduplicated, "doc_id", "kept_text", "removed_spans")
        )
    ] == expected


def test_passage_dedup_respects_priority_on_edge_case_rows(spark):
    passage = "ﬁve\u00a0¨ " + prose(1, 60, 60)
    docs = make_documents_with_ids(
        spark,
        (None, f"a {passage}"),
        (1, f"b {passage}"),
        (2, passage),
        (2, passage),
        (3, None),
    )
    expected = [(1, "b "), (2, passage), (2, passage), (3, ""), (None, "a ")]
    assert (
        check_and_collect(
            remove_repeated_units(docs, priority=-F.col("doc_id")),
            "doc_id",
            "kept_text",
        )
        == expected
    )


def test_units_are_normalised_and_priority_overrides_id_order(spark):
    docs = make_documents(spark, [f"a\n{LINE}\nb", " THÉ  same ﬁve\twords again\r\n"])
    deduplicated = remove_repeated_units(docs, priority=F.nullif("doc_id", F.lit(0)))
    assert sorted(collect_tuples(deduplicated, "doc_id", "removed_spans")) == [
        (0, [(2, 29)]),
        (1, []),
    ]


def test_paragraph_dedup_ignores_line_breaks(spark):
    docs = make_documents(
        spark,
        [
            "one two three\nfour five\n\nsix",
            "start\n \none two\nthree four five\n\n\nend",
        ],
    )
    assert max(
        collect_tuples(remove_repeated_units(docs, "paragraph"), "doc_id", "kept_text")
    ) == (1, "start\n \nend")


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_documents_with_ids(
        spark, (None, LINE), (4, LINE), (4, LINE), (5, f"x\n{LINE}"), (5, "y")
    ).withColumn("kept_text", F.lit(0))
    expected = [(4, LINE), (4, LINE), (5, "x\n"), (5, "y"), (None, "")]
    assert (
        check_and_collect(remove_repeated_units(docs), "doc_id", "kept_text")
        == expected
    )
    assert remove_repeated_units(make_documents(spark, [])).collect() == []

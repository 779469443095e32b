from collections import Counter

import corpus_pipeline
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    prose,
    make_documents_with_ids,
    write_tables,
)

CLEAN_DOCS = [
    {"doc_id": i, "text": prose(i, 120), "source": "big" if i % 10 else "small"}
    for i in range(400)
]
# Synthetic low-quality text: edge cases, a navigation bar and a single repeated word.
LOW_QUALITY_DOCS = [
    {"doc_id": 1000 + i, "text": text}
    for i, text in enumerate(
        [*EDGE_CASE_TEXTS, prose(1, 99).replace(" ", " | "), "buy " * 99]
    )
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[1] | {"doc_id": 2001},
    CLEAN_DOCS[2],
    CLEAN_DOCS[3]
    | {"doc_id": 2003, "text": apply_random_edits(CLEAN_DOCS[3]["text"], 1, 2)},
]


def run_stages(spark, docs, folder):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        yield docs.columns, docs.collect()


def test_each_stage_produces_expected_output(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        documents=[*CLEAN_DOCS, *LOW_QUALITY_DOCS, *DUPLICATE_DOCS],
        labels=[(0, 1), (4, 1), (1008, 0), (1009, 0)],
    )
    columns, results = zip(
        *run_stages(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    )
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, packed_ids = (
        sorted(row.doc_id for row in rows) for rows in results
    )
    assert all(names == list(DOCUMENTS_SCHEMA) for names in columns[:-1])
    assert filtered_ids == sorted([*range(400), 2, 2001, 2003])
    assert exact_dedup_ids == [0, *range(2, 400), 2001, 2003]
    assert near_dedup_ids == exact_dedup_ids[:-1]
    source_counts = Counter(row.source for row in results[3])
    assert set(mixed_ids) < set(near_dedup_ids) and source_counts["small"] == 40
    assert (
        abs(source_counts["big"] / 7 - source_counts["small"]) <= 4
    ), "the weights are 7 to 1, and a block is four documents"
    assert packed_ids == mixed_ids and all(
        len(row.ids) == 4 * row.length for row in results[4]
    )


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    docs = make_documents_with_ids(
        spark,
        (1, prose(1, 60)),
        (1, prose(1, 60)),
        (2, None),
        (3, ""),
        (None, prose(2, 30_000)),
    )
    counts = [
        len({row.doc_id for row in stage(spark, docs, str(tmp_path)).collect()})
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [2, 3, 4, 4, 4]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(tmp_path, documents=[], labels=[])
        ).collect()
        == []
    )

import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bayledger.llm import queries
from bayledger.llm.sharding import assign_shards, write_shards
from tests.comparison import collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    check_and_collect,
    make_documents,
    make_document_rows,
    prose,
    make_documents_with_ids,
    write_tables,
)

VARIABLE_LENGTH_TEXTS = [
    f"{i} " + "é" * int(random.Random(i).paretovariate(2) * 20) for i in range(4000)
]
CORPORA = {
    "varied": [*VARIABLE_LENGTH_TEXTS, *VARIABLE_LENGTH_TEXTS[:300], *EDGE_CASE_TEXTS],
    "a third are copies": [*VARIABLE_LENGTH_TEXTS, *[prose(1, 20)] * 2000],
    "most are null": [*VARIABLE_LENGTH_TEXTS[:1000], *[None] * 5000],
    "all are equal": ["same"] * 3000,
    "one is huge": [*VARIABLE_LENGTH_TEXTS, "x" * 2_000_000],
    "fewer than shards": ["a", "b"],
    "none": [],
}


@pytest.mark.parametrize("name", CORPORA)
def test_shards_are_balanced_and_slots_are_contiguous(spark, tmp_path, name):
    encoded_texts = [(text or "").encode() for text in CORPORA[name]]
    rows = sorted(
        queries.document_shards(
            spark, write_tables(tmp_path, documents=make_document_rows(CORPORA[name]))
        ).collect()
    )
    assert [row[:4] for row in rows] == [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in enumerate(encoded_texts)
    ]
    shards = [[row for row in rows if row.shard == shard] for shard in range(8)]
    mean_shard_size = sum(row.size for row in rows) / 8
    max_doc_size = max((row.size for row in rows), default=0)
    assert sum(map(len, shards)) == len(encoded_texts)
    for shard_rows in shards:
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - mean_shard_size) <= max(
            mean_shard_size / 32, max_doc_size
        )


def test_written_shards_colocate_duplicates_regardless_of_partitioning(spark, tmp_path):
    docs = make_documents(spark, [f"text {i % 6000}" for i in range(12_000)])
    write_shards(docs.repartition(5), 3, str(tmp_path / "shards"))
    written = sorted(
        collect_tuples(
            spark.read.parquet(str(tmp_path / "shards")),
            "doc_id",
            "text",
            "shard",
            "slot",
        )
    )
    assert written == sorted(
        collect_tuples(assign_shards(docs, 3), "doc_id", "text", "shard", "slot")
    )
    shards_by_text = defaultdict(set)
    for _, text, shard, _ in written:
        shards_by_text[text].add(shard)
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_handles_edge_case_rows_and_rejects_zero_shards(spark):
    docs = make_documents_with_ids(
        spark, (1, "a"), (1, "a"), (None, None), (-(2**63), "a")
    ).withColumn("slot", F.lit("old"))
    assert check_and_collect(assign_shards(docs, 1), "shard", "slot") == [
        (0, 0),
        (0, 1),
        (0, 2),
        (0, 3),
    ]
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(docs, 0)

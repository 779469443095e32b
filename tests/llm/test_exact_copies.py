import pytest
from pyspark.sql import functions as F

from bayledger.llm import queries, statements
from bayledger.llm.exact_copies import drop_exact_duplicates, mark_exact_duplicates
from tests.comparison import assert_same_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    check_and_collect,
    make_document_rows,
    prose,
    run_sql,
    make_documents_with_ids,
    write_tables,
)

LONG_TEXT = prose(1, 100_000)
# Includes texts that only the second or third comparison stage can distinguish, and a hot key.
TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    "ab",
    "Ab",
    "é",
    "ab ",
    LONG_TEXT + "a",
    LONG_TEXT + "b",
    LONG_TEXT + "a",
    *["hot"] * 500,
    *map(str, range(100, 700)),
]


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_duplicate_groups_match_reference_sql(
    spark_as_if_large, medium, tmp_path, tables
):
    folder = (
        medium.folder
        if tables == "sample"
        else write_tables(
            tmp_path, documents=make_document_rows(TEXTS if tables == "odd" else [])
        )
    )
    assert_same_table(
        queries.exact_duplicates(spark_as_if_large, folder).toArrow(),
        run_sql(statements.EXACT_DUPLICATES, folder),
    )


def test_handles_nulls_and_duplicate_ids(spark):
    docs = make_documents_with_ids(
        spark,
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (None, "a"),
        (None, None),
        (None, ""),
    )
    assert check_and_collect(
        mark_exact_duplicates(docs.withColumn("kept", F.lit(0))),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    ) == [
        (1, 2, 4, False),
        (2, 2, 4, True),
        (2, 2, 4, True),
        (2, 3, 2, False),
        (3, 3, 2, True),
        (None, 2, 4, False),
        (None, None, 2, True),
        (None, None, 2, True),
    ]
    assert check_and_collect(drop_exact_duplicates(docs), "doc_id") == [
        (2,),
        (3,),
        (None,),
    ]

"""Small synthetic corpora and helpers for the tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import make_arrow_table, make_dataframe

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "ÉÜ straße 漢字 🙂 a b c",
    "a\0b\x1cc\x85d",
    "x\r\nx\r\nx",
]
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row",
    "digest",
    "count",
    "n",
    "root",
    "node",
    "key",
    "range",
    "data",
    "_salt",
    "_salts",
    "_hot_key",
    "a.b",
)


def prose(seed: object, words: int, line_words: int = 25) -> str:
    """Generate sentences of random words. Each seed produces distinct text."""
    rng = random.Random(str(seed))
    tokens = [
        "".join(rng.choices("abcdefghijklmnoprstuvé", k=rng.randint(2, 9)))
        for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + line_words]) + "."
        for start in range(0, words, line_words)
    )


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_document_rows(texts: Iterable[str | None]) -> list[dict]:
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_dataframe(spark, DOCUMENTS_SCHEMA, make_document_rows(texts))


def make_documents_with_ids(
    spark: SparkSession, *rows: tuple[int | None, str | None]
) -> DataFrame:
    """Build documents with the given IDs and an extra column for each name in ``INTERNAL_COLUMN_NAMES``."""
    docs = make_dataframe(
        spark,
        DOCUMENTS_SCHEMA,
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
    )
    return docs.withColumns({name: F.lit("mine") for name in INTERNAL_COLUMN_NAMES})


def check_and_collect(result: DataFrame, *columns: str) -> list[tuple]:
    """Assert that the extra columns from ``make_documents_with_ids`` are preserved and column names are unique.

    Return the selected ``columns`` as tuples, sorted with nulls last.
    """
    rows = result.collect()
    assert all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)
    assert len(set(result.columns)) == len(result.columns)
    selected = (tuple(row[column] for column in columns) for row in rows)
    return sorted(
        selected, key=lambda values: [(value is None, value) for value in values]
    )


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "pages": PAGES_SCHEMA,
        "labels": LABELS_SCHEMA,
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(schemas[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(statement: str, folder: str, table: str = "documents") -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()

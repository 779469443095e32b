"""End-to-end tests of each CLI command on Parquet input. The addresses and the key are synthetic."""

import pytest

from bayledger.llm import queries
from bayledger.llm.cli import main
from tests.comparison import collect_tuples
from tests.llm.samples import make_document_rows, prose, write_tables

TEXTS = [prose(1, 60), prose(1, 60), "call 212-555-0134"]


@pytest.fixture
def run(spark, tmp_path):
    write_tables(
        tmp_path,
        documents=make_document_rows(TEXTS),
        pages=[(1, "http://a.example/", "<p>")],
    )

    def run_command(name, *options, table="documents.parquet", out="out"):
        main([name, f"{tmp_path}/{table}", f"{tmp_path}/{out}", *options])
        return lambda column: sorted(
            value
            for (value,) in collect_tuples(
                spark.read.parquet(f"{tmp_path}/{out}"), column
            )
        )

    return run_command


@pytest.mark.parametrize(
    ("arguments", "column", "expected"),
    [
        ("judge", "kept", [False, True, True]),
        ("drop-copies", "doc_id", [1, 2]),
        ("cut-lines", "kept_text", sorted(["", *TEXTS[1:]])),
        ("cut-passages", "kept_bytes", [b"", b"", TEXTS[2].encode()]),
        ("mix", "position", [0, 1, 2]),
        ("shard --shards=1", "slot", [0, 1, 2]),
    ],
)
def test_commands_write_expected_output(run, arguments, column, expected):
    assert run(*arguments.split())(column) == expected


def test_documents_are_packed_into_sequences(run):
    (doc_ids,) = run("pack", f"--tokenizer={queries.tokenizer_file()}")("doc_ids")
    assert sorted(doc_ids) == [0, 1, 2]


def test_pseudonymize_and_archive_round_trip(run, tmp_path):
    (tmp_path / "key").write_text("a key for tests\n")
    key_option = f"--key-file={tmp_path}/key"
    assert run("pseudonymize", key_option, out="hidden")("text") != sorted(TEXTS)
    assert run("pseudonymize", key_option, "--restore", table="hidden")(
        "text"
    ) == sorted(TEXTS)
    run("archive", table="pages.parquet", out="web")
    assert run(
        "fetch", f"--archive={tmp_path}/web", table="pages.parquet", out="fetched"
    )("payload") == [b"<p>"]

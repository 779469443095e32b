"""Tests for WARC archives. All pages and URLs are synthetic."""

import gzip
import hashlib
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bayledger.llm import capture_index, queries, statements, warc_format
from bayledger.llm.warc import WebArchive
from tests.comparison import assert_same_table, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    prose,
    run_sql,
    write_tables,
)
from tests.rows import make_dataframe

EDGE_CASE_URLS = [
    None,
    "",
    "no url",
    "http://[::1]:x/",
    "http://é.example/ü?b=2&a=1",
    "http://a.example/\r\nWARC-Type: revisit",
]
BODIES = [
    *EDGE_CASE_TEXTS * 2,
    *["é" * 50] * 3,
    *["x" * 99] * 2,
    "\r\n\r\nWARC/1.1\r\n\r\n" * 9,
    prose(1, 200_000),
    *[prose(2, 40)] * 300,
]
EDGE_CASE_PAGES = [
    (-i, EDGE_CASE_URLS[i % len(EDGE_CASE_URLS)], body) for i, body in enumerate(BODIES)
]
SITE_PAGES = [
    (i, f"https://s{i % 7}.example.org/{i}", prose(i % 400, 30)) for i in range(500)
]
SITE_PAGES += [
    (500 + i, "http://www.hot.example.org/", f"version {i}") for i in range(250)
]


def make_urls(spark, *urls):
    return make_dataframe(spark, {"url": "string"}, [(url,) for url in urls])


@pytest.fixture(scope="module")
def archive(spark_as_if_large, tmp_path_factory):
    archive = WebArchive(
        spark_as_if_large, str(tmp_path_factory.mktemp("web") / "with space")
    )
    archive.write(
        make_dataframe(archive.spark, PAGES_SCHEMA, SITE_PAGES),
        datetime(2025, 3, 1, tzinfo=UTC),
        archive_bytes=20_000,
        block_lines=10,
    )
    return archive


@pytest.mark.parametrize(
    ("url", "key"),
    [
        (
            "HTTPS://user@www2.Blog.Example.com:443/A?z=1&a=2#top",
            "com,example,blog)/a?a=2&z=1",
        ),
        ("http://example.com", "com,example)/"),
        ("http://example.com:8080/a b", "com,example:8080)/a%20b"),
        (None, "about:blank"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert (
        warc_format.url_key(url)
        == warc_format.url_key(warc_format.target_uri(url))
        == key
    )


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_round_trip_matches_reference_sql(
    spark_as_if_large, small_dir, tmp_path, tables
):
    pages = [*EDGE_CASE_PAGES, *EDGE_CASE_PAGES[-3:]] if tables == "odd" else []
    data_dir = small_dir if tables == "sample" else write_tables(tmp_path, pages=pages)
    expected = run_sql(statements.ARCHIVED_PAGES, data_dir, "pages")
    assert_same_table(
        queries.archived_pages(spark_as_if_large, data_dir).toArrow(), expected
    )


def test_archive_files_parse_sequentially_as_standard_warc(archive):
    records = []
    files = list(Path(archive.folder, "archives").glob("*.warc.gz"))
    for file in files:
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
            length = int(fields["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            assert fields["WARC-Date"] == "2025-03-01T00:00:00Z"
            records.append(
                (
                    fields["WARC-Type"],
                    fields["WARC-Record-ID"],
                    fields.get("WARC-Refers-To"),
                )
            )
            remaining = remaining[length + 4 :]
    response_ids = {
        record_id for record_type, record_id, _ in records if record_type == "response"
    }
    assert (
        len(files) > 8
        and len(response_ids) == 650
        and len(set(records)) == 750 + len(files)
    )
    assert all(
        refers_to in response_ids
        for record_type, _, refers_to in records
        if record_type == "revisit"
    )


def test_single_url_lookup_selects_one_index_block(archive):
    key = warc_format.url_key(SITE_PAGES[123][1])
    key_ranges = make_dataframe(
        archive.spark, {"low": "string", "high": "string"}, [(key, key)]
    )
    assert capture_index.find_blocks(key_ranges, f"{archive.folder}/index").count() == 1


def test_lookups_span_blocks_and_ignore_missing_urls(archive):
    urls = make_urls(
        archive.spark,
        "https://hot.example.org#x",
        SITE_PAGES[3][1],
        SITE_PAGES[3][1],
        "http://a.a/",
        "http://z.z/",
    )
    assert sorted(
        row.page_id for row in archive.records(archive.captures(urls)).collect()
    ) == [3, *range(500, 750)]


def test_prefix_lookup_reads_site_and_resolves_revisit_payloads(archive):
    records = archive.records(
        archive.captures(
            make_urls(archive.spark, "http://s2.example.org/"), as_prefixes=True
        )
    )
    expected = [
        (page_id, url, html.encode())
        for page_id, url, html in SITE_PAGES
        if "//s2." in url
    ]
    assert (
        sorted(
            collect_tuples(archive.with_payloads(records), "page_id", "url", "payload")
        )
        == expected
    )


def test_write_handles_null_ids_and_extra_columns(spark, tmp_path):
    pages = make_dataframe(
        spark,
        PAGES_SCHEMA,
        [
            (None, "a", "x" * 100),
            (5, "b", "x" * 100),
            (None, "c", "y" * 100),
            (None, "d", "y" * 100),
        ],
    )
    archive = WebArchive(spark, str(tmp_path))
    archive.write(
        pages.withColumns(
            {name: F.lit(0) for name in ("digest", "payload", "original", "n")}
        )
    )
    actual = sorted(
        collect_tuples(
            archive.records(archive.captures(pages)), "url", "page_id", "refers_to"
        )
    )
    assert actual == [
        ("a", None, 5),
        ("b", 5, None),
        ("c", None, None),
        ("d", None, None),
    ]
    with pytest.raises(FileExistsError):
        archive.write(pages)


def test_parse_record_rejects_corrupted_records():
    page = {
        "page_id": 1,
        "url": "a",
        "payload": b"abc",
        "size": 3,
        "digest": hashlib.sha256(b"abc").hexdigest(),
        "original": None,
    }
    record = warc_format.build_page_record(page, "2025-03-01T00:00:00Z")
    assert warc_format.parse_record(record)["payload"] == b"abc"
    # Deliberately corrupt the record by truncating it or altering its payload.
    for corrupted in (record[:-2], record.replace(b"\nabc", b"\nabd")):
        with pytest.raises(ValueError, match="damaged"):
            warc_format.parse_record(corrupted)

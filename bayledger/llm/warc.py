"""Write web pages to WARC files and read records back through the capture index.

An archive directory contains ``archives/*.warc.gz`` and their ``index``. Tasks write to unique file names, and the
index lists only the output of successful tasks. A lost executor may therefore leave an orphaned file, but never causes
a missing or duplicate record. The directory must be accessible to both the Spark and Arrow file systems on every
executor.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayledger import settings
from bayledger.llm import capture_index, warc_format
from bayledger.llm.batches import map_rows
from bayledger.llm.corpus import deduplicate_by_key, store
from bayledger.operators.joins import join_groups
from bayledger.sources import files

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
_RECORD_SCHEMA = """page_id bigint, url string, record_type string, refers_to bigint, refers_to_url string,
    payload_bytes bigint, payload_digest string, payload binary, url_key string"""
# Keys are ASCII, so this sorts after any character that can follow a prefix.
_MAX_KEY_SENTINEL = "\x7f"


def _deduplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the pages to archive, replacing each duplicate payload with a reference to the ``original`` page."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        F.length(payload).alias("size"),
        F.sha2(payload, 256).alias("digest"),
    )
    original = F.min(
        F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    ).alias("original")
    groups = (
        hashed_pages.filter(F.col("size") >= min_bytes)
        .groupBy("digest")
        .agg(original, F.count("*").alias("n"))
    )
    duplicate_groups = store(groups.filter(F.col("n") > 1))
    joined = join_groups(
        hashed_pages,
        duplicate_groups,
        ["digest"],
        "page_id",
        "left",
        duplicate_groups,
        F.col("n"),
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    columns = {
        "original": F.when(is_revisit, F.col("original")),
        "payload": F.when(~is_revisit, F.col("payload")),
    }
    return joined.withColumns(columns).drop("n")


@dataclass(frozen=True)
class WebArchive:
    spark: SparkSession
    folder: str

    def _path(self, name: str) -> str:
        return f"{files.qualify_path(self.spark, self.folder)}/{name}"

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        archive_bytes: int = ARCHIVE_BYTES,
        block_lines: int = capture_index.BLOCK_LINES,
    ) -> None:
        """Write one WARC record per row of ``page_id``, ``url`` and ``html``. The index must not already exist.

        Among identical payloads of at least ``min_revisit_bytes``, the smallest ``page_id`` becomes the response
        record and the rest become revisit records. Rows tied for the smallest id are all responses, and a null id is
        a response only if no row in its group has an id. A null ``html`` is treated as empty, and a null ``url`` as
        ``about:blank``. Other columns are ignored, and empty input produces an empty index.
        """
        if files.exists(self.spark, self._path("index/parts")):
            raise FileExistsError(f"{self.folder} already holds an archive")
        archives_dir = self._path("archives")
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )

        def write_files(rows: Iterator[dict]) -> Iterator[dict]:
            for first_page in rows:
                name = f"{uuid.uuid4().hex}.warc.gz"
                with warc_format.create_file(f"{archives_dir}/{name}") as archive:
                    offset = archive.write(
                        warc_format.compress(warc_format.build_info_record(name, date))
                    )
                    for page in chain([first_page], rows):
                        length = archive.write(
                            warc_format.compress(
                                warc_format.build_page_record(page, date)
                            )
                        )
                        key = warc_format.url_key(page["url"])
                        yield {
                            "url_key": key,
                            "file": name,
                            "offset": offset,
                            "length": length,
                        }
                        offset += length
                        if offset >= archive_bytes:
                            break

        captures = store(
            map_rows(
                _deduplicate_payloads(pages, min_revisit_bytes),
                write_files,
                capture_index.CAPTURE_SCHEMA,
            )
        )
        capture_index.write_index(captures, self._path("index"), block_lines)

    def captures(self, urls: DataFrame, as_prefixes: bool = False) -> DataFrame:
        """Look up the record locations for the given ``url`` values, matching by prefix if ``as_prefixes`` is set."""
        upper_bound_suffix = _MAX_KEY_SENTINEL if as_prefixes else ""

        def to_key_ranges(rows: Iterator[dict]) -> Iterator[dict]:
            return (
                {"low": key, "high": key + upper_bound_suffix}
                for key in (warc_format.url_key(row["url"]) for row in rows)
            )

        ranges = map_rows(
            urls.select("url"), to_key_ranges, "low string, high string"
        ).distinct()
        return capture_index.look_up_captures(ranges, self._path("index"))

    def records(self, captures: DataFrame) -> DataFrame:
        """Fetch records by range reads and verify them. A revisit has no ``payload``, only its size and digest."""
        archives_dir = self._path("archives")

        def read_records(rows: Iterator[dict]) -> Iterator[dict]:
            for name, file_captures in groupby(rows, itemgetter("file")):
                with warc_format.open_file(f"{archives_dir}/{name}") as archive:
                    for capture in file_captures:
                        record = warc_format.decompress(
                            archive.read_at(capture["length"], capture["offset"])
                        )
                        yield warc_format.parse_record(record) | {
                            "url_key": capture["url_key"]
                        }

        # Set the partition count explicitly, or Spark would size partitions by the small index rows, not the records.
        partitioned = store(captures).repartitionByRange(
            settings.shuffle_partitions(self.spark), "file", "offset"
        )
        return map_rows(
            partitioned.sortWithinPartitions("file", "offset"),
            read_records,
            _RECORD_SCHEMA,
        )

    def with_payloads(self, records: DataFrame) -> DataFrame:
        """Return the records with each revisit's payload filled in from the response it refers to."""
        records = store(records)
        is_revisit = F.col("record_type") == warc_format.REVISIT
        revisits = records.filter(is_revisit).drop("payload")
        originals = self.records(
            self.captures(revisits.select(F.col("refers_to_url").alias("url")))
        ).filter(~is_revisit)
        payloads = store(
            deduplicate_by_key(
                originals.select("payload_digest", "payload"), "payload_digest"
            )
        )
        resolved_revisits = join_groups(
            revisits, payloads, ["payload_digest"], "page_id", "left"
        )
        return records.filter(~is_revisit).unionByName(resolved_revisits)

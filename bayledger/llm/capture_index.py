"""A two-level index from URL keys to record locations.

Captures are sorted by key and written as text lines in compressed blocks, one part file per task. Each part file
has a sparse sidecar index with the first and last key of every block. A lookup binary-searches the list of part
files and then a block index, reads only the blocks that may contain its key, and searches those.

The list of part files is collected on the driver and sent to the tasks. It has at most one row per shuffle partition.
"""

import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from bayledger.llm.batches import map_rows
from bayledger.llm.warc_format import compress, create_file, decompress, open_file

BLOCK_LINES = 256
CAPTURE_SCHEMA = "url_key string, file string, offset bigint, length bigint"
_PARTS_SCHEMA = "first_key string, last_key string, part string"


def _encode_lines(lines: Iterable[Iterable[object]]) -> bytes:
    return "".join(" ".join(map(str, fields)) + "\n" for fields in lines).encode()


def _decode_lines(data: bytes) -> list[list[str]]:
    return [line.split(" ") for line in data.decode().splitlines()]


def _find_overlapping_entries(
    entries: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Binary-search sorted ``(first_key, last_key, ...)`` entries for those that overlap ``[low, high]``."""
    return entries[
        bisect_left(entries, low, key=itemgetter(1)) : bisect_right(
            entries, high, key=itemgetter(0)
        )
    ]


def write_index(
    captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write an index of ``CAPTURE_SCHEMA`` rows to a new folder. One key's captures may span many blocks and files."""

    def write_part(rows: Iterator[dict]) -> Iterator[dict]:
        if (first_row := next(rows, None)) is None:
            return
        part, block_index = f"{uuid.uuid4().hex}.cdx", []
        with create_file(f"{folder}/blocks/{part}.gz") as part_file:
            for block in batched(chain([first_row], rows), block_lines):
                compressed = compress(
                    _encode_lines(capture.values() for capture in block)
                )
                block_index.append(
                    (
                        block[0]["url_key"],
                        block[-1]["url_key"],
                        part_file.tell(),
                        len(compressed),
                    )
                )
                part_file.write(compressed)
        with create_file(f"{folder}/blocks/{part}.idx") as index_file:
            index_file.write(_encode_lines(block_index))
        yield {
            "first_key": block_index[0][0],
            "last_key": block_index[-1][1],
            "part": part,
        }

    sort_keys = ["url_key", "file", "offset"]
    sorted_captures = (
        captures.select(*sort_keys, "length")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    map_rows(sorted_captures, write_part, _PARTS_SCHEMA).write.parquet(
        f"{folder}/parts"
    )


def find_blocks(ranges: DataFrame, folder: str) -> DataFrame:
    """Return the ``part``, ``offset`` and ``length`` of the blocks that overlap each ``[low, high]`` key range."""
    parts = sorted(
        map(
            tuple,
            ranges.sparkSession.read.schema(_PARTS_SCHEMA)
            .parquet(f"{folder}/parts")
            .collect(),
        )
    )

    def search_block_indexes(rows: Iterator[dict]) -> Iterator[dict]:
        cached_part, block_index = None, []
        for key_range in rows:
            for _, _, part in _find_overlapping_entries(parts, **key_range):
                if part != cached_part:
                    with open_file(f"{folder}/blocks/{part}.idx") as index_file:
                        cached_part, block_index = part, _decode_lines(
                            index_file.read()
                        )
                for _, _, offset, length in _find_overlapping_entries(
                    block_index, **key_range
                ):
                    yield key_range | {
                        "part": part,
                        "offset": int(offset),
                        "length": int(length),
                    }

    sorted_ranges = (
        ranges.select("low", "high")
        .repartitionByRange("low")
        .sortWithinPartitions("low")
    )
    return map_rows(
        sorted_ranges,
        search_block_indexes,
        "low string, high string, part string, offset bigint, length bigint",
    )


def look_up_captures(ranges: DataFrame, folder: str) -> DataFrame:
    """Return the captures in each ``[low, high]`` key range. Each block is read once."""

    def search_blocks(rows: Iterator[dict]) -> Iterator[dict]:
        for part, part_ranges in groupby(rows, itemgetter("part")):
            with open_file(f"{folder}/blocks/{part}.gz") as part_file:
                for (offset, length), block_ranges in groupby(
                    part_ranges, itemgetter("offset", "length")
                ):
                    lines = _decode_lines(decompress(part_file.read_at(length, offset)))
                    keys = [line[0] for line in lines]
                    for key_range in block_ranges:
                        matches = lines[
                            bisect_left(keys, key_range["low"]) : bisect_right(
                                keys, key_range["high"]
                            )
                        ]
                        for key, file, start, size in matches:
                            yield {
                                "url_key": key,
                                "file": file,
                                "offset": int(start),
                                "length": int(size),
                            }

    ranges_by_block = (
        find_blocks(ranges, folder)
        .repartition("part", "offset")
        .sortWithinPartitions("part", "offset")
    )
    return map_rows(ranges_by_block, search_blocks, CAPTURE_SCHEMA)

"""Exact substring deduplication: remove all long repeated strings, using suffix sorting with bucket-pointer refinement.

A global suffix array would shuffle many times the corpus size, so the initial q-gram buckets are distributed instead:

1. Split each text into segments, the runs of windows that share an anchor q-gram. Equal windows have the same anchor,
   so they fall into the same bucket, and no task needs another task's pointers.
2. Build the buckets from digests only. A segment that is alone in its bucket has no repeats, and one with an exact
   duplicate is fully repeated. Segment bytes are shuffled only for unresolved buckets, once per distinct segment.
3. Refine those buckets by the bucket pointers of later offsets, until their suffixes match over a full window.
4. Reprocess buckets that are too large for one task with a longer q-gram. The recursion ends at the latest when the
   q-gram is as long as the window, because a bucket then contains only identical segments.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayledger.llm.batches import slice_by_bytes, rebatch_by_group
from bayledger.llm.bucket_pointers import (
    CELL_BYTES,
    find_anchor_runs,
    find_repeated_windows,
)
from bayledger.llm.corpus import (
    ROW_KEY_TYPE,
    evaluate_once,
    row_key,
    store,
    text_bytes,
    join_results,
)
from bayledger.llm.spans import EMPTY_SPANS_SQL, merge_spans, remove_spans
from bayledger.operators.skew import find_hot_keys, with_salt_count

PASSAGE_BYTES = 200
BUCKET_SEGMENTS = 4096
_TEXT_BYTES_PER_BATCH = 2 << 20


def _segment_batch(
    texts: pa.RecordBatch, length: int, qgram_size: int
) -> pa.RecordBatch:
    """Split a batch of texts into segments. Each text must contain at least one full window."""
    data = b"".join(texts["data"].to_pylist())
    text_ends = np.cumsum(pc.binary_length(texts["data"]).to_numpy(), dtype=np.int64)
    text_starts = np.concatenate([[0], text_ends[:-1]])
    run_starts, anchors = find_anchor_runs(data, length, qgram_size)
    # Runs are computed on the concatenated texts. Split them at text boundaries and drop windows that cross one.
    boundaries = np.sort(
        np.concatenate([run_starts, text_starts, text_ends - length + 1]), kind="stable"
    )
    text_indices = np.searchsorted(text_ends, boundaries[:-1], side="right")
    starts = boundaries[:-1]
    stops = boundaries[1:] - 1 + length
    is_valid = (boundaries[1:] > starts) & (stops <= text_ends[text_indices])
    text_indices, starts, stops = (
        text_indices[is_valid],
        starts[is_valid],
        stops[is_valid],
    )
    anchors = anchors[np.searchsorted(run_starts, starts, side="right") - 1]

    def hash_slices(
        slice_starts: np.ndarray, slice_ends: np.ndarray, seed: int
    ) -> np.ndarray:
        bounds = zip(slice_starts.tolist(), slice_ends.tolist(), strict=True)
        hashes = (
            xxhash.xxh3_64_intdigest(data[start:end], seed) for start, end in bounds
        )
        return np.fromiter(hashes, np.uint64, len(slice_starts)).view(np.int64)

    positions = {
        "at": starts - text_starts[text_indices],
        "size": stops - starts,
        "anchor": anchors - starts,
    }
    columns = {name: texts[name].take(text_indices) for name in ("row", "origin")}
    columns |= {name: values.astype(np.int32) for name, values in positions.items()}
    columns |= {
        "bucket": hash_slices(anchors, anchors + qgram_size, seed=1),
        "digest": hash_slices(starts, stops, seed=0),
    }
    return pa.record_batch(columns)


def _build_segments(texts: DataFrame, length: int, qgram_size: int) -> DataFrame:
    """Return segment metadata only. ``at`` is the offset in the text, ``origin`` the text's offset in its document."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _segment_batch(batch[rows], length, qgram_size)
                for rows in slice_by_bytes(batch["data"], _TEXT_BYTES_PER_BATCH)
            )

    schema = f"row {ROW_KEY_TYPE}, origin bigint, at int, size int, anchor int, bucket bigint, digest bigint"
    return store(
        texts.filter(F.length("data") >= length).mapInArrow(segment_batches, schema)
    )


def _classify_segments(segments: DataFrame, bucket_segments: int) -> DataFrame:
    """Return the segments that are exact duplicates (``copied``) or needed for refinement (``wanted``).

    ``crowded`` flags oversized buckets. Hot buckets and digests are salted across tasks. Their rows need not be
    co-located: a hot bucket is treated as oversized, and a hot digest is a known duplicate. Hot keys are detected by
    sampling, which affects only load balancing.
    """
    stride = max(1, bucket_segments // 100)
    sample = segments.filter(
        F.pmod(F.xxhash64("row", "origin", "at"), F.lit(stride)) == 0
    )
    keys = sample.select(F.explode(F.array("bucket", "digest")).alias("key"))
    hot_keys = find_hot_keys(keys, "key", F.lit(stride), min_rows=bucket_segments)
    with_salts = with_salt_count(
        with_salt_count(segments, F.col("bucket"), hot_keys, "bucket_salts"),
        F.col("digest"),
        hot_keys,
        "salts",
    )
    is_hot_bucket = (F.col("bucket_salts") > 1) | (F.col("salts") > 1)
    is_hot_digest = F.col("salts") > 1
    salted_bucket = F.xxhash64(
        "bucket", "digest", F.pmod(F.hash("row", "origin", "at"), F.col("salts"))
    )
    salted = with_salts.withColumn(
        "bucket", F.when(is_hot_bucket, salted_bucket).otherwise(F.col("bucket"))
    )

    digest_window = Window.partitionBy("bucket").orderBy("digest")
    with_neighbors = salted.withColumns(
        {
            "before": F.lag("digest").over(digest_window),
            "after": F.lead("digest").over(digest_window),
        }
    )
    is_first = ~F.col("digest").eqNullSafe(F.col("before"))
    is_duplicate = (
        is_hot_digest | ~is_first | F.col("digest").eqNullSafe(F.col("after"))
    )
    distinct_count, unresolved_count = (
        F.count_if(flag).over(Window.partitionBy("bucket"))
        for flag in (is_first, ~is_duplicate)
    )
    flags = {
        "copied": is_duplicate,
        "wanted": is_first & (is_hot_bucket | (unresolved_count > 0)),
        "crowded": is_hot_bucket | (distinct_count > bucket_segments),
    }
    candidates = with_neighbors.filter(
        is_hot_bucket | F.coalesce("before", "after").isNotNull()
    ).withColumns(flags)
    return store(
        candidates.filter("copied or wanted").select(
            "row", "origin", "at", "size", "anchor", "bucket", *flags
        )
    )


def _attach_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each segment as a standalone text. Segments are grouped first, so each text joins to a single row."""
    fields = ("anchor", "bucket", "crowded")
    segments_by_text = segments.groupBy("row", "origin").agg(
        F.collect_list(F.struct("at", "size", *fields)).alias("requests")
    )

    def extract_segments(data: Column) -> Column:
        return F.transform(
            "requests",
            lambda seg: seg.withField(
                "data", F.substring(data, seg["at"] + 1, seg["size"])
            ),
        )

    extracted = texts.join(segments_by_text, ["row", "origin"]).select(
        "row", "origin", F.inline(evaluate_once(F.col("data"), extract_segments))
    )
    return store(
        extracted.select(
            "row", (F.col("origin") + F.col("at")).alias("origin"), "data", *fields
        )
    )


def _refine_segments(segments: DataFrame, length: int) -> DataFrame:
    def refine_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in rebatch_by_group(batches, "bucket"):
            segment_indices, starts, ends = find_repeated_windows(
                table["data"].to_pylist(), table["anchor"].to_numpy(), length
            )
            rows = table["row"].combine_chunks().take(segment_indices)
            origins = table["origin"].to_numpy()[segment_indices]
            yield pa.record_batch(
                {"row": rows, "start": origins + starts, "end": origins + ends}
            )

    partitioned = (
        segments.drop("crowded").repartition("bucket").sortWithinPartitions("bucket")
    )
    return store(
        partitioned.mapInArrow(
            refine_buckets, f"row {ROW_KEY_TYPE}, start bigint, end bigint"
        )
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, qgram_sizes: list[int], bucket_segments: int
) -> DataFrame:
    """Return possibly overlapping spans that cover all repeated windows, starting with the first q-gram size."""
    qgram_size, *remaining_sizes = qgram_sizes
    segments = _classify_segments(
        _build_segments(texts, length, qgram_size), bucket_segments
    )
    start = F.col("origin") + F.col("at")
    spans = segments.filter("copied").select(
        "row", start.alias("start"), (start + F.col("size")).alias("end")
    )
    if not remaining_sizes:
        return spans
    unresolved = _attach_segment_bytes(segments.filter("wanted"), texts)
    spans = spans.union(_refine_segments(unresolved.filter("not crowded"), length))
    oversized = unresolved.filter("crowded").select("row", "origin", "data")
    return (
        spans
        if oversized.isEmpty()
        else spans.union(
            _find_repeated_spans(oversized, length, remaining_sizes, bucket_segments)
        )
    )


def find_repeated_passages(
    docs: DataFrame, length: int = PASSAGE_BYTES, bucket_segments: int = BUCKET_SEGMENTS
) -> DataFrame:
    """Return ``row`` and the sorted, merged ``spans`` covered by repeated windows, for documents that have any.

    ``bucket_segments`` limits the size of a bucket refined by a single task. It does not affect the result.
    """
    if length % CELL_BYTES or length < 2 * CELL_BYTES:
        raise ValueError(
            f"the length must be a multiple of {CELL_BYTES}, and at least {2 * CELL_BYTES}"
        )
    qgram_sizes = sorted({max(CELL_BYTES, length // 4), length * 7 // 8, length})
    texts = docs.select(
        row_key().alias("row"),
        F.lit(0).cast("bigint").alias("origin"),
        text_bytes().alias("data"),
    )
    return merge_spans(
        _find_repeated_spans(texts, length, qgram_sizes, bucket_segments)
    )


def remove_repeated_passages(
    docs: DataFrame, length: int = PASSAGE_BYTES, bucket_segments: int = BUCKET_SEGMENTS
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``length`` bytes that occurs more than once.

    Adds ``removed_spans`` and ``kept_bytes``; span boundaries may split a multi-byte character. All occurrences are
    removed, including the first. They may overlap or be in the same document, but never cross a document boundary.
    Null text is treated as empty, and text shorter than ``length`` is unchanged. Duplicate rows count as repeats of
    each other. Every input row is returned.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        spans = F.coalesce(result["spans"], F.expr(EMPTY_SPANS_SQL))
        return {
            "removed_spans": spans,
            "kept_bytes": remove_spans(text_bytes(), spans).cast("binary"),
        }

    return join_results(
        docs, find_repeated_passages(docs, length, bucket_segments), build_columns
    )

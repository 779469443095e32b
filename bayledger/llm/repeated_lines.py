"""Removing lines or paragraphs that occur more than once in the corpus, all but their earliest occurrence.

Only digests and offsets are grouped. The earliest occurrence is a minimum, which each task takes first for itself,
so a line that stands in every document costs no more than any other.

A passage that was pasted into the middle of a line, or wrapped anew, repeats no line. It is found in the same way
with finer units: first stretches of words, and single windows of words only where two stretches agree in part.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayledger.llm.batches import slice_by_bytes
from bayledger.llm.corpus import ROW_KEY_TYPE, row_key, store, text_bytes, join_results
from bayledger.llm.spans import (
    EMPTY_SPANS_SQL,
    collect_spans,
    merge_spans,
    remove_spans,
)
from bayledger.llm.text_units import UNIT_DELIMITERS, NormalizedWords
from bayledger.operators.joins import join_groups

PASSAGE_WORDS = 50
MIN_BYTES = 20
MIN_OCCURRENCES = 10
_TEXT_BYTES_PER_BATCH = 64 << 10
_UNIT_SCHEMA = f"priority bigint, row {ROW_KEY_TYPE}, start bigint, end bigint, digest binary, seed bigint, short boolean"
_REPEAT_COLUMNS = ("row", "start", "end", "kept_row", "kept_start")


def _units(
    texts: DataFrame, split_fn: Callable[[NormalizedWords, pa.RecordBatch], pa.Table]
) -> DataFrame:
    """Extract units from each batch with ``split_fn`` and materialize them with their text's ``priority`` and ``row``."""

    def extract_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["data"], _TEXT_BYTES_PER_BATCH)
        ):
            for units in (
                split_fn(NormalizedWords(chunk["data"].to_pylist()), chunk)
                .combine_chunks()
                .to_batches()
            ):
                sort_keys = {
                    name: chunk[name].take(units["text"])
                    for name in ("priority", "row")
                }
                yield pa.record_batch(
                    sort_keys
                    | {
                        name: units[name]
                        for name in units.schema.names
                        if name != "text"
                    }
                )

    return store(texts.mapInArrow(extract_units, _UNIT_SCHEMA))


def _join_first_occurrence(
    units: DataFrame, how: str = "inner", min_occurrences: int = 2
) -> DataFrame:
    """Add the first occurrence's ``kept_row`` and ``kept_start``. Only a left join keeps units below ``min_occurrences``."""
    first_occurrence = F.min(F.struct("priority", "row", "start")).alias("first")
    repeated = store(
        units.groupBy("digest")
        .agg(first_occurrence, F.count("*").alias("n"))
        .filter(F.col("n") >= min_occurrences)
    )
    joined = join_groups(units, repeated, ["digest"], "row", how, repeated, F.col("n"))
    return joined.withColumns(
        {"kept_row": F.col("first.row"), "kept_start": F.col("first.start")}
    ).drop("first", "n")


def _filter_by_shared_seed(stretches: DataFrame) -> DataFrame:
    """Keep only stretches whose seed also occurs in another document."""
    in_multiple_docs = (F.min(F.xxhash64("row")) != F.max(F.xxhash64("row"))).alias(
        "in_several"
    )
    shared_seeds = store(
        stretches.groupBy("seed")
        .agg(in_multiple_docs, F.count("*").alias("n"))
        .filter("in_several")
    )
    return join_groups(
        stretches, shared_seeds, ["seed"], "row", "left_semi", shared_seeds, F.col("n")
    )


def _find_duplicate_passages(
    texts: DataFrame, stretches: DataFrame, window_size: int
) -> DataFrame:
    """Return overlapping spans covering exactly the ``window_size``-word windows that occur in an earlier document.

    A stretch found in an earlier document is matched as a whole, so a duplicate costs one row per stretch, not per word.
    """
    is_duplicate = F.coalesce(F.col("row") != F.col("kept_row"), F.lit(False))
    candidates = store(
        _join_first_occurrence(store(_filter_by_shared_seed(stretches)), "left").select(
            *_REPEAT_COLUMNS, "seed"
        )
    )
    unresolved = texts.join(
        store(collect_spans(_filter_by_shared_seed(candidates.filter(~is_duplicate)))),
        "row",
    )
    windows = _units(
        unresolved,
        lambda words, chunk: words.windows(chunk["spans"].to_pylist(), window_size),
    )
    return (
        candidates.select(*_REPEAT_COLUMNS)
        .union(_join_first_occurrence(windows).select(*_REPEAT_COLUMNS))
        .filter(is_duplicate)
    )


def find_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 5,
    priority: Column | None = None,
    passage_words: int = PASSAGE_WORDS,
    min_bytes: int = MIN_BYTES,
    min_occurrences: int = MIN_OCCURRENCES,
) -> DataFrame:
    """Return each duplicate's ``row``, ``start`` and ``end``, with its first occurrence's ``kept_row`` and ``kept_start``.

    Occurrences are ordered by the document's integer ``priority`` (ascending, nulls last), then document id, then offset.
    Spans that belong to the same passage overlap.
    """
    if passage_words < 0:
        raise ValueError("the length of a passage must not be negative")
    delimiter = UNIT_DELIMITERS[unit]

    def split_units(words: NormalizedWords, _: pa.RecordBatch) -> pa.Table:
        whole_units = words.whole_units(delimiter, min_words, min_bytes)
        return (
            pa.concat_tables([whole_units, words.stretches(passage_words)])
            if passage_words
            else whole_units
        )

    sort_priority = F.coalesce(
        (F.lit(0) if priority is None else priority).cast("bigint"), F.lit(2**63 - 1)
    )
    texts = docs.select(
        sort_priority.alias("priority"),
        row_key().alias("row"),
        text_bytes().alias("data"),
    )
    units = _units(texts, split_units)
    is_stretch = F.col("seed").isNotNull()
    is_duplicate = (F.col("row") != F.col("kept_row")) | (
        F.col("start") != F.col("kept_start")
    )
    long_repeats = _join_first_occurrence(units.filter(~is_stretch & ~F.col("short")))
    # Count duplicate rows as one document so they do not inflate the occurrence counts of their own lines.
    short_units = (
        units.filter("short")
        .groupBy("row", "start", "end", "digest")
        .agg(F.min("priority").alias("priority"))
    )
    short_repeats = _join_first_occurrence(short_units, min_occurrences=min_occurrences)
    duplicates = (
        long_repeats.select(*_REPEAT_COLUMNS)
        .union(short_repeats.select(*_REPEAT_COLUMNS))
        .filter(is_duplicate)
    )
    return (
        duplicates.union(
            _find_duplicate_passages(texts, units.filter(is_stretch), passage_words)
        )
        if passage_words
        else duplicates
    )


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 5,
    priority: Column | None = None,
    passage_words: int = PASSAGE_WORDS,
    min_bytes: int = MIN_BYTES,
    min_occurrences: int = MIN_OCCURRENCES,
) -> DataFrame:
    """Add ``kept_text`` (the deduplicated text) and ``removed_spans`` (byte ranges removed from the original text).

    All non-blank units are counted. Duplicates are treated as coincidental and kept only if the unit is both short
    (under ``min_words`` words and under ``min_bytes`` bytes) and rare (under ``min_occurrences`` in the whole corpus).
    With ``min_occurrences=2``, all duplicates are removed.

    Duplicates within a single document are also removed. So are passages of at least ``passage_words`` words that occur
    in an earlier document, regardless of line breaks; set it to 0 to remove only whole units. A null or empty text
    yields no spans and an empty ``kept_text``. Duplicate rows count as one document: they get the same result and are
    not deduplicated against each other. All input rows are returned.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = F.coalesce(result["spans"], F.expr(EMPTY_SPANS_SQL))
        return {"removed_spans": spans, "kept_text": remove_spans(text_bytes(), spans)}

    duplicates = find_repeated_units(
        docs, unit, min_words, priority, passage_words, min_bytes, min_occurrences
    )
    return join_results(docs, store(merge_spans(duplicates)), build_output_columns)

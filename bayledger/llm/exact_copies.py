"""Exact deduplication by progressive refinement: group by length, then prefix hash, then full-text hash.

Singleton groups are pruned at each step. Only candidates that pass the first two steps are read again and hashed in
full, and finding duplicates never shuffles the text itself.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayledger.llm.corpus import (
    NULL_ID_SENTINEL,
    drop_rows,
    row_key,
    store,
    text_bytes,
    text_or_empty,
    join_results,
)
from bayledger.operators.joins import join_groups

PREFIX_CHARS = 256
# The bitmap filter that selects texts to hash has at most 2**20 64-bit words, so it can always be broadcast.
_FILTER_BITS = 2**26


def _fingerprint_columns(prefix_chars: int) -> list[Column]:
    text = text_or_empty()
    return [
        F.octet_length(text).alias("length"),
        F.xxhash64(F.substring(text, 1, prefix_chars)).alias("prefix"),
    ]


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return store(df.groupBy(*keys).count().filter(F.col("count") > 1))


def _prefilter_by_bitmap(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Filter to texts in ``groups`` with a broadcast bitmap to avoid a shuffle join. False positives are harmless."""
    position = F.pmod(F.xxhash64("length", "prefix"), F.lit(_FILTER_BITS))
    word_index = F.shiftright(position, 6).alias("word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (position % 64).cast("int")
    )
    bitmap = F.broadcast(
        groups.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    )
    return (
        texts.select("*", word_index)
        .join(bitmap, "word")
        .filter(F.col("bits").bitwiseAND(bit_mask) != 0)
    )


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return ``row``, ``keep_id`` and ``group_size`` for every document whose text is not unique."""
    fingerprints = store(docs.select("doc_id", *_fingerprint_columns(prefix_chars)))
    duplicate_lengths = _find_duplicate_keys(fingerprints, "length")
    same_length = join_groups(
        fingerprints,
        duplicate_lengths,
        ["length"],
        "doc_id",
        "left_semi",
        duplicate_lengths,
        F.col("count"),
    )
    duplicate_prefixes = _find_duplicate_keys(same_length, "length", "prefix")

    candidates = _prefilter_by_bitmap(
        docs.select("doc_id", "text", *_fingerprint_columns(prefix_chars)),
        duplicate_prefixes,
    )
    hashed = candidates.groupBy(
        row_key().alias("row"),
        "doc_id",
        F.unhex(F.sha2(text_bytes(), 256)).alias("digest"),
    )
    digests = store(hashed.count())
    digest_stats = digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.sum("count").alias("group_size")
    )
    groups = store(digest_stats.filter(F.col("group_size") > 1))
    duplicates = join_groups(
        digests, groups, ["digest"], "row", "inner", groups, F.col("group_size")
    )
    return duplicates.select("row", "keep_id", "group_size")


def mark_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Add ``keep_id`` (the largest ID among identical texts), ``group_size`` and ``kept`` to every document.

    Null and empty texts are treated as identical. Rows with the same ID and text each count towards ``group_size`` and
    get the same result. A row with a null ID is kept only if no duplicate has an ID. Empty input gives empty output.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        keep_id = F.coalesce(result["keep_id"], F.col("doc_id"))
        group_size = F.coalesce(result["group_size"], F.lit(1))
        return {
            "keep_id": keep_id,
            "group_size": group_size,
            "kept": keep_id.eqNullSafe(F.col("doc_id")),
        }

    return join_results(docs, find_exact_duplicates(docs, prefix_chars), build_columns)


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return exactly one unmodified row per distinct text, chosen from those ``mark_exact_duplicates`` keeps."""
    is_redundant = F.col("row.id") != F.coalesce("keep_id", F.lit(NULL_ID_SENTINEL))
    return drop_rows(
        docs, find_exact_duplicates(docs, prefix_chars).filter(is_redundant)
    )

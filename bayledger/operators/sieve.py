"""Pre-filters that isolate the few rows a join or deduplication can affect, so the rest avoid a shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayledger.operators.ranking import first_per_key
from bayledger.sources.scratch import materialize

# The Bloom filter is a table of blocks of 64-bit words. At 16 bits per key, the false positive rate is about 0.5%.
_WORDS_PER_BLOCK = 16
_KEYS_PER_BLOCK = 64
_BITS_SET_PER_KEY = 4
# Caps the broadcast at 32 MiB of words. Above 16 million keys, false positives rise but there are no false negatives.
_MAX_BLOCKS = 1 << 18


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``keys_df`` and rows whose key definitely is not.

    Key matching is null-safe and ``df`` is not shuffled. The first result can contain false positives, so it still
    needs an exact join. ``keys_df`` is scanned twice.
    """
    key_count = keys_df.count()
    if key_count == 0:
        return df.limit(0), df
    if key_count * _BITS_SET_PER_KEY > _MAX_BLOCKS * _WORDS_PER_BLOCK * 128:
        # The filter would be saturated, so treat every row as a candidate.
        return df, df.limit(0)

    # Cast so that both sides hash a key identically, even if one stores it as a narrower type.
    digest = F.xxhash64(
        *(F.col(key).cast(sql_type) for key, sql_type in df.select(*keys).dtypes)
    )
    block = F.shiftrightunsigned("_digest", 32) % min(
        key_count // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS
    )
    word = (
        F.shiftrightunsigned("_digest", 6 * _BITS_SET_PER_KEY) % _WORDS_PER_BLOCK
    ).cast("int")
    bits = (
        F.expr(f"shiftleft(1L, int(shiftright(_digest, {6 * i}) & 63))")
        for i in range(_BITS_SET_PER_KEY)
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)

    masks_df = keys_df.select(digest.alias("_digest")).select(
        block.alias("_block"), word.alias("word"), mask.alias("mask")
    )
    words = (
        F.expr(f"bit_or(if(word = {i}, mask, 0))") for i in range(_WORDS_PER_BLOCK)
    )
    blocks_df = materialize(
        masks_df.groupBy("_block").agg(F.array(*words).alias("_words"))
    )
    probed_df = df.withColumn("_digest", digest).join(
        F.broadcast(blocks_df), block == F.col("_block"), "left"
    )
    might_contain = F.zeroifnull(F.get("_words", word)).bitwiseAND(mask) == mask
    return probed_df.filter(might_contain).select(*df.columns), probed_df.filter(
        ~might_contain
    ).select(*df.columns)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a materialized table of the keys that occur more than once. Only the key columns are shuffled."""
    return materialize(
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .select(*keys)
    )


def deduplicate_wide_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Apply ``first_per_key`` to wide rows with few duplicates, shuffling only the possible duplicates."""
    candidates_df, unique_df = split_by_bloom_filter(
        df, find_duplicate_keys(df, keys), keys
    )
    return unique_df.unionByName(first_per_key(candidates_df, keys, order_by))

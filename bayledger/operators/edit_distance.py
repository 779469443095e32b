"""Exact edit-distance join that uses blocking to limit the number of string comparisons.

Each string is split into ``SEGMENTS`` segments. Two edits affect at most two of them, so a matching string contains
all the others, shifted by at most two positions. Each choice of two segments to omit gives a blocking key, and matches
are guaranteed to share one. This is the pigeonhole filter of Pass-Join (Li, Deng, Wang and Feng, 2011), with
three quarters of the string in every key so that a common word does not create a large block.

Strings that do share three quarters can still form a large block. Matches within it are also within the edit limit on
the omitted segments, so the filter recurses on those until the blocks are small or the remainder is too short to split.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayledger.functions.rounding import integer_divide
from bayledger.operators.joins import join_groups
from bayledger.sources.scratch import materialize

MAX_EDITS = 2
SEGMENTS = 8
# A block is split again if it would produce more than this many candidate pairs per string.
_PAIRS_PER_TEXT = 4

# Possible length changes of the two edited segments, in characters.
_LENGTH_DELTAS = [
    pair
    for pair in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
    if sum(map(abs, pair)) <= MAX_EDITS
]


def _explode_pairs(pairs: Sequence[tuple[int, int]], *column_names: str) -> Column:
    return F.inline(
        F.arrays_zip(*(F.lit(list(values)) for values in zip(*pairs)))
    ).alias(*column_names)


def _blocking_keys(
    texts: DataFrame, length_deltas: Sequence[tuple[int, int]]
) -> DataFrame:
    """Generate the blocking keys of any original that could match each string's ``rest`` under the length deltas."""
    rest = F.col("rest")
    first = F.col("first")
    second = F.col("second")
    first_delta = F.col("first_growth")
    second_delta = F.col("second_growth")
    original_length = F.length(rest) - first_delta - second_delta

    def offset(segment: Column) -> Column:
        return integer_divide(original_length * segment, F.lit(SEGMENTS)).cast("int")

    first_size = offset(first + 1) - offset(first) + first_delta
    second_size = offset(second + 1) - offset(second) + second_delta
    prefix = F.left(rest, offset(first))
    middle = F.substr(
        rest, offset(first + 1) + first_delta + 1, offset(second) - offset(first + 1)
    )
    suffix = F.right(rest, original_length - offset(second + 1))
    omitted = F.substr(rest, offset(first) + 1, first_size), F.substr(
        rest, offset(second) + first_delta + 1, second_size
    )
    blocking_key = F.xxhash64(
        "block", original_length, first, second, prefix, middle, suffix
    )
    return (
        texts.select(
            "*", _explode_pairs(length_deltas, "first_growth", "second_growth")
        )
        .filter(original_length >= 0)
        .select(
            "*",
            _explode_pairs(list(combinations(range(SEGMENTS), 2)), "first", "second"),
        )
        .filter((first_size >= 0) & (second_size >= 0))
        .select("text", blocking_key.alias("block"), F.concat(*omitted).alias("rest"))
    )


def _pairs_in_blocks(probes: DataFrame, originals: DataFrame) -> DataFrame:
    sides = _blocking_keys(probes, _LENGTH_DELTAS), _blocking_keys(originals, [(0, 0)])
    probe_stats = sides[0].groupBy("block").agg(F.count("*").alias("probes"))
    original_stats = (
        sides[1]
        .groupBy("block")
        .agg(F.count("*").alias("originals"), F.max(F.length("rest")).alias("left"))
    )
    block_size = F.col("probes") + F.col("originals")
    is_large = (F.col("probes") / block_size * F.col("originals") > _PAIRS_PER_TEXT) & (
        F.col("left") > MAX_EDITS
    )
    blocks = materialize(
        probe_stats.join(original_stats, "block").select(
            "block", block_size.alias("texts"), is_large.alias("large")
        )
    )
    sides = [
        join_groups(side, blocks, ["block"], "text", "inner", blocks, F.col("texts"))
        for side in sides
    ]

    small_block_probes = (
        sides[0].filter("not large").select("block", F.col("text").alias("probe"))
    )
    small_block_originals = (
        sides[1].filter("not large").select("block", F.col("text").alias("original"))
    )
    pairs = small_block_probes.join(small_block_originals.hint("merge"), "block").drop(
        "block"
    )
    if blocks.filter("large").isEmpty():
        return pairs
    large_block_sides = (
        materialize(side.filter("large").select("text", "block", "rest").distinct())
        for side in sides
    )
    return pairs.union(_pairs_in_blocks(*large_block_sides))


def find_candidate_pairs(
    probes: DataFrame, probe_col: str, originals: DataFrame, original_col: str
) -> DataFrame:
    """Return a superset of the pairs within two edits from the two string columns. It may contain duplicates."""

    def init_block(df: DataFrame, column: str) -> DataFrame:
        return df.select(
            F.col(column).alias("text"),
            F.lit(0).alias("block"),
            F.col(column).alias("rest"),
        )

    return _pairs_in_blocks(
        init_block(probes, probe_col), init_block(originals, original_col)
    ).toDF(probe_col, original_col)


def join_within_two_edits(
    probes: DataFrame, probe_col: str, originals: DataFrame, original_col: str
) -> DataFrame:
    """Return all distinct pairs within two edits from the two string columns, with their Levenshtein ``distance``."""
    distance = F.levenshtein(probe_col, original_col, MAX_EDITS)
    pairs = find_candidate_pairs(probes, probe_col, originals, original_col).withColumn(
        "distance", distance
    )
    return pairs.filter(F.col("distance") >= 0).distinct()

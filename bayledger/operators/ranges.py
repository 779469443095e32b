"""Partition a table into consecutive ranges of roughly equal size, for processing one range at a time."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayledger.operators.literals import literal_array

_SAMPLES_PER_RANGE = 32
# Up to this many boundaries, a linear scan in generated code is faster than a binary search, which Spark interprets.
_SMALL_BOUNDARY_COUNT = 16


def compute_range_boundaries(df: DataFrame, key: Column, num_ranges: int) -> list[int]:
    """Return up to ``num_ranges - 1`` ascending boundaries of an integer key. They affect balance, not completeness."""
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = df.select(key.alias("position")).approxQuantile(
        "position", probabilities, 0.1 / num_ranges
    )
    return sorted({min(int(boundary), 2**63 - 1) for boundary in boundaries})


def range_filters(key: Column, boundaries: Sequence[int]) -> list[Column]:
    """Return one predicate per range, in order. Upper bounds are inclusive, and every row matches exactly one."""
    if not boundaries:
        return [F.lit(True)]
    inner_filters = [(key > low) & (key <= high) for low, high in pairwise(boundaries)]
    return [key <= boundaries[0], *inner_filters, key > boundaries[-1]]


def sample_range_boundaries(
    df: DataFrame, key: Sequence[Column], num_ranges: int
) -> list[tuple[int, ...]]:
    """Like ``compute_range_boundaries`` for a unique composite key of non-null integers, sampling a few keys per range."""
    stride = max(1, df.count() // (_SAMPLES_PER_RANGE * num_ranges))
    sample = sorted(
        map(
            tuple,
            df.filter(F.pmod(F.xxhash64(*key), F.lit(stride)) == 0)
            .select(*key)
            .collect(),
        )
    )
    return sorted(
        {sample[len(sample) * i // num_ranges] for i in range(1, num_ranges) if sample}
    )


def _is_at_or_above_boundary(key: Sequence[Column], boundary: Sequence[int]) -> Column:
    if len(key) == 1:
        return key[0] >= boundary[0]
    return (key[0] > boundary[0]) | (
        (key[0] == boundary[0]) & _is_at_or_above_boundary(key[1:], boundary[1:])
    )


def _with_range_number_two_level(
    df: DataFrame, key: Column, boundaries: Sequence[Sequence[int]], output_col: str
) -> DataFrame:
    """Assign range numbers by comparing the key with each group's last boundary, then with the rest of its own group."""
    boundary_array = literal_array(boundaries, "cut")["cut"]
    grouped = with_range_number(
        df,
        [key],
        boundaries[_SMALL_BOUNDARY_COUNT - 1 :: _SMALL_BOUNDARY_COUNT],
        "_group",
    )
    offset = F.col("_group") * _SMALL_BOUNDARY_COUNT
    comparisons = (
        (key >= F.get(boundary_array, offset + i)).eqNullSafe(True).cast("int")
        for i in range(_SMALL_BOUNDARY_COUNT - 1)
    )
    return grouped.withColumn(output_col, sum(comparisons, offset)).drop("_group")


def with_range_number(
    df: DataFrame,
    key: Sequence[Column],
    boundaries: Sequence[Sequence[int]],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the number of ascending boundaries at or below the row's key, found by binary search.

    The search is a loop in a single expression. Unrolling it into a column per step would grow the plan exponentially.
    """
    if 0 < len(boundaries) <= _SMALL_BOUNDARY_COUNT:
        return df.withColumn(
            output_col,
            sum(
                _is_at_or_above_boundary(key, boundary).eqNullSafe(True).cast("int")
                for boundary in boundaries
            ),
        )
    if len(key) == 1 and 0 < len(boundaries) <= _SMALL_BOUNDARY_COUNT**2:
        return _with_range_number_two_level(df, key[0], boundaries, output_col)
    fields = [f"part{i}" for i in range(len(key))]
    row_key = F.struct(
        *(part.cast("bigint").alias(field) for part, field in zip(key, fields))
    )
    steps = F.lit(
        [1 << bit for bit in reversed(range(max(1, len(boundaries).bit_length())))]
    )

    def binary_search(boundary_array: Column, target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return index + F.when(
                F.get(boundary_array, index + step - 1) <= target, step
            ).otherwise(0)

        return F.aggregate(steps, F.lit(0), advance)

    return df.withColumn(
        output_col,
        F.zip_with(
            F.array(literal_array(boundaries, *fields)), F.array(row_key), binary_search
        )[0],
    )

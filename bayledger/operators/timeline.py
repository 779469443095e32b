"""Skew-aware time series operations per key. The ``start`` and ``end`` columns hold times in microseconds.

A non-hot key is processed in a single window, so its rows are shuffled and sorted once. A hot key is first processed
per time slice. Only a slice's first and last results can depend on other slices, so only those boundary rows enter
the key-level window. That window's size is therefore bounded by the time range rather than the key's row count.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bayledger.functions.times import DAY, HOUR, MINUTE, floor_to
from bayledger.operators.ranking import first_per_key
from bayledger.operators.skew import (
    count_with_hot_keys,
    find_hot_keys,
    split_by_hot_keys,
    task_count,
    with_salt_count,
)

# Hot keys are sliced by hour, or by minute if any exceeds this many rows, since they could all fall in one hour.
_MAX_ROWS_FOR_HOURS = 10_000_000
# Spark sizes tasks by compressed bytes, which is a poor estimate of the memory needed to sort or split spans.
SPANS_PER_TASK = 400_000


def repartition_spans(spans_df: DataFrame, span_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``span_count`` to bound task size."""
    return spans_df.repartition(
        task_count(spans_df.sparkSession, span_count, SPANS_PER_TASK), *keys
    )


@dataclass(frozen=True)
class Timeline:
    """Time series rows with a non-null ``key`` and ``start``. ``hot`` lists the hot keys; None treats all as hot.

    Rows with the same key and start are deduplicated, keeping the lowest ``first_by``. Without ``first_by``,
    starts must be unique within a key. ``size`` is the estimated row count, if known. If the rows are already
    partitioned by key and time slice, set ``sliced_by`` to the slice column to avoid a shuffle.
    """

    rows: DataFrame
    key: str
    hot: list[int] | None
    first_by: str | None = None
    slice_length: int = HOUR
    size: int = 0
    sliced_by: str | None = None

    @classmethod
    def of(cls, df: DataFrame, key: str, first_by: str | None = None) -> "Timeline":
        """Build a timeline, detecting hot keys from per-key row counts."""
        row_count, hot_keys = count_with_hot_keys(df, key, SPANS_PER_TASK)
        use_hourly_slices = all(
            stats.rows <= _MAX_ROWS_FOR_HOURS for stats in hot_keys.values()
        )
        return cls(
            df,
            key,
            list(hot_keys),
            first_by,
            HOUR if use_hourly_slices else MINUTE,
            row_count,
        )

    def until_next(self) -> DataFrame:
        """Add ``end`` as the ``start`` of the key's next row, or null for its last row."""

        def fill_end(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumn("end", F.coalesce("end", F.lead("start").over(window)))

        return self._apply(
            fill_end, self.rows.withColumn("end", F.lit(None).cast("bigint"))
        )

    def runs(
        self, max_gap: int | None = None, extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Merge each key's consecutive spans with the same ``state`` into one row per run (gaps and islands).

        Spans must not overlap and must have a non-null ``state``, a ``start``, an ``end`` (equal for an instant) and
        a ``readings`` count. A gap longer than ``max_gap`` also ends a run. Each run has those same columns,
        ``extra_cols`` from its first span, and ``next_start`` and ``next_state`` from the following span.
        """
        state_type = self.rows.schema["state"].dataType
        next_cols = {
            "next_start": F.lit(None).cast("bigint"),
            "next_state": F.lit(None).cast(state_type),
        }
        runs_df = self._apply(
            lambda df, window: _merge_spans(df, window, max_gap),
            self.rows.withColumns(next_cols),
        )
        return runs_df.select(
            self.key, "state", "start", "end", "readings", *next_cols, *extra_cols
        )

    def _apply(
        self, transform: Callable[[DataFrame, WindowSpec], DataFrame], df: DataFrame
    ) -> DataFrame:
        """Apply a window transform over each key's full timeline. The transform must accept its own output."""
        if self.hot == []:
            key_window = Window.partitionBy(self.key).orderBy("start")
            return transform(
                self._without_repeats(self._gathered(df), key_window), key_window
            )

        # ``_lane`` sub-partitions a key: interior results keep their slice, while all its other rows share null.
        slice_window = Window.partitionBy(self.key, "_lane").orderBy("start")
        non_hot_df, hot_df = (
            split_by_hot_keys(df, F.col(self.key), self.hot)
            if self.hot
            else (df.limit(0), df)
        )
        if self.first_by:
            hot_df = first_per_key(hot_df, [self.key, "start"], [self.first_by])
        time_slice = (
            F.col(self.sliced_by)
            if self.sliced_by
            else floor_to(F.col("start"), self.slice_length)
        )
        partial_df = transform(hot_df.withColumn("_lane", time_slice), slice_window)
        is_interior = (
            F.lag("start").over(slice_window).isNotNull()
            & F.lead("start").over(slice_window).isNotNull()
        )
        regrouped_df = partial_df.withColumn(
            "_lane", F.when(is_interior, F.col("_lane"))
        )
        regrouped_df = self._gathered(
            regrouped_df.unionByName(non_hot_df, allowMissingColumns=True), "_lane"
        )
        return transform(
            self._without_repeats(regrouped_df, slice_window), slice_window
        ).drop("_lane")

    def _gathered(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        return (
            repartition_spans(df, self.size, self.key, *extra_keys)
            if self.size > SPANS_PER_TASK
            else df
        )

    def _without_repeats(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        if not self.first_by:
            return df
        previous_start = F.lag("start").over(window.orderBy("start", self.first_by))
        return (
            df.withColumn("_first", ~previous_start.eqNullSafe(F.col("start")))
            .filter("_first")
            .drop("_first")
        )


def _merge_spans(
    spans_df: DataFrame, window: WindowSpec, max_gap: int | None
) -> DataFrame:
    """Merge each run into its first span. A span whose ``next_start`` is already set ends its run."""

    def is_same_run(
        state: Column, end: Column, next_state: Column, next_start: Column
    ) -> Column:
        same_state = state.eqNullSafe(next_state)
        return (
            same_state
            if max_gap is None
            else same_state & (next_start - end <= max_gap)
        )

    def lag(column: str) -> Column:
        return F.lag(column).over(window)

    def get_last_in_run(column: str) -> Column:
        return F.when(F.col("_closes"), F.col(column)).otherwise(
            F.lead(column).over(window)
        )

    state = F.col("state")
    start = F.col("start")
    end = F.col("end")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    annotated_df = spans_df.withColumns(
        {
            "_opens": lag("next_start").isNotNull()
            | ~is_same_run(lag("state"), lag("end"), state, start),
            "_readings_so_far": F.sum("readings").over(running_window),
            "next_start": F.coalesce("next_start", F.lead(start).over(window)),
            "next_state": F.coalesce("next_state", F.lead(state).over(window)),
        }
    )
    run_cols = {
        column: get_last_in_run(column)
        for column in ("end", "next_start", "next_state")
    }
    run_cols["readings"] = (
        F.col("readings")
        + get_last_in_run("_readings_so_far")
        - F.col("_readings_so_far")
    )
    return (
        annotated_df.withColumn(
            "_closes",
            ~is_same_run(state, end, F.col("next_state"), F.col("next_start")),
        )
        .filter("_opens OR _closes")
        .withColumns(run_cols)
        .filter("_opens")
        .select(*spans_df.columns)
    )


def with_trailing_count(
    df: DataFrame,
    key: str,
    time: Column,
    condition: Column,
    lookback: int,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with a per-key rolling count of rows matching ``condition`` in ``[time - lookback, time]``.

    Each window partition holds one time slice plus copies of the rows just before it. The result is the difference
    of two running counts, because a sliding frame would be fully recomputed for every row of a burst.
    """
    slice_length = 6 * lookback
    slices = F.sequence(
        floor_to(time, slice_length),
        floor_to(time + lookback, slice_length),
        F.lit(slice_length),
    )
    slice_window = Window.partitionBy(key, "_slice").orderBy("_time")

    def count_up_to(offset: int) -> Column:
        return F.count_if(condition).over(
            slice_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    return (
        df.select(
            "*", time.alias("_time"), F.posexplode(slices).alias("_copy", "_slice")
        )
        .withColumn(output_col, count_up_to(0) - count_up_to(-lookback - 1))
        .filter(F.col("_copy") == 0)
        .select(*df.columns, output_col)
    )


def split_at_hours(spans_df: DataFrame) -> DataFrame:
    """Split non-empty ``[start, end)`` spans at hour boundaries, adding ``hour`` as the start of each row's hour."""
    hour_starts = F.sequence(
        floor_to(F.col("start"), HOUR), floor_to(F.col("end") - 1, HOUR), F.lit(HOUR)
    )
    return spans_df.withColumn("hour", F.explode(hour_starts)).withColumns(
        {
            "start": F.greatest("start", "hour"),
            "end": F.least("end", F.col("hour") + HOUR),
        }
    )


def repartition_and_split_at_hours(
    spans_df: DataFrame, keys: Sequence[str], counts_df: DataFrame | None = None
) -> DataFrame:
    """Repartition, then ``split_at_hours``, so groups and windows by ``keys``, ``slice`` and ``hour`` need no shuffle.

    Spans are shuffled in daily slices (hourly for hot keys) before being exploded into hours. The partition count
    scales with the span count to bound task size. Pass ``counts_df``, with the keys and an estimated ``spans`` count
    for each, to avoid counting the input.
    """
    counts_df = (
        spans_df.withColumn("spans", F.lit(1)) if counts_df is None else counts_df
    )
    key_hash = F.xxhash64(*keys)
    span_count = counts_df.agg(F.sum("spans")).first()[0] or 0
    hot_keys = find_hot_keys(
        counts_df, key_hash, F.col("spans"), task_rows=SPANS_PER_TASK
    )
    slice_length = F.when(F.col("_salts") > 1, HOUR).otherwise(DAY)
    slice_starts = F.sequence(
        floor_to(F.col("start"), slice_length),
        floor_to(F.col("end") - 1, slice_length),
        slice_length,
    )
    sliced_df = (
        with_salt_count(spans_df, key_hash, hot_keys, "_salts")
        .withColumn("slice", F.explode(slice_starts))
        .withColumns(
            {
                "start": F.greatest("start", "slice"),
                "end": F.least("end", F.col("slice") + slice_length),
            }
        )
        .drop("_salts")
    )
    return split_at_hours(repartition_spans(sliced_df, span_count, *keys, "slice"))


def sum_overlapping_spans(
    spans_df: DataFrame,
    keys: Sequence[str],
    weights: Mapping[str, Column],
    counts_df: DataFrame | None = None,
) -> DataFrame:
    """Sum each weight over overlapping spans, returning a step function with one row per interval.

    Changes at the same instant are applied together. Spans are first split at hour boundaries, so each hour's
    running sum starts at zero and is independent of the previous hour. Intervals therefore never cross an hour.
    See ``repartition_and_split_at_hours`` for ``counts_df`` and the ``slice`` column.
    """
    endpoints = F.array(
        F.struct(F.col("start").alias("instant"), F.lit(1).alias("sign")),
        F.struct(F.col("end").alias("instant"), F.lit(-1).alias("sign")),
    )
    hour_end = F.col("hour") + HOUR
    deltas_df = (
        repartition_and_split_at_hours(spans_df, keys, counts_df)
        .select(
            *keys,
            "slice",
            "hour",
            *(weight.alias(name) for name, weight in weights.items()),
            F.inline(endpoints),
        )
        .filter(F.col("instant") < hour_end)
        .groupBy(*keys, "slice", "hour", "instant")
        .agg(*(F.sum(F.col(name) * F.col("sign")).alias(name) for name in weights))
    )
    hour_window = Window.partitionBy(*keys, "slice", "hour").orderBy("instant")
    running_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return deltas_df.select(
        *keys,
        "slice",
        "hour",
        F.col("instant").alias("start"),
        F.coalesce(F.lead("instant").over(hour_window), hour_end).alias("end"),
        *(F.sum(name).over(running_window).alias(name) for name in weights),
    )

"""Trailing-window minimum, equivalent to an interval join and aggregation without the intermediate pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayledger.functions.times import floor_to
from bayledger.operators.joins import join_groups
from bayledger.operators.numbering import with_preceding_min
from bayledger.sources.scratch import materialize


def with_lookback_min(
    probes: DataFrame,
    spread_by: str,
    points: DataFrame,
    keys: Sequence[str],
    lookback: int,
) -> DataFrame:
    """Add to each probe the minimum ``value`` of the points with matching keys and a time in ``[at - lookback, at]``.

    Time is bucketed into periods of length ``lookback``, so a window covers a prefix of one period and a suffix of the
    previous one. Each is a forward or backward running minimum (van Herk, 1992). Rows are first aggregated per key and
    timestamp, and hot keys are processed in blocks to spread them across tasks. Null keys never match.
    """
    at = F.col("at")

    def explode_directions(
        forward_time: Column, backward_time: Column, tiebreaker: int
    ) -> Column:
        """Emit a row per scan direction. Points (0) sort before probes (1) on ties, making both bounds inclusive."""
        scan_keys = (
            F.struct(
                F.lit(direction),
                floor_to(time, lookback),
                2 * direction * time + tiebreaker,
            )
            for direction, time in ((1, forward_time), (-1, backward_time))
        )
        return F.inline(F.array(*scan_keys)).alias("way", "period", "order")

    point_rows = (
        points.groupBy(*keys, "at")
        .agg(F.min("value").alias("value"))
        .select(*keys, "value", explode_directions(at, at, 0))
    )
    probe_rows = (
        probes.select(*keys, "at")
        .distinct()
        .select("*", explode_directions(at, at - lookback, 1))
    )
    combined = materialize(
        point_rows.unionByName(probe_rows, allowMissingColumns=True).dropna(
            subset=list(keys)
        )
    )
    running_min = with_preceding_min(
        combined, "value", "order", "least", [*keys, "way", "period"]
    )
    window_min = (
        running_min.dropna(subset=["at", "least"])
        .groupBy(*keys, "at")
        .agg(F.min("least").alias("value"))
    )
    return join_groups(
        probes, materialize(window_min), [*keys, "at"], spread_by, "left"
    )

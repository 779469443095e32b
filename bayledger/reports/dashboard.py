"""Dashboard tables, computed for any number of filter selections at once.

The zone and status filters apply to aggregates as well as to events, so facts are pre-aggregated by zone and
status and only the aggregates are joined to the selections. Facts without a zone are excluded from every
selection.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayledger import settings
from bayledger.concurrency import run_concurrently
from bayledger.functions.occupancy import OCCUPIED, VACANT, period_label
from bayledger.functions.rounding import round_half_even
from bayledger.functions.times import hour_of_day, to_micros
from bayledger.operators.joins import join_dimension, join_groups
from bayledger.operators.numbering import with_row_number
from bayledger.operators.ranges import sample_range_boundaries, with_range_number
from bayledger.reports.occupancy import event_count_aggregates, occupancy_pct
from bayledger.schemas import SELECTIONS, single_row_df
from bayledger.sources.scratch import materialize
from bayledger.star.facts import get_order_column
from bayledger.star.lookup import (
    ZONE_COLUMNS,
    join_zones,
    join_zones_to_aggregates,
    get_zone_join_key,
)

ALL_STATUSES = "All"
STATUS_FILTERS = (ALL_STATUSES, OCCUPIED, VACANT)

DETAIL_COLUMNS = (
    "event_timestamp",
    "zone_name",
    "spot_id",
    "occupancy_status",
    "vehicle_type",
    "parking_duration_mins",
    "payment_amount",
    "weather_temp",
    "traffic_level",
)

# Each panel's item column (if any) and metric columns, used to unpivot to long format.
PANELS = {
    "kpi": (
        None,
        (
            "total_events",
            "occupied_count",
            "vacant_count",
            "avg_occ_pct",
            "avg_duration",
            "peak_events",
        ),
    ),
    "zone_rate": ("zone_name", ("total", "occupied", "capacity", "occupancy_pct")),
    "vehicles": ("vehicle_type", ("count", "share")),
    "hourly": ("hour", ("occupancy_rate", "events", "occupancy_pct")),
    "peak": ("label", ("occupancy_pct",)),
    "capacity": ("zone_name", ("total_capacity", "occupied_events")),
    "traffic": ("traffic_level", ("count",)),
}


def filter_zones(df: DataFrame, zone_names: Sequence[str] | None) -> DataFrame:
    """Filter by zone name. ``None`` keeps all rows; an empty list keeps none."""
    return (
        df
        if zone_names is None
        else df.filter(F.col("zone_name").isin(list(zone_names)))
    )


def filter_by_zone_keys(
    facts: DataFrame, zones: DataFrame, zone_names: Sequence[str] | None
) -> DataFrame:
    """Filter facts keyed by ``zone_id`` to the named zones, allowing predicate pushdown.

    Collects at most one key per name to the driver.
    """
    if zone_names is None or get_zone_join_key(zones) != "zone_id":
        return facts
    zone_id_rows = filter_zones(zones, zone_names).select("zone_id").collect()
    return facts.filter(F.col("zone_id").isin([zone_id for (zone_id,) in zone_id_rows]))


def filter_status(df: DataFrame, status: str) -> DataFrame:
    """Filter by exact status. ``All`` keeps every row, including invalid and null statuses."""
    if status not in STATUS_FILTERS:
        raise ValueError(f"not a status filter: {status!r}")
    return (
        df if status == ALL_STATUSES else df.filter(F.col("occupancy_status") == status)
    )


def apply_selections(df: DataFrame, selections: DataFrame, salt_col: str) -> DataFrame:
    """Return one copy of each row for every selection that matches its zone name and status.

    The join key is a scope, which is either a single zone or all zones.
    """

    def build_zone_scope(zone_name: Column) -> Column:
        return F.concat(F.lit("zone "), zone_name)

    all_zones_scope = F.lit("all")
    zone_scopes = F.array_distinct(F.transform("zone_names", build_zone_scope))
    scopes = selections.select(
        "selection_id",
        "status_filter",
        F.explode(F.coalesce(zone_scopes, F.array(all_zones_scope))).alias("_scope"),
    )
    exploded = df.withColumn(
        "_scope",
        F.explode(F.array(build_zone_scope(F.col("zone_name")), all_zones_scope)),
    )
    status_filter = F.col("status_filter")
    return (
        join_dimension(exploded, scopes, "_scope", salt_col)
        .filter(
            (status_filter == ALL_STATUSES)
            | (status_filter == F.col("occupancy_status"))
        )
        .select("selection_id", *df.columns)
    )


def _measures() -> dict[str, Column]:
    return {
        "events": F.count("*"),
        "occupied": F.sum("is_occupied"),
        "peak_events": F.sum("peak_hour_flag"),
        "booked_minutes": F.sum("parking_duration_mins"),
        "bookings": F.count("parking_duration_mins"),
    }


def _with_hour(facts: DataFrame) -> DataFrame:
    return facts.withColumn("hour", hour_of_day("event_timestamp"))


def aggregate_by_selection(
    facts: DataFrame, zones: DataFrame, selections: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate facts by selection, zone, status and ``group_cols`` as input for the panel functions."""
    grouped = _with_hour(facts).groupBy(
        get_zone_join_key(zones), "occupancy_status", *group_cols
    )
    aggregates = grouped.agg(*(expr.alias(name) for name, expr in _measures().items()))
    return apply_selections(
        join_zones_to_aggregates(aggregates, zones),
        selections,
        get_zone_join_key(zones),
    )


def _sum_counts(aggregates: DataFrame, *group_cols: str) -> DataFrame:
    """Sum the measures by selection and ``group_cols``, dropping rows with null grouping keys."""
    grouped = aggregates.dropna(subset=["selection_id", *group_cols]).groupBy(
        "selection_id", *group_cols
    )
    return grouped.agg(*(F.sum(name).alias(name) for name in _measures()))


def _occupancy_rate() -> Column:
    return F.try_divide("occupied", "events").alias("occupancy_rate")


def _occupancy_pct() -> Column:
    return round_half_even(_occupancy_rate() * 100).alias("occupancy_pct")


def kpi_summary(aggregates: DataFrame, selections: DataFrame) -> DataFrame:
    """Return one row of KPIs per selection, including empty selections. All non-occupied events count as vacant."""
    return (
        selections.join(_sum_counts(aggregates), "selection_id", "left")
        .fillna(0, subset=list(_measures()))
        .select(
            "selection_id",
            F.col("events").alias("total_events"),
            F.col("occupied").alias("occupied_count"),
            (F.col("events") - F.col("occupied")).alias("vacant_count"),
            F.coalesce(_occupancy_pct(), F.lit(0.0)).alias("avg_occ_pct"),
            round_half_even(F.try_divide("booked_minutes", "bookings")).alias(
                "avg_duration"
            ),
            "peak_events",
        )
    )


def zone_occupancy_rate(aggregates: DataFrame) -> DataFrame:
    """Compute occupancy per zone, sorted by ascending occupancy."""
    total = F.col("events").alias("total")
    capacity = F.col("total_capacity").alias("capacity")
    rates = _sum_counts(aggregates, *ZONE_COLUMNS).select(
        "selection_id", "zone_name", total, "occupied", capacity, _occupancy_pct()
    )
    return rates.orderBy("selection_id", "occupancy_pct", "zone_name")


def capacity_vs_demand(aggregates: DataFrame) -> DataFrame:
    """Return each zone's capacity and occupied event count, sorted by zone name."""
    demand = _sum_counts(aggregates, *ZONE_COLUMNS).select(
        "selection_id", *ZONE_COLUMNS, F.col("occupied").alias("occupied_events")
    )
    return demand.orderBy("selection_id", "zone_name")


def _value_counts(aggregates: DataFrame, column: str) -> DataFrame:
    counts = _sum_counts(aggregates, column).select(
        "selection_id", column, F.col("events").alias("count")
    )
    return counts.orderBy("selection_id", F.desc("count"), column)


def vehicle_type_counts(aggregates: DataFrame) -> DataFrame:
    """Count events per raw vehicle type, most frequent first. Requires aggregates grouped by ``vehicle_type``."""
    return _value_counts(aggregates, "vehicle_type")


def vehicle_type_shares(aggregates: DataFrame) -> DataFrame:
    """Return ``vehicle_type_counts`` with each type's share of the selection's events, excluding null types."""
    counts = vehicle_type_counts(aggregates)
    totals = counts.groupBy("selection_id").agg(F.sum("count").alias("typed"))
    shares = (
        counts.join(totals, "selection_id")
        .withColumn("share", F.col("count") / F.col("typed"))
        .drop("typed")
    )
    return shares.orderBy("selection_id", F.desc("count"), "vehicle_type")


def traffic_level_counts(aggregates: DataFrame) -> DataFrame:
    """Count events per raw traffic level, most frequent first. Requires aggregates grouped by ``traffic_level``."""
    return _value_counts(aggregates, "traffic_level")


def hourly_profile(aggregates: DataFrame) -> DataFrame:
    """Compute occupancy by hour of day. Requires aggregates grouped by ``hour``."""
    hourly_rates = _sum_counts(aggregates, "hour").select(
        "selection_id", "hour", _occupancy_rate(), "events", _occupancy_pct()
    )
    return hourly_rates.orderBy("selection_id", "hour")


def peak_profile(aggregates: DataFrame) -> DataFrame:
    """Compute off-peak and peak occupancy, in that order. Requires aggregates grouped by ``peak_hour_flag``."""
    label = period_label(F.col("peak_hour_flag")).alias("label")
    period_rates = _sum_counts(aggregates, "peak_hour_flag").select(
        "selection_id", "peak_hour_flag", label, _occupancy_rate(), _occupancy_pct()
    )
    return period_rates.orderBy("selection_id", "peak_hour_flag")


def zone_options(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the zone filter options: all zones with events, numbered in order of first appearance."""
    first_seen = facts.groupBy(get_zone_join_key(zones)).agg(
        F.min(get_order_column(facts)).alias("first_seen")
    )
    per_zone = (
        join_zones_to_aggregates(first_seen, zones)
        .groupBy("zone_name")
        .agg(F.min("first_seen").alias("first_seen"))
    )
    return with_row_number(materialize(per_zone), "first_seen", "position").drop(
        "first_seen"
    )


def _newest_first(order_col: str) -> list[Column | str]:
    return [F.col("event_timestamp").desc_nulls_last(), order_col]


def event_detail(
    facts: DataFrame, zones: DataFrame, selections: DataFrame
) -> DataFrame:
    """Return each selection's events, numbered newest first for pagination by position.

    All selections share one sort order, so events are range-partitioned on it before being joined to the
    selections. Pre-aggregated counts give each range's row offset within a selection.
    """
    spark = facts.sparkSession
    order_col = get_order_column(facts)
    sort_key = [
        F.coalesce(-to_micros(F.col("event_timestamp")), F.lit(2**63 - 1)),
        F.col(order_col),
    ]
    zones, boundaries = run_concurrently(
        spark,
        lambda: materialize(zones.select(get_zone_join_key(zones), *ZONE_COLUMNS)),
        lambda: sample_range_boundaries(
            facts, sort_key, settings.shuffle_partitions(spark)
        ),
    )
    facts_with_range = with_range_number(facts, sort_key, boundaries, "range")

    counts = join_zones_to_aggregates(
        facts_with_range.groupBy(
            "range", get_zone_join_key(zones), "occupancy_status"
        ).count(),
        zones,
    )
    grouped_counts = apply_selections(counts, selections, "range").groupBy(
        "selection_id", "range"
    )
    row_offset = F.sum(F.sum("count")).over(
        Window.partitionBy("selection_id").orderBy("range")
    ) - F.sum("count")
    offsets = materialize(grouped_counts.agg(row_offset.alias("rows_before")))

    events = join_zones(facts_with_range, zones, order_col).select(
        "range", order_col, *DETAIL_COLUMNS
    )
    local_row_num = F.row_number().over(
        Window.partitionBy("selection_id", "range").orderBy(*_newest_first(order_col))
    )
    selected = apply_selections(
        events.repartitionById(len(boundaries) + 1, "range"), selections, order_col
    )
    ranked = selected.withColumn("place", local_row_num)
    with_offsets = join_groups(
        ranked, offsets, ["selection_id", "range"], order_col, counted_in=offsets
    )
    return with_offsets.select(
        "selection_id",
        (F.col("rows_before") + F.col("place")).alias("position"),
        *DETAIL_COLUMNS,
    )


def selected_zone_totals(
    facts: DataFrame, zones: DataFrame, selections: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute event counts, occupancy and the ID range by selection, ``group_cols`` and zone.

    Occupancy uses the same rounding as the warehouse reports.
    """
    agg_exprs = event_count_aggregates() | {
        "first_id": F.min("id"),
        "last_id": F.max("id"),
    }
    grouped = facts.groupBy(*group_cols, get_zone_join_key(zones), "occupancy_status")
    aggregates = join_zones_to_aggregates(
        grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items())), zones
    )
    merge_exprs = (
        agg_fn(name).alias(name)
        for agg_fn, name in zip((F.sum, F.sum, F.min, F.max), agg_exprs, strict=True)
    )
    key_cols = "selection_id", *group_cols, "zone_name"
    totals = (
        apply_selections(aggregates, selections, get_zone_join_key(zones))
        .groupBy(*key_cols)
        .agg(*merge_exprs)
    )
    return totals.select(
        *key_cols, *event_count_aggregates(), occupancy_pct(), "first_id", "last_id"
    )


def build_panel_tables(
    facts: DataFrame, zones: DataFrame, selections: DataFrame
) -> dict[str, DataFrame]:
    """Build the KPI table and all six chart tables from a single scan of the facts, keyed by ``PANELS`` name."""
    filter_cols = [get_zone_join_key(zones), "occupancy_status"]
    breakdowns = {
        "time": ["hour", "peak_hour_flag"],
        "vehicles": ["vehicle_type"],
        "traffic": ["traffic_level"],
    }
    grouping_sets = [filter_cols + columns for columns in breakdowns.values()]
    grouped = _with_hour(facts).groupingSets(
        grouping_sets, *filter_cols, *chain(*breakdowns.values())
    )
    breakdown = F.coalesce(
        *(
            F.when(F.grouping(columns[0]) == 0, name)
            for name, columns in breakdowns.items()
        )
    )
    aggregates = grouped.agg(
        breakdown.alias("breakdown"),
        *(expr.alias(name) for name, expr in _measures().items()),
    )
    selected = apply_selections(
        materialize(join_zones_to_aggregates(aggregates, zones)),
        selections,
        get_zone_join_key(zones),
    )
    by_time, by_vehicle, by_traffic = (
        selected.filter(F.col("breakdown") == name) for name in breakdowns
    )
    return {
        "kpi": kpi_summary(by_traffic, selections),
        "zone_rate": zone_occupancy_rate(by_traffic),
        "vehicles": vehicle_type_shares(by_vehicle),
        "hourly": hourly_profile(by_time),
        "peak": peak_profile(by_time),
        "capacity": capacity_vs_demand(by_traffic),
        "traffic": traffic_level_counts(by_traffic),
    }


def unpivot_panels(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all panels into one long-format table of ``(selection_id, panel, item, metric, value)``."""

    def unpivot_panel(panel: str) -> DataFrame:
        item_col, metrics = PANELS[panel]
        item = F.col(item_col).cast("string") if item_col else F.lit("all")
        value_cols = (F.col(metric).cast("double") for metric in metrics)
        wide = panels[panel].select(
            "selection_id", F.lit(panel).alias("panel"), item.alias("item"), *value_cols
        )
        return wide.unpivot(
            ["selection_id", "panel", "item"], list(metrics), "metric", "value"
        )

    return reduce(DataFrame.unionByName, map(unpivot_panel, PANELS))


def build_dashboard_tables(
    facts: DataFrame,
    zones: DataFrame,
    zone_names: Sequence[str] | None = None,
    status: str = ALL_STATUSES,
) -> dict[str, DataFrame]:
    """Build all panels, the newest-first ``detail`` table and the zone ``options`` for a single filter selection.

    The filters are applied first so that they are pushed down to the scans.
    """
    filtered_tables = filter_status(
        filter_by_zone_keys(facts, zones, zone_names), status
    ), filter_zones(zones, zone_names)
    match_all_selection = single_row_df(
        facts.sparkSession, SELECTIONS, selection_id=0, status_filter=ALL_STATUSES
    )
    tables = build_panel_tables(*filtered_tables, match_all_selection)
    order_col = get_order_column(facts)
    tables["detail"] = (
        join_zones(*filtered_tables, order_col)
        .orderBy(*_newest_first(order_col))
        .select(*DETAIL_COLUMNS)
    )
    tables["options"] = zone_options(facts, zones).orderBy("position")
    return {name: table.drop("selection_id") for name, table in tables.items()}

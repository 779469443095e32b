"""Layout-aware operations on the published facts: pruned reads, clustering and backfilling missing zones.

Date partitions act as an index on time. Within a file the rows are sorted by peak flag, status and zone, so
filters on those columns can use Parquet statistics to skip pages.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayledger.functions.times import timestamp_ntz_literal
from bayledger.operators.joins import join_dimension
from bayledger.reports.dashboard import ALL_STATUSES, filter_by_zone_keys, filter_status
from bayledger.schemas import FACT_OCCUPANCY
from bayledger.settings import sortable_splits
from bayledger.sources.scratch import materialize
from bayledger.sources.tables import date_partition_filter
from bayledger.sources.warehouse import FACT_LAYOUT, FACTS, Warehouse
from bayledger.star.lookup import (
    SECTION,
    require_unique_sections,
    build_section_zone_map,
)

# The sort key ends in the unique id, so even a heavily skewed zone and date can be spread over many files.
_SORT_COLUMNS = ("load_batch", *FACT_LAYOUT)


def in_period(since: datetime | None = None, until: datetime | None = None) -> Column:
    """Build a predicate for stored facts in ``[since, until)`` that also enables partition pruning."""
    event_time = F.col("event_timestamp")
    event_date = F.col("event_date")
    condition = F.lit(True)
    if since:
        condition &= (event_time >= timestamp_ntz_literal(since)) & (
            event_date >= timestamp_ntz_literal(since).cast("date")
        )
    if until:
        inclusive_end = timestamp_ntz_literal(until - timedelta(microseconds=1))
        condition &= (event_time <= inclusive_end) & (
            event_date <= inclusive_end.cast("date")
        )
    return condition


def filter_facts(
    warehouse: Warehouse,
    zone_names: Sequence[str] | None = None,
    status: str = ALL_STATUSES,
    since: datetime | None = None,
    until: datetime | None = None,
    peak: bool | None = None,
) -> DataFrame:
    """Return the published facts that match all given filters. Every filter is pushed down to the scan."""
    facts = filter_by_zone_keys(warehouse.read(FACTS), warehouse.zones(), zone_names)
    facts = filter_status(facts, status).filter(in_period(since, until))
    if peak is not None:
        facts = facts.filter(F.col("peak_hour_flag") == int(peak))
    return facts.select(*FACT_OCCUPANCY)


def summarize_layout(warehouse: Warehouse) -> DataFrame:
    """Return the fact count, distinct zone count and id range per date, peak flag and status."""
    return (
        warehouse.read(FACTS)
        .groupBy("event_date", "peak_hour_flag", "occupancy_status")
        .agg(
            F.count("*").alias("total_events"),
            F.count_distinct("zone_id").alias("zones"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )


def _rewrite_facts(warehouse: Warehouse, facts: DataFrame) -> None:
    with sortable_splits(warehouse.spark):
        warehouse.current().fact_files.rewrite(
            facts.sortWithinPartitions(*_SORT_COLUMNS)
        )
    warehouse.refresh()


def cluster_facts(warehouse: Warehouse) -> None:
    """Sort the facts across files so that filters can skip whole files. A load only sorts within each file."""
    _rewrite_facts(
        warehouse,
        warehouse.current().fact_files.read().repartitionByRange(*_SORT_COLUMNS),
    )


def backfill_missing_zones(warehouse: Warehouse, lookup: DataFrame) -> DataFrame:
    """Backfill null ``zone_id`` values in the published facts from the section lookup, and return the updated facts.

    Only the affected date partitions are rewritten, and only their facts with a null ``zone_id`` are shuffled.
    """
    require_unique_sections(lookup)
    zone_map = build_section_zone_map(lookup, warehouse.zones()).select(
        SECTION, F.col("zone_id").alias("found_id"), "zone_name"
    )
    sections = materialize(zone_map)
    facts = warehouse.current().fact_files.read()
    matched = join_dimension(
        facts.filter(F.col("zone_id").isNull()), sections, SECTION, "id"
    )
    new_zone_id = F.col("found_id").alias("zone_id")
    backfilled = materialize(
        matched.select(
            "id", "event_timestamp", "spot_id", new_zone_id, "zone_name", "event_date"
        )
    )
    if not backfilled.isEmpty():
        affected = facts.filter(date_partition_filter(backfilled))
        has_zone = F.col("zone_id").isNotNull()
        joined = join_dimension(
            affected.filter(~has_zone),
            sections.drop("zone_name"),
            SECTION,
            "id",
            "left",
        )
        updated = joined.withColumn("zone_id", F.col("found_id")).select(*facts.columns)
        _rewrite_facts(
            warehouse,
            affected.filter(has_zone).union(
                updated.hint("rebalance", "load_batch", "event_date")
            ),
        )
    return backfilled.drop("event_date")

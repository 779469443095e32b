"""Report tests for sort order, filters and hand-computed edge cases that unordered row comparisons do not cover."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from bayledger.plans.catalog import QUERIES
from bayledger.reports import dashboard, occupancy, sensors, trends, usage
from bayledger.reports.catalog import REPORTS
from bayledger.sources.scratch import materialize
from bayledger.star.facts import build_fact_occupancy, derive_fact_columns
from bayledger.star.zones import build_dim_zones
from tests import rows
from tests.comparison import assert_same_rows, collect_tuples
from tests.rows import NOON

VACANT = {"occupancy_status": "Vacant"}

SORT_KEYS = {
    "zone_occupancy": lambda row: -row.avg_occupancy_pct,
    "hourly_occupancy": lambda row: row.hour_of_day,
    "peak_comparison": lambda row: row.period != "Peak hours",
    "zone_occupancy_rate": lambda row: (row.selection_id, row.occupancy_pct),
    "vehicle_type_shares": lambda row: (row.selection_id, -row["count"]),
    "traffic_level_counts": lambda row: (row.selection_id, -row["count"]),
    "hourly_profile": lambda row: (row.selection_id, row.hour),
    "peak_profile": lambda row: (row.selection_id, row.peak_hour_flag),
}


@pytest.fixture(scope="module")
def star(spark):
    """Return a small fact table and its zone dimension.

    North has 1 occupied event out of 16 and South has 23 out of 80. One South
    event has an invalid (null) status, and one additional event has no matching zone.
    """
    south = {"parking_lot_section": "B"}
    events = [
        {},
        *[VACANT] * 15,
        *[south] * 23,
        *[south | VACANT] * 56,
        south | {"occupancy_status": None},
    ]
    dim = build_dim_zones(
        rows.raw_zones(spark, ("North", 10), ("South", 20), ("Idle", 30))
    )
    events = rows.events(spark, *events, {"parking_lot_section": "Z"})
    return (
        build_fact_occupancy(events, rows.lookup(spark, A="NORTH", B="SOUTH"), dim),
        dim,
    )


@pytest.mark.parametrize("name", SORT_KEYS)
def test_reports_are_sorted(spark, medium, many_tasks, name):
    keys = [
        SORT_KEYS[name](row) for row in QUERIES[name](spark, medium.folder).collect()
    ]
    assert len(set(keys)) > 1 and keys == sorted(keys)


def test_reports_and_dashboard_use_different_rounding_and_counting_rules(star):
    assert collect_tuples(occupancy.zone_occupancy(*star)) == [
        ("SOUTH", 20, 80, 23, 28.8),
        ("NORTH", 10, 16, 1, 6.3),
    ]
    assert collect_tuples(occupancy.peak_comparison(star[0])) == [
        ("Off-peak", 97, 25.8)
    ]
    tables = dashboard.build_dashboard_tables(*star)
    assert collect_tuples(tables["zone_rate"]) == [
        ("NORTH", 16, 1, 10, 6.2),
        ("SOUTH", 80, 23, 20, 28.7),
    ]
    assert collect_tuples(tables["kpi"]) == [(96, 24, 72, 25.0, None, 0)]


def test_filters_apply_to_all_tables_except_options(star):
    tables = dashboard.build_dashboard_tables(
        *star, zone_names=["SOUTH", "north"], status="Vacant"
    )
    assert collect_tuples(tables["kpi"], "total_events", "vacant_count") == [(56, 56)]
    assert collect_tuples(tables["capacity"]) == [("SOUTH", 20, 0)]
    assert collect_tuples(tables["options"]) == [("NORTH", 1), ("SOUTH", 2)]
    timestamps = collect_tuples(tables["detail"], "event_timestamp")
    assert len(timestamps) == 56 and timestamps == sorted(timestamps, reverse=True)


def test_empty_zone_selection_returns_zero_kpis_and_empty_charts(star):
    tables = dashboard.build_dashboard_tables(*star, zone_names=[])
    assert collect_tuples(tables.pop("kpi")) == [(0, 0, 0, 0.0, None, 0)]
    assert [name for name, table in tables.items() if not table.isEmpty()] == [
        "options"
    ]


def test_unknown_status_filter_raises(star):
    with pytest.raises(ValueError, match="status filter"):
        dashboard.filter_status(star[0], "occupied")


def test_gap_over_one_day_closes_stay_with_null_end_time(spark):
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    timestamps = [
        NOON,
        NOON + day,
        NOON + 2 * day + microsecond,
        NOON + 3 * day + microsecond,
    ]
    *occupied, last_event = ({"event_timestamp": ts} for ts in timestamps)
    stays = usage.parking_stays(
        derive_fact_columns(rows.events(spark, *occupied, last_event | VACANT))
    ).orderBy("started_at")
    expected = [(NOON, None, None, 2), (*timestamps[2:], 1440.0, 1)]
    assert (
        collect_tuples(stays, "started_at", "ended_at", "stay_minutes", "readings")
        == expected
    )


def test_overstay_counts_from_booking_end_only_when_grace_period_is_exceeded(spark):
    def make_stay_events(spot_id, minutes):
        arrival = {
            "parking_spot_id": spot_id,
            "event_timestamp": NOON,
            "parking_duration": 60,
            "payment_amount": 3.0,
        }
        return arrival, arrival | VACANT | {
            "event_timestamp": NOON + timedelta(minutes=minutes)
        }

    facts = derive_fact_columns(
        rows.events(spark, *make_stay_events(1, 70), *make_stay_events(2, 100))
    )
    zones = rows.lookup(spark, A="NORTH").withColumn("total_capacity", F.lit(10))
    assert collect_tuples(usage.overstay_hotspots(facts, zones)) == [
        ("NORTH", 13, 2, 1, 40.0, 2.0, 0.5)
    ]


def test_outage_detection_depends_on_section_event_rate(spark):
    def make_events(section, minute_offsets):
        return (
            {
                "parking_lot_section": section,
                "received_at": NOON + timedelta(minutes=offset),
            }
            for offset in minute_offsets
        )

    busy_events = make_events("busy", [*range(0, 61, 2), *range(180, 241, 2)])
    events = rows.events(spark, *busy_events, *make_events("quiet", [60, 180]))
    outage = (
        "busy",
        NOON + timedelta(hours=1),
        NOON + timedelta(hours=3),
        2.0,
        31.0,
        1,
        "sensor or gateway",
    )
    assert collect_tuples(sensors.section_outages(derive_fact_columns(events))) == [
        outage
    ]


def test_unresolved_gateway_outage_lasts_until_end_of_feed(spark):
    section_events = (
        {"received_at": NOON - timedelta(minutes=5 * step), "parking_spot_id": step % 3}
        for step in range(25)
    )
    events = rows.events(
        spark,
        *section_events,
        {"parking_lot_section": None, "received_at": NOON + timedelta(hours=100)}
    )
    assert collect_tuples(sensors.section_outages(derive_fact_columns(events))) == [
        ("A", NOON, None, 100.0, 1250.0, 3, "gateway")
    ]


def test_capacity_change_effect_is_difference_in_differences(spark):
    def make_daily_events(section, day_offset, num_occupied):
        event = {
            "parking_lot_section": section,
            "event_timestamp": NOON + timedelta(days=day_offset),
        }
        return [event] * num_occupied + [event | VACANT] * (4 - num_occupied)

    events = rows.events(
        spark,
        *make_daily_events("A", -7, 4),
        *make_daily_events("A", 0, 1),
        *make_daily_events("B", -1, 2),
        *make_daily_events("B", 6, 3),
        *make_daily_events("A", 7, 4)
    )
    raw_zones = rows.raw_zones(spark, ("North", 10), ("South", 10))
    releases = rows.raw_zones(spark, ("North", 20), ("South", 10)).withColumn(
        "release_date", F.lit(NOON.date())
    )
    zones = rows.lookup(spark, A="NORTH", B="SOUTH").withColumn(
        "total_capacity", F.lit(10)
    )
    effects = trends.capacity_change_effects(
        derive_fact_columns(events), zones, raw_zones, releases
    )
    assert collect_tuples(effects) == [
        (NOON.date(), "NORTH", 10, 20, 1.0, 0.25, -0.25, -0.5)
    ]


@pytest.fixture(scope="module")
def keyed(awkward):
    dim = materialize(awkward.dim)
    return materialize(build_fact_occupancy(awkward.events, awkward.lookup, dim)), dim


@pytest.mark.parametrize("name", REPORTS)
def test_reports_match_for_keyed_facts_and_raw_events(awkward, keyed, name):
    assert_same_rows(REPORTS[name](*keyed), REPORTS[name](awkward.facts, awkward.zones))

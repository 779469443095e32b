"""Tests for the star schema rules, using hand-written rows."""

import pytest
from pyspark.sql import functions as F

from bayledger.star import constraints, lookup, quality
from bayledger.star.facts import build_fact_occupancy
from bayledger.star.zones import (
    build_dim_zones,
    clean_zones,
    warn_of_unreadable_load_times,
)
from tests import rows
from tests.brute_force import edit_distance
from tests.comparison import collect_tuples


@pytest.fixture
def dim(spark):
    return build_dim_zones(rows.raw_zones(spark, ("North", 10), ("South", 20)))


def test_cleaning_steps_apply_in_order(spark):
    raw = [
        ("Unknown", 5),
        ("Hill", 0),
        ("unknown", 1),
        (None, 2),
        (" hill", 5),
        ("HILL", 9),
        ("Dale", None),
    ]
    dim = build_dim_zones(rows.raw_zones(spark, *raw)).orderBy("zone_id")
    assert collect_tuples(dim, "zone_id", "zone_name", "total_capacity") == [
        (1, "UNKNOWN", 1),
        (2, None, 2),
        (3, "HILL", 5),
    ]


def test_warning_reports_count_of_unparseable_load_timestamps(spark, caplog):
    raw = rows.raw_zones(spark, ("North", 1), ("South", 1)).withColumn(
        "load_timestamp", F.lit("12:30.0")
    )
    assert warn_of_unreadable_load_times(clean_zones(raw)) == 2
    assert "2 zones have an unreadable load time" in caplog.text


def test_section_join_requires_exact_match_and_keeps_unmatched_events(spark, dim):
    events = rows.events(
        spark,
        *(
            {"parking_lot_section": section}
            for section in ("A", "a", "A ", None, "B", "C")
        ),
    )
    facts = build_fact_occupancy(
        events, rows.lookup(spark, A="NORTH", B="south", C=" SOUTH"), dim
    ).orderBy("id")
    assert collect_tuples(facts, "id", "zone_id") == [
        (1, 1),
        (2, None),
        (3, None),
        (4, None),
        (5, 2),
        (6, None),
    ]


def test_lowercase_lookup_target_resolves_despite_not_found_status(spark, dim):
    status = lookup.lookup_status(
        rows.lookup(spark, A="NORTH", B="south", C=" SOUTH"), dim
    ).orderBy(lookup.SECTION)
    assert collect_tuples(status, "status", "resolves") == [
        ("OK", True),
        ("NOT FOUND", True),
        ("NOT FOUND", False),
    ]


def test_duplicate_count_excludes_first_occurrence_and_is_null_safe(spark, dim):
    event = {"event_timestamp": rows.NOON}
    null_spot_event = event | {"parking_spot_id": None, "occupancy_status": None}
    events = rows.events(
        spark,
        event,
        event,
        event | {"parking_lot_section": "Z"},
        null_spot_event,
        null_spot_event,
    )
    facts = build_fact_occupancy(events, rows.lookup(spark, A="NORTH"), dim)
    assert collect_tuples(quality.quality_verdict(facts, dim)) == [(1, 3, 2, False)]


def test_duplicate_keys_and_orphaned_facts_violate_constraints(spark, dim):
    facts = build_fact_occupancy(
        rows.events(spark, {}, {}), rows.lookup(spark, A="NORTH"), dim
    )
    south = dim.filter("zone_name = 'SOUTH'")
    violations = constraints.star_violations(
        south.union(south), facts.withColumn("id", F.lit(1))
    ).filter("violations > 0")
    assert set(collect_tuples(violations)) == {
        ("dim_zones", "zone_id", "unique", 1),
        ("dim_zones", "zone_name", "unique", 1),
        ("fact_occupancy", "id", "unique", 1),
        ("fact_occupancy", "zone_id", "foreign_key", 2),
    }


@pytest.mark.parametrize("tables", ["awkward", "medium"])
def test_suggested_lookup_fixes_match_brute_force(request, tables):
    data = request.getfixturevalue(tables)
    zone_names = {
        name
        for (name,) in collect_tuples(data.clean_zones, "zone_name")
        if name is not None
    }
    expected = set()
    for section, target in collect_tuples(data.lookup):
        if target.upper() not in zone_names:
            candidates = [
                (d, name)
                for name in zone_names
                if (d := edit_distance(target.strip().upper(), name)) <= 2
            ]
            distance, name = min(candidates, default=(None, None))
            expected.add((section, target, name, distance, len(candidates)))
    assert (
        expected
        and set(
            collect_tuples(lookup.suggest_lookup_fixes(data.lookup, data.clean_zones))
        )
        == expected
    )

"""Performance tests for the scans, shuffles and broadcasts in the main reports' physical plans."""

import re

import pytest

from bayledger.plans.catalog import QUERIES
from bayledger.settings import HOT_KEY_ROWS_CONF
from bayledger.sources.scratch import materialize
from bayledger.star.facts import build_fact_occupancy
from bayledger.star.lookup import join_zones
from tests.costs import measured


@pytest.fixture
def plan_of(configure, capsys):
    configure("spark.sql.maxMetadataStringLength", "10000")

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def find_event_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "sensor_events" in line
    ]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("zone_occupancy", ["parking_lot_section", "occupancy_status"]),
        ("hourly_occupancy", ["event_timestamp", "occupancy_status"]),
        ("peak_comparison", ["event_timestamp", "occupancy_status"]),
        (
            "traffic_level_counts",
            ["parking_lot_section", "occupancy_status", "nearby_traffic_level"],
        ),
    ],
)
def test_reports_scan_events_once_with_column_pruning(
    spark, medium, plan_of, name, columns
):
    plan = plan_of(QUERIES[name](spark, medium.folder))
    (scan,) = find_event_scans(plan)
    assert re.findall(r"(\w+):", scan.split("ReadSchema: ")[1]) == columns
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_status_filter_is_pushed_down_to_scan(spark, medium, plan_of):
    (scan,) = find_event_scans(plan_of(QUERIES["filter_events"](spark, medium.folder)))
    assert "EqualTo(occupancy_status,Occupied)" in scan


@pytest.mark.parametrize("name", ["parking_stays", "sensor_health_report"])
def test_timelines_without_hot_keys_use_one_shuffle(spark, medium, plan_of, name):
    assert plan_of(QUERIES[name](spark, medium.folder)).count("Exchange") == 1


def test_hot_key_rows_are_deduplicated_before_shuffle(
    spark, awkward, many_tasks, plan_of
):
    assert re.search(
        r"WindowGroupLimit \[spot_id.*Partial",
        plan_of(QUERIES["parking_stays"](spark, awkward.folder)),
    )


def test_assign_fact_id_shuffles_only_block_counts_to_single_partition(
    spark, medium, plan_of
):
    plan = plan_of(QUERIES["assign_fact_id"](spark, medium.folder))
    assert set(re.findall(r"Exchange SinglePartition.*\n\W*(\w+)", plan)) == {
        "HashAggregate"
    }


def test_fact_build_and_event_detail_use_one_shuffle_and_one_sort(
    spark, medium, plan_of
):
    facts = build_fact_occupancy(medium.events, medium.lookup, materialize(medium.dim))
    for plan in map(plan_of, (facts, QUERIES["event_detail"](spark, medium.folder))):
        assert (
            len(re.findall(r"\bExchange", plan))
            == len(re.findall(r"\bSort ", plan))
            == 1
        )
        assert "selection_id" not in re.search(r"\bExchange.*\n.*", plan)[0]


@pytest.mark.parametrize(
    ("name", "reads", "shuffles"),
    [
        ("count_null_zones", 1, 0),
        ("stage_row_counts", 1, 0),
        ("quality_verdict", 2, 1),
        ("export_fact_csv", 4, 2),
        ("etl_full_refresh", 9, 3),
        ("predict_spot_occupancy", 5.5, 3),
    ],
)
def test_reads_and_shuffles_are_bounded_with_broadcast_disabled(
    spark, medium, configure, name, reads, shuffles
):
    event_count = medium.events.count()
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    with measured(spark) as metrics:
        QUERIES[name](spark, medium.folder).write.format("noop").mode(
            "overwrite"
        ).save()
    assert (
        metrics.read < (reads + 0.2) * event_count
        and metrics.shuffled < (shuffles + 0.2) * event_count
    )


def test_zones_are_broadcast_only_within_threshold(medium, configure, plan_of):
    assert "BroadcastHashJoin" in plan_of(
        join_zones(medium.facts, medium.zones, "src_order")
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "100")
    configure(HOT_KEY_ROWS_CONF, "100")
    fallback_plan = plan_of(join_zones(medium.facts, medium.zones, "src_order"))
    assert re.search(r"SortMergeJoin .*parking_lot_section.*_salt", fallback_plan)

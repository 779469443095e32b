"""Tests that incremental jobs produce the same tables regardless of input batching, ordering or replays."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from bayledger.jobs import dimensions, layout, load
from bayledger.jobs.corrections import DailySummary, ReadingStore
from bayledger.plans import sql
from bayledger.schemas import EVENT_VALUES, ZONE_RELEASES
from bayledger.sources.scratch import materialize
from bayledger.star.releases import clean_releases
from tests import rows
from tests.comparison import (
    assert_same_rows,
    assert_same_table,
    run_sql,
    collect_tuples,
)
from tests.costs import measured
from tests.failures import Crash, crash_before_move
from tests.rows import NOON, list_data_files

NEXT_DAY = NOON + timedelta(days=1)


def assert_matches_query(actual, query_name, dataset):
    assert_same_table(
        actual.toArrow(), run_sql(sql.statement(query_name), dataset.folder)
    )


def split_resends(resends):
    in_first_batch = F.hash("src_order") > 0
    return resends.filter(in_first_batch), resends.filter(~in_first_batch)


def test_resend_merge_is_independent_of_batching_and_idempotent(
    spark, awkward, tmp_path
):
    store = ReadingStore(spark, str(tmp_path))
    store.load(awkward.events)
    for batch in split_resends(awkward.resends):
        store.merge(batch)
    files_after_merge = list_data_files(tmp_path / "readings")
    store.merge(awkward.resends)
    assert list_data_files(tmp_path / "readings") == files_after_merge
    readings = store.readings.read().select(*EVENT_VALUES, "received_at", "origin")
    assert_matches_query(readings, "merge_resent_readings", awkward)
    has_null_key = "parking_spot_id IS NULL OR event_timestamp IS NULL"
    expected = (
        awkward.events.filter(has_null_key).count()
        + awkward.resends.filter(has_null_key).distinct().count()
    )
    assert store.quarantine.read().count() == expected


def test_summary_matches_full_recompute_after_crash_and_incremental_refreshes(
    spark, awkward, tmp_path
):
    summary = DailySummary(spark, str(tmp_path))
    summary.load(awkward.events)
    first_batch, second_batch = split_resends(awkward.resends)
    with pytest.raises(Crash), crash_before_move(3):
        summary.refresh(first_batch)
    for batch in (first_batch, second_batch):
        summary.refresh(batch)
    assert_matches_query(summary.report(), "refresh_daily_summary", awkward)


def test_section_change_drops_empty_group_without_rewriting_other_partitions(
    spark, tmp_path
):
    summary = DailySummary(spark, str(tmp_path))
    summary.load(rows.events(spark, {}, {"event_timestamp": NEXT_DAY}))
    next_day_files = {
        file for file in list_data_files(tmp_path) if str(NEXT_DAY.date()) in str(file)
    }
    summary.refresh(rows.events(spark, {"parking_lot_section": "B"}))
    groups = collect_tuples(
        summary.report().orderBy("event_date"),
        "parking_lot_section",
        "total_events",
        "events_change",
    )
    assert groups == [("B", 1, 1), ("A", 1, 0)]
    assert next_day_files and next_day_files < list_data_files(tmp_path)


def test_out_of_order_and_replayed_releases_produce_same_dimension_and_history(
    spark, awkward, tmp_path
):
    versions = dimensions.dimension_versions(spark, str(tmp_path))
    history = dimensions.CapacityHistory(spark, str(tmp_path))
    dimensions.initialize_dimension(versions, awkward.dim)
    zone_keys = set()
    for days in ((3, 17), (10,), (5, 17)):
        releases = awkward.releases.filter(F.day("release_date").isin(*days))
        dimensions.upsert_releases(versions, materialize(clean_releases(releases)))
        history.apply(releases)
        assert zone_keys <= (
            zone_keys := set(
                collect_tuples(versions.read_last(), "zone_id", "zone_name")
            )
        )
    expected = run_sql(sql.statement("upsert_dim_zones"), awkward.folder)
    assert_same_table(
        versions.read_last().drop("zone_id").toArrow(), expected.drop("zone_id")
    )
    assert sorted(zone_id for zone_id, _ in zone_keys) == list(
        range(1, expected.num_rows + 1)
    )
    assert_matches_query(history.read(), "zone_capacity_history", awkward)


def test_fact_filters_use_partition_pruning_and_predicate_pushdown(
    spark, medium, configure, capsys
):
    configure("spark.sql.maxMetadataStringLength", "10000")
    warehouse = medium.loaded_warehouse()
    one_day_df = layout.filter_facts(
        warehouse, since=datetime(2025, 3, 3), until=datetime(2025, 3, 4)
    )
    sort_keys = (
        "peak_hour_flag",
        F.concat(F.lit("+"), "occupancy_status"),
        F.zeroifnull("zone_id"),
    )
    with measured(spark) as metrics:
        stored_rows = collect_tuples(
            one_day_df.select(F.input_file_name(), *sort_keys).fillna("")
        )
    assert metrics.read == len(stored_rows) > 0 and all(
        "event_date=2025-03-03" in row[0] for row in stored_rows
    )
    assert sorted(stored_rows, key=lambda row: row[0]) == sorted(stored_rows)

    zone = warehouse.zones().join(one_day_df, "zone_id").first()
    filtered_df = layout.filter_facts(warehouse, [zone.zone_name], "Vacant", peak=True)
    filtered_df.explain()
    pushed_filters = capsys.readouterr().out.split("PushedFilters")[1]
    assert all(
        f"EqualTo({predicate})" in pushed_filters
        for predicate in (
            f"zone_id,{zone.zone_id}",
            "occupancy_status,Vacant",
            "peak_hour_flag,1",
        )
    )
    facts_before_clustering = materialize(warehouse.facts())
    layout.cluster_facts(warehouse)
    assert_same_rows(warehouse.facts(), facts_before_clustering)

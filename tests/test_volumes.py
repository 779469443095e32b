"""Tests for shuffle volume, spill and rows per task when the expensive jobs run on larger inputs."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bayledger import settings
from bayledger.functions.times import HOUR, SECOND, from_micros
from bayledger.jobs import load
from bayledger.jobs.corrections import DailySummary, ReadingStore
from bayledger.models.capacity import plan_capacity_changes
from bayledger.operators.joins import join_groups, join_null_safe
from bayledger.operators.numbering import with_row_number_from_files
from bayledger.operators.timeline import (
    Timeline,
    repartition_and_split_at_hours,
    split_at_hours,
)
from bayledger.reports import usage
from bayledger.schemas import (
    SENSOR_EVENTS,
    ZONE_RELEASES,
    conform_to_schema,
    empty_df,
    with_optional_columns,
)
from bayledger.sources.scratch import materialize
from bayledger.sources.warehouse import Warehouse
from bayledger.star.facts import derive_fact_columns
from bayledger.streaming.ingest import ReadingDeduplication
from bayledger.streaming.stays import CompletedStays
from tests.comparison import assert_same_rows, collect_tuples
from tests.costs import measured
from tests.rows import list_data_files, lookup, raw_zones

SPOTS, HOURS = 2500, 48
EVENT_COUNT = SPOTS * HOURS


@pytest.fixture(scope="module")
def events(spark):
    """Synthetic events in four files: each spot reports hourly for two days and is vacant every eighth hour."""
    hour = F.floor(F.col("id") / SPOTS)
    spot = F.col("id") % SPOTS
    columns = {
        "src_order": F.col("id") * 7,
        "received_at": from_micros(hour * HOUR),
        "event_timestamp": from_micros(hour * HOUR),
        "parking_lot_section": F.concat(F.lit("S"), spot.cast("string")),
        "parking_spot_id": spot,
        "occupancy_status": F.when(hour % 8 == 7, "Vacant").otherwise("Occupied"),
    }
    synthetic_df = spark.range(0, EVENT_COUNT, 1, 4).withColumns(columns)
    return materialize(
        conform_to_schema(
            with_optional_columns(synthetic_df, SENSOR_EVENTS), SENSOR_EVENTS
        )
    )


@pytest.fixture(scope="module")
def resends(events):
    return events.filter("parking_spot_id = 0").withColumn(
        "occupancy_status", F.lit("Vacant")
    )


def test_reading_load_and_merge_shuffle_keys_once(spark, events, resends, tmp_path):
    store = ReadingStore(spark, str(tmp_path))
    with measured(spark) as metrics:
        store.load(events)
        store.merge(resends)
    assert metrics.shuffled < 1.1 * EVENT_COUNT
    assert dict(collect_tuples(store.readings.read().groupBy("origin").count())) == {
        "kept": EVENT_COUNT - HOURS,
        "updated": HOURS,
    }


def test_reading_load_compacts_many_input_partitions_into_few_files(
    spark, events, tmp_path
):
    ReadingStore(spark, str(tmp_path)).load(events.repartition(20))
    assert len(list_data_files(tmp_path / "readings")) == 2


@pytest.mark.parametrize(
    ("given", "inside"), [("1g", str(settings.SORTABLE_SPLIT_BYTES)), ("1m", "1m")]
)
def test_split_size_is_only_lowered_and_is_restored_on_error(
    spark, configure, given, inside
):
    configure(settings.SPLIT_BYTES_CONF, given)
    with pytest.raises(KeyError), settings.sortable_splits(spark):
        assert spark.conf.get(settings.SPLIT_BYTES_CONF) == inside
        raise KeyError
    assert spark.conf.get(settings.SPLIT_BYTES_CONF) == given


def test_summary_load_and_refresh_shuffle_only_keys_and_aggregates(
    spark, events, resends, tmp_path
):
    summary = DailySummary(spark, str(tmp_path))
    with measured(spark) as metrics:
        summary.load(events)
        summary.refresh(resends)
    assert metrics.shuffled < 1.3 * EVENT_COUNT
    totals = summary.report().agg(F.sum("total_events"), F.sum("occupied_change"))
    assert collect_tuples(totals) == [(EVENT_COUNT, -HOURS * 7 // 8)]


def test_large_batch_deduplication_shuffles_only_batch_keys(spark, events, tmp_path):
    job = ReadingDeduplication(spark, str(tmp_path))
    is_first_day = F.col("src_order") < 7 * EVENT_COUNT // 2
    in_first_batch = (is_first_day & (F.col("parking_spot_id") != 0)) | (
        F.col("parking_spot_id") == 1
    )
    overrides = {
        "src_order": F.col("src_order") + 7 * EVENT_COUNT,
        "occupancy_status": F.lit("Repeated"),
    }
    duplicates = events.filter("parking_spot_id < 3").withColumns(overrides)
    job.store(events.filter(in_first_batch), 0)
    batch = materialize(events.filter(~in_first_batch).union(duplicates).coalesce(1))
    with measured(spark) as metrics:
        job.store(batch, 1)
    assert metrics.shuffled < 1.1 * EVENT_COUNT / 2
    assert_same_rows(job.reports.read(2), events)


@pytest.fixture
def eight_cores(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)


def load_warehouse(events, path):
    spark = events.sparkSession
    warehouse = Warehouse(spark, str(path))
    load.full_refresh(
        warehouse, events, raw_zones(spark, ("North", 1)), lookup(spark, S1="NORTH")
    )
    return warehouse


def test_full_refresh_from_ordered_files_shuffles_only_validation_keys(
    spark, events, tmp_path, eight_cores
):
    with measured(spark) as metrics:
        facts = load_warehouse(events, tmp_path).facts()
    assert metrics.shuffled < 1.1 * EVENT_COUNT
    key_exprs = (
        "src_order div 7 + 1 AS id",
        "parking_spot_id AS spot_id",
        "if(parking_spot_id = 1, 1, NULL) AS zone_id",
    )
    expected = events.selectExpr(*key_exprs, "event_timestamp")
    assert_same_rows(facts.select(*expected.columns), expected)


def test_row_numbering_supports_overlapping_files_but_not_mixed_or_shuffled_input(
    spark, tmp_path, eight_cores
):
    path = str(tmp_path / "two writers, 100%")
    predicate = "id % 3 != 0"
    for writer_id in range(2):
        spark.range(-(10**6) + writer_id, 10**6, 100, 5 + writer_id).write.parquet(
            path, mode="append"
        )
    source_df = spark.read.parquet(path)
    expected = sorted(value for (value,) in collect_tuples(source_df.filter(predicate)))
    numbered_df = with_row_number_from_files(
        source_df.filter(predicate), "id", "number"
    )
    assert collect_tuples(numbered_df, "number", "id") == list(enumerate(expected, 1))
    assert len(set(collect_tuples(numbered_df.select(F.spark_partition_id())))) == 8
    for unsupported_df in (
        materialize(source_df.repartition(8)),
        source_df.repartition(8),
        source_df.union(source_df),
    ):
        assert with_row_number_from_files(unsupported_df, "id", "number") is None


def test_completed_stays_shuffles_large_batch_once(spark, events, tmp_path):
    job = CompletedStays(spark, str(tmp_path))
    with measured(spark) as metrics:
        job.store(events, 0)
    assert metrics.shuffled < 1.6 * EVENT_COUNT
    completed_stays = job.stays.read(1).dropna(subset="ended_at")
    assert collect_tuples(completed_stays.groupBy("readings").count()) == [
        (7, EVENT_COUNT // 8)
    ]


@pytest.fixture(scope="module")
def zones(spark):
    """One zone for each spot in ``events``."""
    name_exprs = (
        "concat('S', id) AS parking_lot_section",
        "concat('Z', id) AS zone_name",
    )
    return materialize(
        spark.range(SPOTS).selectExpr(*name_exprs, "10 AS total_capacity")
    )


def test_consecutive_full_hours_are_merged_before_shuffle(spark, events, zones):
    with measured(spark) as metrics:
        episodes = collect_tuples(
            usage.zone_full_episodes(derive_fact_columns(events), zones), "full_minutes"
        )
    assert metrics.shuffled < 2.5 * EVENT_COUNT
    assert episodes == [(7 * 60.0,)] * (EVENT_COUNT // 8)


@pytest.fixture
def task_rows(configure, monkeypatch):
    """Return the per-task row limit and configure the session with far too few shuffle partitions to meet it."""
    configure("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(
        "bayledger.operators.timeline.SPANS_PER_TASK", EVENT_COUNT // 12
    )
    return EVENT_COUNT // 4


def test_hourly_report_bounds_task_size(spark, events, zones, task_rows):
    with measured(spark) as metrics:
        hourly_df = usage.time_weighted_occupancy(derive_fact_columns(events), zones)
        totals = collect_tuples(hourly_df.agg(F.count("*"), F.sum("occupied_seconds")))
    assert max(map(max, metrics.task_rows)) < task_rows
    assert totals == [(EVENT_COUNT - SPOTS, EVENT_COUNT * 7 / 8 * 3600)]


def test_capacity_plan_bounds_task_size(spark, events, zones, task_rows):
    sections = zones.drop("total_capacity")
    capacities = zones.drop("parking_lot_section")
    with measured(spark) as metrics:
        plan = plan_capacity_changes(
            derive_fact_columns(events),
            sections,
            capacities,
            empty_df(spark, ZONE_RELEASES),
        )
        observed_hours = collect_tuples(plan, "observed_spot_hours")
    assert max(map(max, metrics.task_rows)) < task_rows
    assert observed_hours == [(HOURS - 1,)] * SPOTS


@pytest.mark.parametrize(
    "report",
    [usage.time_weighted_occupancy, usage.zone_peak_demand, usage.zone_full_episodes],
)
def test_span_zone_join_bounds_task_size_without_broadcast(
    spark, events, zones, task_rows, configure, report
):
    expected = sorted(collect_tuples(report(derive_fact_columns(events), zones)))
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    with measured(spark) as metrics:
        actual = sorted(collect_tuples(report(derive_fact_columns(events), zones)))
    assert max(map(max, metrics.task_rows)) < task_rows
    assert metrics.shuffled < 3.7 * EVENT_COUNT
    assert actual == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_groups_is_null_safe_and_splits_skewed_key_across_tasks(
    spark, configure, how
):
    configure("spark.sql.shuffle.partitions", "1")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(settings.HOT_KEY_ROWS_CONF, "100")
    skewed_df = spark.range(0, 20_000, 1, 1).selectExpr(
        "id", "if(id % 5 = 0, NULL, id % 999) AS key"
    )
    groups_df = materialize(
        spark.range(-1, 500).selectExpr("int(nullif(id, -1)) AS key", "id AS label")
    )
    with measured(spark) as metrics:
        joined_df = materialize(
            join_groups(skewed_df, groups_df, ["key"], "id", how, task_rows=1000)
        )
    assert max(map(max, metrics.task_rows)) < 2500
    assert metrics.shuffled < 1.5 * 20_000
    assert_same_rows(joined_df, join_null_safe(skewed_df, groups_df, ["key"], how))


def test_capacity_plan_bounds_task_size_without_broadcast(
    spark, events, zones, task_rows, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    sections = zones.drop("total_capacity")
    capacities = zones.drop("parking_lot_section")
    with measured(spark) as metrics:
        plan = plan_capacity_changes(
            derive_fact_columns(events),
            sections,
            capacities,
            empty_df(spark, ZONE_RELEASES),
        )
        observed_hours = collect_tuples(plan, "observed_spot_hours")
    assert max(map(max, metrics.task_rows)) < task_rows
    assert observed_hours == [(HOURS - 1,)] * SPOTS


def test_weekly_demand_aggregation_bounds_task_size(
    spark, events, zones, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", "1")
    monkeypatch.setattr(
        "bayledger.operators.timeline.SPANS_PER_TASK", EVENT_COUNT // 24
    )
    sections = zones.drop("total_capacity")
    capacities = zones.drop("parking_lot_section")
    with measured(spark) as metrics:
        plan = plan_capacity_changes(
            derive_fact_columns(events),
            sections,
            capacities,
            empty_df(spark, ZONE_RELEASES),
        )
        demand = collect_tuples(
            plan, "observed_spot_hours", "busiest_period", "busiest_load"
        )
    assert max(map(max, metrics.task_rows)) < EVENT_COUNT // 8
    assert demand == [(HOURS - 1, "weekday night", 1.0)] * SPOTS


@pytest.fixture
def uneven_spans(spark, many_tasks, configure, monkeypatch):
    """One day of spans at 500 per task. Key -1 has 2,000, too few to be a hot key at the session's partition count."""
    configure("spark.sql.shuffle.partitions", "4")
    monkeypatch.setattr("bayledger.operators.timeline.SPANS_PER_TASK", 500)
    key = "if(id % 20 = 0, -1, id % 1999) AS key"
    start = f"id * 2 * {SECOND}"
    return spark.range(0, 40_000, 1, 1).selectExpr(
        key, f"{start} AS start", f"{start} + {3 * SECOND} AS end"
    )


def test_timeline_splits_skewed_key_across_tasks(spark, uneven_spans):
    with measured(spark) as metrics:
        actual = materialize(Timeline.of(uneven_spans, "key").until_next())
    assert max(map(max, metrics.task_rows)) < 1500
    next_start = F.lead("start").over(Window.partitionBy("key").orderBy("start"))
    assert_same_rows(actual, uneven_spans.withColumn("end", next_start))


def test_hourly_split_distributes_single_day_of_skewed_key_across_tasks(
    spark, uneven_spans
):
    with measured(spark) as metrics:
        hourly_spans = materialize(
            repartition_and_split_at_hours(uneven_spans, ["key"])
        )
    assert max(map(max, metrics.task_rows)) < 1500
    assert_same_rows(hourly_spans.drop("slice"), split_at_hours(uneven_spans))


def test_salted_hot_key_is_balanced_across_tasks(spark, many_tasks):
    skewed_df = spark.range(0, 60_000, 1, 1).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 4999) AS key"
    )
    groups_df = materialize(spark.range(5000).selectExpr("id AS key", "-id AS label"))
    with measured(spark) as metrics:
        joined_df = materialize(
            join_groups(skewed_df, groups_df, ["key"], "id", task_rows=2000)
        )
    assert max(map(max, metrics.task_rows)) < 2800
    assert_same_rows(joined_df, join_null_safe(skewed_df, groups_df, ["key"]))

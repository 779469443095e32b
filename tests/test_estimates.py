"""Tests comparing sketch-based estimates and samples with exact results."""

import pytest

from bayledger.plans import reporting, sql
from bayledger.reports import estimates
from bayledger.schemas import SENSOR_EVENTS
from tests.comparison import assert_same_rows, run_sql, collect_tuples


@pytest.fixture(params=["awkward", "large"])
def data(request):
    return request.getfixturevalue(request.param)


def run_exact_query(statement, data, **extra_tables):
    return run_sql(
        f"WITH all_facts AS ({sql.statement('facts')}) {statement}",
        data.folder,
        **extra_tables,
    ).to_pylist()


def test_active_spot_estimates_are_within_five_percent(spark, data):
    exact_counts = run_exact_query(
        """
        SELECT if(section IS NULL, 'all_week', if(day IS NULL, 'section_week', 'section_day')) AS grain,
               section, coalesce(day, week) AS period, count(*) AS events, count(DISTINCT spot_id) AS spots
        FROM (SELECT parking_lot_section AS section, event_date AS day, date_trunc('week', day)::DATE AS week, spot_id
              FROM all_facts)
        WHERE section IS NOT NULL AND day IS NOT NULL AND spot_id IS NOT NULL
        GROUP BY GROUPING SETS ((section, day), (section, week), (week))""",
        data,
    )
    estimated_counts = {
        row[:3]: row[3:]
        for row in collect_tuples(reporting.approx_active_spots(spark, data.folder))
    }
    assert len(estimated_counts) == len(exact_counts)
    for row in exact_counts:
        expected = row["events"], pytest.approx(row["spots"], rel=0.05)
        assert estimated_counts[row["grain"], row["section"], row["period"]] == expected


def test_duplicate_rows_do_not_change_spot_estimates(awkward):
    duplicated = awkward.facts.union(awkward.facts)
    expected, actual = (
        estimates.estimate_active_spots(estimates.daily_spot_sketches(facts))
        for facts in (awkward.facts, duplicated)
    )
    assert_same_rows(actual.drop("total_events"), expected.drop("total_events"))


def test_source_profile_is_exact_except_for_distinct_counts(spark, data):
    profile = {
        row[0]: row[1:]
        for row in collect_tuples(reporting.approx_source_profile(spark, data.folder))
    }
    assert list(profile) == list(SENSOR_EVENTS)
    for name, sql_type in SENSOR_EVENTS.items():
        value_expr = (
            f"if(isnan({name}), NULL, {name})" if sql_type == "double" else name
        )
        max_length_expr = f"max(length({name}))" if sql_type == "string" else "NULL"
        aggregates = f"count(*), count(*) - count({value_expr}), {max_length_expr}, count(DISTINCT {value_expr})"
        (expected,) = run_exact_query(f"SELECT {aggregates} FROM sensor_events", data)
        *exact_stats, distinct_count = expected.values()
        assert profile[name] == (*exact_stats, pytest.approx(distinct_count, rel=0.03))


def test_percentile_rank_error_is_within_half_a_percent(spark, data):
    result = reporting.approx_duration_percentiles(spark, data.folder)
    for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        zone_stats = run_exact_query(
            f"""
            SELECT count(*) = any_value(total_events) AND bool_or(parking_duration_mins = {name}) AS consistent,
                   avg((parking_duration_mins < {name})::INT) AS below,
                   avg((parking_duration_mins <= {name})::INT) AS up_to
            FROM all_facts LEFT JOIN result USING (zone_name)
            WHERE zone_id IS NOT NULL AND is_occupied = 1 AND parking_duration_mins > 0
            GROUP BY zone_name""",
            data,
            result=result,
        )
        assert len(zone_stats) == result.count() > 0
        assert all(
            zone["consistent"]
            and zone["below"] - 0.005 <= quantile <= zone["up_to"] + 0.005
            for zone in zone_stats
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    sender_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 600 IN (1, 2, 4) THEN -2 WHEN id % 300 = 5 THEN -3 ELSE id END"
    messages = spark.range(600_000).selectExpr(
        f"{sender_expr} AS sender", "CAST(NULL AS STRING) AS nobody"
    )
    heavy_hitters = estimates.find_heavy_hitters(
        messages, {"spot": "sender", "section": "nobody"}
    )
    expected = {("spot", "-1"): 200_000, ("spot", "-2"): 3000}
    assert {row[:2]: row[2] for row in collect_tuples(heavy_hitters)} == pytest.approx(
        expected, abs=600
    )


def test_stratified_samples_have_expected_size_and_are_unbiased(spark, data):
    zone_stats = run_exact_query(
        """
        SELECT count(*) AS events, count(sample_weight) AS drawn, sum(sample_weight) AS weight,
               abs(avg(is_occupied) - avg(is_occupied) FILTER (sample_weight IS NOT NULL)) AS status_bias,
               abs(avg(half) - avg(half) FILTER (sample_weight IS NOT NULL)) AS order_bias
        FROM (SELECT *, ntile(2) OVER (PARTITION BY zone_id ORDER BY src_order) AS half
              FROM all_facts WHERE zone_id IS NOT NULL)
        LEFT JOIN result USING (src_order, zone_name)
        GROUP BY zone_name""",
        data,
        result=reporting.sample_events_by_zone(spark, data.folder),
    )
    assert all(zone["drawn"] == min(zone["events"], 200) for zone in zone_stats)
    assert all(zone["weight"] == pytest.approx(zone["events"]) for zone in zone_stats)
    assert sum(
        max(zone["status_bias"], zone["order_bias"]) <= 0.1 for zone in zone_stats
    ) >= 0.95 * len(zone_stats)


def test_sample_depends_on_seed_but_not_partitioning(awkward):
    def sample_keys(facts, seed):
        return set(
            collect_tuples(
                estimates.sample_events_by_zone(facts, awkward.zones, seed=seed),
                "src_order",
            )
        )

    assert (
        sample_keys(awkward.facts, 1)
        == sample_keys(awkward.facts.repartition(5), 1)
        != sample_keys(awkward.facts, 2)
    )

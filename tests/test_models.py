"""Model tests covering held-out performance, invariants and synthetic cases with known results."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from bayledger.functions.times import timestamp_ntz_literal
from bayledger.models import (
    capacity,
    occupancy,
    pricing,
    profiles,
    sensor_faults,
    stay_length,
    tariffs,
    vacancy,
)
from bayledger.plans.modelling import DEFAULT_CUTOFF as CUTOFF
from bayledger.reports.usage import parking_stays, time_weighted_occupancy
from bayledger.schemas import ZONE_RELEASES
from bayledger.star.facts import derive_fact_columns
from bayledger.star.zones import clean_zones
from tests import rows
from tests.comparison import assert_same_rows, collect_tuples
from tests.rows import NOON


def is_held_out():
    return F.col("event_timestamp") >= timestamp_ntz_literal(CUTOFF)


def overwrite_held_out(data, **overrides):
    """Derive facts after overwriting columns of held-out events. Any change in predictions indicates data leakage."""
    columns = {
        name: F.when(is_held_out(), value).otherwise(F.col(name))
        for name, value in overrides.items()
    }
    return derive_fact_columns(data.events.withColumns(columns))


def status(occupied):
    return {"occupancy_status": "Occupied" if occupied else "Vacant"}


def test_reading_predictions_beat_baseline_without_label_leakage(medium, tmp_path):
    result = occupancy.backtest_readings(medium.facts, CUTOFF, str(tmp_path / "a"))
    assert result.model <= 0.9 * result.baseline
    assert (
        result.predictions.filter("probability BETWEEN 0 AND 1").count()
        == result.predictions.count()
    )
    all_occupied = F.replace("occupancy_status", F.lit("Vacant"), F.lit("Occupied"))
    masked_facts = overwrite_held_out(
        medium,
        occupancy_status=all_occupied,
        vehicle_type="Van",
        payment_amount=1.0,
        parking_duration=5,
    )
    masked_result = occupancy.backtest_readings(
        masked_facts, CUTOFF, str(tmp_path / "b")
    )
    assert_same_rows(
        masked_result.predictions.drop("is_occupied"),
        result.predictions.drop("is_occupied"),
    )


def test_zone_forecasts_beat_baseline_without_data_leakage(medium, tmp_path):
    result = occupancy.backtest_zone_forecast(
        medium.facts, medium.zones, CUTOFF, str(tmp_path / "a")
    )
    assert result.model <= 0.8 * result.baseline
    hours_per_zone = (
        result.predictions.filter("forecast_rate BETWEEN 0 AND 1")
        .groupBy("zone_name")
        .count()
    )
    assert set(collect_tuples(hours_per_zone, "count")) == {(168,)}
    train_facts = medium.facts.filter(~is_held_out())
    train_only_result = occupancy.backtest_zone_forecast(
        train_facts, medium.zones, CUTOFF, str(tmp_path / "b")
    )
    forecast_cols = ("zone_name", "hour_start", "forecast_rate")
    assert_same_rows(
        train_only_result.predictions.select(*forecast_cols),
        result.predictions.select(*forecast_cols),
    )


def test_stay_predictions_halve_median_baseline_error(medium, tmp_path):
    result = stay_length.backtest_stay_lengths(
        parking_stays(medium.facts), CUTOFF, str(tmp_path)
    )
    assert result.model <= 0.5 * result.baseline


def test_stay_predictions_are_positive_and_finite_for_extreme_input(awkward, tmp_path):
    predictions = stay_length.backtest_stay_lengths(
        parking_stays(awkward.facts), CUTOFF, str(tmp_path)
    ).predictions
    minutes = np.array(collect_tuples(predictions, "predicted_minutes"), dtype=float)
    assert minutes.size and np.isfinite(minutes).all() and (minutes > 0).all()


def test_vehicle_type_predictions_beat_baseline_without_label_leakage(medium, tmp_path):
    result = tariffs.backtest_vehicle_types(medium.facts, CUTOFF, str(tmp_path / "a"))
    assert result.model >= result.baseline + 0.3
    masked_result = tariffs.backtest_vehicle_types(
        overwrite_held_out(medium, vehicle_type=None), CUTOFF, str(tmp_path / "b")
    )
    assert_same_rows(
        masked_result.predictions.drop("known_type"),
        result.predictions.drop("known_type"),
    )


def test_models_fall_back_to_constants_without_training_data(awkward, tmp_path):
    facts = awkward.facts.filter(is_held_out())
    reading_result = occupancy.backtest_readings(
        facts, CUTOFF, str(tmp_path / "readings")
    )
    assert set(collect_tuples(reading_result.predictions, "probability")) == {(0.5,)}
    vehicle_result = tariffs.backtest_vehicle_types(
        facts, CUTOFF, str(tmp_path / "vehicles")
    )
    assert set(collect_tuples(vehicle_result.predictions, "predicted_type")) == {
        ("Car",)
    }
    stay_result = stay_length.backtest_stay_lengths(
        parking_stays(facts), CUTOFF, str(tmp_path / "stays")
    )
    assert set(collect_tuples(stay_result.predictions, "predicted_minutes")) == {
        (stay_length.DEFAULT_MINUTES,)
    }


def test_stay_model_fits_single_training_example(spark, tmp_path):
    timestamps = [NOON, NOON + timedelta(hours=2), CUTOFF, CUTOFF + timedelta(hours=1)]
    events = rows.events(
        spark,
        *(
            {"event_timestamp": ts} | status(i % 2 == 0)
            for i, ts in enumerate(timestamps)
        ),
    )
    result = stay_length.backtest_stay_lengths(
        parking_stays(derive_fact_columns(events)), CUTOFF, str(tmp_path)
    )
    assert collect_tuples(result.predictions, "predicted_minutes") == [
        (pytest.approx(120, rel=1e-4),)
    ]


def test_missing_hours_are_imputed_with_overall_occupancy_rate(spark):
    at_midnight = {"event_timestamp": NOON - timedelta(hours=12)}
    events = rows.events(
        spark, {}, {}, status(False), at_midnight, {"event_timestamp": None}
    )
    zones = rows.lookup(spark, A="NORTH").withColumn("total_capacity", F.lit(1))
    expected_profile = [1.0, *[0.75] * 11, 2 / 3, *[0.75] * 11]
    assert collect_tuples(
        profiles.daily_profiles(derive_fact_columns(events), zones)
    ) == [("NORTH", expected_profile)]


def test_similar_zones_are_approximate_nearest_neighbours(large):
    zone_profiles = profiles.daily_profiles(large.facts, large.zones)
    vectors = {
        name: np.array(profile) for name, profile in collect_tuples(zone_profiles)
    }
    matrix = np.array([*vectors.values()])
    exact_distances = {
        name: np.sort(np.linalg.norm(matrix - vector, axis=1))
        for name, vector in vectors.items()
    }
    matches = collect_tuples(profiles.find_similar_zones(zone_profiles))
    assert len(matches) == 5 * len(vectors)
    for name, _, neighbour, distance in matches:
        assert distance == pytest.approx(
            np.linalg.norm(vectors[name] - vectors[neighbour])
        )
    assert (
        np.mean(
            [
                distance <= 1.1 * exact_distances[name][rank] + 1e-9
                for name, rank, _, distance in matches
            ]
        )
        >= 0.95
    )


def test_clusters_are_compact_and_zones_are_assigned_to_nearest_centroid(large):
    zone_profiles = profiles.daily_profiles(large.facts, large.zones)
    assignments, centroids = profiles.cluster_zones(zone_profiles)
    clustered_profiles = zone_profiles.join(assignments, "zone_name").orderBy(
        "zone_name"
    )
    vectors, clusters, distances = map(
        np.array,
        zip(*collect_tuples(clustered_profiles, "profile", "cluster", "distance")),
    )
    assert list(dict.fromkeys(clusters)) == [1, 2, 3, 4]
    means = np.array(
        [vectors[clusters == cluster].mean(axis=0) for cluster in (1, 2, 3, 4)]
    )
    assert np.allclose(
        means,
        [
            centroid
            for (centroid,) in collect_tuples(centroids.orderBy("cluster"), "centre")
        ],
    )
    assert np.allclose(
        distances, np.linalg.norm(vectors[:, None] - means, axis=2).min(axis=1)
    )
    assert (distances**2).sum() <= 0.6 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("different", [1, 3, 4, 5])
def test_clusters_are_non_empty_with_few_distinct_profiles(spark, different):
    profile_rows = [(f"Z{i:02}", [i % different / 10] * 24) for i in range(30)]
    assignments, _ = profiles.cluster_zones(
        rows.make_dataframe(
            spark, {"zone_name": "string", "profile": "array<double>"}, profile_rows
        )
    )
    assert {cluster for (cluster,) in collect_tuples(assignments, "cluster")} == set(
        range(1, min(different, 4) + 1)
    )


@pytest.mark.parametrize("tables", ["awkward", "medium"])
def test_expected_demand_is_multiplicative_and_matches_marginal_totals(request, tables):
    data = request.getfixturevalue(tables)
    demand = profiles.expected_demand(data.facts, data.zones).orderBy(
        "zone_name", "hour_of_day"
    )
    events, occupied, expected, ratio = np.array(
        collect_tuples(demand, *demand.columns[2:])
    ).T.reshape(4, -1, 24)
    for axis in (0, 1):
        assert np.allclose(
            expected.sum(axis), (occupied + 0.5).sum(axis), rtol=1e-8, atol=0
        )
    factors = expected / (events + 1)
    assert np.allclose(
        factors, np.outer(factors[:, 0], factors[0]) / factors[0, 0], rtol=1e-10
    )
    assert np.allclose(ratio * expected, occupied + 0.5)


def test_injected_faults_rank_highest_with_expected_symptoms(spark):
    def make_event(spot_id, step, occupied, **overrides):
        timestamp = NOON + timedelta(hours=4) * step
        return (
            {"parking_spot_id": spot_id, "event_timestamp": timestamp}
            | status(occupied)
            | overrides
        )

    steps = range(60)
    events = [
        make_event(spot_id, step, step % 2)
        for spot_id in (3, 4, 5, *range(10, 70))
        for step in steps
    ]
    events += [make_event(1, step, True) for step in steps]
    events += [make_event(2, step, step % 2) for step in steps[:20]]
    events += [
        make_event(3, 7 + burst_index / 1000, burst_index % 2)
        for burst_index in range(1, 30)
    ]
    events += [make_event(4, step, not step % 2) for step in steps[:15]]
    resends = [make_event(5, step, not step % 2) for step in steps[:15]]
    facts = (
        derive_fact_columns(rows.events(spark, *records))
        for records in (events, resends)
    )
    ranking = sensor_faults.score_sensors(sensor_faults.sensor_symptoms(*facts))
    assert ranking.filter("needs_repair <> (repair_rank <= 5)").isEmpty()
    assert dict(
        collect_tuples(ranking.filter("needs_repair"), "spot_id", "main_symptom")
    ) == {
        1: "longest_steady_hours",
        2: "hours_since_heard",
        3: "max_changes_10min",
        4: "contradiction_rate",
        5: "correction_rate",
    }


def test_capacity_recommendations_reflect_demand_and_history(spark):
    # Zone name -> (days observed, hours of the day its spot is occupied, capacity in the latest release).
    zones = {
        "FULL": (90, range(24), 100),
        "EMPTY": (90, [], 100),
        "OFFICES": (90, range(7, 16), 100),
        "STEADY": (90, [hour for hour in range(24) if hour % 3], 100),
        "ENLARGED": (90, [], 150),
        "NEW": (2, range(24), 100),
        "CLOSED": (90, range(24), None),
    }
    midnight = NOON - timedelta(hours=12)
    events = [
        {
            "parking_spot_id": spot_id,
            "parking_lot_section": name,
            "event_timestamp": midnight + timedelta(hours=hour),
        }
        | status(hour % 24 in occupied_hours)
        for spot_id, (name, (days, occupied_hours, _)) in enumerate(zones.items())
        for hour in range(24 * days)
    ]
    latest_release = [
        {
            "src_order": i,
            "release_date": date(2025, 4, 1),
            "community_name_en": name,
            "park_spaces_count": spaces,
        }
        for i, (name, (_, _, spaces)) in enumerate(zones.items())
    ]
    plan = capacity.plan_capacity_changes(
        derive_fact_columns(rows.events(spark, *events)),
        rows.lookup(spark, **{name: name for name in zones}),
        clean_zones(rows.raw_zones(spark, *((name, 100) for name in zones))),
        rows.make_dataframe(spark, ZONE_RELEASES, latest_release),
    )
    recommendations = {
        name: (action, spaces)
        for name, action, spaces in collect_tuples(
            plan, "zone_name", "action", "spaces"
        )
    }
    assert recommendations == {
        "FULL": ("add", 18),
        "EMPTY": ("remove", pytest.approx(90, abs=8)),
        "OFFICES": ("share", pytest.approx(90, abs=8)),
        "STEADY": ("keep", 0),
        "ENLARGED": ("wait", 0),
        "NEW": ("measure", 0),
        "CLOSED": ("delisted", 0),
    }


def test_capacity_reductions_rarely_cause_shortfalls_in_held_out_week(large):
    plan = capacity.plan_capacity_changes(
        large.facts.filter(~is_held_out()),
        large.lookup,
        large.clean_zones,
        large.releases,
    )
    shortfalls = collect_tuples(
        capacity.estimate_shortfalls(
            plan,
            time_weighted_occupancy(large.facts.filter(is_held_out()), large.zones),
        )
    )
    assert sum(hours for _, hours, _ in shortfalls) > 300
    assert all(shortfall_rate <= 0.05 for _, _, shortfall_rate in shortfalls)


def test_k_means_raises_on_non_convergence(medium, monkeypatch):
    monkeypatch.setattr(profiles, "_MAX_K_MEANS_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        profiles.cluster_zones(profiles.daily_profiles(medium.facts, medium.zones))


def test_prices_adjust_towards_target_occupancy_range(spark):
    paid_event = {"payment_amount": 6.0, "parking_duration": 120, "vehicle_type": "Car"}
    overrides = {
        -6: paid_event,
        0: paid_event,
        3: status(False),
        6: paid_event,
        7: status(False),
    }
    events = rows.events(
        spark,
        *(
            {"event_timestamp": NOON + timedelta(hours=offset)} | row
            for offset, row in overrides.items()
        ),
    )
    zones = rows.lookup(spark, A="NORTH").withColumn("total_capacity", F.lit(1))
    recommendations = pricing.suggest_tariff_changes(
        derive_fact_columns(events), zones, pricing.PricePolicy(min_spot_hours=6)
    )
    assert sorted(
        collect_tuples(
            recommendations,
            "period",
            "occupancy_rate",
            "hourly_price",
            "action",
            "suggested_price",
        )
    ) == [
        ("weekday afternoon", 0.5, 3.0, "lower", pytest.approx(2.7)),
        ("weekday evening", 1.0, 3.0, "measure", 3.0),
        ("weekday morning", 1.0, 3.0, "raise", pytest.approx(3.3)),
    ]


def test_vacancy_outlook_chains_hourly_transition_probabilities(spark):
    states = {0: True, 1: False, 2: True, 3: True}
    events = rows.events(
        spark,
        *(
            {"event_timestamp": NOON + timedelta(hours=offset)} | status(occupied)
            for offset, occupied in states.items()
        ),
    )
    outlook = vacancy.vacancy_outlook(derive_fact_columns(events)).filter(
        "hour_of_day = 12 AND hours_ahead <= 2"
    )
    assert dict(
        collect_tuples(outlook, "hours_ahead", "vacant_chance")
    ) == pytest.approx({1: 2 / 3, 2: 2 / 3 * 1 / 3 + 1 / 3 * 1 / 2})

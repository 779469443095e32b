"""Models over the landed tables. Predictive models are trained on data before a cutoff and evaluated on the rest."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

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
from bayledger.plans.inputs import Inputs
from bayledger.reports.usage import parking_stays
from bayledger.sources.scratch import scratch_folder
from bayledger.sources.tables import store
from bayledger.star.facts import derive_fact_columns

DEFAULT_CUTOFF = datetime(2025, 3, 10)


def similar_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each zone, find the five zones with the most similar daily occupancy profile."""
    data = Inputs(spark, data_dir)
    return profiles.find_similar_zones(profiles.daily_profiles(data.facts, data.zones))


def cluster_zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zones to four clusters by daily occupancy profile, and store the centroids."""
    data = Inputs(spark, data_dir)
    assignments_df, centroids_df = profiles.cluster_zones(
        profiles.daily_profiles(data.facts, data.zones)
    )
    store(centroids_df, scratch_folder(spark, "cluster-centres"))
    return assignments_df


def zone_hour_expected_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand per zone and hour of day with that expected from the zone's level and the shared daily profile."""
    data = Inputs(spark, data_dir)
    return profiles.expected_demand(data.facts, data.zones)


def vacancy_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that an occupied spot is vacant one to six hours later, by section and hour of day."""
    return vacancy.vacancy_outlook(Inputs(spark, data_dir).facts)


def predict_spot_occupancy(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the occupancy probability for every reading from the cutoff onwards."""
    facts_df = Inputs(spark, data_dir).facts
    return occupancy.backtest_readings(
        facts_df, cutoff, scratch_folder(spark, "model")
    ).predictions


def forecast_zone_occupancy(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly occupancy per zone for the week starting at the cutoff."""
    data = Inputs(spark, data_dir)
    return occupancy.backtest_zone_forecast(
        data.facts, data.zones, cutoff, scratch_folder(spark, "model")
    ).predictions


def predict_stay_length(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the predicted and actual duration of every completed stay from the cutoff onwards."""
    stays_df = parking_stays(Inputs(spark, data_dir).facts)
    return stay_length.backtest_stay_lengths(
        stays_df, cutoff, scratch_folder(spark, "model")
    ).predictions


def classify_vehicle_type(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the vehicle type for every paid event from the cutoff onwards."""
    facts_df = Inputs(spark, data_dir).facts
    return tariffs.backtest_vehicle_types(
        facts_df, cutoff, scratch_folder(spark, "model")
    ).predictions


def fit_zone_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's base fee and hourly rate per vehicle type from payment data."""
    data = Inputs(spark, data_dir)
    return tariffs.fit_zone_tariffs(data.facts, data.zones)


def score_faulty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sensors by how likely they are to need repair."""
    data = Inputs(spark, data_dir)
    return sensor_faults.score_sensors(
        sensor_faults.sensor_symptoms(data.facts, derive_fact_columns(data.resends))
    )


def plan_capacity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend how many spaces to add, remove or share in each monitored zone."""
    data = Inputs(spark, data_dir)
    return capacity.plan_capacity_changes(
        data.facts, data.lookup, data.clean_zones, data.releases
    )


def suggest_tariff_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend whether to raise, lower or keep the price for each zone and period of the week."""
    data = Inputs(spark, data_dir)
    return pricing.suggest_tariff_changes(data.facts, data.zones)

"""Demand-responsive pricing: higher prices for high-occupancy zones and periods, lower for low-occupancy ones.

Each review adjusts prices by one small step towards a target occupancy range, as described by Pierce and Shoup (2013).
This requires no estimate of the price elasticity of demand.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayledger.functions.times import HOUR, from_micros, week_part
from bayledger.models.tariffs import filter_valid_payments
from bayledger.operators.timeline import split_at_hours
from bayledger.star.lookup import ZONE_COLUMNS, sum_by_zone
from bayledger.star.readings import compute_reading_spans


@dataclass(frozen=True)
class PricePolicy:
    """Target range for time-weighted occupancy, step as a fraction of the price, and minimum observed spot-hours."""

    lower_below: float = 0.6
    raise_above: float = 0.8
    step: float = 0.1
    min_spot_hours: int = 24


def _occupancy_by_period(facts: DataFrame, zones: DataFrame) -> DataFrame:
    hourly_spans = split_at_hours(compute_reading_spans(facts)).withColumn(
        "period", week_part(from_micros(F.col("hour")))
    )
    # Use decimals to keep the sums exact: a large zone's total microseconds can overflow a 64-bit integer.
    duration = (F.col("end") - F.col("start")).cast("decimal(20,0)")
    aggregates = {
        "observed": F.sum(duration),
        "occupied": F.sum(duration * F.col("is_occupied")),
    }
    observed, occupied = (F.col(name).cast("double") for name in aggregates)
    return sum_by_zone(hourly_spans, zones, ["period"], aggregates).select(
        *ZONE_COLUMNS,
        "period",
        (observed / HOUR).alias("observed_spot_hours"),
        (occupied / observed).alias("occupancy_rate")
    )


def _hourly_price_by_period(facts: DataFrame, zones: DataFrame) -> DataFrame:
    event_ts = F.col("event_timestamp")
    payments = filter_valid_payments(facts.filter(event_ts.isNotNull())).withColumn(
        "period", week_part(event_ts)
    )
    aggregates = {
        "amount": F.sum("payment_amount"),
        "minutes": F.sum("parking_duration_mins"),
    }
    hourly_price = F.col("amount") / F.col("minutes") * 60
    return sum_by_zone(payments, zones, ["period"], aggregates).select(
        *ZONE_COLUMNS, "period", hourly_price.alias("hourly_price")
    )


def suggest_tariff_changes(
    facts: DataFrame, zones: DataFrame, policy: PricePolicy | None = None
) -> DataFrame:
    """Return occupancy, average price per booked hour and a suggested price for each zone and period of the week.

    The ``action`` is ``raise``, ``lower`` or ``keep``, or ``measure`` if too few spot-hours have been observed. Both
    prices are null where there are no valid payments.
    """
    policy = policy or PricePolicy()
    occupancy_rate = F.col("occupancy_rate")
    action = (
        F.when(F.col("observed_spot_hours") < policy.min_spot_hours, "measure")
        .when(occupancy_rate > policy.raise_above, "raise")
        .when(occupancy_rate < policy.lower_below, "lower")
        .otherwise("keep")
    )
    multiplier = (
        F.when(action == "raise", 1 + policy.step)
        .when(action == "lower", 1 - policy.step)
        .otherwise(1.0)
    )
    return (
        _occupancy_by_period(facts, zones)
        .join(_hourly_price_by_period(facts, zones), [*ZONE_COLUMNS, "period"], "left")
        .withColumns(
            {"action": action, "suggested_price": F.col("hourly_price") * multiplier}
        )
        .drop("total_capacity")
    )

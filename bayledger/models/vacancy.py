"""Forecast the vacancy probability of occupied spots with a two-state Markov chain per section and hour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayledger.functions.rounding import integer_divide
from bayledger.functions.times import DAY, HOUR, floor_to
from bayledger.star.lookup import SECTION
from bayledger.star.readings import compute_reading_spans


def hourly_transitions(facts: DataFrame) -> DataFrame:
    """Count observed hourly transitions, and those ending vacant, per section, hour of day and starting state."""
    first_hour = floor_to(F.col("start") + HOUR - 1, HOUR)
    last_hour = floor_to(F.col("end") - 1, HOUR)
    # A spot has one state per hour, so the window size is bounded by the time span regardless of event volume.
    next_state = F.lead(F.struct("instant", "is_occupied")).over(
        Window.partitionBy("spot_id").orderBy("instant")
    )
    hour_of_day = integer_divide(F.pmod("instant", F.lit(DAY)), F.lit(HOUR)).cast("int")
    return (
        compute_reading_spans(facts)
        .filter(first_hour <= last_hour)
        .withColumn(
            "instant", F.explode(F.sequence(first_hour, last_hour, F.lit(HOUR)))
        )
        .withColumn("next", next_state)
        .filter(
            F.col(SECTION).isNotNull()
            & (F.col("next.instant") == F.col("instant") + HOUR)
        )
        .groupBy(SECTION, hour_of_day.alias("hour_of_day"), "is_occupied")
        .agg(
            F.count("*").alias("transitions"),
            F.count_if(F.col("next.is_occupied") == 0).alias("to_vacant"),
        )
    )


def vacancy_outlook(facts: DataFrame, max_hours_ahead: int = 6) -> DataFrame:
    """Return the probability that a spot occupied at each hour of day is vacant 1 to ``max_hours_ahead`` hours later.

    Transition probabilities use Laplace (add-one) smoothing, so they default to 0.5 without observations.
    """

    def state_key(hour: Column, occupied: Column | int) -> Column:
        return hour % 24 * 2 + occupied

    def prob_to_vacant(hour: Column, occupied: int) -> Column:
        return F.coalesce(F.col("chances")[state_key(hour, occupied)], F.lit(0.5))

    def append_next_hour(acc: Column, hour: Column) -> Column:
        vacancy_prob = F.element_at(acc, -1)
        return F.array_append(
            acc,
            vacancy_prob * prob_to_vacant(hour, 0)
            + (1 - vacancy_prob) * prob_to_vacant(hour, 1),
        )

    hour = F.col("hour_of_day")
    transition_entry = F.struct(
        state_key(hour, F.col("is_occupied")),
        (F.col("to_vacant") + 1) / (F.col("transitions") + 2),
    )
    forecast = F.aggregate(
        F.sequence(hour, hour + max_hours_ahead - 1),
        F.array(F.lit(0.0)),
        append_next_hour,
    )
    return (
        hourly_transitions(facts)
        .groupBy(SECTION)
        # At most 48 entries are collected per section: two states for each hour of the day.
        .agg(F.map_from_entries(F.collect_list(transition_entry)).alias("chances"))
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select(
            SECTION,
            "hour_of_day",
            F.posexplode(forecast).alias("hours_ahead", "vacant_chance"),
        )
        .filter(F.col("hours_ahead") > 0)
    )

"""Anomaly scoring that ranks sensors for repair by their deviation from the rest of the fleet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayledger.functions.occupancy import is_valid_status
from bayledger.functions.times import DAY, HOUR, MINUTE, to_micros
from bayledger.operators.numbering import with_row_number_by_sort
from bayledger.reports.sensors import sensor_health_report
from bayledger.sources.scratch import materialize
from bayledger.star.quality import READING_KEY
from bayledger.star.readings import arrival_delay, is_valid_reading

# Minimum scale (smallest meaningful difference) for each symptom. The floor avoids dividing by zero for
# symptoms that most sensors never show.
SYMPTOM_SCALES = {
    "silences": 0.25,
    "hours_since_heard": 4.0,
    "longest_steady_hours": 6.0,
    "max_changes_10min": 1.0,
    "contradiction_rate": 0.01,
    "correction_rate": 0.01,
    "garbled_rate": 0.01,
    "wrong_clock_rate": 0.01,
}
# An event time that leads or lags its arrival by more than this is attributed to sensor clock skew, not network delay.
MAX_CLOCK_LEAD, MAX_CLOCK_LAG = MINUTE, 30 * DAY
# Pseudocount of valid messages used to smooth rates, so that one bad message out of two does not top the ranking.
PRIOR_MESSAGES = 20


def sensor_symptoms(facts: DataFrame, resent_facts: DataFrame) -> DataFrame:
    """Return one row per reporting spot, with its ``messages`` count and each symptom in ``SYMPTOM_SCALES``."""
    latest_arrival = to_micros(facts.agg(F.max("received_at")).scalar())
    is_malformed = (
        ~is_valid_status(F.col("occupancy_status")) | F.col("event_timestamp").isNull()
    )
    message_stats = (
        facts.dropna(subset="spot_id")
        .groupBy("spot_id")
        .agg(
            F.count("*").alias("messages"),
            F.max("received_at").alias("last_heard"),
            F.count_if(is_malformed).alias("garbled"),
            F.count_if(~arrival_delay().between(-MAX_CLOCK_LEAD, MAX_CLOCK_LAG)).alias(
                "wrong_clock"
            ),
        )
        .withColumn(
            "hours_since_heard",
            (latest_arrival - to_micros(F.col("last_heard"))) / HOUR,
        )
    )
    live_readings = facts.filter(is_valid_reading()).select(
        *READING_KEY, "is_occupied", F.col("is_occupied").alias("live_state")
    )
    conflict_counts = (
        live_readings.unionByName(
            resent_facts.filter(is_valid_reading()).select(*READING_KEY, "is_occupied"),
            allowMissingColumns=True,
        )
        .groupBy(*READING_KEY)
        .agg(
            (F.min("live_state") < F.max("live_state")).alias("contradicted"),
            (F.min("is_occupied") < F.max("is_occupied")).alias("disputed"),
        )
        .groupBy("spot_id")
        .agg(
            F.count_if("contradicted").alias("contradiction"),
            F.count_if(F.col("disputed") & ~F.col("contradicted")).alias("correction"),
        )
    )
    count_cols = ("contradiction", "correction", "garbled", "wrong_clock")
    return (
        message_stats.join(sensor_health_report(facts), "spot_id", "left")
        .join(conflict_counts, "spot_id", "left")
        .fillna(0)
        .withColumns(
            {
                f"{name}_rate": F.col(name) / (F.col("messages") + PRIOR_MESSAGES)
                for name in count_cols
            }
        )
        .select("spot_id", "messages", *SYMPTOM_SCALES)
    )


def score_sensors(symptoms: DataFrame, repair_threshold: float = 3.5) -> DataFrame:
    """Rank sensors by ``fault_score`` and identify each sensor's most severe symptom.

    Symptoms are scaled with robust fleet-wide statistics: the excess over the median is divided by the distance from
    the median to the 90th percentile. The score is the Euclidean norm of the scaled excesses.
    """
    symptoms = materialize(symptoms)
    fleet_quantiles = symptoms.approxQuantile(list(SYMPTOM_SCALES), [0.5, 0.9], 0.0001)
    excesses = {}
    for (name, min_scale), quantiles in zip(SYMPTOM_SCALES.items(), fleet_quantiles):
        median, p90 = quantiles or (0.0, 0.0)
        excesses[name] = F.greatest(
            (F.col(name) - median) / max(p90 - median, min_scale), F.lit(0.0)
        )
    symptom_structs = (
        F.struct(excess.alias("excess"), F.lit(name).alias("name"))
        for name, excess in excesses.items()
    )
    worst_symptom = F.greatest(*symptom_structs)
    scored = symptoms.withColumns(
        {
            "fault_score": F.sqrt(sum(excess**2 for excess in excesses.values())),
            "main_symptom": F.when(worst_symptom["excess"] > 1, worst_symptom["name"]),
        }
    )
    return with_row_number_by_sort(
        scored, [F.desc("fault_score"), "spot_id"], "repair_rank", within=[]
    ).select(
        "repair_rank",
        "spot_id",
        "fault_score",
        (F.col("fault_score") > repair_threshold).alias("needs_repair"),
        "main_symptom",
        "messages",
        *SYMPTOM_SCALES,
    )

"""Build per-spot timelines from facts: readings, their validity intervals, and parking stays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayledger.functions.occupancy import is_valid_status
from bayledger.functions.times import DAY, HOUR, MINUTE, from_micros, to_micros
from bayledger.operators.ranking import first_per_key
from bayledger.operators.timeline import Timeline
from bayledger.star.facts import get_order_column
from bayledger.star.quality import READING_KEY

# If the gap between readings exceeds this, the spot's state is treated as unknown for the entire gap.
MAX_READING_GAP = DAY
# Events whose arrival delay exceeds this are considered late.
MAX_DELAY = 2 * HOUR


def arrival_delay() -> Column:
    """Return the delay from event time to arrival time in microseconds; negative if the sensor clock runs ahead."""
    return to_micros(F.col("received_at")) - to_micros(F.col("event_timestamp"))


def has_reading_key() -> Column:
    """Check that a fact has both a spot ID and an event timestamp."""
    return F.col("spot_id").isNotNull() & F.col("event_timestamp").isNotNull()


def is_valid_reading() -> Column:
    """Check that a fact has a spot ID, an event timestamp and a valid status."""
    return has_reading_key() & is_valid_status(F.col("occupancy_status"))


def first_reports(facts: DataFrame) -> DataFrame:
    """Keep the first fact to arrive per spot and timestamp, regardless of status. Rows missing either are dropped."""
    return first_per_key(
        facts.filter(has_reading_key()), READING_KEY, [get_order_column(facts)]
    )


def to_timeline_rows(readings: DataFrame, state: Column) -> DataFrame:
    """Add the columns that the timeline operators require."""
    start = to_micros(F.col("event_timestamp"))
    return readings.withColumns(
        {"start": start, "end": start, "state": state, "readings": F.lit(1)}
    )


def build_spot_timeline(df: DataFrame) -> Timeline:
    """Build a timeline per spot, keeping the first row to arrive when timestamps tie."""
    return Timeline.of(df, "spot_id", first_by=get_order_column(df))


def compute_status_runs(
    facts: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Group each spot's consecutive readings with the same status into runs; ``state`` is true for occupied runs."""
    readings = to_timeline_rows(
        facts.filter(is_valid_reading()), F.col("is_occupied") == 1
    )
    return build_spot_timeline(readings).runs(MAX_READING_GAP, passthrough_cols)


def stays_from_runs(runs: DataFrame) -> DataFrame:
    """Convert occupied runs to stays. The end is null unless a vacant reading follows within ``MAX_READING_GAP``."""
    is_vacated = ~F.col("next_state") & (
        F.col("next_start") - F.col("end") <= MAX_READING_GAP
    )
    vacated_at = F.when(is_vacated, F.col("next_start"))
    return runs.filter("state").withColumns(
        {
            "started_at": from_micros(F.col("start")),
            "ended_at": from_micros(vacated_at),
            "stay_micros": vacated_at - F.col("start"),
            "stay_minutes": (vacated_at - F.col("start")) / MINUTE,
        }
    )


def compute_reading_spans(facts: DataFrame) -> DataFrame:
    """Add the ``start``/``end`` interval from each reading to the spot's next; drop those over ``MAX_READING_GAP``."""
    readings = facts.filter(is_valid_reading()).withColumn(
        "start", to_micros(F.col("event_timestamp"))
    )
    return (
        build_spot_timeline(readings)
        .until_next()
        .filter(F.col("end") - F.col("start") <= MAX_READING_GAP)
    )

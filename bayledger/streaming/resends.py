"""Match resends against the live event stream and classify them as corrections, repeats or unmatched readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayledger.functions.times import HOUR, to_micros
from bayledger.operators.joins import join_groups
from bayledger.operators.lookback import with_lookback_min
from bayledger.sources.hourly_log import collect_distinct_hours
from bayledger.sources.scratch import materialize
from bayledger.star.quality import READING_KEY
from bayledger.star.readings import has_reading_key
from bayledger.streaming.job import StreamJob

# Maximum time between the arrival of an original message and its resend.
RESEND_WINDOW = 72 * HOUR

_READING_KEY_SCHEMA = {"spot_id": "bigint", "event_timestamp": "timestamp_ntz"}
_PAYLOAD_SCHEMA = {"occupancy_status": "string", "payment_amount": "double"}
_MESSAGE_SCHEMA = (
    {"src_order": "bigint", "at": "bigint"} | _READING_KEY_SCHEMA | _PAYLOAD_SCHEMA
)
_OUTCOME_SCHEMA = {"event_order": "bigint", "outcome": "string"}


def _semi_join_on_reading_key(left: DataFrame, right: DataFrame) -> DataFrame:
    return join_groups(
        left,
        materialize(right.select(*READING_KEY).distinct()),
        READING_KEY,
        "src_order",
        "left_semi",
    )


def classify_resends(resends: DataFrame, originals: DataFrame) -> DataFrame:
    """Classify each resend against the first original with the same spot and timestamp in the lookback window."""
    candidates = _semi_join_on_reading_key(originals, resends).withColumn(
        "value", F.struct("src_order", *_PAYLOAD_SCHEMA)
    )
    original = F.col("value")
    payload_matches = F.struct(*_PAYLOAD_SCHEMA) == F.struct(
        *(original[column].alias(column) for column in _PAYLOAD_SCHEMA)
    )
    outcome = (
        F.when(original.isNull(), "unmatched")
        .when(payload_matches, "repeat")
        .otherwise("correction")
    )
    matched_df = with_lookback_min(
        resends, "src_order", candidates, READING_KEY, RESEND_WINDOW
    )
    return matched_df.withColumns(
        {"event_order": original["src_order"], "outcome": outcome}
    ).drop("value")


class ResendMatches(StreamJob):
    """Match the event and resend streams, either of which may be out of order or lag behind the other.

    A resend is classified on arrival and reclassified only if an original with the same key arrives later. A stream-stream
    join would pair every duplicate of a reading with every resend of it, so both streams are stored by event hour instead.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.originals = self.log("originals", _MESSAGE_SCHEMA, "event_timestamp")
        self.outcomes = self.revised(
            "outcomes", _MESSAGE_SCHEMA | _OUTCOME_SCHEMA, "event_timestamp"
        )

    def transform(self, events: DataFrame, resends: DataFrame) -> DataFrame:
        combined_df = events.withColumn("resent", F.lit(False)).unionByName(
            resends.withColumn("resent", F.lit(True))
        )
        timestamped_df = combined_df.withColumn("at", to_micros(F.col("received_at")))
        return timestamped_df.withColumnRenamed("parking_spot_id", "spot_id").select(
            "resent", *_MESSAGE_SCHEMA
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch_hours = collect_distinct_hours(batch, "event_timestamp")
        self.originals.append(
            batch_id, batch.filter(~F.col("resent") & has_reading_key()), batch_hours
        )
        affected_outcomes = _semi_join_on_reading_key(
            self.outcomes.read(batch_id, batch_hours), batch
        )
        pending_resends = materialize(
            affected_outcomes.select(*_MESSAGE_SCHEMA)
            .union(batch.filter("resent").select(*_MESSAGE_SCHEMA))
            .distinct()
        )
        originals = self.originals.read(
            batch_id + 1, collect_distinct_hours(pending_resends, "event_timestamp")
        )
        self.outcomes.revise(
            batch_id,
            affected_outcomes,
            classify_resends(pending_resends, originals),
            batch_hours,
        )

    def result(self) -> DataFrame:
        resend_order = F.col("src_order").alias("resend_order")
        return self.outcomes.read(self.next_batch_id()).select(
            resend_order, *_READING_KEY_SCHEMA, *_OUTCOME_SCHEMA
        )

"""Prediction of a vehicle's length of stay at arrival time."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayledger.functions.times import hour_of_day, timestamp_ntz_literal
from bayledger.models.evaluation import BacktestResult, backtest
from bayledger.models.group_means import GLOBAL_MEAN, GroupMean, GroupMeans
from bayledger.sources import files
from bayledger.sources.scratch import materialize
from bayledger.sources.tables import store
from bayledger.star.lookup import SECTION

# Booked durations outside this range (in minutes) are considered invalid and treated as missing.
VALID_BOOKING_RANGE = (1, 7 * 24 * 60)
# Fallback prediction when the training set is empty.
DEFAULT_MINUTES = 60.0

_DURATION_FEATURES = (
    GroupMean("by_vehicle", ["vehicle_type"], GLOBAL_MEAN, 20),
    GroupMean("by_section", [SECTION], GLOBAL_MEAN, 10),
    GroupMean("by_section_hour", [SECTION, "hour_of_day"], "by_section", 5),
)


@dataclass(frozen=True)
class StayLengthModel:
    """A linear regression on log stay length, persisted under ``folder``.

    Stay lengths are skewed, and fitting on the log scale targets the median, which minimises absolute error.
    Predictions rely on the booked duration if it is valid, and otherwise on the means by vehicle type, section and hour.
    """

    folder: str

    @property
    def typical(self) -> GroupMeans:
        return GroupMeans(f"{self.folder}/typical_lengths", _DURATION_FEATURES)

    def fit(self, stays: DataFrame) -> None:
        """Fit the model on completed stays and save it."""
        train_df = stays.withColumns(
            {"hour_of_day": hour_of_day("started_at"), "label": F.log("stay_minutes")}
        )
        self.typical.fit(train_df)
        if self._is_trained(stays):
            features = materialize(
                self._features(train_df, training=True).select("label", "features")
            )
            regression = LinearRegression(solver="normal", regParam=1e-4).fit(features)
            with files.replacing(
                stays.sparkSession, f"{self.folder}/regression"
            ) as output_path:
                regression.save(output_path)

    def score(self, stays: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``, using only features available from a stay's first reading."""
        if not self._is_trained(stays):
            return stays.withColumn("predicted_minutes", F.lit(DEFAULT_MINUTES))
        features = self._features(
            stays.withColumn("hour_of_day", hour_of_day("started_at"))
        )
        predictions = LinearRegressionModel.load(f"{self.folder}/regression").transform(
            features
        )
        return predictions.select(
            *stays.columns, F.exp(F.round("prediction", 6)).alias("predicted_minutes")
        )

    def _is_trained(self, stays: DataFrame) -> bool:
        return self.typical.overall(stays.sparkSession) is not None

    def _features(self, stays: DataFrame, training: bool = False) -> DataFrame:
        log_booked = F.when(
            F.col("booked_minutes").between(*VALID_BOOKING_RANGE),
            F.log("booked_minutes"),
        )
        has_booking = log_booked.isNotNull().cast("double")
        interactions = (
            F.col(mean.name) * indicator
            for mean in _DURATION_FEATURES
            for indicator in (has_booking, 1 - has_booking)
        )
        vector = array_to_vector(
            F.array(has_booking, F.zeroifnull(log_booked), *interactions)
        )
        return self.typical.encode(stays, "started_at", training).withColumn(
            "features", vector
        )


def backtest_stay_lengths(
    stays: DataFrame, cutoff: datetime, output_dir: str
) -> BacktestResult:
    """Train on stays that ended before the cutoff and evaluate on completed stays that started at or after it.

    The baseline is the median stay length in the training set.
    """
    completed_stays = materialize(stays.dropna(subset="ended_at"))
    train_df = completed_stays.filter(F.col("ended_at") < timestamp_ntz_literal(cutoff))
    model = StayLengthModel(f"{output_dir}/model")
    model.fit(train_df)
    (median,) = train_df.approxQuantile("stay_minutes", [0.5], 0.001) or [
        DEFAULT_MINUTES
    ]
    predictions = model.score(
        completed_stays.filter(F.col("started_at") >= timestamp_ntz_literal(cutoff))
    ).select(
        "spot_id",
        "started_at",
        "stay_minutes",
        "predicted_minutes",
        F.lit(median).alias("baseline"),
    )
    stored = store(predictions, f"{output_dir}/predictions")
    actual = F.col("stay_minutes")
    return backtest(
        stored,
        "predicted_minutes",
        "mean absolute error",
        lambda predicted: F.abs(predicted - actual),
    )

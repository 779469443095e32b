"""Occupancy prediction for individual readings, and week-ahead forecasts for zones."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayledger.functions.occupancy import is_valid_status
from bayledger.functions.times import (
    hour_of_day,
    hour_start,
    hours,
    is_weekend,
    timestamp_ntz_literal,
)
from bayledger.models.evaluation import BacktestResult, backtest
from bayledger.models.group_means import GLOBAL_MEAN, GroupMean, GroupMeans
from bayledger.reports.occupancy import event_count_aggregates
from bayledger.reports.trends import VALID_TEMPERATURE_RANGE
from bayledger.sources import files
from bayledger.sources.scratch import materialize
from bayledger.sources.tables import store
from bayledger.star.lookup import SECTION, sum_by_zone

TIME_SLOT_COLUMNS = ["weekend", "hour_of_day"]
HOURS_PER_WEEK = 168

_RATE_FEATURES = (
    GroupMean("slot_rate", TIME_SLOT_COLUMNS, GLOBAL_MEAN, 50),
    GroupMean("section_rate", [SECTION], GLOBAL_MEAN, 30),
    GroupMean("spot_rate", ["spot_id"], "section_rate", 30),
    GroupMean("section_hour_rate", [SECTION, "hour_of_day"], "section_rate", 8),
    GroupMean(
        "section_slot_rate", [SECTION, *TIME_SLOT_COLUMNS], "section_hour_rate", 15
    ),
)

# Smoothing kernel over a zone's time slots: (hour offset, whether the weekday/weekend type differs, weight).
_SLOT_SMOOTHING_WEIGHTS = [
    (
        hour_offset,
        day_type_differs,
        0.5 ** (hour_offset**2) * (0.4 if day_type_differs else 1.0),
    )
    for hour_offset in range(-2, 3)
    for day_type_differs in (False, True)
]
# Event count at which a zone's own pattern and the global pattern have equal weight.
_PRIOR_EVENTS = 6


def _with_time_slot(df: DataFrame, timestamp_col: str) -> DataFrame:
    return df.withColumns(
        {
            "weekend": is_weekend(F.col(timestamp_col)),
            "hour_of_day": hour_of_day(timestamp_col),
        }
    )


def _clip(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _log_odds(rate_col: str) -> Column:
    probability = _clip(F.col(rate_col), 0.001, 0.999)
    return F.log(probability / (1 - probability))


@dataclass(frozen=True)
class OccupancyModel:
    """A logistic regression for the probability that a reading is occupied, persisted under ``folder``.

    Features are the occupancy rates of the reading's spot, section and time slot, plus temperature and traffic.
    Unseen spots and sections fall back to coarser-grained rates.
    """

    folder: str

    @property
    def rates(self) -> GroupMeans:
        return GroupMeans(f"{self.folder}/rates", _RATE_FEATURES)

    def fit(self, facts: DataFrame) -> None:
        """Fit and save the model. Expects readings with a timestamp and a valid status."""
        train_df = _with_time_slot(facts, "event_timestamp").withColumn(
            "label", F.col("is_occupied").cast("double")
        )
        self.rates.fit(train_df)
        if self._has_both_outcomes(facts):
            features = materialize(
                self._features(train_df, training=True).select("label", "features")
            )
            regression = LogisticRegression(regParam=1e-4, maxIter=50, tol=1e-5).fit(
                features
            )
            with files.replacing(
                facts.sparkSession, f"{self.folder}/regression"
            ) as output_path:
                regression.save(output_path)

    def score(self, facts: DataFrame) -> DataFrame:
        """Add ``probability`` and ``baseline`` (the training occupancy rate, or 0.5 if the training set was empty)."""
        base_rate = self.rates.overall(facts.sparkSession)
        facts = facts.withColumn(
            "baseline", F.lit(0.5 if base_rate is None else base_rate)
        )
        if not self._has_both_outcomes(facts):
            return facts.withColumn("probability", F.col("baseline"))
        regression = LogisticRegressionModel.load(f"{self.folder}/regression")
        predictions = regression.transform(
            self._features(_with_time_slot(facts, "event_timestamp"))
        )
        # Round away floating-point noise caused by the order in which partitions were summed during training.
        return predictions.select(
            *facts.columns,
            F.round(vector_to_array("probability")[1], 6).alias("probability"),
        )

    def _has_both_outcomes(self, facts: DataFrame) -> bool:
        return self.rates.overall(facts.sparkSession) not in (None, 0.0, 1.0)

    def _features(self, df: DataFrame, training: bool = False) -> DataFrame:
        temperature = F.when(
            F.col("weather_temp").between(*VALID_TEMPERATURE_RANGE),
            F.col("weather_temp"),
        )
        features = (
            # Use each rate's log-odds relative to its prior. These are nearly independent, which speeds up convergence.
            *(_log_odds(rate.name) - _log_odds(rate.prior) for rate in _RATE_FEATURES),
            F.zeroifnull(temperature),
            temperature.isNull(),
            *(F.col("traffic_level").eqNullSafe(level) for level in ("Low", "High")),
        )
        vector = array_to_vector(
            F.array(*(feature.cast("double") for feature in features))
        )
        return self.rates.encode(df, "src_order", training).withColumn(
            "features", vector
        )


def backtest_readings(
    facts: DataFrame, cutoff: datetime, output_dir: str
) -> BacktestResult:
    """Fit and save an ``OccupancyModel`` on valid readings before the cutoff, then reload it to score the rest."""
    readings = facts.filter(is_valid_status(F.col("occupancy_status")))
    before_cutoff = F.col("event_timestamp") < timestamp_ntz_literal(cutoff)
    OccupancyModel(f"{output_dir}/model").fit(readings.filter(before_cutoff))
    predictions = OccupancyModel(f"{output_dir}/model").score(
        readings.filter(~before_cutoff)
    )
    stored = store(
        predictions.select("src_order", "is_occupied", "probability", "baseline"),
        f"{output_dir}/predictions",
    )
    return backtest(
        stored,
        "probability",
        "mean squared error",
        lambda prob: (prob - F.col("is_occupied")) ** 2,
    )


def forecast_week(history: DataFrame, zones: DataFrame, start: datetime) -> DataFrame:
    """Return an hourly ``forecast_rate`` for the week from ``start``, for each zone with history.

    The forecast is the sum of three components: the global rate for the time slot, the zone's offset from the global
    rates, and the zone's residual daily pattern, smoothed over neighbouring slots. ``baseline`` is the zone's
    overall rate.
    """
    events = F.col("total_events")
    occupied = F.col("occupied_events")
    history_with_slots = _with_time_slot(
        history.dropna(subset="event_timestamp"), "event_timestamp"
    )
    zone_slots = materialize(
        sum_by_zone(
            history_with_slots, zones, TIME_SLOT_COLUMNS, event_count_aggregates()
        )
    )
    # There are at most 48 time slots, so this table can be broadcast.
    global_rates = F.broadcast(
        zone_slots.groupBy(*TIME_SLOT_COLUMNS).agg(
            (F.sum(occupied) / F.sum(events)).alias("shared_rate")
        )
    )

    zone_window = Window.partitionBy("zone_name")
    residual = occupied - events * F.col("shared_rate")
    zone_events = F.sum(events).over(zone_window)
    zone_slots = zone_slots.join(global_rates, TIME_SLOT_COLUMNS).withColumns(
        {
            "level": F.sum(residual).over(zone_window) / zone_events,
            "baseline": F.sum(occupied).over(zone_window) / zone_events,
        }
    )
    kernel = F.inline(
        F.arrays_zip(*(F.lit(list(values)) for values in zip(*_SLOT_SMOOTHING_WEIGHTS)))
    )
    weight = F.col("weight")
    pattern = F.sum(weight * (residual - events * F.col("level"))) / (
        F.sum(weight * events) + _PRIOR_EVENTS
    )
    patterns = (
        zone_slots.select("*", kernel.alias("apart", "other_kind", "weight"))
        .withColumn("weekend", F.col("weekend") != F.col("other_kind"))
        .withColumn(
            "hour_of_day", F.pmod(F.col("hour_of_day") + F.col("apart"), F.lit(24))
        )
        .groupBy("zone_name", *TIME_SLOT_COLUMNS)
        .agg(pattern.alias("pattern"))
    )
    forecast_hours = (
        zone_slots.groupBy("zone_name")
        .agg(F.first("level").alias("level"), F.first("baseline").alias("baseline"))
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))))
        .withColumn("hour_start", timestamp_ntz_literal(start) + hours(F.col("ahead")))
    )
    rate = F.coalesce(F.col("shared_rate") + F.col("level"), "baseline") + F.zeroifnull(
        "pattern"
    )
    return (
        _with_time_slot(forecast_hours, "hour_start")
        .join(global_rates, TIME_SLOT_COLUMNS, "left")
        .join(patterns, ["zone_name", *TIME_SLOT_COLUMNS], "left")
        .select(
            "zone_name",
            "hour_start",
            F.round(_clip(rate, 0.0, 1.0), 6).alias("forecast_rate"),
            "baseline",
        )
    )


def backtest_zone_forecast(
    facts: DataFrame, zones: DataFrame, cutoff: datetime, output_dir: str
) -> BacktestResult:
    """Forecast the week from the cutoff using earlier events, store the forecast, and evaluate it against actuals."""
    event_ts = F.col("event_timestamp")
    forecast = store(
        forecast_week(
            facts.filter(event_ts < timestamp_ntz_literal(cutoff)), zones, cutoff
        ),
        f"{output_dir}/forecast",
    )
    test_df = facts.filter(
        (event_ts >= timestamp_ntz_literal(cutoff))
        & (event_ts < timestamp_ntz_literal(cutoff) + hours(HOURS_PER_WEEK))
    )
    actuals = sum_by_zone(
        test_df.withColumn("hour_start", hour_start(event_ts)),
        zones,
        ["hour_start"],
        event_count_aggregates(),
    )
    forecast_with_actuals = forecast.join(
        actuals, ["zone_name", "hour_start"], "left"
    ).select(
        *forecast.columns,
        F.zeroifnull("total_events").alias("actual_events"),
        (F.col("occupied_events") / F.col("total_events")).alias("actual_rate"),
    )
    return backtest(
        store(forecast_with_actuals, f"{output_dir}/predictions"),
        "forecast_rate",
        "mean squared error",
        lambda rate: (rate - F.col("actual_rate")) ** 2,
        weight=F.col("actual_events"),
    )

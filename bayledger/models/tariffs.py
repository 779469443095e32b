"""Fit each zone's tariff from payments and predict the vehicle type from the price paid."""

from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayledger.functions.parsing import is_finite
from bayledger.functions.times import timestamp_ntz_literal
from bayledger.models.evaluation import BacktestResult, backtest
from bayledger.operators.joins import join_dimension, join_groups
from bayledger.sources.scratch import materialize
from bayledger.sources.tables import store
from bayledger.star.facts import get_order_column
from bayledger.star.lookup import SECTION, join_zones

# Valid sensor-reported vehicle types. The first is the default when there is no training data.
VEHICLE_TYPES = ("Car", "SUV", "Van", "Motorcycle", "Electric", "Truck")
# Tariffs are fitted on bookings of at most a day.
MAX_TARIFF_MINUTES = 1440


def _filter_paid_events(facts: DataFrame) -> DataFrame:
    amount = F.col("payment_amount")
    return facts.filter(
        is_finite(amount) & (amount > 0) & (F.col("parking_duration_mins") > 0)
    )


def filter_valid_payments(facts: DataFrame) -> DataFrame:
    """Keep facts with a finite, positive payment and a positive duration of at most ``MAX_TARIFF_MINUTES``."""
    return _filter_paid_events(facts).filter(
        F.col("parking_duration_mins") <= MAX_TARIFF_MINUTES
    )


def _booked_hours() -> Column:
    return F.col("parking_duration_mins") / 60


def _fit_linear_regressions(payments: DataFrame, *group_cols: str) -> DataFrame:
    """Fit a least-squares regression of payment on booked hours for each group with at least two distinct durations."""
    estimators = {"base_fee": F.regr_intercept, "hourly_price": F.regr_slope}
    return (
        filter_valid_payments(payments)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("payments"),
            *(
                fit("payment_amount", _booked_hours()).alias(name)
                for name, fit in estimators.items()
            ),
            (F.min("parking_duration_mins") < F.max("parking_duration_mins")).alias(
                "determined"
            ),
        )
        .filter("determined")
        .drop("determined")
    )


def _tariff_price() -> Column:
    return F.col("base_fee") + F.col("hourly_price") * _booked_hours()


def fit_zone_tariffs(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Fit the base fee and hourly price per zone and vehicle type, and report each fit's mean absolute error."""
    group_cols = ["zone_name", "vehicle_type"]
    order_col = get_order_column(facts)
    payments = join_zones(
        filter_valid_payments(facts).dropna(subset="vehicle_type"), zones, order_col
    )
    tariffs = materialize(_fit_linear_regressions(payments, *group_cols))
    error = F.abs(F.col("payment_amount") - _tariff_price())
    return (
        join_groups(payments, tariffs, group_cols, order_col)
        .groupBy(*tariffs.columns)
        .agg(F.avg(error).alias("mean_abs_error"))
    )


class VehicleTypeModel:
    """Naive Bayes classifier on booking duration and price relative to the section's tariff for the most common type.

    Tariffs vary by location, but each vehicle type pays a roughly constant multiple of the local tariff.
    """

    def __init__(self, training: DataFrame) -> None:
        """Train on paid facts labelled with ``known_type``."""
        type_counts = (
            training.groupBy("known_type")
            .count()
            .orderBy(F.desc("count"), "known_type")
            .collect()
        )
        self.types = [row.known_type for row in type_counts] or [VEHICLE_TYPES[0]]
        if len(self.types) > 1:
            self.tariffs = materialize(
                _fit_linear_regressions(
                    training.filter(F.col("known_type") == self.types[0]), SECTION
                )
            )
            label = F.array_position(F.lit(self.types), F.col("known_type")) - 1
            self.classifier = NaiveBayes(smoothing=0.01).fit(
                self._features(training).withColumn("label", label)
            )

    def predict(self, payments: DataFrame) -> DataFrame:
        """Add ``predicted_type``, and the most common type as ``baseline``."""
        payments = payments.withColumn("baseline", F.lit(self.types[0]))
        if len(self.types) == 1:
            return payments.withColumn("predicted_type", F.col("baseline"))
        predicted_type = F.get(
            F.lit(self.types), F.col("prediction").cast("int")
        ).alias("predicted_type")
        return self.classifier.transform(self._features(payments)).select(
            *payments.columns, predicted_type
        )

    def _features(self, payments: DataFrame) -> DataFrame:
        """Hash log-scale bins as categorical features. Fall back to price per hour if there is no local tariff."""
        log_amount = F.log("payment_amount")
        log_hours = F.log(_booked_hours())
        tariff_multiple = F.round((log_amount - F.log(_tariff_price())) * 20)
        feature_bins = {
            "tariff_multiple": tariff_multiple,
            "price_per_hour": F.when(
                tariff_multiple.isNull(), F.round((log_amount - log_hours) * 3)
            ),
            "booked_time": F.round(log_hours * 3),
        }
        binned = join_dimension(
            payments, self.tariffs, SECTION, "src_order", "left"
        ).withColumns(feature_bins)
        feature_cols = list(feature_bins)
        hasher = FeatureHasher(
            numFeatures=4096,
            inputCols=feature_cols,
            categoricalCols=feature_cols,
            outputCol="features",
        )
        return hasher.transform(binned)


def backtest_vehicle_types(
    facts: DataFrame, cutoff: datetime, output_dir: str
) -> BacktestResult:
    """Train on paid events before the cutoff and predict a type for all those at or after it, labelled or not."""
    vehicle_type = F.col("vehicle_type")
    payments = _filter_paid_events(facts).withColumn(
        "known_type", F.when(vehicle_type.isin(*VEHICLE_TYPES), vehicle_type)
    )
    before_cutoff = F.col("event_timestamp") < timestamp_ntz_literal(cutoff)
    scored = VehicleTypeModel(
        payments.filter(before_cutoff).dropna(subset="known_type")
    ).predict(payments.filter(~before_cutoff))
    predictions = store(
        scored.select("src_order", "known_type", "predicted_type", "baseline"),
        f"{output_dir}/predictions",
    )
    return backtest(
        predictions,
        "predicted_type",
        "accuracy",
        lambda prediction: prediction == F.col("known_type"),
    )

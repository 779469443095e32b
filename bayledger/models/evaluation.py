"""Model evaluation against a naive baseline on held-out data."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BacktestResult:
    """Held-out predictions with model and baseline scores. The scores are ``None`` if there was nothing to score."""

    predictions: DataFrame
    metric: str
    model: float | None
    baseline: float | None


def backtest(
    predictions: DataFrame,
    prediction_col: str,
    metric: str,
    score_fn: Callable[[Column], Column],
    weight: Column | None = None,
) -> BacktestResult:
    """Compute and log the weighted mean of ``score_fn`` for the prediction and ``baseline`` columns."""
    weight = F.lit(1) if weight is None else weight

    def mean_score(column: str) -> Column:
        score = score_fn(F.col(column)).cast("double")
        return F.try_divide(
            F.sum(score * weight), F.sum(F.when(score.isNotNull(), weight))
        )

    model_score, baseline_score = predictions.agg(
        mean_score(prediction_col), mean_score("baseline")
    ).first()
    log.info(
        "%s of %s: %s, against %s for the baseline",
        metric,
        prediction_col,
        model_score,
        baseline_score,
    )
    return BacktestResult(
        predictions.drop("baseline"), metric, model_score, baseline_score
    )

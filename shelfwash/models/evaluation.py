"""Model evaluation against a mean-prediction baseline."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, greatest, least, lit, sqrt

log = logging.getLogger(__name__)


class RmseMetrics(NamedTuple):
    """Model and baseline RMSE on the holdout set; both are `None` if the set is empty."""

    rows: int
    model: float | None
    baseline: float | None


def report_rmse(
    holdout: DataFrame, label_col: str, prediction_col: str, mean: float
) -> RmseMetrics:
    """Log and return the RMSE of the model and of a baseline that always predicts `mean`."""

    def rmse(prediction: Column) -> Column:
        return sqrt(avg((prediction - col(label_col)) ** 2))

    metrics_df = holdout.agg(count("*"), rmse(col(prediction_col)), rmse(lit(mean)))
    metrics = RmseMetrics(*metrics_df.first())
    log.info("%s: %s", prediction_col, metrics)
    return metrics


def clamp(value: Column, bounds: tuple[float, float]) -> Column:
    """Clamp the value to the inclusive (lower, upper) bounds."""
    return greatest(lit(float(bounds[0])), least(value, lit(float(bounds[1]))))

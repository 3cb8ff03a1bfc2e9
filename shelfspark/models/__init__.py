"""Estimators that are trained and applied on Spark."""

import logging

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, datediff, transform

from shelfspark.functions import ColumnOrName

log = logging.getLogger(__name__)

HELD_OUT_DAYS = 7


def fit_linear(
    estimator: Estimator,
    train_df: DataFrame,
    tolerance: float = 1e-3,
    max_iterations: int = 500,
) -> Model:
    """Fit a linear model until it converges to within ``tolerance``, and warn if it does not."""
    model = estimator.fit(
        train_df, {estimator.tol: tolerance, estimator.maxIter: max_iterations}
    )
    if model.summary.totalIterations >= max_iterations:
        log.warning(
            "%s did not converge in %d iterations",
            type(estimator).__name__,
            max_iterations,
        )
    return model


def is_held_out(date: Column, max_date: Column) -> Column:
    """Return whether a date falls in the most recent days, which are held out from training."""
    return datediff(max_date, date) < HELD_OUT_DAYS


def prefix_values(values: ColumnOrName, *prefixes: Column) -> Column:
    """Prefix each array element, so the same token in different fields gives distinct features."""
    return transform(values, lambda value: concat_ws("|", *prefixes, value))

"""Regression metrics aggregated over the ``actual`` and ``predicted`` columns, and threshold checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_and, col, sqrt, try_divide, var_pop, when

from ridecast.functions.numbers import is_finite
from ridecast.settings import Threshold


def residual() -> Column:
    """Return actual minus predicted travel time."""
    return col("actual") - col("predicted")


def absolute_error() -> Column:
    """Return the absolute value of the residual."""
    return F.abs(residual())


def squared_error() -> Column:
    """Return the squared residual."""
    error = residual()
    return error * error


def relative_error() -> Column:
    """Return the absolute error as a fraction of the actual value, or null if the actual is zero."""
    return F.abs(try_divide(residual(), "actual"))


def mae() -> Column:
    """Compute the mean absolute error."""
    return avg(absolute_error()).alias("mae")


def rmse() -> Column:
    """Compute the root mean squared error."""
    return sqrt(avg(squared_error())).alias("rmse")


def mape() -> Column:
    """Compute the mean absolute percentage error over nonzero actuals."""
    return (100 * avg(relative_error())).alias("mape")


def r2(score_constant: bool = True) -> Column:
    """Compute the coefficient of determination (R-squared).

    Constant actuals have zero variance. They score 1 for a perfect fit and 0 otherwise, or null if
    ``score_constant`` is false.
    """
    score = when(
        has_multiple_values(col("actual")),
        1 - try_divide(avg(squared_error()), var_pop("actual")),
    )
    if score_constant:
        score = score.otherwise(bool_and(residual() == 0).cast("double"))
    return score.alias("r2")


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has at least two distinct values, avoiding the rounding error of a variance check."""
    return F.min(value) < F.max(value)


def improvement_pct(baseline: str, challenger: str) -> Column:
    """Return the challenger's percentage error reduction from the baseline, or null if the baseline error is zero."""
    return try_divide(100 * (col(baseline) - col(challenger)), baseline).alias(
        "improvement_pct"
    )


def meets_threshold(threshold: Threshold) -> Column:
    """Check whether the metric column meets the threshold. Nulls propagate; NaN and infinity fail."""
    metric_col = f"`{threshold.metric}`"
    value = col(metric_col)
    within_limit = (
        value >= threshold.limit
        if threshold.higher_is_better
        else value <= threshold.limit
    )
    return when(value.isNotNull(), is_finite(metric_col) & within_limit)

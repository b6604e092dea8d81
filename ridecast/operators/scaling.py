"""Feature standardisation using the mean and population standard deviation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_pop, try_divide, when

from ridecast.functions.columns import stack_rows
from ridecast.functions.numbers import finite_or_null

_STATISTICS = {
    "n": count,
    "mean": avg,
    "std": stddev_pop,
    "min_value": F.min,
    "max_value": F.max,
}


def fit_scaler(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute statistics over each feature's finite values, returning one row per feature in the given order.

    ``scale`` is the divisor: the standard deviation, or 1 for a constant feature. A constant feature uses
    its exact value as its mean, so that it scales to exactly 0.
    """
    finite_df = df.select(
        *[finite_or_null(name).cast("double").alias(name) for name in features]
    )
    statistics = {
        name: {stat: agg_fn(name) for stat, agg_fn in _STATISTICS.items()}
        for name in features
    }
    is_constant = col("min_value") == col("max_value")
    std = col("std")
    return finite_df.select(stack_rows("feature", statistics)).select(
        "feature",
        "n",
        when(is_constant, col("min_value")).otherwise(col("mean")).alias("mean"),
        when(is_constant, 0).otherwise(std).alias("std"),
        when(is_constant, 1).otherwise(std).alias("scale"),
        "min_value",
        "max_value",
    )


def standardize(df: DataFrame, scaler: DataFrame) -> DataFrame:
    """Add a ``FEATURE_z`` z-score column per feature in the scaler. Features fitted on no values yield nulls."""
    scaled_columns = {}
    for stats in scaler.collect():
        mean, scale = (lit(value).cast("double") for value in (stats.mean, stats.scale))
        scaled_columns[f"{stats.feature}_z"] = try_divide(
            col(stats.feature) - mean, scale
        )
    return df.withColumns(scaled_columns)

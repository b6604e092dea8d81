"""Prediction accuracy metrics. A prediction is *measurable* if both its predicted and actual values are finite."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    hour,
    lit,
    sqrt,
    try_divide,
    when,
)

from ridecast.functions import metrics
from ridecast.functions.numbers import floor_as_double, is_finite
from ridecast.operators.routes import with_route
from ridecast.skew.groups import top_per_key
from ridecast.skew.joins import join_lookup
from ridecast.skew.quantiles import Percentile, exact_percentiles
from ridecast.skew.sizing import materialize_if_large, materialize_lookup

MODEL_VERSION_KEY = ["model_name", "model_version"]


def measurable(predictions: DataFrame, *extra_cols: str) -> DataFrame:
    """Filter to measurable predictions and select ``extra_cols``, ``actual`` and ``predicted``."""
    return predictions.filter(is_finite("actual", "predicted")).select(
        *extra_cols, "actual", "predicted"
    )


def chart_cell(axis: str) -> Column:
    """Return the one-minute bin for ``axis``, which is ``actual``, ``predicted`` or ``residual``."""
    return floor_as_double(
        metrics.residual() if axis == "residual" else col(axis)
    ).alias(f"{axis}_cell")


def with_model_version(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``model_name`` and ``model_version`` from the run tags, dropping predictions whose run lacks either tag."""
    tagged_runs = runs.select(
        "run_id", *[col("tags")[name].alias(name) for name in MODEL_VERSION_KEY]
    ).dropna()
    return join_lookup(
        predictions, materialize_lookup(tagged_runs), ["run_id"], "inner"
    )


def compute_run_metrics(predictions: DataFrame) -> DataFrame:
    """Compute each run's regression metrics, range of actuals and counts of rows excluded from the metrics."""
    actual = col("actual")
    return (
        predictions.withColumn("actual", when(is_finite("actual", "predicted"), actual))
        .groupBy("run_id")
        .agg(
            count(actual).alias("n"),
            count_if(actual.isNull()).alias("n_skipped"),
            count_if(actual == 0).alias("n_zero_actual"),
            metrics.mae(),
            metrics.rmse(),
            metrics.mape(),
            metrics.r2(),
            F.min(actual).alias("min_actual"),
            F.max(actual).alias("max_actual"),
        )
    )


def bin_residuals(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each experiment's predictions in one-minute bins of predicted value and residual."""
    return (
        join_lookup(
            measurable(predictions, "run_id"),
            runs.select("run_id", "experiment_id"),
            ["run_id"],
            "inner",
        )
        .groupBy("experiment_id", chart_cell("predicted"), chart_cell("residual"))
        .agg(count("*").alias("n"))
    )


def errors_by_type_and_hour(predictions: DataFrame, routes: DataFrame) -> DataFrame:
    """Aggregate errors by vehicle type and hour of day. Predictions with an unknown type are grouped together."""
    n_underpredicted = count_if(col("predicted") < col("actual"))
    return (
        with_route(
            measurable(predictions, "route_id", "predicted_at"), routes, "route_type"
        )
        .groupBy("route_type", hour("predicted_at").alias("hour_of_day"))
        .agg(
            count("*").alias("n"),
            metrics.mae(),
            metrics.rmse(),
            n_underpredicted.alias("n_under"),
        )
    )


def find_highest_error_routes(
    predictions: DataFrame, runs: DataFrame, top_n: int
) -> DataFrame:
    """Return each model version's ``top_n`` routes by total absolute error, with their share of the version's error."""
    route_errors = materialize_if_large(
        with_model_version(
            measurable(predictions, "run_id", "route_id").filter(
                "route_id IS NOT NULL"
            ),
            runs,
        )
        .groupBy(*MODEL_VERSION_KEY, "route_id")
        .agg(
            count("*").alias("n"), F.sum(metrics.absolute_error()).alias("total_error")
        )
    )
    version_errors = route_errors.groupBy(*MODEL_VERSION_KEY).agg(
        F.sum("total_error").alias("version_error")
    )
    return (
        top_per_key(
            route_errors, MODEL_VERSION_KEY, [desc("total_error"), "route_id"], top_n
        )
        .join(version_errors, MODEL_VERSION_KEY)
        .select(
            *MODEL_VERSION_KEY,
            "route_id",
            "place",
            "n",
            "total_error",
            (col("total_error") / col("n")).alias("mae"),
            try_divide("total_error", "version_error").alias("error_share"),
        )
    )


def compute_pending_prediction_intervals(
    predictions: DataFrame, confidence: float
) -> DataFrame:
    """Compute a prediction interval for each prediction that has no actual value yet.

    The half-width is the ``confidence`` quantile of the run's past absolute errors.
    """
    percentiles = {"half_width": Percentile(confidence, interpolated=False)}
    half_widths = exact_percentiles(
        measurable(predictions, "run_id"),
        ["run_id"],
        metrics.absolute_error(),
        percentiles,
    )
    pending_df = predictions.filter(is_finite("predicted") & ~is_finite("actual"))
    pending_df = pending_df.select("prediction_id", "run_id", "predicted")
    predicted = col("predicted")
    half_width = col("half_width")
    return join_lookup(pending_df, materialize_lookup(half_widths), ["run_id"]).select(
        *pending_df.columns,
        coalesce("n", lit(0)).alias("n_errors"),
        half_width,
        (predicted - half_width).alias("lower_bound"),
        (predicted + half_width).alias("upper_bound"),
    )


def bin_errors(scored_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate scored rows into one-minute bins, with the counts and error sums needed for both charts and metrics."""
    return scored_df.groupBy(
        *keys, *map(chart_cell, ("actual", "predicted", "residual"))
    ).agg(
        count("*").alias("n"),
        count_if(col("actual") != 0).alias("n_nonzero"),
        F.sum(metrics.absolute_error()).alias("absolute_error"),
        F.sum(metrics.squared_error()).alias("squared_error"),
        F.sum(metrics.relative_error()).alias("relative_error"),
    )


def compute_metrics_from_bins(
    bins: DataFrame, actual_variance: float, *keys: str
) -> DataFrame:
    """Compute regression metrics from the output of ``bin_errors``.

    All groups must share the same actuals, whose variance is ``actual_variance``.
    """
    n = F.sum("n")
    mse = F.sum("squared_error") / n
    r2 = 1 - mse / actual_variance if actual_variance else (mse == 0).cast("double")
    return bins.groupBy(*keys).agg(
        n.alias("n"),
        (F.sum("absolute_error") / n).alias("mae"),
        sqrt(mse).alias("rmse"),
        (100 * try_divide(F.sum("relative_error"), F.sum("n_nonzero"))).alias("mape"),
        r2.alias("r2"),
    )

"""Feedback processing: matching caller-reported outcomes to their predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from ridecast.functions import metrics
from ridecast.functions.columns import any_of, first_matching_label
from ridecast.functions.numbers import finite_or_null, is_finite
from ridecast.functions.times import minutes, seconds_between
from ridecast.operators.accuracy import MODEL_VERSION_KEY, with_model_version
from ridecast.settings import Threshold
from ridecast.skew.groups import last_per_key
from ridecast.skew.joins import join_lookup

_REPORT_ORDER = ["received_at", "feedback_id"]


def report_rejection_reason() -> Column:
    """Return a report's rejection reason, or null if it is valid. Zero and negative outcomes are accepted."""
    is_missing_id = coalesce("prediction_id", lit("")) == ""
    return first_matching_label(
        {
            "missing_prediction_id": is_missing_id,
            "missing_value": ~is_finite("actual_value"),
        }
    )


def get_latest_reports(feedback: DataFrame) -> DataFrame:
    """Return the latest report with a finite value for each prediction id."""
    return last_per_key(
        feedback.filter(is_finite("actual_value")), ["prediction_id"], _REPORT_ORDER
    )


def merge_outcomes(outcomes: DataFrame) -> DataFrame:
    """Keep the latest report per prediction and sum ``n_reports`` across all of the prediction's rows."""
    return (
        outcomes.groupBy("prediction_id")
        .agg(
            F.max(struct(*_REPORT_ORDER, "actual_value")).alias("latest"),
            F.sum("n_reports").alias("n_reports"),
        )
        .select("prediction_id", "latest.*", "n_reports")
    )


def backfill_actuals(predictions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Backfill missing actuals from feedback reports, and record each actual's source in ``origin``.

    ``predictions`` has ``feedback_id`` and ``reported_at`` from earlier backfills, or nulls. A backfilled actual
    is overwritten by a later report; an actual stored with the prediction is never overwritten.
    """
    outcome_columns = ("reported_at", "feedback_id", "actual")
    outcome = struct(*outcome_columns)
    latest_reports = get_latest_reports(feedback).withColumnsRenamed(
        {"received_at": "reported_at", "actual_value": "actual"}
    )
    # Most predictions already have a stored actual, so exclude those from the join to avoid shuffling them.
    has_stored_actual = is_finite("actual") & isnull("feedback_id")
    backfilled = (
        predictions.filter(~has_stored_actual)
        .withColumn("actual", finite_or_null("actual"))
        .join(
            latest_reports.select("prediction_id", outcome.alias("report")),
            "prediction_id",
            "left",
        )
        .withColumn("outcome", greatest(outcome, "report"))
        .select(*predictions.drop(*outcome_columns).columns, "outcome.*")
        .withColumn("origin", when(isnull("actual"), "missing").otherwise("feedback"))
    )
    return (
        predictions.filter(has_stored_actual)
        .withColumn("origin", lit("stored"))
        .unionByName(backfilled)
    )


def find_unmatched_reports(feedback: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the distinct reports that have no matching prediction."""
    return join_lookup(
        feedback, predictions.select("prediction_id"), ["prediction_id"], "left_anti"
    ).distinct()


def join_reports_within_window(
    reports: DataFrame, predictions: DataFrame, max_delay_minutes: int
) -> DataFrame:
    """Join reports to predictions, keeping those received 0 to ``max_delay_minutes`` (inclusive) after the prediction."""
    predicted_at = col("predicted_at")
    received_at = col("received_at")
    return (
        join_lookup(reports, predictions, ["prediction_id"], "inner")
        .filter(
            received_at.between(predicted_at, predicted_at + minutes(max_delay_minutes))
        )
        .select(
            "feedback_id",
            "prediction_id",
            "run_id",
            "predicted",
            "actual_value",
            F.abs(col("actual_value") - col("predicted")).alias("abs_error"),
            seconds_between(predicted_at, received_at).alias("delay_seconds"),
        )
    )


def compute_daily_live_accuracy(
    predictions: DataFrame,
    runs: DataFrame,
    feedback: DataFrame,
    thresholds: Sequence[Threshold],
) -> DataFrame:
    """Compute daily error metrics per model version, using only reported outcomes.

    ``degraded`` is true if ``mae`` or ``rmse`` fails its threshold.
    """
    valid_predictions = predictions.filter(is_finite("predicted")).select(
        "prediction_id",
        "run_id",
        col("predicted_at").cast("date").alias("prediction_date"),
        "predicted",
    )
    outcomes = get_latest_reports(feedback).select(
        "prediction_id", col("actual_value").alias("actual")
    )
    checks = [
        metrics.meets_threshold(threshold)
        for threshold in thresholds
        if threshold.metric in ("mae", "rmse")
    ]
    return (
        with_model_version(valid_predictions, runs)
        .join(outcomes, "prediction_id", "left")
        .groupBy(*MODEL_VERSION_KEY, "prediction_date")
        .agg(
            count("*").alias("n_predictions"),
            count("actual").alias("n_reported"),
            (count("actual") / count("*")).alias("coverage"),
            metrics.mae(),
            metrics.rmse(),
        )
        .withColumn("degraded", any_of(check.eqNullSafe(False) for check in checks))
    )

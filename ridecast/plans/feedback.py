"""Feedback jobs: process the actual outcomes that callers report after a prediction."""

from pyspark.sql import DataFrame, SparkSession

from ridecast.operators import feedback
from ridecast.settings import DEFAULTS, Settings
from ridecast.sources.incremental import SnapshotTable
from ridecast.sources.schemas import SCHEMAS
from ridecast.sources.scratch import resolve_output_folder
from ridecast.sources.tables import DataDir, read_table, read_tables

_BACKFILLED_SCHEMA = (
    f"{SCHEMAS['run_predictions']}, feedback_id bigint, reported_at timestamp_ntz"
)


def feedback_backfill(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing actuals in a snapshot of the predictions, using each prediction's latest feedback report.

    Reports with no matching prediction are stored in ``unmatched_feedback`` and retried by the next run,
    which continues from the snapshot. Returns each prediction's actual and its ``origin``: stored, feedback
    or missing.
    """
    folder = resolve_output_folder(spark, output_dir)
    predictions_table = SnapshotTable(
        spark, folder, "run_predictions", _BACKFILLED_SCHEMA
    )
    unmatched_table = SnapshotTable(
        spark, folder, "unmatched_feedback", SCHEMAS["feedback"]
    )
    predictions = predictions_table.on_top_of(
        read_table(spark, data_dir, "run_predictions"), "prediction_id"
    )
    reports = read_table(spark, data_dir, "feedback").unionByName(
        unmatched_table.read()
    )
    # Write the predictions first so that a failure between the two writes can't lose pending reports.
    merged = predictions_table.revise(feedback.backfill_actuals(predictions, reports))
    unmatched_table.replace(
        feedback.find_unmatched_reports(reports, predictions_table.read())
    )
    return merged.select("prediction_id", "run_id", "actual", "origin", "feedback_id")


def live_accuracy_by_version(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each model version's daily error metrics against reported outcomes.

    ``coverage`` is the fraction of the day's predictions that have an outcome so far, and ``degraded`` flags
    the days on which the errors exceed the promotion thresholds.
    """
    tables = read_tables(spark, data_dir, "run_predictions", "runs", "feedback")
    return feedback.compute_daily_live_accuracy(*tables, settings.quality.promotion)

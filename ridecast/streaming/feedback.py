"""Streaming jobs that ingest feedback reports and join them to predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from ridecast.functions.numbers import is_finite
from ridecast.operators.feedback import (
    merge_outcomes,
    report_rejection_reason,
    join_reports_within_window,
)
from ridecast.session import run_concurrently
from ridecast.settings import DEFAULTS, Settings
from ridecast.sources.incremental import AppendOnlyTable, UpsertTable
from ridecast.sources.schemas import SCHEMAS
from ridecast.sources.tables import DataDir
from ridecast.streaming.runner import StreamRunner

_OUTCOMES_SCHEMA = "prediction_id string, actual_value double, feedback_id bigint, received_at timestamp_ntz, n_reports bigint"
_PREDICTIONS_SCHEMA = (
    "prediction_id string, run_id string, predicted double, predicted_at timestamp_ntz"
)
_PAIRS_SCHEMA = (
    "feedback_id bigint, prediction_id string, run_id string, predicted double, actual_value double, "
    "abs_error double, delay_seconds double"
)


def feedback_ingest_stream(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest feedback reports and maintain the latest outcome and report count for each prediction.

    Reports are deduplicated and appended to ``feedback_history``, or to ``feedback_quarantine`` if they lack
    a prediction id or a finite value. A late report is counted but never overwrites a newer one.
    Returns the ``outcomes`` table.
    """
    runner = StreamRunner(
        spark, "feedback_ingest", data_dir, output_dir, settings.stream
    )
    history = runner.history("feedback_history", SCHEMAS["feedback"], "received_at")
    quarantine = runner.history(
        "feedback_quarantine", f"{SCHEMAS['feedback']}, reason string", "received_at"
    )
    outcomes = UpsertTable(
        spark, runner.folder, "outcomes", _OUTCOMES_SCHEMA, merge_outcomes
    )

    def ingest_reports(valid_reports: DataFrame, batch_id: int) -> None:
        new_reports = history.append_unseen(batch_id, valid_reports, "feedback_id")
        outcomes.upsert(
            batch_id, merge_outcomes(new_reports.withColumn("n_reports", lit(1)))
        )

    def handle_batch(reports: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: ingest_reports(reports.filter("reason IS NULL"), batch_id),
            lambda: quarantine.append_unseen(
                batch_id, reports.filter("reason IS NOT NULL"), "feedback_id"
            ),
        )

    runner.run(
        runner.source("feedback").withColumn("reason", report_rejection_reason()),
        handle_batch,
    )
    return outcomes.read()


def feedback_join_stream(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    wait_hours: int = 24,
) -> DataFrame:
    """Join streamed predictions to feedback reports whose event time is up to ``wait_hours`` later.

    Either side may arrive first, with no limit on lateness. The batch containing the second side emits the
    match by looking up its prediction id in the relevant time range of the other side's history. Matches are
    appended to ``feedback_pairs``, which is returned.
    """
    runner = StreamRunner(spark, "feedback_join", data_dir, output_dir, settings.stream)
    wait_minutes = wait_hours * 60
    prediction_history = runner.history(
        "pairing_predictions",
        _PREDICTIONS_SCHEMA,
        "predicted_at",
        sorted_by="prediction_id",
    )
    report_history = runner.history(
        "pairing_reports", SCHEMAS["feedback"], "received_at", sorted_by="prediction_id"
    )
    pairs = AppendOnlyTable(spark, runner.folder, "feedback_pairs", _PAIRS_SCHEMA)
    join_keys = ["prediction_id"]

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions, reports = run_concurrently(
            spark,
            lambda: prediction_history.append(
                batch_id, batch_df.filter("feedback_id IS NULL")
            ),
            lambda: report_history.append_unseen(
                batch_id, batch_df.filter("feedback_id IS NOT NULL"), "feedback_id"
            ),
        )
        prior_predictions = prediction_history.around(
            batch_id,
            reports,
            "received_at",
            minutes_before=wait_minutes,
            same=join_keys,
        )
        prior_reports = report_history.around(
            batch_id,
            predictions,
            "predicted_at",
            minutes_after=wait_minutes,
            same=join_keys,
        )
        new_report_matches = join_reports_within_window(
            reports, predictions.union(prior_predictions), wait_minutes
        )
        new_prediction_matches = join_reports_within_window(
            prior_reports, predictions, wait_minutes
        )
        pairs.append(batch_id, new_report_matches.union(new_prediction_matches))

    prediction_stream = (
        runner.source("run_predictions")
        .filter(is_finite("predicted"))
        .select(*prediction_history.schema.names)
    )
    feedback_stream = runner.source("feedback").filter(
        is_finite("actual_value") & isnotnull("prediction_id")
    )
    runner.run(
        prediction_stream.unionByName(feedback_stream, allowMissingColumns=True),
        handle_batch,
    )
    return pairs.read()

"""Daily retraining pipeline, from newly arrived rides to a model version in Staging."""

import hashlib
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull

from ridecast.operators.registry import NO_STAGE, STAGING
from ridecast.operators.rides import LABEL, MEASUREMENTS, validate_rides
from ridecast.operators.splits import SPLITS
from ridecast.plans.tracked_training import (
    STANDARD_FEATURES,
    evaluate_saved_model,
    train_and_log,
)
from ridecast.session import run_concurrently
from ridecast.settings import DEFAULTS, Settings
from ridecast.sources import files
from ridecast.sources.scratch import materialize, resolve_output_folder
from ridecast.sources.tables import (
    DataDir,
    check_schema,
    create_local_dataframe,
    read_tables,
    write_table,
)
from ridecast.stores.markers import MarkerStore
from ridecast.stores.registry import Registry
from ridecast.stores.tracker import RunTracker

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = (
    "model_name string, version bigint, n_rejected bigint, n_train bigint, n_val bigint, n_test bigint, "
    "mae double, rmse double, r2 double, stage string"
)


def daily_retrain(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    announce: bool = False,
) -> DataFrame:
    """When new rides arrive, validate, train, register, evaluate, and promote to Staging if the quality gate passes.

    Retraining is triggered by creating or overwriting any file in ``markers/new`` under the output directory.
    ``announce`` creates a marker first, as does running without ``output_dir``, which treats all rides as new.
    The marker is cleared last, so the next run resumes an interrupted pipeline and reuses any version
    it already registered.

    Rejected rides and the evaluation report are written under ``retraining``. Returns one summary row for the
    new version, or an empty DataFrame if no marker is pending.
    """
    output_path = resolve_output_folder(spark, output_dir)
    marker_store = MarkerStore(spark, output_path)
    if announce or output_dir is None:
        marker_store.announce()
    pending_markers = marker_store.pending()
    if not pending_markers:
        log.info("no new rides are announced")
        return create_local_dataframe(spark, [], _SUMMARY_SCHEMA)

    request_key = (
        f"retrain-{hashlib.sha256(pending_markers[0].encode()).hexdigest()[:16]}"
    )
    artifact_dir = files.child(output_path, "retraining", request_key)
    (rides, counts), registry = run_concurrently(
        spark,
        lambda: _validate_and_quarantine(spark, data_dir, artifact_dir, settings),
        lambda: Registry(spark, output_path, data_dir),
    )
    if request_key in registry.requests():
        # This version was trained before the interruption, so later markers stay pending for a separate training run.
        event = registry.events_of(request_key).first()
        pending_markers = pending_markers[:1]
    else:
        tracker = RunTracker(spark, output_path, data_dir)
        training_result = train_and_log(
            rides, STANDARD_FEATURES, tracker, settings.training, "daily_retrain"
        )
        event = registry.register(
            settings.training.model_name, training_result.run_id, request_key
        )

    report = evaluate_saved_model(
        registry.model_of(event), rides, event, artifact_dir, settings.quality.promotion
    )
    if report.passed:
        registry.transition(
            f"{request_key}-staging", event.model_name, event.version, STAGING
        )
    else:
        log.warning(
            "version %d of %s fails the quality gate: %s",
            event.version,
            event.model_name,
            report,
        )
    # Clear the first marker last, because a retry derives the request key from it.
    for marker in reversed(pending_markers):
        marker_store.clear(marker)
    outcome = {"stage": STAGING if report.passed else NO_STAGE}
    return create_local_dataframe(
        spark, [report.asDict() | counts | outcome], _SUMMARY_SCHEMA
    )


def _validate_and_quarantine(
    spark: SparkSession, data_dir: DataDir, artifact_dir: str, settings: Settings
) -> tuple[DataFrame, dict[str, int]]:
    """Quarantine invalid rides and return the valid ones, with rejected and per-split counts from the same pass."""
    check_schema(spark, data_dir, "trip_records")
    records, routes = read_tables(spark, data_dir, "trip_records", "routes")
    is_valid = isnull("reason")
    observation = Observation()
    split_counts = [
        count_if(is_valid & (col("split") == split)).alias(f"n_{split}")
        for split in SPLITS
    ]
    validated = validate_rides(records, routes, settings.split)
    validated = materialize(
        validated.observe(
            observation, count("reason").alias("n_rejected"), *split_counts
        )
    )
    write_table(
        validated.filter(~is_valid).select(*records.columns, "reason"),
        artifact_dir,
        "quarantine",
    )
    return (
        validated.filter(is_valid).select(
            "record_id", *MEASUREMENTS, LABEL, "route_type", "split"
        ),
        observation.get,
    )

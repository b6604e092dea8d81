"""Model registry jobs for managing versions and stages.

A model's *live* version is its highest version in Production. Jobs that change stages write to the output
directory's copy of the registry.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ridecast.operators import registry as versions
from ridecast.operators import rollbacks
from ridecast.session import run_concurrently
from ridecast.settings import DEFAULTS, Settings
from ridecast.skew.sizing import materialize_if_large
from ridecast.sources.incremental import AppendOnlyTable
from ridecast.sources.scratch import resolve_output_folder
from ridecast.sources.tables import DataDir, read_table, read_tables
from ridecast.stores.registry import Registry


def current_stages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each model version's current stage, last transition time and registration time."""
    return versions.summarize_versions(read_table(spark, data_dir, "registry_events"))


def stage_history(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build each version's stage history as contiguous validity intervals (SCD Type 2).

    Transitions to the same stage and stages with zero duration do not start a new interval.
    """
    return versions.build_stage_intervals(
        read_table(spark, data_dir, "registry_events")
    )


def production_model_metadata(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the features, training timestamp and quality metrics of each model's live version.

    A model without a live version is reported as unhealthy.
    """
    return versions.get_production_metadata(
        *read_tables(spark, data_dir, "registry_events", "runs", "run_logs")
    )


def model_resolution(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Resolve a loadable version for each model, trying the live version, then the latest, then the first.

    ``resolved_by`` is production, latest, first, or none if none of the three has saved weights.
    """
    return versions.resolve_loadable_versions(
        *read_tables(spark, data_dir, "registry_events", "model_weights")
    )


def previous_version(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each model's rollback target: the highest previously released version below the live one.

    ``rules_differ`` flags models whose target differs from the second-highest version in Production or
    Archived, which happens after an earlier rollback.
    """
    target_version = col("previous.version")
    return rollbacks.get_rollback_targets(
        read_table(spark, data_dir, "registry_events")
    ).select(
        "model_name",
        col("live.version").alias("current_version"),
        target_version.alias("previous_version"),
        "second_highest",
        (~target_version.eqNullSafe(col("second_highest"))).alias("rules_differ"),
    )


def version_registration(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Register a version for each finished training run that is not yet registered.

    Version numbers continue from the model's highest version, ordered by run start time.
    Returns the new versions; a rerun returns no rows.
    """
    registry = Registry(spark, resolve_output_folder(spark, output_dir), data_dir)
    new_versions = versions.assign_new_versions(
        read_table(spark, data_dir, "runs"), registry.events()
    )
    return registry.record(registry.new_request("registration"), new_versions).select(
        *new_versions.columns
    )


def staging_promotion(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Promote versions without a stage to Staging if their training run meets the promotion thresholds.

    Uses the same checks as ``quality_gate``. Returns the promoted versions and their metrics; a rerun returns no rows.
    """
    registry = Registry(spark, resolve_output_folder(spark, output_dir), data_dir)
    logs = read_table(spark, data_dir, "run_logs")
    eligible = versions.find_promotable_versions(
        registry.events(), logs, settings.quality.promotion
    )
    promoted = registry.record(
        registry.new_request("promotion"),
        eligible.withColumn("stage", lit(versions.STAGING)),
    )
    return promoted.withColumnRenamed("stage", "to_stage").drop(
        "event_id", "changed_at"
    )


def stage_transition(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str,
    model_name: str,
    model_version: int,
    stage: str,
) -> DataFrame:
    """Manually transition a version to a stage, for example to release it to Production.

    Valid stages are None, Staging, Production and Archived. A transition to Production is rejected if the
    version can't be loaded for scoring. Returns the new event.
    """
    registry = Registry(spark, output_dir, data_dir)
    return registry.transition(
        registry.new_request("transition"), model_name, model_version, stage
    )


def rollback_transitions(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    request_id: str = "first",
    model_name: str | None = None,
) -> DataFrame:
    """Roll back one or all models by archiving the live version and restoring the previous one to Production.

    Both events are recorded together. ``request_id`` is an idempotency key: reusing it for the same model returns
    the recorded steps and changes nothing, so another rollback needs a new ID. Models that can't be rolled back
    are written to ``rollback_refusals``.
    """
    scope = (
        "all"
        if model_name is None
        else hashlib.sha256(model_name.encode()).hexdigest()[:16]
    )
    output_path = resolve_output_folder(spark, output_dir)
    request_key = f"rollback-{request_id}-{scope}"
    registry = Registry(spark, output_path, data_dir)
    refusals_table = AppendOnlyTable(
        spark, output_path, "rollback_refusals", "model_name string, obstacle string"
    )
    events = registry.events(excluding=request_key)
    if model_name is not None:
        events = events.filter(col("model_name") == model_name)
    targets = materialize_if_large(rollbacks.get_rollback_targets(events))
    steps, _ = run_concurrently(
        spark,
        lambda: registry.record(request_key, rollbacks.build_rollback_steps(targets)),
        lambda: refusals_table.append(
            request_key, rollbacks.impossible_rollbacks(targets)
        ),
    )
    return steps.select(
        "model_name", "step_no", "version", "from_stage", col("stage").alias("to_stage")
    )

"""Experiment tracking jobs. A metric's latest value is the last one logged at its highest step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ridecast.functions.columns import sorted_map_entries
from ridecast.operators import run_merge, runs
from ridecast.operators.gates import with_available_checks
from ridecast.operators.registry import STAGING, VERSION_KEY, current_versions, in_stage
from ridecast.session import run_concurrently
from ridecast.settings import DEFAULTS, Settings
from ridecast.skew.joins import join_lookup
from ridecast.sources.incremental import AppendOnlyTable, SnapshotTable
from ridecast.sources.schemas import SCHEMAS
from ridecast.sources.scratch import materialize, resolve_output_folder
from ridecast.sources.tables import (
    DataDir,
    create_local_dataframe,
    read_table,
    read_tables,
)
from ridecast.stores.catalogue import ExperimentCatalogue
from ridecast.stores.tracker import RunTracker

_HISTORY_SCHEMA = "log_id bigint, run_id string, name string, metric_value double, step bigint, logged_at timestamp_ntz"


def run_log_merge(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Merge the tracking log into a copy of the runs: add parameters, set tags, end active runs, fill missing names.

    Metric calls are deduplicated and appended to ``metric_history``. Invalid calls and attempts
    to change a parameter are written to ``run_log_quarantine``. The merge is idempotent.
    Returns the merged runs, each with its count of metric points in the history.
    """
    output_path = resolve_output_folder(spark, output_dir)
    runs_table = SnapshotTable(spark, output_path, "runs", SCHEMAS["runs"])
    history = AppendOnlyTable(spark, output_path, "metric_history", _HISTORY_SCHEMA)
    quarantine = AppendOnlyTable(
        spark,
        output_path,
        "run_log_quarantine",
        f"{SCHEMAS['run_logs']}, reason string",
    )
    stored_runs = runs_table.on_top_of(read_table(spark, data_dir, "runs"), "run_id")
    logs = read_table(spark, data_dir, "run_logs")
    validated_calls = run_merge.validate_calls(stored_runs, logs)

    def merge_and_quarantine() -> DataFrame:
        runs_table.revise(run_merge.merge_run_logs(stored_runs, logs))
        updated_runs = runs_table.read()
        quarantine.append_unseen(
            run_merge.get_rejected_calls(validated_calls, updated_runs), ["log_id"]
        )
        return updated_runs

    merged_runs, _ = run_concurrently(
        spark,
        merge_and_quarantine,
        lambda: history.append_unseen(
            run_merge.extract_metric_points(validated_calls), ["log_id"]
        ),
    )
    map_entry_cols = [sorted_map_entries("params"), sorted_map_entries("tags")]
    run_details = merged_runs.select(
        "run_id", "run_name", "status", "start_time", "end_time", *map_entry_cols
    )
    return run_merge.with_point_counts(run_details, history.read())


def latest_run_metrics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the latest point for each run and metric.

    A non-finite latest value is returned as null, with no fallback to an earlier value.
    """
    return runs.get_latest_metric_points(read_table(spark, data_dir, "run_logs"))


def run_info(
    spark: SparkSession, data_dir: DataDir, run_ids: list[str] | None = None
) -> DataFrame:
    """Return each run's status, timestamps, parameters, tags and latest metrics, optionally filtered by ``run_ids``."""
    return runs.build_run_records(*_read_runs_and_logs(spark, data_dir, run_ids))


def metric_across_runs(
    spark: SparkSession,
    data_dir: DataDir,
    metric: str = "mae",
    run_ids: list[str] | None = None,
) -> DataFrame:
    """Return the given metric for each run with its parameters and tags, optionally filtered by ``run_ids``.

    Runs that never logged the metric are included with a null value.
    """
    return runs.get_metric_per_run(
        *_read_runs_and_logs(spark, data_dir, run_ids), metric
    )


def _read_runs_and_logs(
    spark: SparkSession, data_dir: DataDir, run_ids: list[str] | None
) -> list[DataFrame]:
    tables = read_tables(spark, data_dir, "runs", "run_logs")
    return (
        tables
        if run_ids is None
        else [table.filter(col("run_id").isin(run_ids)) for table in tables]
    )


def run_comparison(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare the training runs of each model's versions by hyperparameters and quality metrics.

    ``mae_rank`` ranks a model's versions by mean absolute error; ties share a rank.
    """
    return runs.rank_registered_runs(
        *read_tables(spark, data_dir, "registry_events", "runs", "run_logs")
    )


def best_runs_per_experiment(
    spark: SparkSession, data_dir: DataDir, top: int = 3
) -> DataFrame:
    """Return each experiment's ``top`` finished runs by lowest mean absolute error, with their parameters."""
    return runs.select_best_runs(*read_tables(spark, data_dir, "runs", "run_logs"), top)


def quality_gate(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check every run's latest metrics against the promotion thresholds, each an upper or lower bound.

    Metrics that were never logged are skipped, non-finite values fail, and a run with no metrics to check fails.
    """
    stored_runs, logs = read_tables(spark, data_dir, "runs", "run_logs")
    metric_names = [threshold.metric for threshold in settings.quality.promotion]
    run_metrics = stored_runs.select("run_id").join(
        runs.pivot_latest_metrics(logs, metric_names), "run_id", "left"
    )
    return with_available_checks(run_metrics, settings.quality.promotion).drop(
        *metric_names
    )


def early_stopping_replay(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simulate early stopping for each logged run, returning the stop step and the number of steps run after it.

    Uses the ``val_loss`` curves. Vary ``training.patience`` to compare the cost or savings of other values.
    """
    return runs.simulate_early_stopping(
        read_table(spark, data_dir, "run_logs"), settings.training.patience
    )


def experiment_create(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Write the ``experiments`` catalogue, adding an ``_evaluation`` experiment per training experiment if missing.

    Each new experiment gets an unused ID that is stable across reruns.
    """
    training_runs = read_table(spark, data_dir, "runs").filter(
        ~col("experiment_name").endswith(runs.EVALUATION_SUFFIX)
    )
    catalogue = ExperimentCatalogue(
        spark, resolve_output_folder(spark, output_dir), data_dir
    )
    return catalogue.including(
        training_runs.select(runs.evaluation_experiment_name())
    ).drop("artifact_location")


def experiment_by_name(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str,
    name: str,
    artifact_location: str | None = None,
) -> DataFrame:
    """Get or create an experiment by name and return its ID.

    All runs logged under this name in the same output directory share that ID.
    """
    experiment_id = ExperimentCatalogue(spark, output_dir, data_dir).id_of(
        name, artifact_location
    )
    row = {"experiment_name": name, "experiment_id": experiment_id}
    return create_local_dataframe(
        spark, [row], "experiment_name string, experiment_id bigint"
    )


def named_experiment_runs(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Start an evaluation run for every Staging version with a known training run.

    The experiment name is the training experiment's name plus ``_evaluation``; ``created`` is true unless it already
    appears in the stored runs. Runs are stored as RUNNING under ``tracking``, and reruns create no duplicates.
    Returns one row per version, with its experiment and run.
    """
    tracker = RunTracker(spark, resolve_output_folder(spark, output_dir), data_dir)
    events, stored_runs = read_tables(spark, data_dir, "registry_events", "runs")
    staging_versions = current_versions(events).filter(in_stage(STAGING))
    version_experiments = join_lookup(
        staging_versions,
        stored_runs.select("run_id", runs.evaluation_experiment_name()),
        ["run_id"],
        "inner",
        events,
    )
    eval_targets = materialize(
        version_experiments.selectExpr(
            *VERSION_KEY, "run_id AS training_run_id", "experiment_name"
        )
    )
    targets_with_ids = join_lookup(
        eval_targets,
        tracker.catalogue.including(eval_targets),
        ["experiment_name"],
        "inner",
    )
    tag_columns = {
        "model_name": "model_name",
        "model_version": "version",
        "training_run_id": "training_run_id",
    }
    return tracker.open_each(
        targets_with_ids.select(*eval_targets.columns, "experiment_id", "created"),
        "staging_evaluation",
        tag_columns,
    )

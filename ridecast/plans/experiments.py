"""A/B experiment jobs. A run belongs to a group if its ``group`` tag is exactly control or treatment."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from ridecast.functions.columns import struct_of
from ridecast.functions.times import timestamp_literal, utc_now
from ridecast.operators import experiments
from ridecast.session import run_concurrently
from ridecast.settings import DEFAULTS, ExperimentSettings, Settings
from ridecast.skew.sizing import materialize_if_large
from ridecast.sources import files
from ridecast.sources.scratch import materialize, resolve_output_folder
from ridecast.sources.tables import (
    DataDir,
    read_run_folders,
    read_table,
    read_tables,
    upsert_by_key,
)
from ridecast.stores.tracker import RunTracker

_LOGGED_METRICS = ("control_mae", "treatment_mae", "p_value", "cohens_d")


def _read_errors(
    spark: SparkSession, data_dir: DataDir, *extra_columns: str
) -> DataFrame:
    return experiments.compute_ab_errors(
        *read_tables(spark, data_dir, "run_predictions", "runs"), *extra_columns
    )


def traffic_split(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each identified caller to the control or treatment group deterministically.

    Assignment uses a hash of the caller id, so a caller is always served by the same model. Each row also
    indicates whether the caller's group has reached the minimum number of requests.
    """
    return experiments.assign_caller_groups(
        read_table(spark, data_dir, "api_requests"), settings.experiment
    )


def ab_test_report(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    experiment_id: int | None = None,
) -> DataFrame:
    """Report per-group errors, the improvement, Student's t-test and Cohen's d for one or all experiments.

    If the treatment has the lower error, the improvement and t are positive and d is negative. The test
    statistics are null unless each group has at least two errors and the errors vary.

    Upserts a JSON ``report`` per experiment and the error and prediction chart data under ``ab_test``,
    preserving other experiments' results. Also logs a comparison run in each experiment. Raises ``LookupError``
    if ``experiment_id`` refers to an experiment without A/B runs.
    """
    folder = resolve_output_folder(spark, output_dir)
    report_folder = files.child(folder, "ab_test")
    predictions, runs = read_tables(spark, data_dir, "run_predictions", "runs")
    if experiment_id is not None:
        runs = runs.filter(col("experiment_id") == experiment_id)
        if experiments.select_ab_runs(runs).isEmpty():
            raise LookupError(
                f"experiment {experiment_id} has no control or treatment run"
            )
    errors = materialize(experiments.compute_ab_errors(predictions, runs))
    key_columns = ["experiment_id"]

    def write_comparisons() -> DataFrame:
        comparisons = materialize(
            experiments.comparisons(errors, runs, settings.experiment)
        )
        group_metrics = experiments.compute_group_metrics(errors, settings.experiment)
        documents = _build_report_documents(
            comparisons, group_metrics, settings.experiment
        )
        experiment_names = runs.groupBy(key_columns).agg(
            F.min("experiment_name").alias("experiment_name")
        )
        named_comparisons = comparisons.join(experiment_names, key_columns)
        tags = {"compares": "experiment_id"}
        run_concurrently(
            spark,
            lambda: upsert_by_key(
                documents, report_folder, "report", key_columns, "json"
            ),
            lambda: RunTracker(spark, folder).log_each(
                named_comparisons, "ab_test_report", tags, _LOGGED_METRICS
            ),
        )
        return comparisons

    result, *_ = run_concurrently(
        spark,
        write_comparisons,
        lambda: upsert_by_key(
            experiments.compute_error_boxplots(errors),
            report_folder,
            "error_chart",
            key_columns,
        ),
        lambda: upsert_by_key(
            experiments.bin_predictions(errors),
            report_folder,
            "prediction_chart",
            key_columns,
        ),
    )
    return result


def _build_report_documents(
    comparisons: DataFrame, metrics: DataFrame, settings: ExperimentSettings
) -> DataFrame:
    pivoted_metrics = (
        metrics.groupBy("experiment_id")
        .pivot("ab_group", list(experiments.GROUP_NAMES))
        .agg(F.max(struct("n", "mae", "rmse", "mape", "r2")))
    )
    return comparisons.join(pivoted_metrics, "experiment_id", "left").select(
        "experiment_id",
        timestamp_literal(utc_now()).alias("reported_at"),
        struct_of(
            **{name: lit(value) for name, value in asdict(settings).items()}
        ).alias("settings"),
        struct(*experiments.GROUP_NAMES).alias("groups"),
        struct("t_statistic", "p_value", "cohens_d").alias("tests"),
        struct("improvement_pct", "significant", "effect", "enough_data").alias(
            "conclusions"
        ),
    )


def ab_labelled_predictions(
    spark: SparkSession, data_dir: DataDir, run_folders: str | None = None
) -> DataFrame:
    """Return control and treatment predictions with their experiment, group, model version and error.

    ``run_folders`` is a folder with one Parquet subfolder per run. If set, it is read instead of ``run_predictions``.
    """
    if run_folders is None:
        predictions = read_table(spark, data_dir, "run_predictions")
    else:
        predictions = read_run_folders(spark, run_folders)
    return experiments.select_ab_predictions(
        predictions, read_table(spark, data_dir, "runs")
    )


def ab_group_metrics(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each group's regression metrics across its runs, and flag whether it meets the minimum sample size."""
    return experiments.compute_group_metrics(
        _read_errors(spark, data_dir), settings.experiment
    )


def ab_route_significance(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the t-test per route to find where the treatment performs better or worse than the control.

    The p-values aren't corrected for multiple comparisons, so expect some to be significant by chance.
    """
    return experiments.compare_groups_by_route(
        _read_errors(spark, data_dir, "route_id"), settings.experiment
    )


def ab_error_boxplot(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the exact quartiles, whiskers and outlier count of each group's absolute errors.

    The whiskers extend to the most extreme errors within 1.5 * IQR of the first and third quartiles.
    """
    return experiments.compute_error_boxplots(
        materialize_if_large(
            _read_errors(spark, data_dir).select(*experiments.GROUP_KEY, "error")
        )
    )


def ab_error_quartiles_approx(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate each group's error quartiles and 95th percentile in a single pass.

    Each estimate is an observed value with a rank error of at most 0.1% of the group size.
    """
    return experiments.estimate_error_quartiles(_read_errors(spark, data_dir))


def ab_prediction_density(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count each group's predictions in one-minute bins of actual and predicted travel time.

    Used for the comparison chart. The experiment's minimum and maximum actuals are the endpoints of its diagonal.
    """
    return experiments.bin_predictions(_read_errors(spark, data_dir))


def ab_daily_progress(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute cumulative daily metrics per experiment, and flag when both groups meet the minimum sample size."""
    return experiments.compute_cumulative_daily_metrics(
        _read_errors(spark, data_dir, "predicted_at"), settings.experiment
    )

"""Jobs that evaluate saved models on the test rides and compare stored predictions with actual values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnotnull, lit

from ridecast.functions import metrics
from ridecast.functions.times import timestamp_literal, utc_now, weekday_and_hour
from ridecast.models.scoring import score_with_each
from ridecast.operators import accuracy
from ridecast.operators.demo import DEMO_LABEL, split_demo_trips
from ridecast.operators.gates import with_required_checks
from ridecast.operators.registry import VERSION_KEY, find_staging_challengers
from ridecast.operators.rides import (
    LABEL,
    get_rides_with_route_type,
    get_rides_with_weekday,
)
from ridecast.operators.runs import EVALUATION_SUFFIX
from ridecast.operators.scaling import fit_scaler
from ridecast.plans.inputs import read_trips_and_routes
from ridecast.plans.tracked_training import DEMO_SUFFIX
from ridecast.session import run_concurrently
from ridecast.settings import DEFAULTS, Settings
from ridecast.skew.joins import join_lookup
from ridecast.skew.sizing import materialize_if_large
from ridecast.sources import files
from ridecast.sources.scratch import materialize, resolve_output_folder
from ridecast.sources.tables import (
    DataDir,
    create_local_dataframe,
    read_table,
    read_tables,
    upsert_by_key,
)
from ridecast.stores.registry import Registry
from ridecast.stores.tracker import RunTracker


def model_evaluate(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_name: str | None = None,
    model_version: int | None = None,
) -> DataFrame:
    """Score the test rides with all or selected networks in ``model_weights`` and check the quality thresholds.

    Upserts a JSON ``report`` per version and the binned prediction and residual chart data under
    ``evaluation``, preserving other versions' reports, and logs one run per version. A version without a scaler
    is scored on raw inputs, with a warning. Raises ``LookupError`` if the requested model or version has no
    saved network. Returns each version's metrics and check results.
    """
    weights = read_table(spark, data_dir, "model_weights")
    for column, filter_value in zip(
        VERSION_KEY, (model_name, model_version), strict=True
    ):
        if filter_value is not None:
            weights = weights.filter(col(column) == filter_value)
    if (model_name, model_version) != (None, None) and weights.isEmpty():
        raise LookupError(
            f"no saved network has the model name {model_name} and the version {model_version}"
        )
    versions = weights.select(
        *VERSION_KEY,
        (isnotnull("scaler_mean") & isnotnull("scaler_std")).alias("scaled"),
    )
    rides = materialize_if_large(_read_test_rides(spark, data_dir, settings))
    predictions = score_with_each(rides, LABEL, weights)
    tracker = RunTracker(spark, resolve_output_folder(spark, output_dir), data_dir)
    return _write_evaluation_reports(
        versions, predictions, rides.select(LABEL), tracker, settings
    )


def trained_model_evaluate(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str,
    settings: Settings = DEFAULTS,
    model_version: int | None = None,
    demo: bool = False,
) -> DataFrame:
    """Evaluate the latest or given version of a model that a training job registered in ``output_dir``.

    If ``demo`` is set, evaluates the demo model on its held-out trips. The result, the reports and
    the logged run have the same schema as those of ``model_evaluate``.
    """
    model_name = settings.training.model_name
    registry = Registry(spark, output_dir)
    if demo:
        model_name = model_name + DEMO_SUFFIX
        label = DEMO_LABEL
        dataset = split_demo_trips(
            *read_trips_and_routes(spark, data_dir),
            settings.split,
            settings.training.seed,
        )
    else:
        records, routes = read_tables(spark, data_dir, "trip_records", "routes")
        enriched_records = records.withColumns(weekday_and_hour("observed_at"))
        dataset = get_rides_with_route_type(
            enriched_records, routes, settings.split, "day_of_week"
        )
        label = LABEL
    version_info = {
        "model_name": model_name,
        "version": registry.find(model_name, version=model_version).version,
    }
    model = registry.load_model(**version_info)
    predictions = materialize(
        model.predict(dataset.filter("split = 'test'"))
        .withColumns({column: lit(value) for column, value in version_info.items()})
        .select(*VERSION_KEY, col(label).alias("actual"), "predicted")
    ).dropna()
    version_info["scaled"] = model.network.scaler_mean is not None
    versions = create_local_dataframe(
        spark, [version_info], "model_name string, version bigint, scaled boolean"
    )
    return _write_evaluation_reports(
        versions,
        predictions,
        predictions.select("actual"),
        RunTracker(spark, output_dir, data_dir),
        settings,
    )


def _read_test_rides(
    spark: SparkSession, data_dir: DataDir, settings: Settings
) -> DataFrame:
    rides = get_rides_with_weekday(
        read_table(spark, data_dir, "trip_records"), settings.split
    )
    return rides.filter("split = 'test'").drop("record_id", "split")


def _write_evaluation_reports(
    versions: DataFrame,
    predictions: DataFrame,
    labels: DataFrame,
    tracker: RunTracker,
    settings: Settings,
) -> DataFrame:
    """Write metrics, reports and chart data for versions scored against the same labels, and log their runs."""
    spark = predictions.sparkSession
    evaluation_dir = files.child(tracker.output_dir, "evaluation")
    experiment_name = settings.training.experiment_name + EVALUATION_SUFFIX
    error_bins, label_std, experiment_id = run_concurrently(
        spark,
        lambda: materialize(accuracy.bin_errors(predictions, *VERSION_KEY)),
        lambda: fit_scaler(labels, labels.columns).first().std or 0.0,
        lambda: tracker.catalogue.id_of(experiment_name),
    )

    def write_chart(name: str, *axes: str) -> None:
        upsert_by_key(
            error_bins.groupBy(*VERSION_KEY, *axes).agg(F.sum("n").alias("n")),
            evaluation_dir,
            name,
            VERSION_KEY,
        )

    version_metrics = versions.join(
        accuracy.compute_metrics_from_bins(error_bins, label_std**2, *VERSION_KEY),
        VERSION_KEY,
        "left",
    )
    results = materialize(
        with_required_checks(
            version_metrics.fillna(0, ["n"]), settings.quality.evaluation
        )
    )
    reports = results.withColumn("evaluated_at", timestamp_literal(utc_now()))
    runs = results.withColumns(
        {"experiment_name": lit(experiment_name), "experiment_id": lit(experiment_id)}
    )
    tags = {"model_name": "model_name", "model_version": "version"}
    run_concurrently(
        spark,
        lambda: write_chart("prediction_chart", "actual_cell", "predicted_cell"),
        lambda: write_chart("residual_chart", "predicted_cell", "residual_cell"),
        lambda: upsert_by_key(reports, evaluation_dir, "report", VERSION_KEY, "json"),
        lambda: tracker.log_each(
            runs, "model_evaluate", tags, ["mae", "rmse", "mape", "r2"]
        ),
    )
    return results


def staging_vs_production(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each Staging version with its model's live version on the same test rides, before promotion.

    Both versions need a saved network. ``improvement_pct`` is positive if the Staging version has a lower MAE.
    """
    events, weights = read_tables(spark, data_dir, "registry_events", "model_weights")
    pairs = materialize(find_staging_challengers(events, weights))
    versions = pairs.select(
        "model_name", explode(array("staging_version", "live_version")).alias("version")
    )
    networks = weights.join(versions.distinct(), VERSION_KEY, "left_semi")
    predictions = score_with_each(
        _read_test_rides(spark, data_dir, settings), LABEL, networks
    )
    version_metrics = materialize(
        predictions.groupBy(*VERSION_KEY).agg(count("*").alias("n"), metrics.mae())
    )
    live_metrics = version_metrics.withColumnsRenamed(
        {"version": "live_version", "mae": "live_mae"}
    )
    staging_metrics = version_metrics.withColumnsRenamed(
        {"version": "staging_version", "mae": "staging_mae"}
    ).drop("n")
    return (
        join_lookup(pairs, live_metrics, ["model_name", "live_version"])
        .join(staging_metrics, ["model_name", "staging_version"], "left")
        .fillna(0, ["n"])
        .select(
            *pairs.columns,
            "n",
            "live_mae",
            "staging_mae",
            metrics.improvement_pct("live_mae", "staging_mae"),
        )
    )


def run_error_metrics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute MAE, RMSE, MAPE and R-squared for each run's predictions.

    Rows with a non-finite predicted or actual value are excluded and counted in ``n_skipped``. MAPE also
    excludes rows whose actual value is zero.
    """
    return accuracy.compute_run_metrics(read_table(spark, data_dir, "run_predictions"))


def residual_density(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count each experiment's predictions in one-minute bins of predicted value and residual.

    Binning keeps the residual chart data small enough to plot, regardless of the number of predictions.
    """
    return accuracy.bin_residuals(
        *read_tables(spark, data_dir, "run_predictions", "runs")
    )


def error_by_route_type_and_hour(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate errors by route type and hour of day, including the number of underestimates."""
    return accuracy.errors_by_type_and_hour(
        *read_tables(spark, data_dir, "run_predictions", "routes")
    )


def worst_routes_per_version(
    spark: SparkSession, data_dir: DataDir, top: int = 10
) -> DataFrame:
    """Rank the routes that contribute most to each model version's total error.

    These would benefit most from better data or features. ``error_share`` is a route's fraction of the total.
    """
    return accuracy.find_highest_error_routes(
        *read_tables(spark, data_dir, "run_predictions", "runs"), top
    )


def prediction_intervals(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a prediction interval for each prediction that has no actual value yet.

    The interval is the narrowest whose coverage of the run's past outcomes meets the service's
    confidence level. Bounds are null for runs without past outcomes.
    """
    predictions = read_table(spark, data_dir, "run_predictions")
    return accuracy.compute_pending_prediction_intervals(
        predictions, settings.service.confidence
    )

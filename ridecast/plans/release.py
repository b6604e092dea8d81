"""Jobs for releasing a newly trained model and batch scoring with a registered version."""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ridecast.functions.times import weekday_and_hour
from ridecast.operators import requests
from ridecast.operators.registry import PRODUCTION
from ridecast.operators.rides import LABEL, NETWORK_INPUTS, get_rides_with_route_type
from ridecast.operators.routes import with_route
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
    fingerprint,
    create_local_dataframe,
    read_tables,
    write_table,
)
from ridecast.stores.registry import Registry
from ridecast.stores.tracker import RunTracker

log = logging.getLogger(__name__)

_PREDICTIONS_SCHEMA = "source string, item_id bigint, model_version bigint, travel_time double, predicted double"


def train_release_score(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and register a model, release it if it passes evaluation, then score with the Production version.

    The saved model is reloaded and checked against the ``quality.evaluation`` thresholds; the report is written under
    ``releases``. A release archives the version it replaces. The same input files and settings map to the same
    version, so retries are idempotent, while new rides produce a new version.

    Returns the same rows as ``registered_model_score``, or an empty DataFrame if the version isn't released.
    """
    output_path = resolve_output_folder(spark, output_dir)
    model_name = settings.training.model_name
    rides, registry, *fingerprints = run_concurrently(
        spark,
        lambda: materialize(_read_valid_rides(spark, data_dir, settings)),
        lambda: Registry(spark, output_path, data_dir),
        lambda: fingerprint(spark, data_dir, "trip_records"),
        lambda: fingerprint(spark, data_dir, "routes"),
    )
    request_key = f"release-{hashlib.sha256(repr((fingerprints, settings.split, settings.training)).encode()).hexdigest()[:16]}"
    if request_key in registry.requests():
        event = registry.events_of(request_key).first()
    else:
        tracker = RunTracker(spark, output_path, data_dir)
        training_result = train_and_log(
            rides, STANDARD_FEATURES, tracker, settings.training, "train_release_score"
        )
        event = registry.register(model_name, training_result.run_id, request_key)

    report_dir = files.child(output_path, "releases", request_key)
    report = evaluate_saved_model(
        registry.model_of(event), rides, event, report_dir, settings.quality.evaluation
    )
    if not report.passed:
        log.warning(
            "version %d of %s fails evaluation and isn't released: %s",
            event.version,
            model_name,
            report,
        )
        return create_local_dataframe(spark, [], _PREDICTIONS_SCHEMA)
    registry.release(f"{request_key}-production", event)
    return _score_and_write(
        spark, data_dir, output_path, registry, rides, model_name, PRODUCTION
    )


def registered_model_score(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    stage: str = PRODUCTION,
) -> DataFrame:
    """Score the test rides and the model's valid requests with its highest version in the given stage.

    The version can be one registered in the output directory by any training job, or a network stored in
    ``model_weights``. Results are written to ``registered_predictions``, where ``source`` indicates whether
    ``item_id`` identifies a ride or a request.
    """
    output_path = resolve_output_folder(spark, output_dir)
    rides = _read_valid_rides(spark, data_dir, settings)
    registry = Registry(spark, output_path, data_dir)
    return _score_and_write(
        spark,
        data_dir,
        output_path,
        registry,
        rides,
        settings.training.model_name,
        stage,
    )


def _read_valid_rides(
    spark: SparkSession, data_dir: DataDir, settings: Settings
) -> DataFrame:
    records, routes = read_tables(spark, data_dir, "trip_records", "routes")
    enriched_records = records.withColumns(weekday_and_hour("observed_at"))
    return get_rides_with_route_type(
        enriched_records, routes, settings.split, "day_of_week"
    )


def _score_and_write(
    spark: SparkSession,
    data_dir: DataDir,
    output_path: str,
    registry: Registry,
    rides: DataFrame,
    model_name: str,
    stage: str,
) -> DataFrame:
    event = registry.find(model_name, stage)
    api_requests, routes = read_tables(spark, data_dir, "api_requests", "routes")
    valid_requests = requests.with_validation_status(
        api_requests.filter(col("model_name") == model_name)
    ).filter("problem IS NULL")
    features = (
        requests.with_network_inputs(valid_requests)
        .select("request_id", "route_id", *NETWORK_INPUTS)
        .distinct()
    )
    request_inputs = with_route(features, routes, "route_type").selectExpr(
        "'request' AS source", "request_id AS item_id", "*"
    )
    ride_inputs = rides.filter("split = 'test'").selectExpr(
        "'ride' AS source", "record_id AS item_id", "*"
    )
    scored = registry.model_of(event).predict(
        ride_inputs.unionByName(request_inputs, allowMissingColumns=True)
    )
    version = lit(event.version).cast("bigint").alias("model_version")
    predictions = scored.select("source", "item_id", version, LABEL, "predicted")
    return write_table(predictions, output_path, "registered_predictions")

"""Serving jobs: validate logged requests and batch score requests and rides.

Duplicate requests and rides are counted once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from ridecast.functions.columns import evaluate_once
from ridecast.functions.times import weekday_and_hour
from ridecast.operators import requests
from ridecast.operators.registry import (
    PRODUCTION,
    filter_events_by_model,
    in_stage,
    get_live_versions,
)
from ridecast.operators.rides import NETWORK_INPUTS
from ridecast.operators.timeline import with_live_version
from ridecast.session import run_concurrently
from ridecast.settings import DEFAULTS, Settings
from ridecast.skew.groups import drop_duplicate_rows
from ridecast.sources.scratch import resolve_output_folder
from ridecast.sources.tables import DataDir, read_table, read_tables, write_table
from ridecast.stores.served import ModelScorer


def request_validation(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Return the HTTP status of each logged request, with the error and offending field for rejected requests.

    A missing field or a feature that isn't a JSON number returns 422, and a missing feature returns 400. Full
    request rows are written to ``checked_requests``, partitioned into ``verdict=valid`` and ``verdict=invalid``.
    """
    validated_df = requests.with_validation_status(
        drop_duplicate_rows(read_table(spark, data_dir, "api_requests"), "request_id")
    )
    with_verdict_df = validated_df.withColumn(
        "verdict", when(isnull("problem"), "valid").otherwise("invalid")
    )
    output_df = write_table(
        with_verdict_df,
        resolve_output_folder(spark, output_dir),
        "checked_requests",
        "verdict",
    )
    return output_df.select("request_id", "status", "problem", "field")


def request_time_features(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse each request's departure time, normalize it to UTC, and derive the weekday and hour.

    Only full ISO 8601 timestamps are marked ``readable``; other formats are not inferred.
    """
    return requests.parse_departure_times(read_table(spark, data_dir, "api_requests"))


def model_input_vectors(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build a four-element input vector, as double, float and int, for each request with the required features.

    The inputs are distance, speed, passenger count and the first available candidate feature, whose
    name is recorded in ``fourth_feature``.
    """
    return requests.build_input_vectors(read_table(spark, data_dir, "api_requests"))


def serving_feature_skew(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute feature drift between requests and observed rides, per model and day.

    ``shift`` is the difference in means, in units of the rides' standard deviation.
    """
    return requests.compute_feature_drift(
        *read_tables(spark, data_dir, "api_requests", "trip_records")
    )


def version_at_request(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the model version that was live when each request was received, or null if there was none."""
    requests_df, events_df = read_tables(
        spark, data_dir, "api_requests", "registry_events"
    )
    deduplicated_df = requests_df.select(
        "request_id", "model_name", "received_at"
    ).distinct()
    versioned_df = with_live_version(
        deduplicated_df, "received_at", filter_events_by_model(events_df, requests_df)
    )
    return versioned_df.withColumnRenamed("version", "model_version")


def request_replay_scoring(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Score each valid logged request with the model version that was live when it was received.

    This reconstructs the predictions, which the request log doesn't store. The prediction is null if no version
    was live or the model can't be loaded. The result is written to ``replayed_predictions``.
    """
    requests_df, events_df = read_tables(
        spark, data_dir, "api_requests", "registry_events"
    )
    valid_df = requests.with_network_inputs(
        requests.with_validation_status(requests_df).filter("problem IS NULL")
    )
    inputs_df = valid_df.select(
        "request_id", "model_name", "received_at", "route_id", *NETWORK_INPUTS
    ).distinct()
    versioned_df, scorer = run_concurrently(
        spark,
        lambda: with_live_version(
            inputs_df, "received_at", filter_events_by_model(events_df, requests_df)
        ),
        lambda: ModelScorer(spark, data_dir, events_df.filter(in_stage(PRODUCTION))),
    )
    predictions_df = scorer.score(versioned_df).select(
        "request_id", "model_name", col("version").alias("model_version"), "prediction"
    )
    return write_table(
        predictions_df, resolve_output_folder(spark, output_dir), "replayed_predictions"
    )


def network_batch_score(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score every observed ride with the live version of the model set in ``training.model_name``.

    Rides with a missing input are kept with a null prediction. The result is written to ``ride_predictions``.
    """
    records_df, events_df = read_tables(
        spark, data_dir, "trip_records", "registry_events"
    )
    model_name_col = lit(settings.training.model_name)
    live_versions_df = get_live_versions(
        events_df.filter(col("model_name") == model_name_col)
    )
    live_row, scorer = run_concurrently(
        spark,
        live_versions_df.first,
        lambda: ModelScorer(spark, data_dir, live_versions_df),
    )
    version_col = lit(live_row.version if live_row else None).cast("bigint")
    time_features_df = records_df.withColumns(weekday_and_hour("observed_at"))
    rides_df = time_features_df.select(
        "record_id", "route_id", *NETWORK_INPUTS
    ).distinct()
    # Plain literal join keys would be constant-folded, turning the scorer's join into a nested loop join.
    predictions_df = scorer.score(
        rides_df.select(
            "*", evaluate_once(model_name=model_name_col, version=version_col)
        )
    ).select(
        "record_id",
        col("version").alias("model_version"),
        col("prediction").alias("predicted"),
    )
    return write_table(
        predictions_df, resolve_output_folder(spark, output_dir), "ride_predictions"
    )

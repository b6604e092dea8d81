"""Streaming jobs for A/B testing on live traffic and incremental experiment metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, isnotnull, lit, when

from ridecast.operators import experiments
from ridecast.operators.registry import (
    PRODUCTION,
    STAGING,
    VERSION_KEY,
    current_versions,
    in_stage,
    model_states,
)
from ridecast.operators.requests import OK
from ridecast.settings import DEFAULTS, Settings
from ridecast.skew.joins import join_lookup
from ridecast.sources.incremental import AppendOnlyTable, UpsertTable
from ridecast.sources.schemas import SCHEMAS
from ridecast.sources.scratch import materialize
from ridecast.sources.tables import DataDir, read_table
from ridecast.stores.served import ModelScorer
from ridecast.stores.tracker import RunTracker
from ridecast.streaming.answers import checked_requests
from ridecast.streaming.runner import StreamRunner

_MOMENTS_SCHEMA = (
    "experiment_id bigint, ab_group string, n bigint, mae double, squared_deviations double, "
    "last_predicted_at timestamp_ntz"
)
_ANSWERS_SCHEMA = (
    "request_id bigint, model_name string, ab_group string, model_version bigint, prediction double, "
    "prediction_id string, run_id string, route_id string, received_at timestamp_ntz"
)
_RUN_TAGS = {
    "group": "ab_group",
    "model_name": "model_name",
    "model_version": "version",
    "test": "experiment_name",
}


def ab_metrics_stream(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain the t-test inputs for each A/B group: count, error metrics and error variance.

    Each batch merges its per-group moments into ``group_statistics``, so late predictions are always included.
    Returns one row per group.
    """
    runner = StreamRunner(spark, "ab_metrics", data_dir, output_dir, settings.stream)
    moments = UpsertTable(
        spark,
        runner.folder,
        "group_statistics",
        _MOMENTS_SCHEMA,
        experiments.merge_moments,
    )
    runs = read_table(spark, data_dir, "runs")

    def handle_batch(predictions: DataFrame, batch_id: int) -> None:
        moments.upsert(
            batch_id,
            experiments.compute_error_moments(
                experiments.compute_ab_errors(predictions, runs, "predicted_at")
            ),
        )

    runner.run(runner.source("run_predictions"), handle_batch)
    return experiments.group_statistics(moments.read(), settings.experiment)


def ab_test_serving(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Serve valid requests, splitting callers between each model's live version and its highest Staging version.

    A model is A/B tested if both versions can be loaded and ``experiment.enabled`` is set. Callers are assigned as in
    ``traffic_split``. Other models and anonymous callers get the live version and no group. Each version pair has an
    experiment with one run per group. These are written to ``tracking`` with their ``run_predictions``, whose actuals
    are populated by ``feedback_backfill`` for ``ab_test_report``.

    Returns ``ab_responses``: one response per request, with a ``prediction_id`` that feedback can reference.
    """
    runner = StreamRunner(spark, "ab_serving", data_dir, output_dir, settings.stream)
    responses = runner.history("ab_responses", _ANSWERS_SCHEMA, "received_at")
    tracker = RunTracker(spark, runner.folder, data_dir)
    predictions = AppendOnlyTable(
        spark, tracker.folder, "run_predictions", SCHEMAS["run_predictions"]
    )
    versions = current_versions(read_table(spark, data_dir, "registry_events")).filter(
        in_stage(PRODUCTION, STAGING)
    )
    states = materialize(model_states(versions))
    scorer = ModelScorer(spark, data_dir, versions)
    arms = materialize(
        experiments.build_experiment_arms(states, scorer.versions).filter(
            lit(settings.experiment.enabled)
        )
    )
    arms_with_ids = arms.join(tracker.catalogue.including(arms), "experiment_name")
    runs = tracker.open_each(arms_with_ids, "ab_test_serving", _RUN_TAGS).select(
        *VERSION_KEY, "ab_group", "run_id"
    )
    runs, live_versions = materialize(runs), states.select(
        "model_name", "production_version"
    )

    def handle_batch(requests: DataFrame, batch_id: int) -> None:
        new_requests = responses.unseen(batch_id, requests, "request_id")
        with_runs = join_lookup(
            new_requests, runs, ["model_name", "ab_group"], sample_from=requests
        )
        routed = join_lookup(
            with_runs, live_versions, ["model_name"], sample_from=requests
        )
        response_columns = {
            "ab_group": when(isnotnull("run_id"), col("ab_group")),
            "model_version": col("version"),
            "prediction_id": when(
                isnotnull("prediction"), format_string("request-%d", "request_id")
            ),
        }
        scored = scorer.score(
            routed.withColumn("version", coalesce("version", "production_version"))
        )
        ab_rows = responses.append(
            batch_id, scored.withColumns(response_columns)
        ).dropna(subset=["run_id", "prediction"])
        renamed = ab_rows.withColumnsRenamed(
            {"received_at": "predicted_at", "prediction": "predicted"}
        )
        predictions.append(batch_id, renamed.to(predictions.schema))

    valid_requests = checked_requests(
        runner.source("api_requests"), "caller_id"
    ).filter(col("status") == OK)
    runner.run(
        valid_requests.withColumn(
            "ab_group", experiments.caller_group(settings.experiment)
        ),
        handle_batch,
    )
    return responses.read().drop("run_id", "route_id", "received_at")

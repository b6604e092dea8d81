"""Streaming job that maintains model state from registry events."""

from pyspark.sql import DataFrame, SparkSession

from ridecast.operators.registry import current_versions, model_states
from ridecast.settings import DEFAULTS, Settings
from ridecast.sources.incremental import UpsertTable
from ridecast.sources.tables import DataDir
from ridecast.streaming.runner import StreamRunner

_VERSIONS_SCHEMA = "model_name string, version bigint, stage string, changed_at timestamp_ntz, event_id bigint, run_id string"
_STATES_SCHEMA = (
    "model_name string, production_version bigint, staging_version bigint, latest_version bigint, "
    "n_versions bigint, n_in_production bigint"
)


def registry_state_stream(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain each model's highest Production, Staging and overall version as registry events arrive.

    ``model_versions`` stores the latest event per version, so an older event never overwrites a newer one. Each
    batch uses it to recompute the affected models in ``model_states``, which is returned.
    """
    runner = StreamRunner(
        spark, "registry_state", data_dir, output_dir, settings.stream
    )
    versions = UpsertTable(
        spark, runner.folder, "model_versions", _VERSIONS_SCHEMA, current_versions
    )
    states = runner.result_table("model_states", _STATES_SCHEMA, ["model_name"])

    def handle_batch(events: DataFrame, batch_id: int) -> None:
        versions.upsert(batch_id, current_versions(events))
        states.upsert(batch_id, model_states(versions.look_up(events, ["model_name"])))

    runner.run(runner.source("registry_events"), handle_batch)
    return states.read()

"""Streaming job that tracks the progress of training runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridecast.operators import run_progress
from ridecast.session import run_concurrently
from ridecast.settings import DEFAULTS, Settings
from ridecast.skew.groups import last_per_key
from ridecast.skew.joins import join_lookup
from ridecast.sources.incremental import UpsertTable
from ridecast.sources.tables import DataDir, read_table
from ridecast.streaming.runner import StreamRunner


def run_progress_stream(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update each run's state and loss curve from its tracker log events.

    ``run_states`` stores each run's status and latest event; ``curve_points`` stores its latest value for each loss
    metric and step. A killed run stays RUNNING and keeps its curve. Events for unknown runs are dropped.

    Returns every stored run with its ``status``, its ``curve`` ordered by step, and ``last_logged_at``.
    """
    runner = StreamRunner(spark, "run_progress", data_dir, output_dir, settings.stream)
    runs = read_table(spark, data_dir, "runs").select("run_id", "status")
    get_latest_points = partial(
        last_per_key, keys=run_progress.POINT_KEY, order=run_progress.CALL_ORDER
    )
    states = UpsertTable(
        spark,
        runner.folder,
        "run_states",
        run_progress.STATES_SCHEMA,
        run_progress.merge_states,
    )
    points = UpsertTable(
        spark,
        runner.folder,
        "curve_points",
        run_progress.POINTS_SCHEMA,
        get_latest_points,
    )

    def process_batch(logs: DataFrame, batch_id: int) -> None:
        matched_logs = join_lookup(logs, runs, ["run_id"], "inner")
        run_concurrently(
            spark,
            lambda: states.upsert(
                batch_id,
                run_progress.merge_states(run_progress.derive_run_states(matched_logs)),
            ),
            lambda: points.upsert(
                batch_id,
                get_latest_points(run_progress.extract_loss_points(matched_logs)),
            ),
        )

    runner.run(runner.source("run_logs"), process_batch)
    return run_progress.build_run_progress(runs, states.read(), points.read())

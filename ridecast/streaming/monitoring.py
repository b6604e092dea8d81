"""Streaming jobs that monitor model serving health."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct

from ridecast.functions.times import minutes
from ridecast.operators import health
from ridecast.operators.alerts import (
    INSTANCE_KEY,
    compute_transition_updates,
    find_snapshots_missing_neighbours,
    filter_valid_snapshots,
)
from ridecast.session import run_concurrently
from ridecast.settings import DEFAULTS, Settings
from ridecast.skew.joins import join_lookup
from ridecast.sources.incremental import UpsertTable
from ridecast.sources.scratch import materialize
from ridecast.sources.tables import DataDir
from ridecast.streaming.history import EventHistory
from ridecast.streaming.runner import StreamRunner

_REQUEST_SCHEMA = "request_id bigint, received_at timestamp_ntz, model_name string, latency_ms double, failed boolean"
_SNAPSHOT_SCHEMA = "snapshot_id bigint, model_name string, instance_id bigint, checked_at timestamp_ntz"
_STATE_TYPE = "struct<checked_at:timestamp_ntz,snapshot_id:bigint,reason:string>"
_BOUNDARY_STATES_SCHEMA = f"model_name string, instance_id bigint, opening {_STATE_TYPE}, closing {_STATE_TYPE}"
# Initial search radius for a late snapshot's neighbours, and its growth factor per iteration.
_FIRST_REACH_MINUTES, _WIDENING = 30, 16


def health_windows_stream(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain each model's request count, error rate and approximate p95 latency over sliding windows.

    Requests whose logging delay exceeds ``monitor.stale_minutes`` go to ``stale_requests``. All others are counted
    regardless of arrival time: each batch appends its histograms and recomputes the affected windows in
    ``health_windows``, which is returned. The p95 estimate is less than one percent above the exact value.
    """
    runner = StreamRunner(
        spark, "health_windows", data_dir, output_dir, settings.stream
    )
    monitor = settings.monitor
    request_history = runner.history("counted_requests", _REQUEST_SCHEMA, "received_at")
    stale_history = runner.history(
        "stale_requests", f"{_REQUEST_SCHEMA}, logged_at timestamp_ntz", "received_at"
    )
    histograms = runner.history(
        "latency_histograms", health.HISTOGRAM_SCHEMA, "slice_start"
    )
    windows = runner.result_table(
        "health_windows", health.HEALTH_SCHEMA, health.WINDOW_KEY
    )
    is_stale = col("logged_at") - col("received_at") > minutes(monitor.stale_minutes)

    def update_windows(requests: DataFrame, batch_id: int) -> None:
        new_requests = request_history.append_unseen(batch_id, requests, "request_id")
        new_histograms = histograms.append(
            batch_id, health.latency_histograms(new_requests, monitor)
        )
        radius = monitor.window_minutes
        prior_histograms = histograms.around(
            batch_id, new_histograms, minutes_before=radius, minutes_after=radius
        )
        windows.upsert(
            batch_id,
            health.compute_updated_window_health(
                new_histograms, prior_histograms, monitor
            ),
        )

    def handle_batch(requests: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: update_windows(requests.filter(~is_stale), batch_id),
            lambda: stale_history.append_unseen(
                batch_id, requests.filter(is_stale), "request_id"
            ),
        )

    runner.run(
        runner.source("api_requests").select(*stale_history.schema.names), handle_batch
    )
    return windows.read()


def alert_notifications_stream(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Notify once when a serving instance starts alerting, and once when it recovers.

    Snapshots are ordered by event time, so a late snapshot can shift or retract a notification.
    Returns the ``alert_notifications`` table.
    """
    runner = StreamRunner(
        spark, "alert_notifications", data_dir, output_dir, settings.stream
    )
    history = runner.history(
        "instance_states", f"{_SNAPSHOT_SCHEMA}, reason string", "checked_at"
    )
    edges = UpsertTable(
        spark,
        runner.folder,
        "instance_state_edges",
        _BOUNDARY_STATES_SCHEMA,
        _aggregate_boundary_states,
    )
    schema = f"{_SNAPSHOT_SCHEMA}, transition string, reason string"
    notifications = runner.result_table("alert_notifications", schema, ["snapshot_id"])

    def handle_batch(snapshots: DataFrame, batch_id: int) -> None:
        new_snapshots = history.append_unseen(batch_id, snapshots, "snapshot_id")
        neighbours = (
            _find_adjacent_snapshots(new_snapshots, history, edges, batch_id)
            if batch_id
            else new_snapshots.limit(0)
        )
        boundary_candidates = new_snapshots.withColumns(
            dict.fromkeys(("opening", "closing"), _state_struct())
        )
        run_concurrently(
            spark,
            lambda: notifications.upsert(
                batch_id, compute_transition_updates(new_snapshots, neighbours)
            ),
            lambda: edges.upsert(
                batch_id, _aggregate_boundary_states(boundary_candidates)
            ),
        )

    valid_snapshots = filter_valid_snapshots(
        runner.source("telemetry"), settings.monitor
    )
    runner.run(valid_snapshots.select(*history.schema.names), handle_batch)
    return notifications.read().filter("transition IS NOT NULL")


def _state_struct() -> Column:
    return struct("checked_at", "snapshot_id", "reason")


def _aggregate_boundary_states(edges: DataFrame) -> DataFrame:
    return edges.groupBy(*INSTANCE_KEY).agg(
        F.min("opening").alias("opening"), F.max("closing").alias("closing")
    )


def _find_adjacent_snapshots(
    new_snapshots: DataFrame, history: EventHistory, edges: UpsertTable, batch_id: int
) -> DataFrame:
    """Return snapshots from earlier batches, including the predecessor and successor of each new snapshot.

    An in-order snapshot needs only its instance's latest snapshot. For late snapshots, the history is searched with
    an exponentially growing radius, which eventually covers the instance's first and last snapshots.
    """
    bounds = materialize(
        edges.look_up(new_snapshots, INSTANCE_KEY, before_batch=batch_id)
    )
    candidates = bounds.select(*INSTANCE_KEY, inline(array("opening", "closing")))
    pending = join_lookup(new_snapshots, bounds, INSTANCE_KEY, "inner").filter(
        _state_struct().between(col("opening"), col("closing"))
    )
    radius = _FIRST_REACH_MINUTES
    while not pending.isEmpty():
        nearby = materialize(
            history.around(
                batch_id,
                pending,
                minutes_before=radius,
                minutes_after=radius,
                same=INSTANCE_KEY,
            )
        )
        candidates = candidates.unionByName(nearby)
        pending = materialize(
            find_snapshots_missing_neighbours(pending, nearby, radius)
        )
        radius *= _WIDENING
    return candidates.distinct()

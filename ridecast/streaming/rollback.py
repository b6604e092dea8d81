"""Streaming jobs that roll back failing models in the output directory's copy of the registry.

Each job syncs new events from the data directory's registry before making rollback decisions.
"""

from collections.abc import Sequence
from functools import lru_cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, isnotnull, lit, struct

from ridecast.operators import dated_rollbacks as dated
from ridecast.operators import health, rollbacks
from ridecast.operators.alerts import SNAPSHOT_ORDER, filter_alerting_snapshots
from ridecast.operators.registry import (
    ARCHIVED,
    PRODUCTION,
    filter_events_by_model,
    in_stage,
)
from ridecast.operators.timeline import RELEASE_KEY, releases, with_live_version
from ridecast.session import run_concurrently
from ridecast.settings import DEFAULTS, MonitorSettings, Settings
from ridecast.sources.incremental import AppendOnlyTable, UpsertTable
from ridecast.sources.scratch import materialize
from ridecast.sources.tables import DataDir
from ridecast.stores.registry import Registry
from ridecast.stores.served import ModelScorer
from ridecast.streaming.answers import (
    RESPONSES_SCHEMA,
    score_requests,
    checked_requests,
)
from ridecast.streaming.runner import StreamRunner

_ALERT_SCHEMA = (
    "model_name string, snapshot_id bigint, checked_at timestamp_ntz, reason string"
)
_ROLLBACK_SCHEMA = f"{_ALERT_SCHEMA}, from_version bigint, to_version bigint, released_at timestamp_ntz"
_DECISIONS_SCHEMA = f"{_ROLLBACK_SCHEMA}, rolled_back boolean, batch_id bigint"
_ROLLBACK_MESSAGE = "%s went back from version %d to %d: %s passed its limit"
# An alert stays unresolved if its rollback was skipped only because auto-rollback was disabled.
_IS_RESOLVED = "rolled_back OR to_version IS NULL"


class _RollbackExecutor:
    """Executes rollbacks and writes their notifications. Both operations are idempotent per request key."""

    def __init__(self, spark: SparkSession, folder: str, data_dir: DataDir) -> None:
        self.registry = Registry(spark, folder, data_dir)
        self.announced = AppendOnlyTable(
            spark,
            folder,
            "rollback_notifications",
            f"{_ROLLBACK_SCHEMA}, message string",
        )
        self._impossible = AppendOnlyTable(
            spark, folder, "impossible_rollbacks", f"{_ALERT_SCHEMA}, obstacle string"
        )

    def carry_out(
        self, request_key: str, pending_rollbacks: DataFrame, *event_columns: Column
    ) -> None:
        """Record both registry events for each rollback, then append its notification."""
        if pending_rollbacks.isEmpty():
            return
        self.registry.record(
            request_key,
            rollbacks.build_rollback_steps(pending_rollbacks, *event_columns),
        )
        message = format_string(
            _ROLLBACK_MESSAGE, "model_name", "from_version", "to_version", "reason"
        )
        notifications = rollbacks.with_version_numbers(pending_rollbacks).withColumn(
            "message", message
        )
        self.announced.append(request_key, notifications.to(self.announced.schema))

    def decide(
        self, request_key: str, triggers: DataFrame, *event_columns: Column
    ) -> None:
        """Execute the rollbacks flagged ``rolled_back``, and record those that are impossible."""
        impossible = rollbacks.impossible_rollbacks(
            triggers, "snapshot_id", "checked_at", "reason"
        )
        run_concurrently(
            triggers.sparkSession,
            lambda: self.carry_out(
                request_key, triggers.filter("rolled_back"), *event_columns
            ),
            lambda: self._impossible.append(request_key, impossible),
        )


def monitor_and_rollback(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Monitor telemetry and roll back each model at most once, on the first alert after its latest registry event.

    Rollbacks are recorded in ``rollback_notifications``, and models that can't be rolled back in
    ``impossible_rollbacks``. When ``monitor.auto_rollback`` is disabled, alerts are reported without modifying the
    registry; once it is enabled, the next alert triggers the rollback. With ``monitor.rearm``, each new release of a
    model is eligible for one more rollback. Returns one row per alerting model, or release, with its earliest alert
    and the action taken.
    """
    runner = StreamRunner(spark, "monitor", data_dir, output_dir, settings.stream)
    monitor = settings.monitor
    executor = _RollbackExecutor(spark, runner.folder, data_dir)
    keys = [*RELEASE_KEY, "from_version"] if monitor.rearm else ["model_name"]
    merge = partial(_merge_decisions, keys=keys)
    decisions = UpsertTable(
        spark, runner.folder, "rollback_decisions", _DECISIONS_SCHEMA, merge
    )

    def handle_batch(alerts: DataFrame, batch_id: int) -> None:
        if alerts.isEmpty():
            return
        executor.registry.refresh()
        targets = rollbacks.get_rollback_targets(
            filter_events_by_model(
                executor.registry.events(excluding="monitor-*"), alerts
            )
        )
        triggers = materialize(
            _build_decisions(
                rollbacks.find_first_triggers(alerts, targets), batch_id, monitor
            )
        )
        unresolved = _filter_unresolved_triggers(
            triggers, decisions.read(before_batch=batch_id), keys
        )
        run_concurrently(
            spark,
            lambda: executor.decide(f"monitor-{batch_id}", unresolved),
            lambda: decisions.upsert(batch_id, triggers),
        )

    runner.run(
        filter_alerting_snapshots(runner.source("telemetry"), monitor), handle_batch
    )
    return decisions.read().drop("batch_id", "released_at")


def release_watch_stream(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Monitor every model release and roll it back at most once, on its first alert.

    A release is a continuous period with one live version, derived from registry events not written by this job. An
    alert strictly within that period restores the highest lower version that was in Production or Archived at the
    time. The rollback events use the alert's timestamp. Notifications, impossible rollbacks and
    ``monitor.auto_rollback`` behave as in ``monitor_and_rollback``.

    Alerts are stored in ``release_alerts``. Returns one row per release with its earliest alert by event time, which
    may have arrived after the alert that triggered the rollback.
    """
    runner = StreamRunner(spark, "release_watch", data_dir, output_dir, settings.stream)
    monitor = settings.monitor
    executor = _RollbackExecutor(spark, runner.folder, data_dir)
    alert_history = runner.history("release_alerts", _ALERT_SCHEMA, "checked_at")
    merge = partial(_merge_decisions, keys=RELEASE_KEY)
    decisions = UpsertTable(
        spark, runner.folder, "release_decisions", _DECISIONS_SCHEMA, merge
    )

    def handle_batch(alerts: DataFrame, batch_id: int) -> None:
        alerts, _ = run_concurrently(
            spark,
            lambda: alert_history.append(batch_id, alerts),
            executor.registry.refresh,
        )
        if alerts.isEmpty():
            return
        first_alerts = dated.first_alert_per_release(
            alerts, executor.registry.events(excluding="watch-*")
        )
        triggers = materialize(_build_decisions(first_alerts, batch_id, monitor))
        unresolved = _filter_unresolved_triggers(
            triggers, decisions.read(before_batch=batch_id), RELEASE_KEY
        )
        run_concurrently(
            spark,
            lambda: executor.decide(
                f"watch-{batch_id}", unresolved, col("checked_at").alias("changed_at")
            ),
            lambda: decisions.upsert(batch_id, triggers),
        )

    runner.run(
        filter_alerting_snapshots(runner.source("telemetry"), monitor), handle_batch
    )
    events = executor.registry.events(excluding="watch-*")
    release_periods, first_alerts = run_concurrently(
        spark,
        lambda: releases(events),
        lambda: dated.first_alert_per_release(alert_history.read(), events),
    )
    release_alerts = first_alerts.selectExpr(
        *RELEASE_KEY,
        "snapshot_id",
        "checked_at",
        "reason",
        "previous.version AS to_version",
    )
    rollback_status = decisions.read().select(*RELEASE_KEY, "rolled_back")
    report = release_periods.join(release_alerts, RELEASE_KEY, "left").join(
        rollback_status, RELEASE_KEY, "left"
    )
    return report.withColumn(
        "rolled_back", expr("rolled_back IS TRUE AND to_version IS NOT NULL")
    )


def _build_decisions(
    triggers: DataFrame, batch_id: int, settings: MonitorSettings
) -> DataFrame:
    columns = {
        "rolled_back": isnotnull("previous") & lit(settings.auto_rollback),
        "batch_id": lit(batch_id),
    }
    return rollbacks.with_version_numbers(triggers).withColumns(columns)


def _filter_unresolved_triggers(
    triggers: DataFrame, decisions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop triggers that an earlier decision for the same key already resolved.

    A completed rollback resolves all later triggers. An impossible one resolves only those that can't roll back either.
    """
    resolved = decisions.filter(_IS_RESOLVED).select(
        struct(*keys).alias("key"), col("rolled_back").alias("is_done")
    )
    join_condition = (struct(*keys) == col("key")) & expr("is_done OR NOT rolled_back")
    return triggers.join(resolved, join_condition, "left_anti")


def _merge_decisions(decisions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first rollback for each key, or the first decision if there was no rollback.

    The recorded alert is the earliest by event time, regardless of arrival order.
    """
    non_key_columns = [
        name
        for name in ("from_version", "to_version", "released_at")
        if name not in keys
    ]
    decision = struct(
        expr("NOT rolled_back AS is_open"), "batch_id", "rolled_back", *non_key_columns
    )
    return (
        decisions.groupBy(*keys)
        .agg(
            F.min(struct(*SNAPSHOT_ORDER, "reason")).alias("alert"),
            F.min(decision).alias("decision"),
        )
        .select(*keys, "alert.*", "decision.*")
    )


def serve_with_live_rollback(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Serve requests, monitor the responses and roll back failing models in a single stream, without downtime.

    A model's health is checked at the start of each interval in which it has traffic, using the preceding window and
    the registry state as of that time. A response counts as an error if the service failed or its version can't be
    loaded. A version is evaluated once it has been live for longer than both the probation period and the window. An
    alert then restores the next lower loadable version. The rollback takes effect at the check's timestamp and the
    restored version serves all later requests, so in-order requests get the same responses regardless of batch
    boundaries. Rollbacks are recorded in ``rollback_notifications``.

    Returns ``live_responses``: one response per request, which is never updated.
    """
    runner = StreamRunner(spark, "live_serving", data_dir, output_dir, settings.stream)
    monitor = settings.monitor
    responses = runner.history("live_responses", RESPONSES_SCHEMA, "received_at")
    histograms = runner.history(
        "live_latency_histograms", health.SERVING_HISTOGRAM_SCHEMA, "slice_start"
    )
    executor = _RollbackExecutor(spark, runner.folder, data_dir)
    registry = executor.registry

    @lru_cache(maxsize=1)
    def load_scorer(registry_revision: int) -> ModelScorer:
        """Load the released models. ``registry_revision`` is the cache key, so a registry change forces a reload."""
        return ModelScorer(
            spark, data_dir, registry.events().filter(in_stage(PRODUCTION, ARCHIVED))
        )

    def compute_alerts(requests: DataFrame, batch_id: int) -> DataFrame:
        new_histograms = histograms.append(
            batch_id, health.build_serving_histograms(requests, monitor)
        )
        prior_histograms = histograms.around(
            batch_id, new_histograms, minutes_before=monitor.window_minutes
        )
        return materialize(
            health.compute_candidate_alerts(new_histograms, prior_histograms, monitor)
        )

    def handle_batch(requests: DataFrame, batch_id: int) -> None:
        request_key = f"serving-{batch_id}"
        deduplicated = responses.unseen(batch_id, requests, "request_id")
        new_requests, _ = run_concurrently(
            spark, lambda: materialize(deduplicated), registry.refresh
        )
        alerts, events, scorer = run_concurrently(
            spark,
            lambda: compute_alerts(new_requests, batch_id),
            lambda: filter_events_by_model(
                registry.events(excluding=request_key), new_requests
            ),
            lambda: load_scorer(len(registry.requests())),
        )
        if monitor.auto_rollback and not alerts.isEmpty():
            prior_rollbacks = executor.announced.read(
                [name for name in executor.announced.entries() if name != request_key]
            )
            probation = max(monitor.probation_minutes, monitor.window_minutes)
            pending_rollbacks = dated.compute_live_rollbacks(
                alerts, events, scorer.versions, prior_rollbacks, probation
            )
            executor.carry_out(
                request_key, pending_rollbacks, col("checked_at").alias("changed_at")
            )
        routed = with_live_version(
            new_requests,
            "received_at",
            events.unionByName(registry.events_of(request_key)),
        )
        responses.append(
            batch_id, score_requests(routed, scorer, settings.service.confidence)
        )

    runner.run(
        checked_requests(runner.source("api_requests"), "latency_ms", "failed"),
        handle_batch,
    )
    return responses.read().drop("problem", "field")

"""Monitoring jobs that compute serving health from the request log and telemetry snapshots.

Duplicate requests and snapshots are counted once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.operators import alerts, health, rollbacks, traffic
from ridecast.operators.registry import filter_events_by_model
from ridecast.settings import DEFAULTS, Settings
from ridecast.sources.tables import DataDir, read_table, read_tables


def request_counters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count attempts and successes per model and worker, with the first and last request timestamps."""
    return traffic.compute_worker_counters(read_table(spark, data_dir, "api_requests"))


def latency_histogram(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build a cumulative Prometheus-style latency histogram per model, using the standard buckets."""
    return traffic.build_latency_buckets(read_table(spark, data_dir, "api_requests"))


def running_latency_total(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each request's latency and the cumulative latency of all earlier requests on the same worker.

    The cumulative value matches the worker's latency counter when the request arrives. Both are in seconds.
    """
    return traffic.compute_cumulative_latency(
        read_table(spark, data_dir, "api_requests")
    )


def slo_windows(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check each model against the error rate and latency SLOs in hourly windows.

    Requests without a valid latency count toward the error rate SLO only.
    """
    return traffic.check_hourly_slos(
        read_table(spark, data_dir, "api_requests"), settings.service
    )


def health_windows(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute request count, error rate and exact p95 latency over the trailing window of each monitor check.

    Returns one row per model and non-empty window. ``alert`` is the result of applying the rollback thresholds.
    """
    return health.compute_exact_window_health(
        read_table(spark, data_dir, "api_requests"), settings.monitor
    )


def version_health_approx(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the exact error rate and approximate latency percentiles and caller count per served version.

    Requests received while their model had no live version are grouped under a null version.
    """
    return traffic.compute_version_health(
        *read_tables(spark, data_dir, "api_requests", "registry_events")
    )


def telemetry_validation(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify telemetry snapshots as empty, incomplete, stale or valid.

    Only valid snapshots can raise an alert. A snapshot of unknown age is not considered stale.
    """
    return alerts.classify_snapshots(
        read_table(spark, data_dir, "telemetry"), settings.monitor
    )


def rollback_checks(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which rollback threshold each snapshot breaches and whether it meets the minimum request count.

    Error rate is checked before latency. A missing metric is not a breach, and snapshot age is ignored.
    """
    return alerts.check_rollback_thresholds(
        read_table(spark, data_dir, "telemetry"), settings.monitor
    )


def alert_incidents(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group each instance's consecutive alerts into one incident, so that an outage is counted once.

    Only a valid snapshot within the thresholds closes an incident. ``recovered_at`` is null for open incidents.
    """
    return alerts.group_alerts_into_incidents(
        alerts.filter_valid_snapshots(
            read_table(spark, data_dir, "telemetry"), settings.monitor
        )
    )


def rollback_chain(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simulate successive rollbacks by replaying the alerts since each model's last registry event.

    Alerts are ignored during a restored version's probation period; the next alert after that rolls the model
    back another version. Returns one row per simulated rollback without modifying the registry.
    """
    telemetry = read_table(spark, data_dir, "telemetry")
    events = filter_events_by_model(
        read_table(spark, data_dir, "registry_events"), telemetry
    )
    steps = rollbacks.simulate_rollbacks(
        alerts.filter_alerting_snapshots(telemetry, settings.monitor),
        rollbacks.get_candidate_rollbacks(events),
        events.groupBy("model_name").agg(F.max("changed_at").alias("quiet_until")),
        settings.monitor.probation_minutes,
    )
    return rollbacks.with_version_numbers(steps).select(
        "model_name",
        "rollback_no",
        "snapshot_id",
        "checked_at",
        "reason",
        "from_version",
        "to_version",
    )

"""Validation of monitoring snapshots, and tracking of alerts and recoveries for each serving instance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)

from ridecast.functions.columns import first_matching_label
from ridecast.functions.numbers import finite_or_null, is_finite
from ridecast.functions.times import epoch_millis, minutes, seconds_between
from ridecast.settings import MonitorSettings
from ridecast.skew.running import last_before, with_running

HEALTH_METRICS = ("error_rate", "latency_p95", "request_count")
INSTANCE_KEY = ["model_name", "instance_id"]
SNAPSHOT_ORDER = ["checked_at", "snapshot_id"]


def _first_breached_threshold(settings: MonitorSettings) -> Column:
    """Return the name of the first threshold that a finite metric exceeds, or null. Equality is not a breach."""
    breaches = {
        "error_rate": finite_or_null("error_rate") > settings.max_error_rate,
        "latency": finite_or_null("latency_p95") > settings.max_latency_ms,
    }
    return first_matching_label(breaches)


def alert_reason(settings: MonitorSettings) -> Column:
    """Return the name of the breached threshold if the request count is at least ``min_requests``, otherwise null."""
    return when(
        col("request_count") >= settings.min_requests,
        _first_breached_threshold(settings),
    )


def _is_stale(settings: MonitorSettings) -> Column:
    """Return whether the metrics are older than ``stale_minutes``. A missing timestamp gives false, never null."""
    return (
        col("checked_at") - col("measured_at") > minutes(settings.stale_minutes)
    ).eqNullSafe(True)


def classify_snapshots(telemetry: DataFrame, settings: MonitorSettings) -> DataFrame:
    """Classify each snapshot as empty, incomplete, stale or valid."""
    n_missing = sum(
        finite_or_null(name).isNull().cast("int") for name in HEALTH_METRICS
    )
    checks = {
        "empty": n_missing == len(HEALTH_METRICS),
        "incomplete": n_missing > 0,
        "stale": _is_stale(settings),
    }
    return telemetry.select(
        "snapshot_id",
        n_missing.alias("n_missing"),
        seconds_between(col("measured_at"), col("checked_at")).alias("age_seconds"),
        first_matching_label(checks).otherwise("valid").alias("verdict"),
    ).distinct()


def check_rollback_thresholds(
    telemetry: DataFrame, settings: MonitorSettings
) -> DataFrame:
    """Flag whether each snapshot breaches a threshold, and whether it also has enough requests to warrant a rollback.

    Snapshots are not checked for completeness or staleness.
    """
    has_metrics = is_finite("error_rate") | is_finite("latency_p95")
    breached_threshold = _first_breached_threshold(settings)
    return telemetry.select(
        "snapshot_id",
        "model_name",
        coalesce(
            breached_threshold, when(has_metrics, "ok").otherwise("no_metrics")
        ).alias("reason"),
        breached_threshold.isNotNull().alias("breach"),
        alert_reason(settings).isNotNull().alias("should_rollback"),
    ).distinct()


def filter_valid_snapshots(
    telemetry: DataFrame, settings: MonitorSettings
) -> DataFrame:
    """Return complete, non-stale snapshots with their alert ``reason``, if any. Duplicates are kept."""
    return telemetry.filter(is_finite(*HEALTH_METRICS) & ~_is_stale(settings)).select(
        *INSTANCE_KEY,
        *SNAPSHOT_ORDER,
        "error_rate",
        "latency_p95",
        alert_reason(settings).alias("reason"),
    )


def filter_alerting_snapshots(
    telemetry: DataFrame, settings: MonitorSettings
) -> DataFrame:
    """Return the valid snapshots that trigger an alert, across all instances. Duplicates are kept."""
    alerts = filter_valid_snapshots(telemetry, settings).filter("reason IS NOT NULL")
    return alerts.select("model_name", *SNAPSHOT_ORDER, "reason")


def group_alerts_into_incidents(snapshots: DataFrame) -> DataFrame:
    """Group consecutive alerts in each instance's valid snapshots into incidents.

    An incident's alerts and its recovery share the same preceding healthy snapshot, which serves as the grouping key.
    """
    is_alert = isnotnull("reason")

    def when_alert(value: Column) -> Column:
        return when(is_alert, value)

    lag_exprs = {
        "last_calm_id": last_before(when(~is_alert, col("snapshot_id"))),
        "follows_alert": last_before(is_alert),
    }
    first_alert = F.min(struct(*SNAPSHOT_ORDER, "reason"))
    checked_at = col("checked_at")
    return (
        with_running(
            snapshots.distinct(),
            INSTANCE_KEY,
            SNAPSHOT_ORDER,
            lag_exprs,
            sample_from=snapshots,
        )
        .filter(is_alert | col("follows_alert"))
        .groupBy(*INSTANCE_KEY, "last_calm_id")
        .agg(
            first_alert.alias("onset"),
            F.max(when_alert(checked_at)).alias("last_alert_at"),
            F.max(when(~is_alert, checked_at)).alias("recovered_at"),
            count_if(is_alert).alias("n_alerts"),
            F.max(when_alert(col("error_rate"))).alias("max_error_rate"),
            F.max(when_alert(col("latency_p95"))).alias("max_latency_p95"),
        )
        .select(
            col("onset.snapshot_id").alias("first_snapshot_id"),
            *INSTANCE_KEY,
            col("onset.checked_at").alias("started_at"),
            "last_alert_at",
            "recovered_at",
            "onset.reason",
            "n_alerts",
            "max_error_rate",
            "max_latency_p95",
        )
    )


def compute_transition_updates(
    new_snapshots: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Compute ``transition`` (raised, cleared or null) for the snapshots affected by ``new_snapshots``.

    Returns the new snapshots that change the alert state, and the existing snapshots that directly follow a new
    one, whose transition may have changed. ``neighbours`` must include the snapshots on either side of each new one.
    """
    combined_df = new_snapshots.withColumn("is_new", lit(True)).unionByName(
        neighbours.withColumn("is_new", lit(False))
    )
    is_alert = isnotnull("reason")
    was_alert = isnotnull("previous.reason")
    return (
        with_running(
            combined_df,
            INSTANCE_KEY,
            SNAPSHOT_ORDER,
            {"previous": last_before(struct("reason", "is_new"))},
        )
        .withColumn(
            "transition",
            first_matching_label(
                {"raised": is_alert & ~was_alert, "cleared": was_alert & ~is_alert}
            ),
        )
        .filter(
            "(is_new AND transition IS NOT NULL) OR (NOT is_new AND previous.is_new)"
        )
        .select(*new_snapshots.columns, "transition")
    )


def find_snapshots_missing_neighbours(
    snapshots: DataFrame, nearby_snapshots: DataFrame, radius_minutes: int
) -> DataFrame:
    """Return the snapshots whose previous or next snapshot may be missing from ``nearby_snapshots``.

    ``nearby_snapshots`` must contain every snapshot within ``radius_minutes`` of them. Time buckets are half the
    radius wide, so a snapshot's own bucket and both adjacent buckets lie entirely within the radius.
    """
    bucket = floor(epoch_millis(col("checked_at")) / (radius_minutes * 30_000))
    sort_key = struct(*SNAPSHOT_ORDER)
    bucket_bounds = (
        nearby_snapshots.withColumn("cell", explode(sequence(bucket - 1, bucket + 1)))
        .groupBy(*INSTANCE_KEY, "cell")
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
    )
    joined_df = snapshots.withColumn("cell", bucket).join(
        bucket_bounds, [*INSTANCE_KEY, "cell"], "left"
    )
    return joined_df.filter(
        ~sort_key.between(col("first"), col("last")).eqNullSafe(True)
    ).select(*snapshots.columns)

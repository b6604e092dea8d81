"""Counters, latency metrics and rate limits over the request log. Requests are deduplicated, ignoring the body."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
)

from ridecast.functions.columns import stack_rows
from ridecast.functions.numbers import finite_or_null, is_finite
from ridecast.functions.times import period_start
from ridecast.operators.registry import filter_events_by_model
from ridecast.operators.timeline import with_live_version
from ridecast.settings import ServiceSettings
from ridecast.skew.groups import top_per_key
from ridecast.skew.joins import join_lookup
from ridecast.skew.quantiles import PERCENTILE_ACCURACY
from ridecast.skew.running import sum_before, with_running
from ridecast.skew.sizing import materialize_lookup

CALLER_MINUTE = ["caller_id", "minute_start"]

# The upper bounds of a Prometheus histogram's default buckets, in milliseconds.
LATENCY_BOUNDS_MS = (
    5,
    10,
    25,
    50,
    75,
    100,
    250,
    500,
    750,
    1000,
    2500,
    5000,
    7500,
    10000,
)
# A HyperLogLog sketch with 2^14 registers counts distinct callers with a standard error under 1%.
_CALLER_SKETCH_BITS = 14


def _error_rate() -> Column:
    return (count_if("failed") / F.count("*")).alias("error_rate")


def _latency() -> Column:
    return finite_or_null("latency_ms").alias("latency_ms")


def compute_worker_counters(requests: DataFrame) -> DataFrame:
    """Compute attempts, successes and error rate per model and serving worker."""
    return (
        requests.select(
            "request_id", "model_name", "worker_id", "received_at", "failed"
        )
        .distinct()
        .groupBy("model_name", "worker_id")
        .agg(
            F.count("*").alias("n_attempts"),
            count_if(~col("failed")).alias("n_succeeded"),
            _error_rate(),
            F.min("received_at").alias("first_request_at"),
            F.max("received_at").alias("last_request_at"),
        )
    )


def build_latency_buckets(requests: DataFrame) -> DataFrame:
    """Build each model's cumulative latency histogram, with one row per bucket."""
    latency = col("latency_ms")
    bucket_counts = {
        str(bound): count_if(latency <= bound) for bound in LATENCY_BOUNDS_MS
    } | {"+Inf": F.count("*")}
    return (
        requests.filter(is_finite("latency_ms"))
        .select("request_id", "model_name", latency)
        .distinct()
        .groupBy("model_name")
        .agg(
            stack_rows(
                "le_ms",
                {bound: {"n_within": count} for bound, count in bucket_counts.items()},
            ),
            F.count("*").alias("n_total"),
            (F.sum(latency) / 1000).alias("sum_seconds"),
        )
    )


def compute_cumulative_latency(requests: DataFrame) -> DataFrame:
    """Return each request's latency and the cumulative latency of earlier requests on the same worker."""
    latency_seconds = finite_or_null("latency_ms") / 1000
    latencies = requests.select(
        "request_id",
        "worker_id",
        "received_at",
        latency_seconds.alias("latency_seconds"),
    )
    running_sum = {"earlier_seconds": sum_before(col("latency_seconds"))}
    cumulative = with_running(
        latencies.distinct(),
        ["worker_id"],
        ["received_at", "request_id"],
        running_sum,
        sample_from=latencies,
    )
    return cumulative.drop("received_at")


def check_hourly_slos(requests: DataFrame, settings: ServiceSettings) -> DataFrame:
    """Check whether each model met its error rate and latency SLOs in each clock hour."""
    n_timed = col("n_timed")
    error_ok = col("error_rate") <= settings.target_error_rate
    latency_ok = (
        100 * (n_timed - col("n_slow")) >= settings.target_latency_percent * n_timed
    )
    hour_start = period_start("received_at", 60).alias("hour_start")
    return (
        requests.select("request_id", "model_name", hour_start, "failed", _latency())
        .distinct()
        .groupBy("model_name", "hour_start")
        .agg(
            F.count("*").alias("n_requests"),
            count_if("failed").alias("n_failed"),
            _error_rate(),
            F.count("latency_ms").alias("n_timed"),
            count_if(col("latency_ms") > settings.target_latency_ms).alias("n_slow"),
        )
        .withColumns(
            {
                "error_ok": error_ok,
                "latency_ok": latency_ok,
                "slo_met": error_ok & latency_ok,
            }
        )
    )


def rate_breaches(requests: DataFrame, limit: int) -> DataFrame:
    """Find the minutes in which a caller exceeded the rate limit. Expects deduplicated requests with ``minute_start``."""
    n_requests = col("n_requests")
    breaches = (
        requests.groupBy(*CALLER_MINUTE)
        .agg(F.count("*").alias("n_requests"))
        .filter(n_requests > limit)
    )
    breach_requests = join_lookup(
        requests, materialize_lookup(breaches), CALLER_MINUTE, "inner"
    )
    return (
        top_per_key(
            breach_requests, CALLER_MINUTE, ["received_at", "request_id"], limit + 1
        )
        .filter(col("place") > limit)
        .select(
            *CALLER_MINUTE,
            n_requests,
            (n_requests - limit).alias("n_over"),
            col("request_id").alias("first_refused_id"),
        )
    )


def compute_version_health(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate each version's traffic while it was live. Percentiles and caller counts use mergeable sketches."""
    distinct_requests = requests.select(
        "request_id", "model_name", "received_at", "caller_id", "failed", _latency()
    ).distinct()
    percentiles = percentile_approx("latency_ms", [0.5, 0.95], PERCENTILE_ACCURACY)
    return (
        with_live_version(
            distinct_requests, "received_at", filter_events_by_model(events, requests)
        )
        .groupBy("model_name", col("version").alias("model_version"))
        .agg(
            F.count("*").alias("n_requests"),
            _error_rate(),
            percentiles[0].alias("latency_p50"),
            percentiles[1].alias("latency_p95"),
            hll_sketch_estimate(hll_sketch_agg("caller_id", _CALLER_SKETCH_BITS)).alias(
                "n_callers"
            ),
        )
    )

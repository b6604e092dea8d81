"""DuckDB SQL reference queries for the monitoring jobs."""

from ridecast.plans.features_sql import finite
from ridecast.plans.registry_sql import MODELS_CTE
from ridecast.plans.serving_sql import REQUESTS_CTE

REQUEST_COUNTERS = f"""
    WITH {REQUESTS_CTE}
    SELECT model_name, worker_id, count(*) AS n_attempts, count(*) FILTER (NOT failed) AS n_succeeded,
           avg(failed::int) AS error_rate, min(received_at) AS first_request_at, max(received_at) AS last_request_at
    FROM requests GROUP BY ALL"""

LATENCY_HISTOGRAM = f"""
    WITH {REQUESTS_CTE},
    bounded AS (
        SELECT model_name, latency_ms,
               unnest(string_split('5 10 25 50 75 100 250 500 750 1000 2500 5000 7500 10000 +Inf', ' ')) AS le_ms
        FROM requests WHERE isfinite(latency_ms))
    SELECT model_name, le_ms, count(*) FILTER (latency_ms <= ltrim(le_ms, '+')::double) AS n_within,
           count(*) AS n_total, sum(latency_ms / 1000) AS sum_seconds
    FROM bounded GROUP BY model_name, le_ms"""

RUNNING_LATENCY_TOTAL = f"""
    WITH {REQUESTS_CTE}
    SELECT request_id, worker_id, {finite("latency_ms")} / 1000 AS latency_seconds,
           coalesce(sum(latency_seconds) OVER (PARTITION BY worker_id ORDER BY received_at, request_id
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier_seconds
    FROM requests"""

SLO_WINDOWS = f"""
    WITH {REQUESTS_CTE}
    SELECT model_name, date_trunc('hour', received_at) AS hour_start, count(*) AS n_requests,
           count(*) FILTER (failed) AS n_failed, n_failed / n_requests AS error_rate,
           count({finite("latency_ms")}) AS n_timed, count(*) FILTER ({finite("latency_ms")} > 100) AS n_slow,
           100 * n_failed <= n_requests AS error_ok, 20 * n_slow <= n_timed AS latency_ok,
           error_ok AND latency_ok AS slo_met
    FROM requests GROUP BY 1, 2"""

HEALTH_WINDOWS = f"""
    WITH {REQUESTS_CTE},
    copies AS (
        SELECT model_name, failed, latency_ms,
               time_bucket(INTERVAL 5 MINUTE, received_at) - to_minutes(unnest(range(0, 60, 5))) AS window_start
        FROM requests)
    SELECT model_name, window_start, count(*) AS request_count, count(*) FILTER (failed) / count(*) AS error_rate,
           quantile_cont({finite("latency_ms")}, 0.95::double) AS latency_p95,
           coalesce(request_count >= 100 AND (error_rate > 0.05 OR latency_p95 > 200), false) AS alert
    FROM copies GROUP BY 1, 2"""

TELEMETRY_VALIDATION = f"""
    SELECT DISTINCT snapshot_id,
           (3 - list_count([{finite("error_rate")}, {finite("latency_p95")}, request_count]))::int AS n_missing,
           (epoch_us(checked_at) - epoch_us(measured_at)) / 1e6 AS age_seconds,
           CASE WHEN n_missing = 3 THEN 'empty' WHEN n_missing > 0 THEN 'incomplete'
                WHEN age_seconds > 3600 THEN 'stale' ELSE 'valid' END AS verdict
    FROM telemetry"""

ROLLBACK_CHECKS = f"""
    SELECT DISTINCT snapshot_id, model_name,
           CASE WHEN coalesce({finite("error_rate")}, {finite("latency_p95")}) IS NULL THEN 'no_metrics'
                WHEN {finite("error_rate")} > 0.05 THEN 'error_rate'
                WHEN {finite("latency_p95")} > 200 THEN 'latency' ELSE 'ok' END AS reason,
           reason IN ('error_rate', 'latency') AS breach,
           breach AND coalesce(request_count, 0) >= 100 AS should_rollback
    FROM telemetry"""

# ``states``: valid snapshots with their alert ``reason`` (null if not alerting) and the previous snapshot's reason.
ALERT_STATES_CTE = """
    states AS (
        SELECT *, CASE WHEN request_count < 100 THEN NULL WHEN error_rate > 0.05 THEN 'error_rate'
                       WHEN latency_p95 > 200 THEN 'latency' END AS reason,
               lag(reason) OVER w AS reason_before, lead(checked_at) OVER w AS next_check
        FROM (SELECT DISTINCT * FROM telemetry)
        WHERE isfinite(error_rate) AND isfinite(latency_p95) AND request_count IS NOT NULL
              AND coalesce(measured_at >= checked_at - INTERVAL 1 HOUR, true)
        WINDOW w AS (PARTITION BY model_name, instance_id ORDER BY checked_at, snapshot_id))"""

ALERT_INCIDENTS = f"""
    WITH {ALERT_STATES_CTE},
    numbered AS (
        SELECT *, count(*) FILTER (reason_before IS NULL) OVER w AS incident, row_number() OVER w AS nth
        FROM states WHERE reason IS NOT NULL
        WINDOW w AS (PARTITION BY model_name, instance_id ORDER BY checked_at, snapshot_id))
    SELECT arg_min(snapshot_id, nth) AS first_snapshot_id, model_name, instance_id, min(checked_at) AS started_at,
           max(checked_at) AS last_alert_at, last(next_check ORDER BY nth) AS recovered_at,
           arg_min(reason, nth) AS reason, count(*) AS n_alerts, max(error_rate) AS max_error_rate,
           max(latency_p95) AS max_latency_p95
    FROM numbered GROUP BY model_name, instance_id, incident"""

ROLLBACK_CHAIN = f"""
    WITH RECURSIVE {ALERT_STATES_CTE}, {MODELS_CTE},
    chain AS (
        SELECT model_name, 0 AS rollback_no, NULL::bigint AS snapshot_id, last_change - INTERVAL 1 HOUR AS checked_at,
               NULL::varchar AS reason, ladder
        FROM models
        UNION ALL
        SELECT model_name, rollback_no + 1, s.snapshot_id, s.checked_at, s.reason, ladder
        FROM chain c JOIN states s USING (model_name)
        WHERE s.reason IS NOT NULL AND s.checked_at > c.checked_at + INTERVAL 1 HOUR AND rollback_no + 1 < len(ladder)
        QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY s.checked_at, s.snapshot_id) = 1)
    SELECT * EXCLUDE (ladder), ladder[rollback_no] AS from_version, ladder[rollback_no + 1] AS to_version
    FROM chain WHERE rollback_no > 0"""

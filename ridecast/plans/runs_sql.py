"""DuckDB SQL reference queries for the experiment tracking jobs."""

from ridecast.plans.features_sql import finite

# ``latest``: the latest point per run and metric. ``quality``: the three quality metrics per run.
QUALITY_CTE = f"""
    latest AS (
        SELECT run_id, name, {finite("metric_value")} AS metric_value, coalesce(step, 0) AS step, logged_at,
               count(*) OVER (PARTITION BY run_id, name) AS n_points
        FROM (SELECT DISTINCT * FROM run_logs) calls WHERE kind = 'metric' AND name IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY run_id, name ORDER BY coalesce(calls.step, 0) DESC, logged_at DESC, log_id DESC) = 1),
    quality AS (
        SELECT run_id, max(metric_value) FILTER (name = 'mae') AS mae, max(metric_value) FILTER (name = 'rmse') AS rmse,
               max(metric_value) FILTER (name = 'r2') AS r2,
               bool_and(coalesce(metric_value <= 5, false)) FILTER (name = 'mae') AS mae_ok,
               bool_and(coalesce(metric_value <= 7, false)) FILTER (name = 'rmse') AS rmse_ok,
               bool_and(coalesce(metric_value >= 0.8, false)) FILTER (name = 'r2') AS r2_ok,
               coalesce(list_bool_and([mae_ok, rmse_ok, r2_ok]), false) AS passed
        FROM latest GROUP BY run_id)"""


def _sort_map_entries(column: str) -> str:
    return f"coalesce(list_sort(map_entries({column})), []) AS {column}"


LATEST_RUN_METRICS = f"WITH {QUALITY_CTE} SELECT * FROM latest"

QUALITY_GATE = f"""
    WITH {QUALITY_CTE}
    SELECT run_id, mae_ok, rmse_ok, r2_ok, list_count([mae_ok, rmse_ok, r2_ok])::int AS n_checked,
           coalesce(passed, false) AS passed
    FROM runs LEFT JOIN quality USING (run_id)"""

RUN_INFO = f"""
    WITH {QUALITY_CTE}
    SELECT run_id, experiment_id, status, start_time, end_time, {_sort_map_entries("params")}, {_sort_map_entries("tags")},
           coalesce((SELECT list({{key: name, value: metric_value}} ORDER BY name) FROM latest
                     WHERE latest.run_id = runs.run_id), []) AS metrics
    FROM runs"""

METRIC_ACROSS_RUNS = f"""
    WITH {QUALITY_CTE}
    SELECT run_id, experiment_id, 'mae' AS metric, mae AS value, {_sort_map_entries("params")}, {_sort_map_entries("tags")}
    FROM runs LEFT JOIN quality USING (run_id)"""

RUN_COMPARISON = f"""
    WITH {QUALITY_CTE}
    SELECT model_name, version, run_id, tags['model_type'] AS model_type, params['learning_rate'] AS learning_rate,
           params['epochs'] AS epochs, params['batch_size'] AS batch_size, mae, rmse, r2,
           if(mae IS NULL, NULL, rank() OVER (PARTITION BY model_name ORDER BY mae NULLS LAST))::int AS mae_rank
    FROM (SELECT DISTINCT model_name, version, run_id FROM registry_events)
    JOIN runs USING (run_id) LEFT JOIN quality USING (run_id)"""

BEST_RUNS_PER_EXPERIMENT = f"""
    WITH {QUALITY_CTE}
    SELECT experiment_id, row_number() OVER (PARTITION BY experiment_id ORDER BY mae, start_time, run_id)::int AS place,
           run_id, mae, {_sort_map_entries("params")}, count(*) OVER (PARTITION BY experiment_id) AS n_candidates
    FROM runs JOIN quality USING (run_id) WHERE status = 'FINISHED' AND mae IS NOT NULL QUALIFY place <= 3"""

EARLY_STOPPING_REPLAY = f"""
    WITH curve AS (
        SELECT run_id, step, {finite("metric_value")} AS loss FROM run_logs
        WHERE kind = 'metric' AND name = 'val_loss' AND step IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY logged_at DESC, log_id DESC) = 1),
    compared AS (
        SELECT *, coalesce(loss < coalesce(min(loss) OVER (
            PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 'inf'), false) AS improves
        FROM curve),
    counted AS (
        SELECT *, count(*) FILTER (NOT improves) OVER (PARTITION BY run_id ORDER BY step ROWS 4 PRECEDING) AS stalled
        FROM compared),
    stopped AS (SELECT *, min(step) FILTER (stalled = 5) OVER (PARTITION BY run_id) AS stop_step FROM counted)
    SELECT run_id, count(*) AS n_steps, stop_step,
           max(step) FILTER (improves AND coalesce(step < stop_step, true)) AS best_step,
           min(loss) FILTER (improves AND coalesce(step < stop_step, true)) AS best_loss,
           count(*) FILTER (step > stop_step) AS n_after_stop
    FROM stopped GROUP BY run_id, stop_step"""

RUN_LOG_MERGE = """
    WITH calls AS (
        SELECT *, row_number() OVER (ORDER BY logged_at, log_id) AS turn FROM (SELECT DISTINCT * FROM run_logs)
        WHERE (kind = 'end' OR name IS NOT NULL) AND (kind = 'metric' OR text_value IS NOT NULL)),
    claims AS (
        SELECT run_id, kind, name, text_value, turn FROM calls
        UNION ALL SELECT run_id, 'param', unnest(map_keys(params)), unnest(map_values(params)), 0 FROM runs
        UNION ALL SELECT run_id, 'tag', unnest(map_keys(tags)), unnest(map_values(tags)), 0 FROM runs),
    winners AS (
        SELECT * FROM claims
        QUALIFY row_number() OVER (PARTITION BY run_id, kind, name ORDER BY if(kind = 'tag', -turn, turn)) = 1),
    lists AS (
        SELECT run_id, list({key: name, value: text_value} ORDER BY name) FILTER (kind = 'param') AS param_list,
               list({key: name, value: text_value} ORDER BY name) FILTER (kind = 'tag') AS tag_list
        FROM winners GROUP BY run_id),
    endings AS (
        SELECT run_id, 'RUNNING' AS status, arg_min(text_value, turn) AS ending,
               epoch_us(min(logged_at)) // 1000 AS ended
        FROM calls WHERE kind = 'end' GROUP BY run_id)
    SELECT run_id, coalesce(nullif(run_name, ''), strftime(epoch_ms(start_time), 'run_%Y%m%d_%H%M%S')) AS run_name,
           coalesce(ending, status) AS status, start_time, coalesce(ended, end_time) AS end_time,
           coalesce(param_list, []) AS params, coalesce(tag_list, []) AS tags,
           (SELECT count(*) FROM calls WHERE kind = 'metric' AND calls.run_id = runs.run_id) AS n_metric_points
    FROM runs LEFT JOIN lists USING (run_id) LEFT JOIN endings USING (run_id, status)"""

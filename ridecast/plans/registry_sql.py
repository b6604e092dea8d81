"""DuckDB SQL reference queries for the registry jobs."""

from ridecast.plans.runs_sql import QUALITY_CTE

# ``versions``: the latest event per version. ``models``: the live and previous version per model.
MODELS_CTE = """
    versions AS (
        SELECT * FROM registry_events
        QUALIFY row_number() OVER (PARTITION BY model_name, version ORDER BY changed_at DESC, event_id DESC) = 1),
    listed AS (
        SELECT model_name, max(version) FILTER (stage = 'Production') AS live_version, max(version) AS newest,
               min(version) FILTER (version = 1) AS oldest, max(changed_at) AS last_change,
               list(version ORDER BY version DESC) FILTER (stage IN ('Production', 'Archived')) AS eligible
        FROM versions GROUP BY model_name),
    models AS (
        SELECT *, [v FOR v IN eligible IF v <= live_version] AS ladder, ladder[2] AS previous_version FROM listed)"""

CURRENT_STAGES = f"""
    WITH {MODELS_CTE}
    SELECT model_name, version, stage, changed_at, run_id, registered_at, n_events
    FROM versions JOIN (SELECT model_name, version, min(changed_at) AS registered_at, count(*) AS n_events
                        FROM registry_events GROUP BY ALL) USING (model_name, version)"""

STAGE_HISTORY = """
    WITH moments AS (
        SELECT model_name, version, changed_at, arg_max(stage, event_id) AS stage FROM registry_events GROUP BY ALL),
    moves AS (
        SELECT * FROM moments
        QUALIFY stage IS DISTINCT FROM lag(stage) OVER (PARTITION BY model_name, version ORDER BY changed_at))
    SELECT model_name, version, changed_at AS valid_from,
           lead(changed_at) OVER (PARTITION BY model_name, version ORDER BY changed_at) AS valid_to, stage,
           valid_to IS NULL AS is_current
    FROM moves"""

PRODUCTION_MODEL_METADATA = f"""
    WITH {MODELS_CTE}, {QUALITY_CTE}
    SELECT m.model_name, if(live_version IS NULL, 'unhealthy', 'healthy') AS status, live_version AS model_version,
           ['distance', 'speed', 'passenger_count', 'route_id', 'stop_id', 'direction_id'] AS features,
           run_id, epoch_ms(end_time) AS last_trained, mae, rmse, r2
    FROM models m LEFT JOIN versions v ON m.model_name = v.model_name AND live_version = version
    LEFT JOIN runs USING (run_id) LEFT JOIN quality USING (run_id)"""

MODEL_RESOLUTION = f"""
    WITH {MODELS_CTE}
    SELECT model_name,
           CASE WHEN live_version IN saved THEN 'production' WHEN newest IN saved THEN 'latest'
                WHEN oldest IN saved THEN 'first' ELSE 'none' END AS resolved_by,
           CASE resolved_by WHEN 'production' THEN live_version WHEN 'latest' THEN newest
                WHEN 'first' THEN oldest END AS version
    FROM models
    LEFT JOIN (SELECT model_name, list(version) AS saved FROM model_weights GROUP BY ALL) USING (model_name)"""

PREVIOUS_VERSION = f"""
    WITH {MODELS_CTE}
    SELECT model_name, live_version AS current_version, previous_version, eligible[2] AS second_highest,
           previous_version IS DISTINCT FROM second_highest AS rules_differ
    FROM models"""

VERSION_REGISTRATION = f"""
    WITH {MODELS_CTE},
    waiting AS (
        SELECT tags['model_name'] AS model_name, run_id, start_time FROM runs ANTI JOIN registry_events USING (run_id)
        WHERE status = 'FINISHED' AND tags['model_name'] IS NOT NULL AND tags['model_type'] IS NOT NULL)
    SELECT model_name,
           coalesce(newest, 0) + row_number() OVER (PARTITION BY model_name ORDER BY start_time, run_id) AS version,
           run_id, 'None' AS stage, newest IS NULL AS new_model
    FROM waiting LEFT JOIN models USING (model_name)"""

STAGING_PROMOTION = f"""
    WITH {MODELS_CTE}, {QUALITY_CTE}
    SELECT model_name, version, run_id, mae, rmse, r2, 'Staging' AS to_stage
    FROM versions JOIN quality USING (run_id) WHERE stage = 'None' AND passed"""

ROLLBACK_TRANSITIONS = f"""
    WITH {MODELS_CTE}
    SELECT model_name, if(version = live_version, 1, 2) AS step_no, version, stage AS from_stage,
           if(version = live_version, 'Archived', 'Production') AS to_stage
    FROM models JOIN versions USING (model_name)
    WHERE previous_version IS NOT NULL AND version IN (live_version, previous_version)"""

"""DuckDB SQL equivalents of the A/B streams' final output tables."""

from ridecast.plans.evaluation_sql import ERROR_METRICS
from ridecast.plans.experiments_sql import GROUP_ERRORS_CTE
from ridecast.plans.registry_sql import MODELS_CTE
from ridecast.plans.serving_sql import VALIDATED_REQUESTS_CTE, network_outputs_subquery

AB_METRICS_STREAM = f"""
    WITH {GROUP_ERRORS_CTE}
    SELECT experiment_id, ab_group, count(*) AS n, {ERROR_METRICS}, var_samp(error) AS error_variance,
           max(predicted_at) AS last_predicted_at, count(*) >= 1000 AS enough_data
    FROM errors GROUP BY ALL"""

AB_TEST_SERVING = f"""
    WITH {VALIDATED_REQUESTS_CTE}, {MODELS_CTE},
    tested AS (
        SELECT model_name, staged FROM models
        JOIN (SELECT model_name, max(version) AS staged FROM versions WHERE stage = 'Staging' GROUP BY 1)
        USING (model_name)
        WHERE (model_name, staged) IN (SELECT (model_name, version) FROM model_weights)
          AND (model_name, live_version) IN (SELECT (model_name, version) FROM model_weights)),
    cases AS (
        SELECT request_id, model_name, x, ('0x' || md5('ab:' || caller_id)[1:8])::bigint % 100 AS bucket,
               CASE WHEN staged IS NULL THEN NULL WHEN bucket < 50 THEN 'control' WHEN bucket >= 50 THEN 'treatment'
               END AS ab_group, if(ab_group = 'treatment', staged, live_version) AS version
        FROM checked LEFT JOIN models USING (model_name) LEFT JOIN tested USING (model_name) WHERE status = 200)
    SELECT request_id, model_name, ab_group, version AS model_version, output AS prediction,
           if(output IS NULL, NULL, 'request-' || request_id) AS prediction_id
    FROM {network_outputs_subquery("cases")}"""

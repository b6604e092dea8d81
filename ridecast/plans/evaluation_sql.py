"""DuckDB reference queries for the evaluation jobs."""

from ridecast.plans.features_sql import RIDES_CTE
from ridecast.plans.registry_sql import MODELS_CTE
from ridecast.plans.serving_sql import network_outputs_subquery

# Defines ``measurable``: predictions whose predicted and actual values are both finite.
MEASURABLE_CTE = """
    measurable AS (
        SELECT *, abs(actual - predicted) AS error FROM run_predictions
        WHERE isfinite(actual) AND isfinite(predicted))"""

ERROR_METRICS = "avg(error) AS mae, sqrt(avg(error * error)) AS rmse"
MAPE = "100 * avg(error / abs(nullif(actual, 0))) AS mape"
RAW_R2 = "1 - avg(error * error) / var_pop(actual)"
_R2 = f"if(min(actual) = max(actual), (max(error) = 0)::double, {RAW_R2}) AS r2"


def _test_predictions_cte(versions_table: str) -> str:
    return f"""
        {RIDES_CTE},
        cases AS (
            SELECT model_name, version, travel_time AS actual,
                   [distance, speed, passenger_count, isodow(observed_at) - 1] AS x
            FROM {versions_table} JOIN rides ON split = 'test' AND observed_at IS NOT NULL),
        tested AS (
            SELECT model_name, version, count(*) AS n, {ERROR_METRICS}, {MAPE}, {_R2}
            FROM (SELECT *, abs(actual - output) AS error FROM {network_outputs_subquery("cases")})
            GROUP BY model_name, version)"""


MODEL_EVALUATE = f"""
    WITH {_test_predictions_cte("model_weights")}
    SELECT model_name, version, scaler_mean IS NOT NULL AND scaler_std IS NOT NULL AS scaled, coalesce(n, 0) AS n,
           mae, rmse, mape, r2, coalesce(mae <= 10, false) AS mae_ok, coalesce(rmse <= 15, false) AS rmse_ok,
           coalesce(r2 >= 0.3, false) AS r2_ok, mae_ok AND rmse_ok AND r2_ok AS passed
    FROM model_weights LEFT JOIN tested USING (model_name, version)"""

STAGING_VS_PRODUCTION = f"""
    WITH {MODELS_CTE},
    saved AS (
        SELECT * FROM versions JOIN models USING (model_name) SEMI JOIN model_weights USING (model_name, version)
        WHERE stage = 'Staging' OR version = live_version),
    {_test_predictions_cte("saved")},
    scored AS (SELECT * FROM saved LEFT JOIN tested USING (model_name, version))
    SELECT s.model_name, s.version AS staging_version, s.live_version, coalesce(s.n, 0) AS n, l.mae AS live_mae,
           s.mae AS staging_mae, 100 * (l.mae - s.mae) / nullif(l.mae, 0) AS improvement_pct
    FROM scored s JOIN scored l ON s.model_name = l.model_name AND l.version = s.live_version
    WHERE s.stage = 'Staging'"""

RUN_ERROR_METRICS = f"""
    WITH {MEASURABLE_CTE}
    SELECT run_id, count(error) AS n, count(*) - n AS n_skipped, count(*) FILTER (actual = 0) AS n_zero_actual,
           {ERROR_METRICS}, {MAPE}, {_R2}, min(actual) AS min_actual, max(actual) AS max_actual
    FROM (SELECT prediction_id, run_id FROM run_predictions) LEFT JOIN measurable USING (prediction_id, run_id)
    GROUP BY run_id"""

RESIDUAL_DENSITY = f"""
    WITH {MEASURABLE_CTE}
    SELECT experiment_id, floor(predicted) AS predicted_cell, floor(actual - predicted) AS residual_cell, count(*) AS n
    FROM measurable JOIN runs USING (run_id) GROUP BY ALL"""

ERROR_BY_ROUTE_TYPE_AND_HOUR = f"""
    WITH {MEASURABLE_CTE}
    SELECT route_type, hour(predicted_at)::int AS hour_of_day, count(*) AS n, {ERROR_METRICS},
           count(*) FILTER (predicted < actual) AS n_under
    FROM measurable LEFT JOIN routes USING (route_id) GROUP BY ALL"""

WORST_ROUTES_PER_VERSION = f"""
    WITH {MEASURABLE_CTE},
    totals AS (
        SELECT tags['model_name'] AS model_name, tags['model_version'] AS model_version, route_id, count(*) AS n,
               sum(error) AS total_error
        FROM measurable JOIN runs USING (run_id)
        WHERE model_name IS NOT NULL AND model_version IS NOT NULL AND route_id IS NOT NULL GROUP BY ALL)
    SELECT model_name, model_version, route_id, row_number() OVER (w ORDER BY total_error DESC, route_id)::int AS place,
           n, total_error, total_error / n AS mae, total_error / nullif(sum(total_error) OVER w, 0) AS error_share
    FROM totals WINDOW w AS (PARTITION BY model_name, model_version) QUALIFY place <= 10"""

PREDICTION_INTERVALS = f"""
    WITH {MEASURABLE_CTE},
    widths AS (
        SELECT run_id, count(*) AS n, list(error ORDER BY error)[(95 * count(*) + 99) // 100] AS half_width
        FROM measurable GROUP BY run_id)
    SELECT prediction_id, run_id, predicted, coalesce(n, 0) AS n_errors, half_width,
           predicted - half_width AS lower_bound, predicted + half_width AS upper_bound
    FROM run_predictions LEFT JOIN widths USING (run_id)
    WHERE isfinite(predicted) AND NOT coalesce(isfinite(actual), false)"""

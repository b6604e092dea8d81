"""DuckDB reference queries for the A/B jobs. Significance tests are omitted because DuckDB has no t distribution."""

from ridecast.plans.evaluation_sql import ERROR_METRICS, RAW_R2, MEASURABLE_CTE, MAPE
from ridecast.plans.features_sql import bucket, finite

# Defines the ``errors`` CTE: the rows of ``measurable`` that belong to a control or treatment run.
GROUP_ERRORS_CTE = f"""
    {MEASURABLE_CTE},
    errors AS (
        SELECT measurable.*, experiment_id, tags['group'] AS ab_group FROM measurable JOIN runs USING (run_id)
        WHERE ab_group IN ('control', 'treatment'))"""

TRAFFIC_SPLIT = f"""
    WITH callers AS (
        SELECT caller_id, if({bucket("ab", "caller_id")} < 50, 'control', 'treatment') AS ab_group,
               count(DISTINCT request_id) AS n_requests
        FROM api_requests WHERE caller_id IS NOT NULL GROUP BY caller_id)
    SELECT *, sum(n_requests) OVER (PARTITION BY ab_group)::bigint AS group_requests,
           group_requests >= 1000 AS enough_data
    FROM callers"""

AB_LABELLED_PREDICTIONS = f"""
    WITH labelled AS (
        SELECT prediction_id, run_id, experiment_id, tags['group'] AS ab_group, tags['model_version'] AS model_version,
               {finite("actual")} AS actual, {finite("predicted")} AS predicted
        FROM run_predictions JOIN runs USING (run_id) WHERE ab_group IN ('control', 'treatment'))
    SELECT *, actual - predicted AS residual, abs(residual) AS abs_error FROM labelled"""

AB_GROUP_METRICS = f"""
    WITH {GROUP_ERRORS_CTE}
    SELECT experiment_id, ab_group, count(*) AS n, count(DISTINCT run_id) AS n_runs, {ERROR_METRICS}, {MAPE},
           if(min(actual) = max(actual), NULL, {RAW_R2}) AS r2, n >= 1000 AS enough_data
    FROM errors GROUP BY experiment_id, ab_group"""

AB_ERROR_BOXPLOT = f"""
    WITH {GROUP_ERRORS_CTE},
    boxes AS (
        SELECT experiment_id, ab_group, count(*) AS n, quantile_cont(error, 0.25) AS q1,
               quantile_cont(error, 0.5) AS median, quantile_cont(error, 0.75) AS q3
        FROM errors GROUP BY ALL),
    fenced AS (
        SELECT *, error BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM boxes JOIN errors USING (experiment_id, ab_group))
    SELECT experiment_id, ab_group, n, q1, median, q3, min(error) FILTER (inside) AS whisker_low,
           max(error) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
    FROM fenced GROUP BY ALL"""

AB_PREDICTION_DENSITY = f"""
    WITH {GROUP_ERRORS_CTE},
    ranges AS (SELECT experiment_id, min(actual) AS min_actual, max(actual) AS max_actual FROM errors GROUP BY ALL)
    SELECT experiment_id, ab_group, floor(actual) AS actual_cell, floor(predicted) AS predicted_cell, count(*) AS n,
           min_actual, max_actual
    FROM errors JOIN ranges USING (experiment_id) GROUP BY ALL"""

AB_DAILY_PROGRESS = f"""
    WITH {GROUP_ERRORS_CTE}
    SELECT experiment_id, as_of_date, count(*) FILTER (ab_group = 'control') AS control_n,
           count(*) FILTER (ab_group = 'treatment') AS treatment_n,
           avg(error) FILTER (ab_group = 'control') AS control_mae,
           avg(error) FILTER (ab_group = 'treatment') AS treatment_mae,
           100 * (control_mae - treatment_mae) / nullif(control_mae, 0) AS improvement_pct,
           control_n >= 1000 AND treatment_n >= 1000 AS enough_data
    FROM (SELECT DISTINCT experiment_id, predicted_at::date AS as_of_date FROM errors) JOIN errors USING (experiment_id)
    WHERE predicted_at::date <= as_of_date GROUP BY experiment_id, as_of_date"""

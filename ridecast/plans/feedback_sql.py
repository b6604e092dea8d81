"""DuckDB reference queries for the feedback jobs."""

# Defines the ``reports`` CTE: the latest report with a finite value per prediction id, and the count of such reports.
REPORTS_CTE = """
    reports AS (
        SELECT *, count(*) OVER (PARTITION BY prediction_id) AS n_reports
        FROM (SELECT DISTINCT * FROM feedback WHERE isfinite(actual_value))
        QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY received_at DESC, feedback_id DESC) = 1)"""

FEEDBACK_BACKFILL = f"""
    WITH {REPORTS_CTE}
    SELECT prediction_id, run_id, if(isfinite(p.actual), p.actual, actual_value) AS actual,
           CASE WHEN isfinite(p.actual) THEN 'stored' WHEN actual_value IS NULL THEN 'missing'
                ELSE 'feedback' END AS origin,
           if(origin = 'feedback', feedback_id, NULL) AS feedback_id
    FROM run_predictions p LEFT JOIN reports USING (prediction_id)"""

LIVE_ACCURACY_BY_VERSION = f"""
    WITH {REPORTS_CTE}
    SELECT tags['model_name'] AS model_name, tags['model_version'] AS model_version,
           predicted_at::date AS prediction_date, count(*) AS n_predictions, count(actual_value) AS n_reported,
           n_reported / n_predictions AS coverage, avg(abs(actual_value - predicted)) AS mae,
           sqrt(avg((actual_value - predicted) ** 2)) AS rmse, coalesce(mae > 5 OR rmse > 7, false) AS degraded
    FROM run_predictions JOIN runs USING (run_id) LEFT JOIN reports USING (prediction_id)
    WHERE isfinite(predicted) AND model_name IS NOT NULL AND model_version IS NOT NULL GROUP BY 1, 2, 3"""

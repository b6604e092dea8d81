"""DuckDB reference query for the final output of the run progress stream."""

RUN_PROGRESS_STREAM = """
    WITH points AS (
        SELECT run_id, coalesce(step, 0) AS at_step, name, if(isfinite(metric_value), metric_value, NULL) AS value
        FROM run_logs WHERE kind = 'metric' AND name IN ('loss', 'val_loss')
        QUALIFY row_number() OVER (PARTITION BY run_id, at_step, name ORDER BY logged_at DESC, log_id DESC) = 1),
    steps AS (
        SELECT run_id, at_step, max(value) FILTER (name = 'loss') AS loss,
               max(value) FILTER (name = 'val_loss') AS val_loss
        FROM points GROUP BY 1, 2),
    curves AS (
        SELECT run_id, list({'step': at_step, 'loss': loss, 'val_loss': val_loss} ORDER BY at_step) AS curve
        FROM steps GROUP BY 1),
    calls AS (
        SELECT run_id, max(logged_at) AS last_logged_at,
               first(text_value ORDER BY logged_at, log_id) FILTER (kind = 'end' AND text_value IS NOT NULL) AS ending
        FROM run_logs GROUP BY 1)
    SELECT run_id, CASE WHEN status = 'RUNNING' THEN coalesce(ending, status) ELSE status END AS status,
           coalesce(curve, []) AS curve, last_logged_at
    FROM runs LEFT JOIN curves USING (run_id) LEFT JOIN calls USING (run_id)"""

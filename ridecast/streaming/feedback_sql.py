"""DuckDB SQL equivalents of the feedback streams' final output tables."""

from ridecast.plans.feedback_sql import REPORTS_CTE

FEEDBACK_INGEST_STREAM = f"""
    WITH {REPORTS_CTE}
    SELECT prediction_id, actual_value, feedback_id, received_at, n_reports FROM reports WHERE prediction_id != ''"""

FEEDBACK_JOIN_STREAM = """
    SELECT DISTINCT feedback_id, prediction_id, run_id, predicted, actual_value,
           abs(actual_value - predicted) AS abs_error,
           (epoch_us(received_at) - epoch_us(predicted_at)) / 1e6 AS delay_seconds
    FROM feedback JOIN run_predictions USING (prediction_id)
    WHERE isfinite(actual_value) AND isfinite(predicted) AND delay_seconds BETWEEN 0 AND 86400"""

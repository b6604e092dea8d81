"""DuckDB SQL equivalent of the alert stream's final notifications table."""

from ridecast.plans.monitoring_sql import ALERT_STATES_CTE

ALERT_NOTIFICATIONS_STREAM = f"""
    WITH {ALERT_STATES_CTE}
    SELECT snapshot_id, model_name, instance_id, checked_at,
           if(reason IS NULL, 'cleared', 'raised') AS transition, reason
    FROM states WHERE (reason IS NULL) != (reason_before IS NULL)"""

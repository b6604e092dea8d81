"""DuckDB SQL equivalents of the rollback monitors' final decision tables."""

from ridecast.plans.monitoring_sql import ALERT_STATES_CTE
from ridecast.plans.registry_sql import MODELS_CTE

MONITOR_AND_ROLLBACK = f"""
    WITH {ALERT_STATES_CTE}, {MODELS_CTE}
    SELECT model_name, snapshot_id, checked_at, reason, live_version AS from_version, previous_version AS to_version,
           previous_version IS NOT NULL AS rolled_back
    FROM states LEFT JOIN models USING (model_name)
    WHERE reason IS NOT NULL AND coalesce(checked_at > last_change, true)
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY checked_at, snapshot_id) = 1"""

RELEASE_WATCH_STREAM = f"""
    WITH {ALERT_STATES_CTE},
    stages AS (
        SELECT model_name, version, stage, changed_at AS since,
               lead(changed_at, 1, 'infinity'::timestamp)
                   OVER (PARTITION BY model_name, version ORDER BY changed_at, event_id) AS until
        FROM registry_events),
    moments AS (
        SELECT model_name, changed_at AS released_at,
               max(s.version) FILTER (s.stage = 'Production' AND since <= changed_at AND changed_at < until) AS live
        FROM registry_events JOIN stages s USING (model_name) GROUP BY 1, 2
        QUALIFY live IS DISTINCT FROM lag(live) OVER (PARTITION BY model_name ORDER BY released_at)),
    periods AS (
        SELECT *, lead(released_at, 1, 'infinity'::timestamp)
                      OVER (PARTITION BY model_name ORDER BY released_at) AS ended_at
        FROM moments),
    alerted AS (
        SELECT p.model_name, released_at, live, snapshot_id, checked_at, reason
        FROM periods p LEFT JOIN states a
          ON a.model_name = p.model_name AND reason IS NOT NULL AND released_at < checked_at AND checked_at < ended_at
        WHERE live IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY p.model_name, released_at ORDER BY checked_at, snapshot_id) = 1),
    decided AS (
        SELECT *, (SELECT max(version) FROM stages s
                   WHERE s.model_name = a.model_name AND version < live AND stage IN ('Production', 'Archived')
                     AND since <= checked_at AND checked_at < until) AS to_version
        FROM alerted a)
    SELECT * RENAME (live AS version), to_version IS NOT NULL AS rolled_back FROM decided"""

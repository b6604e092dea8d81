"""DuckDB reference queries for the final output of the request streams."""

from ridecast.plans.registry_sql import MODELS_CTE
from ridecast.plans.serving_sql import (
    VALIDATED_REQUESTS_CTE,
    REQUESTS_CTE,
    network_outputs_subquery,
)

REQUEST_SCORING_STREAM = f"""
    WITH {VALIDATED_REQUESTS_CTE}, {MODELS_CTE},
    cases AS (
        SELECT request_id, status, x, model_name, live_version AS version
        FROM checked LEFT JOIN models USING (model_name))
    SELECT request_id, if(status = 200 AND output IS NULL, 500, status) AS status,
           if(output IS NULL, NULL, version) AS model_version, output AS prediction,
           if(output IS NULL, NULL, 0.95::double) AS confidence
    FROM {network_outputs_subquery("cases")}"""

RATE_LIMIT_STREAM = f"""
    WITH {REQUESTS_CTE}
    SELECT caller_id, date_trunc('minute', received_at) AS minute_start, count(*) AS n_requests,
           count(*) - 100 AS n_over, list(request_id ORDER BY received_at, request_id)[101] AS first_refused_id
    FROM requests WHERE caller_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 100"""

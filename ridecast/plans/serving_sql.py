"""DuckDB SQL reference queries for the validation and scoring jobs."""

from ridecast.plans.features_sql import MEASUREMENTS_CTE, RIDES_CTE, finite
from ridecast.plans.registry_sql import MODELS_CTE


def _parse_number(expr: str) -> str:
    is_json_number = (
        f"regexp_full_match({expr}, '-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][-+]?[0-9]+)?')"
    )
    return f"if({is_json_number}, {finite(f'try_cast({expr} AS double)')}, NULL)"


def network_outputs_subquery(input_table: str) -> str:
    """Build a subquery adding ``output`` to a table with ``model_name``, ``version`` and the feature list ``x``."""

    def build_layer_sql(inputs: str, layer_number: int, lower_bound: str) -> str:
        return f"[greatest({lower_bound}, unit[1] + list_dot_product({inputs}, unit[2:])) FOR unit IN units[{layer_number}]]"

    return f"""(
        WITH networks AS (
            SELECT model_name, version, scaler_mean, scaler_std,
                   [[list_prepend(b, [w[j] FOR w IN l.weights]) FOR b, j IN l.bias] FOR l IN layers] AS units
            FROM model_weights),
        scaled AS (
            SELECT c.*, units,
                   [coalesce((v - scaler_mean[i]) / if(scaler_std[i] = 0, 1, scaler_std[i]), v, 0)
                    FOR v, i IN x] AS signal
            FROM {input_table} c LEFT JOIN networks USING (model_name, version)),
        first_layer AS (SELECT * REPLACE ({build_layer_sql("signal", 1, "0")} AS signal) FROM scaled),
        second_layer AS (SELECT * REPLACE ({build_layer_sql("signal", 2, "0")} AS signal) FROM first_layer)
        SELECT * EXCLUDE (units, signal), if(x IS NULL, NULL, {build_layer_sql("signal", 3, "'-inf'::double")}[1]) AS output
        FROM second_layer)"""


# Defines ``requests`` (deduplicated by request ID) and ``served``, which adds the version live at request time.
REQUESTS_CTE = """
    requests AS (SELECT DISTINCT ON (request_id) * FROM api_requests),
    stages AS (
        SELECT request_id, version, arg_max(stage, (changed_at, event_id)) AS stage
        FROM requests JOIN registry_events USING (model_name) WHERE changed_at <= received_at GROUP BY ALL),
    served AS (
        SELECT * FROM requests
        LEFT JOIN (SELECT request_id, max(version) AS version FROM stages WHERE stage = 'Production' GROUP BY ALL)
        USING (request_id))"""

# Defines ``checked``: the served requests with their validation status and, if valid, the input vector ``x``.
VALIDATED_REQUESTS_CTE = f"""
    {REQUESTS_CTE},
    faults AS (
        SELECT *, CASE WHEN route_id IS NULL THEN 'route_id' WHEN stop_id IS NULL THEN 'stop_id'
                       WHEN request_time IS NULL THEN 'request_time' WHEN features IS NULL THEN 'features' END AS gap,
               list_min([e.key FOR e IN map_entries(features) IF {_parse_number("e.value")} IS NULL]) AS bad_key,
               coalesce([k FOR k IN ['distance', 'speed', 'passenger_count'] IF NOT map_contains(features, k)][1],
                        if(list_has_any(map_keys(features), ['day_of_week', 'hour_of_day']), NULL,
                           'day_of_week or hour_of_day')) AS lacking
        FROM served),
    checked AS (
        SELECT *, coalesce(gap, bad_key, lacking) AS field,
               CASE WHEN gap IS NOT NULL THEN 'missing_field' WHEN bad_key IS NOT NULL THEN 'not_numeric'
                    WHEN lacking IS NOT NULL THEN 'missing_feature' END AS problem,
               CASE WHEN problem IS NULL THEN 200 WHEN problem = 'missing_feature' THEN 400 ELSE 422 END AS status,
               if(problem IS NULL, try_cast([features['distance'], features['speed'], features['passenger_count'],
                  coalesce(features['day_of_week'], features['hour_of_day'])] AS double[]), NULL) AS x
        FROM faults)"""

REQUEST_VALIDATION = f"WITH {VALIDATED_REQUESTS_CTE} SELECT request_id, status, problem, field FROM checked"

VERSION_AT_REQUEST = f"WITH {REQUESTS_CTE} SELECT request_id, model_name, received_at, version AS model_version FROM served"

REQUEST_REPLAY_SCORING = f"""
    WITH {VALIDATED_REQUESTS_CTE}, valid AS (SELECT request_id, model_name, version, x FROM checked WHERE status = 200)
    SELECT request_id, model_name, version AS model_version, output AS prediction FROM {network_outputs_subquery("valid")}"""

NETWORK_BATCH_SCORE = f"""
    WITH {RIDES_CTE}, {MODELS_CTE},
    cases AS (
        SELECT record_id, 'eta_core' AS model_name,
               (SELECT live_version FROM models WHERE models.model_name = 'eta_core') AS version,
               [{finite("distance")}, {finite("speed")}, passenger_count, isodow(observed_at) - 1] AS inputs,
               if(list_count(inputs) = 4, inputs, NULL) AS x
        FROM records)
    SELECT record_id, version AS model_version, output AS predicted FROM {network_outputs_subquery("cases")}"""

REQUEST_TIME_FEATURES = r"""
    WITH cut AS (
        SELECT DISTINCT request_id, regexp_extract(
            request_time, '^(\d{4}-\d\d-\d\dT(\d\d):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([-+])(\d\d):([0-5]\d))?$',
            ['clock', 'hour', 'sign', 'hours', 'minutes']) AS p
        FROM api_requests),
    shifted AS (SELECT *, coalesce(try_cast(p.hours AS int) * 60 + try_cast(p.minutes AS int), 0) AS shift FROM cut),
    parsed AS (
        SELECT request_id, if(p.hour <= '23' AND shift <= 1080 AND p.clock >= '0001',
               try_cast(p.clock AS timestamp) - to_minutes(if(p.sign = '-', -shift, shift)), NULL) AS departure_at
        FROM shifted)
    SELECT request_id, departure_at IS NOT NULL AS readable, departure_at,
           (isodow(departure_at) - 1)::int AS day_of_week, hour(departure_at)::int AS hour_of_day
    FROM parsed"""

MODEL_INPUT_VECTORS = f"""
    WITH {REQUESTS_CTE},
    named AS (
        SELECT *, [k FOR k IN ['hour', 'day_of_week', 'route_encoded', 'stop_encoded', 'hour_of_day']
                   IF {_parse_number("features[k]")} IS NOT NULL][1] AS fourth_feature
        FROM requests),
    filled AS (
        SELECT request_id, fourth_feature,
               [{_parse_number("features[k]")} FOR k IN ['distance', 'speed', 'passenger_count', fourth_feature]] AS as_double
        FROM named)
    SELECT *, [coalesce(try_cast(v AS float), sign(v)::float * 'inf'::float) FOR v IN as_double] AS as_float,
           [try_cast(trunc(v) AS int) FOR v IN as_double] AS as_int
    FROM filled WHERE list_count(as_double) = 4"""

SERVING_FEATURE_SKEW = f"""
    WITH {REQUESTS_CTE}, {MEASUREMENTS_CTE},
    training AS (
        SELECT feature, avg(x) AS training_mean, stddev_pop(x) AS training_std, min(x) = max(x) AS constant
        FROM measurements GROUP BY feature),
    wanted AS (SELECT *, unnest(['distance', 'speed', 'passenger_count']) AS feature FROM requests),
    sent AS (
        SELECT model_name, received_at::date AS request_date, feature, count({_parse_number("features[feature]")}) AS n,
               avg({_parse_number("features[feature]")}) AS serving_mean
        FROM wanted GROUP BY ALL HAVING n > 0)
    SELECT sent.*, training_mean, training_std, (serving_mean - training_mean) / if(constant, 1, training_std) AS shift
    FROM sent LEFT JOIN training USING (feature)"""

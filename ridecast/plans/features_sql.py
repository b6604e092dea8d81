"""DuckDB reference queries for the feature jobs."""


def bucket(seed: int | str, key: str) -> str:
    """Return a SQL expression that hashes a key into a bucket from 0 to 99."""
    return f"(('0x' || left(md5('{seed}:' || {key}), 8))::bigint % 100)::int"


def finite(value: str) -> str:
    """Return a SQL expression that replaces non-finite values with null."""
    return f"if(isfinite({value}), {value}, NULL)"


# Defines the CTEs ``records`` (deduplicated rides with their split) and ``rides`` (finite measurements and label only).
RIDES_CTE = f"""
    records AS (
        SELECT DISTINCT *, {bucket(42, "record_id")} AS bucket,
               CASE WHEN bucket < 20 THEN 'test' WHEN bucket < 36 THEN 'val' ELSE 'train' END AS split
        FROM trip_records),
    rides AS (
        SELECT * FROM records
        WHERE isfinite(distance) AND isfinite(speed) AND passenger_count IS NOT NULL AND isfinite(travel_time))"""

RECORD_VALIDATION_REPORT = f"""
    WITH {RIDES_CTE},
    checks AS (
        SELECT 'repeated_row' AS check_name, row_number() OVER (PARTITION BY record_id) > 1 AS failed FROM trip_records
        UNION ALL SELECT 'missing_route', route_id IS NULL FROM records
        UNION ALL SELECT 'unknown_route', route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM routes)
                  FROM records
        UNION ALL SELECT 'missing_time', observed_at IS NULL FROM records
        UNION ALL SELECT 'missing_feature', {finite("distance")} IS NULL OR {finite("speed")} IS NULL
                                            OR passenger_count IS NULL FROM records
        UNION ALL SELECT 'missing_label', {finite("travel_time")} IS NULL FROM records
        UNION ALL SELECT 'distance_range', {finite("distance")} NOT BETWEEN 1 AND 50 FROM records
        UNION ALL SELECT 'passenger_range', passenger_count NOT BETWEEN 1 AND 100 FROM records
        UNION ALL SELECT 'duration_range', {finite("travel_time")} NOT BETWEEN 5 AND 60 FROM records)
    SELECT check_name, count(*) AS n_checked, count(*) FILTER (failed) AS n_failed, n_failed / n_checked AS failed_share
    FROM checks GROUP BY check_name"""


def _clip(value: str, low: int, high: int) -> str:
    return f"""CASE WHEN isnan({value}) THEN NULL WHEN {value} < {low} THEN {low}
                    WHEN {value} > {high} THEN {high} ELSE {value} END"""


CLIPPED_TRIP_FEATURES = f"""
    SELECT DISTINCT record_id, {_clip("distance", 1, 50)} AS distance_km,
           {_clip("passenger_count", 1, 100)} AS passengers, {_clip("travel_time", 5, 60)} AS duration_minutes,
           60 * distance_km / duration_minutes AS speed_kmh,
           if(distance != distance_km, 1, 0) + if(passenger_count != passengers, 1, 0)
               + if(travel_time != duration_minutes, 1, 0) AS n_clipped
    FROM trip_records"""


def _code(column: str) -> str:
    return f"if({column} IS NULL, -1, dense_rank() OVER (ORDER BY {column} NULLS LAST) - 1)"


CATEGORY_CODES = f"WITH {RIDES_CTE} " + " UNION ALL ".join(
    f"""SELECT '{column}' AS feature, {column}::varchar AS category, {_code(column)} AS code, count(*) AS n_records
        FROM records GROUP BY {column}"""
    for column in ("route_id", "stop_id", "direction_id")
)

ENCODED_RECORDS = f"""
    WITH {RIDES_CTE}
    SELECT record_id, {_code("route_id")} AS route_encoded, {_code("stop_id")} AS stop_encoded,
           {_code("direction_id")} AS direction_encoded, {finite("distance")} AS distance, {finite("speed")} AS speed,
           passenger_count::double AS passenger_count, (isodow(observed_at) - 1)::int AS day_of_week,
           hour(observed_at)::int AS hour_of_day
    FROM records"""

STABLE_SPLIT = f"WITH {RIDES_CTE} SELECT record_id, bucket, split FROM records"

SPLIT_OVERLAP_CHECK = f"""
    WITH {RIDES_CTE},
    counted AS (
        SELECT split, count(record_id) AS n_records,
               count(*) FILTER ({bucket(123, "record_id")} < 20) AS n_in_evaluation
        FROM (VALUES ('train'), ('val'), ('test')) s(split) LEFT JOIN records USING (split) GROUP BY split)
    SELECT *, n_in_evaluation / nullif(sum(n_in_evaluation) OVER (), 0) AS evaluation_share,
           split != 'test' AND n_in_evaluation > 0 AS leaks
    FROM counted"""

# Defines the ``measurements`` CTE: each ride's three measurements, unpivoted to one per row.
MEASUREMENTS_CTE = f"""
    {RIDES_CTE},
    measurements AS (
        SELECT split, unnest(['distance', 'speed', 'passenger_count']) AS feature,
               unnest([{finite("distance")}, {finite("speed")}, passenger_count]) AS x
        FROM records)"""

SCALER_FIT = f"""
    WITH {MEASUREMENTS_CTE}
    SELECT feature, count(x) AS n, avg(x) AS mean, stddev_pop(x) AS std, if(min(x) = max(x), 1, std) AS scale,
           min(x) AS min_value, max(x) AS max_value
    FROM measurements WHERE split != 'test' GROUP BY feature"""

TARGET_LEAKAGE_CHECK = f"""
    WITH {RIDES_CTE},
    candidates AS (
        SELECT travel_time AS y,
               unnest(['distance', 'speed', 'passenger_count', 'distance_over_speed', 'derived_speed',
                       'distance_over_derived_speed']) AS candidate,
               unnest([distance, speed, passenger_count, distance / speed, 60 * distance / travel_time,
                       distance / (60 * distance / travel_time)]) AS x
        FROM rides WHERE distance > 0 AND speed > 0 AND travel_time > 0)
    SELECT candidate, count(*) AS n, {finite("corr(x, y)")} AS correlation,
           coalesce(abs(correlation) >= 0.99, false) AS leaks
    FROM candidates GROUP BY candidate"""


def _standardize(column: str, name: str) -> str:
    fit_window = "FILTER (split != 'test') OVER ()"
    scale = f"if(min({column}) {fit_window} = max({column}) {fit_window}, 1, stddev_pop({column}) {fit_window})"
    return f"({column} - avg({column}) {fit_window}) / {scale} AS {name}_z"


TRAINING_SET_PREPARE = f"""
    WITH {RIDES_CTE},
    coded AS (SELECT *, {_code("route_type")} AS code FROM rides LEFT JOIN routes USING (route_id))
    SELECT record_id, split,
           {", ".join(_standardize(name, name) for name in ("distance", "passenger_count", "speed"))},
           {_standardize("code", "route_type")}, travel_time
    FROM coded"""

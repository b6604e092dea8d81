"""DuckDB reference queries for the feed jobs."""

from ridecast.sources.feeds import FEED_FILES, WEEKDAYS

# Defines the ``lines`` CTE: one row per non-empty line, excluding headers.
LINES_CTE = """
    texts AS (
        SELECT feed_id, file_name, delivered_at,
               [line FOR line IN regexp_split_to_array(content, '\r?\n') IF line != ''] AS parts
        FROM feed_files),
    numbered AS (
        SELECT feed_id, file_name, delivered_at, string_split(parts[1], ',') AS header,
               unnest(parts[2:]) AS line, unnest(range(2, len(parts) + 1)) AS line_no
        FROM texts),
    lines AS (SELECT *, string_split(line, ',') AS fields, len(fields) != len(header) AS ragged FROM numbered)"""

_KNOWN_COLUMNS_CTE = "known(file_name, column_name, kind) AS (VALUES {})".format(
    ", ".join(
        str((name, column, dtype.name))
        for name in FEED_FILES
        for column, dtype in FEED_FILES[name].items()
    )
)


def _extract_field(name: str) -> str:
    return f"nullif(nullif(fields[list_position(header, {name})], ''), 'NULL')"


def parse_integer(text: str, sql_type: str) -> str:
    """Return a SQL expression that parses a field as ``int`` or ``bigint``, or null if invalid or out of range."""
    return f"if(regexp_full_match({text}, '-?[0-9]+'), try_cast({text} AS {sql_type}), NULL)"


def _parse_number(text: str) -> str:
    return f"if(regexp_full_match({text}, '-?[0-9]+([.][0-9]+)?'), try_cast({text} AS double), NULL)"


def _parse_price(text: str) -> str:
    return f"if(regexp_full_match({text}, '[0-9]{{1,8}}([.][0-9][0-9]?)?'), try_cast({text} AS decimal(10,2)), NULL)"


def _parse_date(text: str) -> str:
    is_valid = f"regexp_full_match({text}, '[0-9]{{8}}') AND {text} > '0001'"
    return f"if({is_valid}, try_strptime({text}, '%Y%m%d'), NULL)::date"


def _parse_time_seconds(text: str) -> str:
    hours, minutes, seconds = (
        f"try_cast(split_part({text}, ':', {part}) AS bigint)" for part in (1, 2, 3)
    )
    is_valid = f"regexp_full_match({text}, '[0-9][0-9]?:[0-5][0-9]:[0-5][0-9]')"
    return f"if({is_valid}, {hours} * 3600 + {minutes} * 60 + {seconds}, NULL)"


def records(file_name: str, *columns: str) -> str:
    """Return a subquery selecting the given columns as strings from a file's lines with the correct field count."""
    fields = ", ".join(
        f"{_extract_field(repr(column))} AS {column}" for column in columns
    )
    return f"""(SELECT feed_id, delivered_at, line_no, {fields} FROM lines
                WHERE file_name = '{file_name}' AND NOT ragged)"""


def _select_latest_records(file_name: str, key: str, *columns: str) -> str:
    return f"""(SELECT * FROM {records(file_name, key, *columns)} WHERE {key} IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY feed_id, {key} ORDER BY line_no DESC) = 1)"""


FEED_LOAD = f"""
    WITH {LINES_CTE}, {_KNOWN_COLUMNS_CTE},
    cells AS (SELECT *, {_extract_field("column_name")} AS cell FROM lines JOIN known USING (file_name)),
    verdicts AS (
        SELECT feed_id, file_name, line_no, ragged, NOT ragged AND bool_or(cell IS NOT NULL AND CASE kind
            WHEN 'text' THEN false
            WHEN 'flag' THEN cell NOT IN ('0', '1')
            WHEN 'int' THEN {parse_integer("cell", "int")} IS NULL
            WHEN 'bigint' THEN {parse_integer("cell", "bigint")} IS NULL
            WHEN 'number' THEN {_parse_number("cell")} IS NULL
            WHEN 'price' THEN {_parse_price("cell")} IS NULL
            WHEN 'date' THEN {_parse_date("cell")} IS NULL
            WHEN 'time' THEN {_parse_time_seconds("cell")} IS NULL END) AS mistyped
        FROM cells GROUP BY feed_id, file_name, line_no, ragged),
    expected AS (SELECT DISTINCT feed_id, unnest({list(FEED_FILES)}) AS file_name FROM feed_files),
    counted AS (
        SELECT feed_id, file_name, bool_or(f.delivered_at IS NOT NULL) AS delivered, count(line_no) AS n_lines,
               count(*) FILTER (ragged) AS n_ragged, count(*) FILTER (mistyped) AS n_mistyped,
               n_lines - n_ragged - n_mistyped AS n_loaded
        FROM expected LEFT JOIN feed_files f USING (feed_id, file_name) LEFT JOIN verdicts USING (feed_id, file_name)
        GROUP BY feed_id, file_name)
    SELECT *, count(*) FILTER (delivered AND file_name IN ('trips.txt', 'routes.txt', 'stops.txt', 'stop_times.txt'))
              OVER (PARTITION BY feed_id) = 4 AS trainable
    FROM counted"""

TRIPS_UPSERT = f"""
    WITH {LINES_CTE},
    delivered AS (
        SELECT trip_id, route_id, service_id, {parse_integer("r.shape_id", "bigint")} AS shape_id
        FROM {records("trips.txt", "trip_id", "route_id", "service_id", "shape_id")} r
        WHERE trip_id IS NOT NULL AND (r.shape_id IS NULL OR {parse_integer("r.shape_id", "bigint")} IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY delivered_at DESC, feed_id DESC, line_no DESC) = 1),
    earlier AS (SELECT DISTINCT * FROM trips)
    SELECT d.*, CASE WHEN s.trip_id IS NULL THEN 'inserted'
                     WHEN d.route_id IS DISTINCT FROM s.route_id OR d.service_id IS DISTINCT FROM s.service_id
                          OR d.shape_id IS DISTINCT FROM s.shape_id THEN 'updated'
                     ELSE 'unchanged' END AS action
    FROM delivered d LEFT JOIN earlier s ON d.trip_id = s.trip_id
    UNION ALL SELECT *, 'kept' FROM earlier ANTI JOIN delivered USING (trip_id)"""

FEED_DUPLICATE_KEYS = f"""
    WITH {LINES_CTE},
    keyed AS (
        SELECT *, CASE file_name
            WHEN 'agency.txt' THEN {_extract_field("'agency_id'")}
            WHEN 'calendar.txt' THEN {_extract_field("'service_id'")}
            WHEN 'fare_attributes.txt' THEN {_extract_field("'fare_id'")}
            WHEN 'routes.txt' THEN {_extract_field("'route_id'")}
            WHEN 'stops.txt' THEN {_extract_field("'stop_id'")}
            WHEN 'trips.txt' THEN {_extract_field("'trip_id'")}
            WHEN 'stop_times.txt' THEN {_extract_field("'trip_id'")} || ',' || {_extract_field("'stop_sequence'")} END AS key_value
        FROM lines WHERE NOT ragged)
    SELECT feed_id, file_name, key_value, count(*) AS n_records, count(DISTINCT line) AS n_variants
    FROM keyed WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

FEED_NULL_RATES = f"""
    WITH {LINES_CTE}, {_KNOWN_COLUMNS_CTE}
    SELECT feed_id, file_name, column_name, bool_or(list_contains(header, column_name)) AS in_header,
           count(*) AS n_records, count(*) - count({_extract_field("column_name")}) AS n_null, n_null / n_records AS null_rate
    FROM lines JOIN known USING (file_name) WHERE NOT ragged GROUP BY feed_id, file_name, column_name"""

FEED_ORPHAN_REFERENCES = f"""
    WITH {LINES_CTE},
    links(file_name, column_name, target) AS (VALUES
        ('trips.txt', 'route_id', 'routes.txt'), ('trips.txt', 'service_id', 'calendar.txt'),
        ('routes.txt', 'agency_id', 'agency.txt'), ('fare_rules.txt', 'route_id', 'routes.txt'),
        ('fare_rules.txt', 'fare_id', 'fare_attributes.txt'), ('stop_times.txt', 'trip_id', 'trips.txt'),
        ('stop_times.txt', 'stop_id', 'stops.txt')),
    used AS (SELECT *, {_extract_field("column_name")} AS id FROM lines JOIN links USING (file_name) WHERE NOT ragged),
    defined AS (
        SELECT feed_id, column_name, {_extract_field("column_name")} AS id
        FROM lines JOIN links ON lines.file_name = target WHERE NOT ragged)
    SELECT feed_id, file_name, column_name, id AS missing_value, count(*) AS n_records
    FROM used ANTI JOIN defined USING (feed_id, column_name, id) WHERE id IS NOT NULL GROUP BY ALL"""

ROUTE_FARES = f"""
    WITH {LINES_CTE},
    rules AS (SELECT * FROM {records("fare_rules.txt", "route_id", "fare_id")} WHERE fare_id IS NOT NULL)
    SELECT DISTINCT feed_id, route_id, fare_id, {_parse_price("f.price")} AS price, currency_type
    FROM {records("routes.txt", "route_id")} r LEFT JOIN rules USING (feed_id, route_id)
    LEFT JOIN {_select_latest_records("fare_attributes.txt", "fare_id", "price", "currency_type")} f USING (feed_id, fare_id)
    WHERE route_id IS NOT NULL"""

AGENCY_ROUTE_DIRECTORY = f"""
    WITH {LINES_CTE}
    SELECT feed_id, agency_id, route_id, agency_name, route_long_name,
           CASE WHEN r.line_no IS NULL THEN 'no_routes' WHEN a.line_no IS NULL THEN 'no_agency'
                ELSE 'matched' END AS link
    FROM {_select_latest_records("routes.txt", "route_id", "agency_id", "route_long_name")} r
    FULL JOIN {_select_latest_records("agency.txt", "agency_id", "agency_name")} a USING (feed_id, agency_id)"""

_SERVICE_DAYS_CTE = f"""
    days AS (
        SELECT feed_id, service_id, [{", ".join(WEEKDAYS)}] AS flags,
               unnest(generate_series({_parse_date("start_date")}, {_parse_date("end_date")}, INTERVAL 1 DAY))::date AS service_date
        FROM {_select_latest_records("calendar.txt", "service_id", *WEEKDAYS, "start_date", "end_date")}),
    service_days AS (SELECT feed_id, service_id, service_date FROM days WHERE flags[isodow(service_date)] = '1')"""

SERVICE_DATES = f"WITH {LINES_CTE}, {_SERVICE_DAYS_CTE} SELECT * FROM service_days"

SCHEDULED_TRIPS_PER_DAY = f"""
    WITH {LINES_CTE}, {_SERVICE_DAYS_CTE}
    SELECT feed_id, service_date, count(*) AS n_trips, count(DISTINCT route_id) AS n_routes,
           count(DISTINCT service_id) AS n_services
    FROM {_select_latest_records("trips.txt", "trip_id", "route_id", "service_id")} JOIN service_days USING (feed_id, service_id)
    GROUP BY ALL"""

SCHEDULED_TRIP_FEATURES = f"""
    WITH {LINES_CTE},
    calls AS (
        SELECT *, {parse_integer("stop_sequence", "int")} AS nth
        FROM {records("stop_times.txt", "trip_id", "stop_id", "stop_sequence", "arrival_time", "departure_time")}
        WHERE trip_id IS NOT NULL AND nth IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY feed_id, trip_id, nth ORDER BY line_no DESC) = 1),
    places AS (
        SELECT feed_id, stop_id, radians({_parse_number("stop_lat")}) AS lat, radians({_parse_number("stop_lon")}) AS lon
        FROM {_select_latest_records("stops.txt", "stop_id", "stop_lat", "stop_lon")}),
    legs AS (
        SELECT *, 2 * 6371 * asin(sqrt(sin((lat - lag(lat) OVER w) / 2) ** 2
                  + cos(lat) * cos(lag(lat) OVER w) * sin((lon - lag(lon) OVER w) / 2) ** 2)) AS km
        FROM calls LEFT JOIN places USING (feed_id, stop_id) WINDOW w AS (PARTITION BY feed_id, trip_id ORDER BY nth))
    SELECT feed_id, trip_id, count(*) AS n_stops,
           if(n_stops > 1, (last({_parse_time_seconds("arrival_time")} ORDER BY nth)
                            - first({_parse_time_seconds("departure_time")} ORDER BY nth)) / 60, NULL) AS duration_minutes,
           if(count(km) = n_stops - 1, sum(km), NULL) AS distance_km,
           if(duration_minutes > 0, 60 * distance_km / duration_minutes, NULL) AS speed_kmh
    FROM legs GROUP BY feed_id, trip_id"""

TRIPS_WITH_ROUTES = """
    SELECT t.*, r.* EXCLUDE (route_id), r.route_id IS NOT NULL AS route_found
    FROM trips t LEFT JOIN routes r ON t.route_id = r.route_id"""

AGENCY_TRIP_ROLLUP = """
    SELECT CASE grouping(agency_id, route_type) WHEN 0 THEN 'type' WHEN 1 THEN 'agency' ELSE 'total' END AS level,
           agency_id, route_type, count(DISTINCT trip_id) AS n_trips, count(DISTINCT r.route_id) AS n_routes
    FROM trips t LEFT JOIN routes r ON t.route_id = r.route_id GROUP BY ROLLUP (agency_id, route_type)"""

ROUTE_ENDPOINTS = """
    WITH cut AS (
        SELECT *, nullif(strpos(route_long_name, ' to '), 0) AS gap,
               nullif(regexp_extract(route_id, '[A-Z]$'), '') AS direction
        FROM routes)
    SELECT route_id, if(direction IS NULL, route_id, route_id[:-2]) AS line_id, direction,
           nullif(trim(left(route_long_name, gap - 1), ' '), '') AS origin,
           nullif(trim(substr(route_long_name, gap + 4), ' '), '') AS destination
    FROM cut"""

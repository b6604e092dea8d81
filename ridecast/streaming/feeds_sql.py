"""DuckDB SQL equivalent of the feed stream's final routes table."""

from ridecast.plans.feeds_sql import LINES_CTE, records, parse_integer

FEED_ARRIVAL_STREAM = f"""
    WITH {LINES_CTE},
    typed AS (
        SELECT *, {parse_integer("agency_id", "bigint")} AS agency, {parse_integer("route_type", "int")} AS vehicle
        FROM {records("routes.txt", "route_id", "route_short_name", "agency_id", "route_long_name", "route_type")}),
    delivered AS (
        SELECT route_id, route_short_name, agency AS agency_id, route_long_name, vehicle AS route_type, feed_id
        FROM typed t
        WHERE route_id IS NOT NULL AND (t.agency_id IS NULL) = (agency IS NULL)
              AND (t.route_type IS NULL) = (vehicle IS NULL)
        QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY delivered_at DESC, feed_id DESC, line_no DESC) = 1)
    SELECT * FROM delivered UNION ALL SELECT *, NULL FROM routes ANTI JOIN delivered USING (route_id)"""

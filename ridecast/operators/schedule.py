"""Fares, agencies, service dates and trip measurements derived from GTFS feeds.

Feeds are processed independently, and duplicate keys in a file resolve to the last record. Joins and windows
are keyed by route, trip, stop or service within a feed, so one large feed is distributed across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    count,
    date_from_unix_date,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    radians,
    row_number,
    sequence,
    sin,
    sqrt,
    unix_date,
    when,
)

from ridecast.functions.columns import first_matching_label, stack_rows
from ridecast.skew.groups import last_per_key
from ridecast.skew.sizing import materialize_if_large, get_shuffle_partitions
from ridecast.sources.feeds import WEEKDAYS, parse_feed_records

EARTH_RADIUS_KM = 6371
# Long service periods are distributed across tasks in chunks of this many days (520 weeks).
_DAYS_PER_CHUNK = 3640


def _filter_feed_files(feed_files: DataFrame, *file_names: str) -> DataFrame:
    """Filter to the named small files, materializing if needed so that each read doesn't rescan the large files."""
    return materialize_if_large(feed_files.filter(col("file_name").isin(*file_names)))


def _get_latest_records(
    feed_files: DataFrame,
    file_name: str,
    key: str,
    as_text: Sequence[str] = (),
    typed: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate a file's records, keeping the last one for each non-null key in each feed."""
    records = parse_feed_records(feed_files, file_name, [key, *as_text], typed).dropna(
        subset=key
    )
    return last_per_key(records, ["feed_id", key], ["line_no"]).drop("line_no")


def _get_distinct_values(
    feed_files: DataFrame, file_name: str, *columns: str
) -> DataFrame:
    """Return each feed's distinct combinations of the given columns, excluding rows with nulls."""
    return (
        parse_feed_records(feed_files, file_name, columns)
        .drop("line_no")
        .dropna()
        .distinct()
    )


def join_route_fares(feed_files: DataFrame) -> DataFrame:
    """Left join routes to their fares and prices. A route without fares appears once."""
    filtered_files = _filter_feed_files(
        feed_files, "routes.txt", "fare_rules.txt", "fare_attributes.txt"
    )
    rules = _get_distinct_values(
        filtered_files, "fare_rules.txt", "route_id", "fare_id"
    )
    fares = _get_latest_records(
        filtered_files,
        "fare_attributes.txt",
        "fare_id",
        as_text=["currency_type"],
        typed=["price"],
    )
    return (
        _get_distinct_values(filtered_files, "routes.txt", "route_id")
        .join(rules, ["feed_id", "route_id"], "left")
        .join(fares, ["feed_id", "fare_id"], "left")
        .select("feed_id", "route_id", "fare_id", "price", "currency_type")
    )


def build_agency_directory(feed_files: DataFrame) -> DataFrame:
    """Full outer join routes and agencies. ``link`` is matched, no_agency, or no_routes for an unmatched agency."""
    filtered_files = _filter_feed_files(feed_files, "routes.txt", "agency.txt")
    routes = _get_latest_records(
        filtered_files, "routes.txt", "route_id", ["agency_id", "route_long_name"]
    )
    agencies = _get_latest_records(
        filtered_files, "agency.txt", "agency_id", ["agency_name"]
    ).withColumn("is_listed", lit(True))
    match_status = first_matching_label(
        {"no_routes": isnull("route_id"), "matched": col("is_listed")}
    ).otherwise("no_agency")
    return routes.join(agencies, ["feed_id", "agency_id"], "full").select(
        "feed_id",
        "agency_id",
        "route_id",
        "agency_name",
        "route_long_name",
        match_status.alias("link"),
    )


def _build_weekly_series(feed_files: DataFrame) -> DataFrame:
    """Return one row per service and active weekday, with its first and last dates as days since the Unix epoch."""
    services = _get_latest_records(
        feed_files,
        "calendar.txt",
        "service_id",
        typed=[*WEEKDAYS, "start_date", "end_date"],
    )
    weekday = col("weekday")
    first_day = unix_date("start_date") + pmod(weekday - F.weekday("start_date"), 7)
    last_day = unix_date("end_date") - pmod(F.weekday("end_date") - weekday, 7)
    return (
        services.select("*", posexplode(array(*WEEKDAYS)).alias("weekday", "runs"))
        .filter("runs")
        .select(
            "feed_id",
            "service_id",
            weekday,
            first_day.alias("first_day"),
            last_day.alias("last_day"),
        )
        .filter("first_day <= last_day")
    )


def _explode_service_dates(series: DataFrame) -> DataFrame:
    """Explode each row into one ``service_date`` per week from ``first_day`` to ``last_day``.

    A few rows can expand to millions of dates, so they are chunked and repartitioned across all tasks first.
    """
    chunks = series.withColumn(
        "start", explode(sequence("first_day", "last_day", lit(_DAYS_PER_CHUNK)))
    )
    chunk_end = least(col("start") + (_DAYS_PER_CHUNK - 7), "last_day")
    return (
        chunks.repartition(get_shuffle_partitions(series.sparkSession), *chunks.columns)
        .withColumn("day", explode(sequence("start", chunk_end, lit(7))))
        .withColumn("service_date", date_from_unix_date("day"))
    )


def get_service_dates(feed_files: DataFrame) -> DataFrame:
    """Return every date on which each service runs."""
    return _explode_service_dates(_build_weekly_series(feed_files)).select(
        "feed_id", "service_id", "service_date"
    )


def count_trips_per_day(feed_files: DataFrame) -> DataFrame:
    """Count each feed's trips, routes and services on every date with at least one trip.

    A weekday's counts change only when a service starts or ends. They are computed as running sums of those
    deltas and exploded to dates last, which avoids a fan-out of trips and routes by date.
    """
    filtered_files = _filter_feed_files(feed_files, "trips.txt", "calendar.txt")
    count_columns = ("n_trips", "n_routes", "n_services")
    weekday_window = Window.partitionBy("feed_id", "weekday").orderBy("day")
    periods = (
        _compute_count_deltas(filtered_files)
        .groupBy("feed_id", "weekday", "day")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .select(
            "feed_id",
            col("day").alias("first_day"),
            (lead("day").over(weekday_window) - 7).alias("last_day"),
            *[F.sum(name).over(weekday_window).alias(name) for name in count_columns],
        )
        .filter("n_trips > 0")
    )
    return _explode_service_dates(periods).select(
        "feed_id", "service_date", *count_columns
    )


def _compute_count_deltas(feed_files: DataFrame) -> DataFrame:
    """Compute count deltas per feed, weekday and route on the days when services start or stop running."""
    trips = _get_latest_records(
        feed_files, "trips.txt", "trip_id", ["route_id", "service_id"]
    )
    # Attribute each service to its first route only, to avoid double counting.
    is_first_route = (
        row_number().over(
            Window.partitionBy("feed_id", "service_id").orderBy("route_id")
        )
        == 1
    )
    boundary_events = stack_rows(
        "sign", {1: {"day": col("first_day")}, -1: {"day": col("last_day") + 7}}
    )
    active_trips = F.sum("n_trips").over(
        Window.partitionBy("feed_id", "weekday", "route_id").orderBy("day")
    )
    route_delta = (active_trips > 0).cast("int") - (
        active_trips - col("n_trips") > 0
    ).cast("int")
    return (
        trips.groupBy("feed_id", "service_id", "route_id")
        .agg(count("*").alias("n_trips"))
        .withColumn("n_services", is_first_route.cast("int"))
        .join(_build_weekly_series(feed_files), ["feed_id", "service_id"])
        .select("*", boundary_events)
        .groupBy("feed_id", "weekday", "route_id", "day")
        .agg(
            *[
                F.sum(col("sign") * col(name)).alias(name)
                for name in ("n_trips", "n_services")
            ]
        )
        .withColumn("n_routes", when(isnotnull("route_id"), route_delta).otherwise(0))
    )


def compute_trip_measurements(feed_files: DataFrame) -> DataFrame:
    """Compute each trip's scheduled duration, great-circle distance along its stops, and average speed."""
    stops = _get_latest_records(
        feed_files, "stops.txt", "stop_id", typed=["stop_lat", "stop_lon"]
    ).dropna()
    stop_times = parse_feed_records(
        feed_files,
        "stop_times.txt",
        ["trip_id", "stop_id"],
        typed=["stop_sequence", "arrival_time", "departure_time"],
    ).dropna(subset=["trip_id", "stop_sequence"])

    trip_window = Window.partitionBy("feed_id", "trip_id").orderBy(
        "stop_sequence", "line_no"
    )
    coords = [col("stop_lat"), col("stop_lon")]
    leg_km = _great_circle_km(
        *[lag(coord).over(trip_window) for coord in coords], *coords
    )
    duration_seconds = max_by("arrival_time", "stop_sequence") - min_by(
        "departure_time", "stop_sequence"
    )
    n_stops = count("*")
    duration_minutes = col("duration_minutes")
    return (
        stop_times.join(stops, ["feed_id", "stop_id"], "left")
        .withColumn(
            "is_overridden",
            col("stop_sequence").eqNullSafe(lead("stop_sequence").over(trip_window)),
        )
        .filter("NOT is_overridden")
        .withColumn("leg_km", leg_km)
        .groupBy("feed_id", "trip_id")
        .agg(
            n_stops.alias("n_stops"),
            when(n_stops > 1, duration_seconds / 60).alias("duration_minutes"),
            when(count("leg_km") == n_stops - 1, F.sum("leg_km")).alias("distance_km"),
        )
        .withColumn(
            "speed_kmh",
            when(duration_minutes > 0, 60 * col("distance_km") / duration_minutes),
        )
    )


def _great_circle_km(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Return the haversine distance between two points given in degrees, or null if any coordinate is null."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(from_lat)) * cos(radians(to_lat))
    hav_angle = F.abs(
        haversine(to_lat - from_lat) + cos_lat_product * haversine(to_lon - from_lon)
    )
    # Floating-point rounding can push the haversine of the central angle slightly outside [0, 1].
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )

"""Route lookups and trip aggregations. Route IDs are always matched exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    trim,
    when,
)

from ridecast.functions.columns import first_matching_label
from ridecast.skew.joins import join_lookup
from ridecast.sources.tables import create_local_dataframe

_TERMINI_SEPARATOR = " to "


def with_route(df: DataFrame, routes: DataFrame, *route_cols: str) -> DataFrame:
    """Left join the given route columns and add a ``route_found`` flag. Unmatched rows are kept."""
    lookup = routes.select("route_id", *route_cols, lit(True).alias("route_found"))
    return join_lookup(df, lookup, ["route_id"]).select(
        *df.columns, *route_cols, isnotnull("route_found").alias("route_found")
    )


def with_trip_counts(routes: DataFrame, trips: DataFrame) -> DataFrame:
    """Add each route's trip count as ``n_trips``."""
    counts = trips.groupBy("route_id").agg(count("*").alias("n_trips"))
    return routes.join(counts, "route_id", "left").fillna(0, ["n_trips"])


def count_trips_by_agency(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Roll up trip and served route counts by agency and route type. ``level`` identifies the aggregation level."""
    per_route = (
        trips.select("trip_id", "route_id")
        .distinct()
        .groupBy("route_id")
        .agg(count("*").alias("n_trips"))
    )
    sums = [F.sum(name).alias(name) for name in ("n_trips", "n_routes")]
    level = first_matching_label(
        {"total": grouping("agency_id") == 1, "agency": grouping("route_type") == 1}
    )
    rolled_up = (
        per_route.join(routes.withColumn("n_routes", lit(1)), "route_id", "left")
        .fillna(0, ["n_routes"])
        .rollup("agency_id", "route_type")
        .agg(level.otherwise("type").alias("level"), *sums)
    )
    # A rollup of empty input returns no rows, so add a zero row to guarantee a grand total.
    zero_row = {"level": "total", "n_trips": 0, "n_routes": 0}
    default_total = create_local_dataframe(
        trips.sparkSession, [zero_row], rolled_up.schema
    )
    return (
        rolled_up.union(default_total)
        .groupBy("level", "agency_id", "route_type")
        .agg(*sums)
    )


def parse_route_endpoints(routes: DataFrame) -> DataFrame:
    """Parse origin and destination from names like "A to B", and direction from the route ID's trailing letter."""
    name = col("route_long_name")
    endpoints = when(
        name.contains(_TERMINI_SEPARATOR), split(name, _TERMINI_SEPARATOR, 2)
    )
    empty = lit("")
    return routes.select(
        "route_id",
        regexp_replace("route_id", r"[A-Z]\z", "").alias("line_id"),
        nullif(regexp_extract("route_id", r"[A-Z]\z", 0), empty).alias("direction"),
        nullif(trim(endpoints[0]), empty).alias("origin"),
        nullif(trim(endpoints[1]), empty).alias("destination"),
    )

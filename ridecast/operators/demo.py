"""Synthetic measurements for scheduled trips, used to test the training pipeline before real ride data exists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from ridecast.functions.draws import normal, poisson
from ridecast.functions.numbers import clip
from ridecast.operators.encoding import fit_ordinal_encoding, apply_encodings
from ridecast.operators.rides import PLAUSIBLE_RANGES
from ridecast.operators.routes import with_route
from ridecast.operators.splits import with_exact_split
from ridecast.settings import SplitSettings

DEMO_MEASUREMENTS = ("distance_km", "passenger_count", "speed_kmh")
DEMO_LABEL = "trip_duration_minutes"

# Duration (minutes) and distance (kilometres) are normally distributed; passenger count is Poisson distributed.
_DURATION_DISTRIBUTION = {"mean": 30.0, "deviation": 10.0}
_DISTANCE_DISTRIBUTION = {"mean": 15.0, "deviation": 8.0}
_MEAN_PASSENGERS = 20.0


def with_synthetic_measurements(trips: DataFrame, seed: int) -> DataFrame:
    """Add a random duration, distance and passenger count, deterministic for a given seed and ``trip_id``.

    Speed is derived from distance and duration, so it leaks the label: a good score on this data
    only shows that the pipeline works.
    """
    min_passengers, max_passengers = PLAUSIBLE_RANGES["passenger_count"]
    random_columns = {
        "_duration": normal("trip_id", f"{seed}:duration", **_DURATION_DISTRIBUTION),
        "_distance": normal("trip_id", f"{seed}:distance", **_DISTANCE_DISTRIBUTION),
        "_passengers": poisson(
            "trip_id", f"{seed}:passengers", _MEAN_PASSENGERS, max_passengers
        ),
    }
    return (
        trips.withColumns(random_columns)
        .select(
            *trips.columns,
            clip(col("_duration"), *PLAUSIBLE_RANGES["travel_time"]).alias(DEMO_LABEL),
            clip(col("_distance"), *PLAUSIBLE_RANGES["distance"]).alias("distance_km"),
            greatest("_passengers", lit(min_passengers)).alias("passenger_count"),
        )
        .withColumn("speed_kmh", 60 * col("distance_km") / col(DEMO_LABEL))
    )


def encode_demo_trips(trips: DataFrame, routes: DataFrame, seed: int) -> DataFrame:
    """Return distinct trips with synthetic measurements and an ordinal-encoded route type.

    The encoding is fitted only on routes that the trips reference.
    """
    referenced_routes = routes.join(
        trips.select("route_id").distinct(), "route_id", "left_semi"
    )
    enriched = with_route(trips.select("trip_id", "route_id"), routes, "route_type")
    encoded = apply_encodings(
        enriched,
        fit_ordinal_encoding(referenced_routes, ["route_type"]),
        {"route_type": "route_type_code"},
    )
    return with_synthetic_measurements(
        encoded.select(
            "trip_id", "route_id", col("route_type_code").cast("int")
        ).distinct(),
        seed,
    )


def split_demo_trips(
    trips: DataFrame, routes: DataFrame, settings: SplitSettings, seed: int
) -> DataFrame:
    """Return distinct trips with synthetic measurements, ``route_type`` and ``split``. Split sizes are exact."""
    enriched = (
        with_route(trips.select("trip_id", "route_id"), routes, "route_type")
        .drop("route_found")
        .distinct()
    )
    return with_synthetic_measurements(
        with_exact_split(enriched, "trip_id", settings), seed
    )

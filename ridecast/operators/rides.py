"""Validate observed rides, prepare them for training and report data quality issues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    isnotnull,
    isnull,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from ridecast.functions.columns import first_matching_label, stack_rows
from ridecast.functions.metrics import has_multiple_values
from ridecast.functions.numbers import clip, finite_or_null, is_finite
from ridecast.functions.times import weekday_and_hour
from ridecast.operators.encoding import apply_encodings
from ridecast.operators.routes import with_route
from ridecast.operators.splits import with_stable_split
from ridecast.settings import SplitSettings

MEASUREMENTS = ("distance", "speed", "passenger_count")
CATEGORIES = ("route_id", "stop_id", "direction_id")
LABEL = "travel_time"
# Input features, in the order a served network expects them.
NETWORK_INPUTS = (*MEASUREMENTS, "day_of_week")

# Units are kilometres, passengers and minutes, respectively.
PLAUSIBLE_RANGES = {
    "distance": (1.0, 50.0),
    "passenger_count": (1, 100),
    "travel_time": (5.0, 60.0),
}


def get_valid_rides(
    records: DataFrame, settings: SplitSettings, *extra_cols: str
) -> DataFrame:
    """Return deduplicated rides with finite measurements and label, including ``extra_cols`` and ``split``."""
    rides = records.filter(is_finite(*MEASUREMENTS, LABEL)).select(
        "record_id", *MEASUREMENTS, LABEL, *extra_cols
    )
    return with_stable_split(rides.distinct(), "record_id", settings).drop("bucket")


def get_rides_with_route_type(
    records: DataFrame, routes: DataFrame, settings: SplitSettings, *extra_cols: str
) -> DataFrame:
    """Return valid rides with their ``route_type``, which is null if the route is unknown."""
    projected = records.select(
        "record_id", "route_id", *MEASUREMENTS, LABEL, *extra_cols
    )
    return get_valid_rides(
        with_route(projected, routes, "route_type"), settings, "route_type", *extra_cols
    )


def get_rides_with_weekday(records: DataFrame, settings: SplitSettings) -> DataFrame:
    """Return valid rides that also have a ``day_of_week``, and therefore every input a served network needs."""
    timestamped = records.filter("observed_at IS NOT NULL").withColumns(
        weekday_and_hour("observed_at")
    )
    return get_valid_rides(timestamped, settings, "day_of_week")


def get_rejected_rides(records: DataFrame) -> DataFrame:
    """Return deduplicated invalid rides with a ``reason``. missing_feature takes precedence over missing_label."""
    return (
        records.withColumn("reason", _rejection_reason())
        .filter("reason IS NOT NULL")
        .distinct()
    )


def validate_rides(
    records: DataFrame, routes: DataFrame, settings: SplitSettings
) -> DataFrame:
    """Deduplicate rides and add ``route_type``, ``split`` and a rejection ``reason`` (null for valid rides)."""
    rides = with_route(records, routes, "route_type").distinct()
    return with_stable_split(rides, "record_id", settings).withColumn(
        "reason", _rejection_reason()
    )


def _rejection_reason() -> Column:
    return first_matching_label(
        {
            "missing_feature": ~is_finite(*MEASUREMENTS),
            "missing_label": ~is_finite(LABEL),
        }
    )


def build_validation_report(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Return one row per data quality check. ``repeated_row`` covers all rows; the rest use deduplicated rides."""

    def is_out_of_range(name: str) -> Column:
        return is_finite(name) & ~col(name).between(*PLAUSIBLE_RANGES[name])

    failure_conditions = {
        "missing_route": isnull("route_id"),
        "unknown_route": isnotnull("route_id") & ~col("route_found"),
        "missing_time": isnull("observed_at"),
        "missing_feature": ~is_finite(*MEASUREMENTS),
        "missing_label": ~is_finite(LABEL),
        "distance_range": is_out_of_range("distance"),
        "passenger_range": is_out_of_range("passenger_count"),
        "duration_range": is_out_of_range(LABEL),
    }
    n_rides = count("*")
    n_rows = coalesce(F.sum("n_copies"), lit(0))
    checks = {"repeated_row": {"n_checked": n_rows, "n_failed": n_rows - n_rides}}
    checks |= {
        name: {"n_checked": n_rides, "n_failed": count_if(name)}
        for name in failure_conditions
    }
    return (
        with_route(records.drop("stop_id", "direction_id"), routes)
        .withColumns(failure_conditions)
        .groupBy("record_id", *failure_conditions)
        .agg(count("*").alias("n_copies"))
        .select(stack_rows("check_name", checks))
        .withColumn("failed_share", try_divide("n_failed", "n_checked"))
    )


def clip_measurements(records: DataFrame) -> DataFrame:
    """Clip each ride's values to ``PLAUSIBLE_RANGES`` and derive its speed from the clipped values."""
    output_cols = {
        "distance": "distance_km",
        "passenger_count": "passengers",
        LABEL: "duration_minutes",
    }
    n_clipped = sum(
        when(col(raw) != col(clipped), 1).otherwise(0)
        for raw, clipped in output_cols.items()
    )
    speed = 60 * col("distance_km") / col("duration_minutes")
    return (
        records.select("record_id", *output_cols)
        .distinct()
        .withColumns(
            {
                clipped: clip(col(raw), *PLAUSIBLE_RANGES[raw])
                for raw, clipped in output_cols.items()
            }
        )
        .select(
            "record_id",
            *output_cols.values(),
            speed.alias("speed_kmh"),
            n_clipped.alias("n_clipped")
        )
    )


def build_numeric_features(records: DataFrame, encodings: DataFrame) -> DataFrame:
    """Build deduplicated numeric features per ride: encoded IDs, finite measurements, weekday and hour."""
    encoded_cols = {
        feature: feature.replace("_id", "_encoded") for feature in CATEGORIES
    }
    time_features = weekday_and_hour("observed_at")
    return (
        apply_encodings(records.drop(LABEL), encodings, encoded_cols)
        .withColumns(
            {name: finite_or_null(name).cast("double") for name in MEASUREMENTS}
            | time_features
        )
        .select("record_id", *encoded_cols.values(), *MEASUREMENTS, *time_features)
        .distinct()
    )


def detect_target_leakage(rides: DataFrame, threshold: float) -> DataFrame:
    """Correlate each measurement and derived ratio with the label to flag target leakage.

    A speed derived from travel time may not look like a leak on its own, but distance / speed recovers the label.
    """
    derived_speed = try_divide(60 * col("distance"), LABEL)
    candidates = {name: col(name) for name in MEASUREMENTS} | {
        "distance_over_speed": try_divide("distance", "speed"),
        "derived_speed": derived_speed,
        "distance_over_derived_speed": try_divide("distance", derived_speed),
    }
    agg_exprs = {
        name: {"n": count("*"), "correlation": _safe_corr(value, col(LABEL))}
        for name, value in candidates.items()
    }
    return (
        rides.filter(least("distance", "speed", LABEL) > 0)
        .select(stack_rows("candidate", agg_exprs))
        .withColumn(
            "leaks", is_finite("correlation") & (F.abs("correlation") >= threshold)
        )
    )


def _safe_corr(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null if either column is constant (built-in ``corr`` would divide by zero)."""
    std_product = stddev_pop(x) * stddev_pop(y)
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), std_product),
    )

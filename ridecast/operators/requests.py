"""Validate prediction request payloads and extract model inputs from them."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    coalesce,
    count,
    isnotnull,
    isnull,
    map_filter,
    map_keys,
    map_values,
    try_divide,
)

from ridecast.functions.columns import (
    all_of,
    evaluate_once,
    first_matching_label,
    first_match,
    stack_rows,
)
from ridecast.functions.numbers import (
    all_finite_json_numbers,
    finite_or_null,
    is_finite_json_number,
    json_number,
)
from ridecast.functions.times import parse_iso_time, weekday_and_hour
from ridecast.operators.rides import MEASUREMENTS
from ridecast.operators.scaling import fit_scaler

# HTTP status codes returned by the service.
OK = 200
BAD_REQUEST = 400
UNPROCESSABLE = 422
SERVER_ERROR = 500

REQUIRED_FIELDS = ("route_id", "stop_id", "request_time", "features")
# Features the service accepts as a network's fourth input, in priority order.
TIME_FEATURES = ("day_of_week", "hour_of_day")
# Candidate features for the last input of a model with four unnamed inputs, in priority order.
FOURTH_INPUT_CANDIDATES = (
    "hour",
    "day_of_week",
    "route_encoded",
    "stop_encoded",
    "hour_of_day",
)


class _ValidationRule(NamedTuple):
    problem: str
    status: int
    fails: Column
    field: Column


def with_validation_status(requests: DataFrame) -> DataFrame:
    """Add each request's HTTP ``status``, first validation error (``problem``) and offending ``field``.

    Rules are checked in order: missing field (422), non-numeric feature (422), missing feature (400).
    ``problem`` is null for valid requests. ``requests`` may be a streaming DataFrame.
    """
    features = F.col("features")
    problem = F.col("problem")
    missing_field = first_matching_label(
        {name: isnull(name) for name in REQUIRED_FIELDS}
    )
    non_numeric = map_filter(features, lambda _, value: ~is_finite_json_number(value))
    missing_feature = first_matching_label(
        {name: features[name].isNull() for name in MEASUREMENTS}
        | {
            " or ".join(TIME_FEATURES): all_of(
                features[name].isNull() for name in TIME_FEATURES
            )
        }
    )
    rules = [
        _ValidationRule(
            "missing_field", UNPROCESSABLE, missing_field.isNotNull(), missing_field
        ),
        _ValidationRule(
            "not_numeric",
            UNPROCESSABLE,
            ~all_finite_json_numbers(map_values(features)),
            _min_map_key(non_numeric),
        ),
        _ValidationRule(
            "missing_feature", BAD_REQUEST, missing_feature.isNotNull(), missing_feature
        ),
    ]
    return requests.withColumn(
        "problem", first_matching_label({rule.problem: rule.fails for rule in rules})
    ).select(
        *requests.columns,
        first_match((problem == rule.problem, rule.status) for rule in rules)
        .otherwise(OK)
        .alias("status"),
        problem,
        first_match((problem == rule.problem, rule.field) for rule in rules).alias(
            "field"
        ),
    )


def _min_map_key(map_col: Column) -> Column:
    return array_min(map_keys(map_col))


def with_network_inputs(requests: DataFrame) -> DataFrame:
    """Add the four input columns of a served network. Their values are only meaningful for valid requests."""
    features = F.col("features")
    raw_inputs = {name: features[name] for name in MEASUREMENTS}
    raw_inputs["day_of_week"] = coalesce(*[features[name] for name in TIME_FEATURES])
    return requests.withColumns(
        {name: value.try_cast("double") for name, value in raw_inputs.items()}
    )


def parse_departure_times(requests: DataFrame) -> DataFrame:
    """Parse each request's departure time into a UTC timestamp, weekday and hour, or nulls if it isn't ISO 8601."""
    return (
        requests.select(
            "request_id", parse_iso_time(F.col("request_time")).alias("departure_at")
        )
        .distinct()
        .select(
            "request_id", isnotnull("departure_at").alias("readable"), "departure_at"
        )
        .withColumns(weekday_and_hour("departure_at"))
    )


def _extract_numeric_features(
    requests: DataFrame, keep_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols`` plus one column per feature, which is null unless the value is a finite JSON number."""
    raw = requests.select(
        *keep_cols, *[F.col("features")[name].alias(name) for name in features]
    )
    parsed = raw.select(
        *keep_cols,
        evaluate_once(**{name: json_number(F.col(name)) for name in features}),
    )
    return parsed.withColumns({name: finite_or_null(name) for name in features})


def build_input_vectors(requests: DataFrame) -> DataFrame:
    """Build double, float and truncated integer input vectors for requests that provide all four inputs."""
    inputs = [F.col(name) for name in (*MEASUREMENTS, "fourth")]
    vectors = [
        array(*[col.try_cast(dtype) for col in inputs]).alias(f"as_{dtype}")
        for dtype in ("double", "float", "int")
    ]
    return (
        _extract_numeric_features(
            requests, ["request_id"], [*MEASUREMENTS, *FOURTH_INPUT_CANDIDATES]
        )
        .select(
            "request_id",
            *MEASUREMENTS,
            coalesce(*FOURTH_INPUT_CANDIDATES).alias("fourth"),
            first_matching_label(
                {name: isnotnull(name) for name in FOURTH_INPUT_CANDIDATES}
            ).alias("fourth_feature"),
        )
        .dropna()
        .distinct()
        .select("request_id", "fourth_feature", *vectors)
    )


def compute_feature_drift(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the daily serving mean's shift from the training mean per model and feature, in training std devs."""
    training_stats = fit_scaler(
        records.select("record_id", *MEASUREMENTS).distinct(), MEASUREMENTS
    ).drop("n")
    requests_with_date = requests.withColumn(
        "request_date", F.col("received_at").cast("date")
    )
    agg_exprs = {
        name: {"n": count(name), "serving_mean": avg(name)} for name in MEASUREMENTS
    }
    return (
        _extract_numeric_features(
            requests_with_date,
            ["request_id", "model_name", "request_date"],
            MEASUREMENTS,
        )
        .distinct()
        .groupBy("model_name", "request_date")
        .agg(stack_rows("feature", agg_exprs))
        .filter("n > 0")
        .join(broadcast(training_stats), "feature")
        .select(
            "model_name",
            "request_date",
            "feature",
            "n",
            "serving_mean",
            F.col("mean").alias("training_mean"),
            F.col("std").alias("training_std"),
            try_divide(F.col("serving_mean") - F.col("mean"), "scale").alias("shift"),
        )
    )

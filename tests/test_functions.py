"""Tests for column expressions on boundary values and edge cases."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import array, col, lit

from ridecast.functions import metrics, numbers, significance, times
from ridecast.settings import Threshold
from ridecast.sources.tables import create_local_dataframe
from tests.support import INF, NAN


def evaluate(spark, data_type, values, expression):
    df = create_local_dataframe(
        spark, [{"x": value} for value in values], f"x {data_type}"
    )
    return [row[0] for row in df.select(expression).collect()]


def test_clip_clamps_infinities_and_returns_null_for_missing_values(spark):
    clipped = evaluate(
        spark,
        "double",
        [-INF, 0.5, 7.0, INF, NAN, None],
        numbers.clip(col("x"), 1.0, 50.0),
    )
    assert clipped == [1.0, 1.0, 7.0, 50.0, None, None]


def test_floor_as_double_floors_any_double(spark):
    assert evaluate(
        spark, "double", [-0.2, 3.0, 3.9, 1e30], numbers.floor_as_double(col("x"))
    ) == [-1, 3, 3, 1e30]


def test_json_numbers_are_parsed_strictly(spark):
    valid = {"-3": -3.0, "1.25e1": 12.5, "0": 0.0, "2E-1": 0.2}
    invalid = [
        " 7.5",
        "7.5\n",
        "12,5",
        "NaN",
        "01",
        "1.",
        ".5",
        "+1",
        "1e999",
        "9" * 400,
        "1d",
        "２４",
        "",
        None,
    ]
    input_df = create_local_dataframe(
        spark, [{"x": text} for text in [*valid, *invalid]], "x string"
    )
    parsed_df = input_df.withColumn("number", numbers.json_number(col("x"))).select(
        numbers.finite_or_null("number"),
        numbers.all_finite_json_numbers(array(lit("1"), "x")),
    )
    assert parsed_df.collect() == [(value, True) for value in valid.values()] + [
        (None, False)
    ] * len(invalid)


def test_json_number_validation_handles_empty_and_large_arrays(spark):
    arrays = [[], ["1.5"] * 100_000, ["1.5"] * 100_000 + ["x"]]
    assert evaluate(
        spark, "array<string>", arrays, numbers.all_finite_json_numbers(col("x"))
    ) == [True, True, False]


def test_log_bucket_preserves_order_across_double_range(spark):
    values = [-1e308, -1.0, -5e-324, 0.0, 5e-324, 1.0, 1.01, 1e308, INF]
    buckets = evaluate(spark, "double", values, numbers.log_bucket(col("x"), 72))
    assert buckets == sorted(set(buckets))


def test_parse_iso_time_ignores_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    equivalent = [
        "2024-03-10T02:30:00",
        "2024-03-10T02:30:00.0Z",
        "2024-03-10T20:30:00+18:00",
        "2024-03-10T02:00:00-00:30",
    ]
    invalid = [
        "2023-02-29T00:00:00Z",
        "2024-03-10T24:00:00",
        "2024-03-10T02:30:60",
        "2024-03-10T02:30:00+18:01",
        "2024-03-10T02:30:00.1234567",
        "2024-03-10T02:30:00z",
        "2024-03-10T02:30:00Z\n",
        "2024-03-10",
        "1709540100",
        None,
    ]
    parsed = evaluate(
        spark, "string", equivalent + invalid, times.parse_iso_time(col("x"))
    )
    assert parsed == [dst_gap_time] * len(equivalent) + [None] * len(invalid)


def test_epoch_millis_round_trip(spark):
    millis = [-1, 0, 1710037800999]
    timestamp = times.from_epoch_millis(col("x"))
    assert evaluate(spark, "bigint", millis, times.epoch_millis(timestamp)) == millis
    assert evaluate(
        spark, "bigint", millis[2:], times.format_compact_timestamp(timestamp)
    ) == ["20240310_023000"]


@pytest.mark.parametrize(
    ("freedom", "closed_form"),
    [
        (1, lambda t: 1 - 2 * math.atan(abs(t)) / math.pi),
        (2, lambda t: 1 - abs(t) / math.sqrt(2 + t * t)),
        (10**12, lambda t: math.erfc(abs(t) / math.sqrt(2))),
    ],
)
def test_p_values_match_closed_forms(spark, freedom, closed_form):
    t_statistics = [0.0, 1e-4, 0.3, -1.96, 5.0]
    p_values = evaluate(
        spark,
        "double",
        [*t_statistics, None],
        significance.two_sided_p_value(col("x"), lit(freedom)),
    )
    assert p_values == [
        *(pytest.approx(closed_form(t), rel=1e-6) for t in t_statistics),
        None,
    ]


def test_effect_size_labels_change_at_thresholds(spark):
    labels = evaluate(
        spark,
        "double",
        [0.19, -0.2, 0.5, -0.8, None],
        significance.effect_size_label(col("x")),
    )
    assert labels == ["negligible", "small", "medium", "large", None]


@pytest.mark.parametrize(
    ("actuals", "offset", "expected"),
    [
        ([1, 2, 3, 4, 5], 0.1, (0.1, 0.1, 137 / 30, 0.995)),
        ([0.1, 0.1, 0.1], 0.0, (0, 0, 0, 1)),
        ([0, 0], 1.0, (1, 1, None, 0)),
        ([], 0.0, (None, None, None, None)),
    ],
)
def test_regression_metrics(spark, actuals, offset, expected):
    rows = [{"actual": value, "predicted": value + offset} for value in actuals]
    scored_df = create_local_dataframe(spark, rows, "actual double, predicted double")
    result = scored_df.agg(
        metrics.mae(), metrics.rmse(), metrics.mape(), metrics.r2()
    ).first()
    assert tuple(result) == pytest.approx(expected)


def test_meets_threshold_supports_lower_and_upper_bounds(spark):
    values = [0.7, 0.8, 0.9, NAN, INF, None]
    at_least = metrics.meets_threshold(Threshold("x", 0.8, True))
    at_most = metrics.meets_threshold(Threshold("x", 0.8))
    assert evaluate(spark, "double", values, at_least) == [
        False,
        True,
        True,
        False,
        False,
        None,
    ]
    assert evaluate(spark, "double", values, at_most) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]

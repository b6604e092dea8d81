"""Tests for dataset splits, categorical encoding, feature scaling and synthetic demo data."""

import math
from collections import Counter

import numpy as np
import pytest

from ridecast.operators.demo import with_synthetic_measurements
from ridecast.operators.splits import with_exact_split
from ridecast.plans import features
from ridecast.settings import SplitSettings
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    append_rows,
    run_sql,
    collect_sorted_tuples,
    read_output_table,
)


@pytest.mark.parametrize("n", [0, 1, 6, 5003])
def test_exact_split_has_exact_sizes(spark, n):
    sizes = Counter(
        split
        for (split,) in collect_sorted_tuples(
            with_exact_split(spark.range(n), "id", SplitSettings()), "split"
        )
    )
    n_train_val = n - math.ceil(n / 5)
    assert sizes == Counter(
        test=n - n_train_val,
        train=4 * n_train_val // 5,
        val=n_train_val - 4 * n_train_val // 5,
    )


def test_exact_split_is_independent_of_id_order_and_partitioning(spark, medium_data):
    split_df = features.exact_size_split(spark, medium_data)
    assignments = collect_sorted_tuples(split_df)
    for decile in np.array_split([split == "test" for _, split in assignments], 10):
        assert abs(decile.mean() - 0.2) < 5 * math.sqrt(0.16 / len(decile))
    assert (
        collect_sorted_tuples(
            with_exact_split(
                split_df.select("record_id").repartition(7),
                "record_id",
                SplitSettings(),
            )
        )
        == assignments
    )


def test_synthetic_measurements_match_expected_distributions(spark, medium_data):
    sample_pdf = features.demo_trip_dataset(spark, medium_data).toPandas()
    rng, size = np.random.default_rng(0), 1_000_000
    populations = {
        "trip_duration_minutes": rng.normal(30, 10, size).clip(5, 60),
        "distance_km": rng.normal(15, 8, size).clip(1, 50),
        "passenger_count": rng.poisson(20, size).clip(1, 100),
    }
    tolerance = 5 / math.sqrt(len(sample_pdf))
    for name, population in populations.items():
        assert (
            abs(sample_pdf[name].mean() - population.mean())
            < tolerance * population.std()
        )
        assert (
            abs(sample_pdf[name].var() - population.var())
            < tolerance * ((population - population.mean()) ** 2).std()
        )
    assert (
        np.abs(sample_pdf[list(populations)].corr().to_numpy() - np.eye(3)).max()
        < tolerance
    )
    assert np.allclose(
        sample_pdf.speed_kmh,
        60 * sample_pdf.distance_km / sample_pdf.trip_duration_minutes,
    )

    route_types = run_sql(
        medium_data,
        "SELECT DISTINCT trip_id, route_type FROM trips LEFT JOIN routes USING (route_id)",
    )
    codes = (
        route_types.to_pandas()
        .set_index("trip_id")
        .route_type.astype("category")
        .cat.codes
    )
    assert dict(zip(sample_pdf.trip_id, sample_pdf.route_type_code)) == codes.to_dict()


def test_synthetic_measurements_are_independent_of_other_trips(spark):
    trips_df = spark.range(50).selectExpr("string(id) AS trip_id")
    assert set(
        collect_sorted_tuples(
            with_synthetic_measurements(trips_df.limit(9).repartition(3), 42)
        )
    ) < set(collect_sorted_tuples(with_synthetic_measurements(trips_df, 42)))


@pytest.fixture
def odd_rides(data):
    base_ride = dict(
        route_id="a",
        stop_id="",
        direction_id=10,
        distance=0.1,
        passenger_count=3,
        travel_time=20.0,
    )
    rides = [dict(base_ride, record_id=n, speed=20.0 + n) for n in range(12)]
    rides += [
        rides[0],
        dict(
            base_ride,
            record_id=20,
            route_id="B",
            direction_id=3,
            speed=NAN,
            travel_time=INF,
        ),
        dict(
            base_ride,
            record_id=21,
            route_id="a ",
            direction_id=None,
            speed=1.0,
            travel_time=None,
        ),
        dict(record_id=22),
    ]
    append_rows(data, "routes", [dict(route_id="a", route_type=3)])
    return append_rows(data, "trip_records", rides)


@pytest.mark.parametrize(
    "job",
    [
        features.record_validation_report,
        features.clipped_trip_features,
        features.scaler_fit,
    ],
)
def test_jobs_match_sql_on_edge_case_rides(spark, odd_rides, job):
    assert_matches_sql(spark, job, odd_rides)


@pytest.mark.parametrize(
    ("job", "n_rows", "undefined"),
    [
        (features.record_validation_report, 9, "failed_share"),
        (features.scaler_fit, 3, "scale"),
        (features.target_leakage_check, 6, "correlation"),
        (features.split_overlap_check, 3, "evaluation_share"),
    ],
)
def test_reports_return_rows_with_null_metrics_for_empty_input(
    spark, data, job, n_rows, undefined
):
    append_rows(data, "routes", [])
    assert (
        collect_sorted_tuples(
            job(spark, append_rows(data, "trip_records", [])), undefined
        )
        == [(None,)] * n_rows
    )


def test_category_codes_order_numbers_by_value_and_strings_by_code_point(
    spark, odd_rides, out
):
    features.category_codes(spark, odd_rides, out)
    codes = collect_sorted_tuples(
        read_output_table(spark, out, "category_codes"), "feature", "code", "category"
    )
    assert [category for _, _, category in codes] == [
        None,
        "3",
        "10",
        None,
        "B",
        "a",
        "a ",
        None,
        "",
    ]


def test_training_set_reconciles_row_counts_and_overwrites_on_rerun(
    spark, odd_rides, out
):
    features.training_set_prepare(spark, odd_rides, out)
    training_df = features.training_set_prepare(spark, odd_rides, out)
    assert (
        collect_sorted_tuples(training_df, "distance_z", "route_type_z")
        == [(0.0, 0.0)] * 12
    )
    rejected = collect_sorted_tuples(
        read_output_table(spark, out, "training_set/quarantine"), "record_id", "reason"
    )
    assert rejected == [
        (20, "missing_feature"),
        (21, "missing_label"),
        (22, "missing_feature"),
    ]
    counts = spark.read.json(f"{out}/training_set/counts.json").first().asDict()
    assert counts == {"n_read": 16, "n_repeats": 1, "n_rejected": 3, "n_written": 12}
    assert read_output_table(spark, out, "training_set/scaler").count() == 4

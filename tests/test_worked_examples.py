"""Test reports against hand-calculated results, using small tables that cover each rule's boundary conditions."""

import math
from datetime import date, datetime

import pytest
from pytest import approx

from ridecast.plans import (
    evaluation,
    experiments,
    features,
    feedback,
    feeds,
    monitoring,
    registry,
    runs,
    serving,
)
from ridecast.settings import DEFAULTS
from tests.support import (
    INF,
    NAN,
    at,
    make_constant_network,
    make_event,
    append_rows,
    make_request,
    run,
    collect_sorted_tuples,
)

MINUTES_PER_DAY = 24 * 60
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
SMALL_SAMPLE_SETTINGS = DEFAULTS.changed(experiment={"min_sample_size": 2})


def make_rows(column_names, *rows):
    return [dict(zip(column_names.split(), row)) for row in rows]


class TestPredictions:
    """The control runs have residuals of +6, -2 and 0; the treatment run has two residuals of -0.5."""

    @pytest.fixture
    def data(self, data):
        def make_tagged_run(run_id, group, version):
            return run(
                run_id,
                tags={"group": group, "model_name": "m", "model_version": version},
            )

        append_rows(
            data,
            "runs",
            [
                make_tagged_run("c1", "control", "1"),
                make_tagged_run("c2", "control", "1"),
                make_tagged_run("t", "treatment", "2"),
            ],
        )
        append_rows(data, "runs", [run("miscased", tags={"group": "Control"})])
        append_rows(
            data, "routes", make_rows("route_id route_type", ("a", 3), ("b", None))
        )
        predictions = make_rows(
            "prediction_id run_id route_id predicted_at predicted actual",
            ("p1", "c1", "a", at(0), 4.0, 10.0),
            ("p2", "c1", "b", at(MINUTES_PER_DAY - 0.01), 2.0, 0.0),
            ("p3", "c2", "A", at(MINUTES_PER_DAY), 20.0, 20.0),
            ("p4", "t", "b", at(MINUTES_PER_DAY + 59), -0.5, -1.0),
            ("p5", "t", "a", at(MINUTES_PER_DAY + 60), -0.5, -1.0),
            ("p6", "miscased", None, at(0), 3.0, 3.0),
            ("p7", "c1", "a", at(0), 1.0, NAN),
            ("p8", "unknown", "a", at(0), 9.0, None),
            ("p9", "t", "a", at(0), INF, 1.0),
        )
        return append_rows(data, "run_predictions", predictions)

    def test_group_metrics(self, spark, data):
        settings = DEFAULTS.changed(experiment={"min_sample_size": 3})
        assert collect_sorted_tuples(
            experiments.ab_group_metrics(spark, data, settings)
        ) == [
            (
                1,
                "control",
                3,
                2,
                approx(8 / 3),
                approx(math.sqrt(40 / 3)),
                approx(30),
                approx(0.8),
                True,
            ),
            (1, "treatment", 2, 1, 0.5, 0.5, 50, None, False),
        ]

    def test_daily_progress(self, spark, data):
        assert collect_sorted_tuples(
            experiments.ab_daily_progress(spark, data, SMALL_SAMPLE_SETTINGS)
        ) == [
            (1, MONDAY, 2, 0, 4, None, None, False),
            (1, TUESDAY, 3, 2, approx(8 / 3), 0.5, approx(81.25), True),
        ]

    def test_prediction_density(self, spark, data):
        assert collect_sorted_tuples(
            experiments.ab_prediction_density(spark, data)
        ) == [
            (1, "control", 0, 2, 1, -1, 20),
            (1, "control", 10, 4, 1, -1, 20),
            (1, "control", 20, 20, 1, -1, 20),
            (1, "treatment", -1, -1, 2, -1, 20),
        ]

    def test_residual_density(self, spark, data):
        expected_bins = {
            (1, 4, 6, 1),
            (1, 2, -2, 1),
            (1, 20, 0, 1),
            (1, -1, -1, 2),
            (1, 3, 0, 1),
        }
        assert (
            set(collect_sorted_tuples(evaluation.residual_density(spark, data)))
            == expected_bins
        )

    def test_errors_per_run(self, spark, data):
        assert collect_sorted_tuples(evaluation.run_error_metrics(spark, data)) == [
            ("c1", 2, 1, 1, 4, approx(math.sqrt(20)), approx(60), approx(0.2), 0, 10),
            ("c2", 1, 0, 0, 0, 0, 0, 1, 20, 20),
            ("miscased", 1, 0, 0, 0, 0, 0, 1, 3, 3),
            ("t", 2, 1, 0, 0.5, 0.5, 50, 0, -1, -1),
            ("unknown", 0, 1, 0, *[None] * 6),
        ]

    def test_errors_by_route_type_and_hour(self, spark, data):
        assert collect_sorted_tuples(
            evaluation.error_by_route_type_and_hour(spark, data)
        ) == [
            (None, 0, 3, approx(0.5 / 3), approx(math.sqrt(0.25 / 3)), 0),
            (None, 23, 1, 2, 2, 0),
            (3, 0, 1, 6, 6, 1),
            (3, 1, 1, 0.5, 0.5, 0),
        ]

    def test_worst_routes(self, spark, data):
        assert collect_sorted_tuples(
            evaluation.worst_routes_per_version(spark, data, top=2)
        ) == [
            ("m", "1", "a", 1, 1, 6, 6, 0.75),
            ("m", "1", "b", 2, 1, 2, 2, 0.25),
            ("m", "2", "a", 1, 1, 0.5, 0.5, 0.5),
            ("m", "2", "b", 2, 1, 0.5, 0.5, 0.5),
        ]

    def test_prediction_intervals(self, spark, data):
        append_rows(
            data,
            "run_predictions",
            [dict(run_id="long", predicted=0.0, actual=float(n)) for n in range(1, 21)],
        )
        append_rows(
            data,
            "run_predictions",
            [dict(prediction_id="open", run_id="long", predicted=1.0, actual=INF)],
        )
        assert collect_sorted_tuples(evaluation.prediction_intervals(spark, data)) == [
            ("open", "long", 1, 20, 19, -18, 20),
            ("p7", "c1", 1, 2, 6, -5, 7),
            ("p8", "unknown", 9, 0, None, None, None),
        ]

    def test_live_accuracy(self, spark, data):
        feedback_rows = [
            (1, "p1", 99.0, at(5)),
            (2, "p1", 9.0, at(5)),
            (3, "p1", NAN, at(6)),
            (4, "p4", 5.0, at(0)),
        ]
        append_rows(
            data,
            "feedback",
            make_rows(
                "feedback_id prediction_id actual_value received_at",
                *feedback_rows,
                *feedback_rows,
            ),
        )
        assert collect_sorted_tuples(
            feedback.live_accuracy_by_version(spark, data)
        ) == [
            ("m", "1", MONDAY, 3, 1, approx(1 / 3), 5, 5, False),
            ("m", "1", TUESDAY, 1, 0, 0, None, None, False),
            ("m", "2", TUESDAY, 2, 1, 0.5, 5.5, 5.5, True),
        ]


class TestRegistry:
    """Version 10 of model m is promoted to Production at minute 20 and demoted at 30, rolling back to version 9."""

    @pytest.fixture
    def data(self, data):
        events = [
            make_event(1, 9, "None", 0, run_id="b"),
            make_event(2, 9, "Production", 10, run_id="b"),
            make_event(3, 10, "Production", 20, run_id="a"),
            make_event(5, 10, "Staging", 30),
            make_event(4, 10, "Archived", 30, run_id="a"),
            make_event(6, 11, "None", 0, run_id="c"),
            make_event(7, 12, "Staging", 0, run_id="broken"),
            *[
                make_event(8, 1, "None", 0, "old", "unknown"),
                make_event(9, 2, "None", 0, "old"),
            ],
        ]
        append_rows(data, "registry_events", events)
        append_rows(
            data,
            "runs",
            [
                run("a", start_time=5, params={"epochs": "7"}),
                run("b", start_time=4, end_time=1500),
            ],
        )
        append_rows(
            data,
            "runs",
            [
                run("c", tags={"model_type": "linear"}),
                run("broken"),
                run("failed", status="FAILED"),
            ],
        )
        metric_points = [
            ("a", 2.0, 1),
            ("a", 0.5, None),
            ("b", 9.0, None),
            ("b", 2.0, 0),
            ("c", 3.0, 0),
            ("failed", 0.1, 0),
        ]
        metric_points += [("broken", 1.0, 0), ("broken", NAN, 1)]
        log_rows = [
            (n, "metric", "mae", at(0), *point) for n, point in enumerate(metric_points)
        ]
        append_rows(
            data,
            "run_logs",
            make_rows("log_id kind name logged_at run_id metric_value step", *log_rows),
        )
        network_specs = [
            (9, 26.0),
            (10, 29.0),
            (1, 0.0, "old"),
            (1, 0.0, "unregistered"),
        ]
        return append_rows(
            data,
            "model_weights",
            [make_constant_network(*spec) for spec in network_specs],
        )

    def test_current_stages(self, spark, data):
        assert collect_sorted_tuples(registry.current_stages(spark, data))[:3] == [
            ("m", 9, "Production", at(10), "b", at(0), 2),
            ("m", 10, "Staging", at(30), None, at(20), 3),
            ("m", 11, "None", at(0), "c", at(0), 1),
        ]

    def test_production_metadata(self, spark, data):
        feature_names = [
            "distance",
            "speed",
            "passenger_count",
            "route_id",
            "stop_id",
            "direction_id",
        ]
        assert collect_sorted_tuples(
            registry.production_model_metadata(spark, data)
        ) == [
            (
                "m",
                "healthy",
                9,
                feature_names,
                "b",
                datetime(1970, 1, 1, 0, 0, 1, 500_000),
                2,
                None,
                None,
            ),
            ("old", "unhealthy", None, feature_names, *[None] * 5),
        ]

    def test_model_resolution(self, spark, data):
        append_rows(
            data,
            "registry_events",
            [
                make_event(20, 3, "Archived", 0, "new"),
                make_event(21, 2, "Production", 0, "unsaved"),
            ],
        )
        append_rows(
            data,
            "model_weights",
            [
                make_constant_network(3, 0.0, "new"),
                make_constant_network(1, 0.0, "unsaved"),
            ],
        )
        expected = [
            ("m", "production", 9),
            ("new", "latest", 3),
            ("old", "first", 1),
            ("unsaved", "none", None),
        ]
        assert collect_sorted_tuples(registry.model_resolution(spark, data)) == expected

    def test_version_at_request(self, spark, data):
        expected = {9.99: None, 10: 9, 20: 10, 29.99: 10, 30: 9}
        requests = [
            make_request(n, minute, logged_at=at(25))
            for n, minute in enumerate(expected)
        ]
        append_rows(
            data,
            "api_requests",
            [*requests, *requests, make_request(5, 25, model_name="M")],
        )
        actual = collect_sorted_tuples(
            serving.version_at_request(spark, data), "request_id", "model_version"
        )
        assert actual == list(enumerate([*expected.values(), None]))

    def test_run_comparison(self, spark, data):
        comparison_df = runs.run_comparison(spark, data)
        assert collect_sorted_tuples(
            comparison_df,
            "version",
            "run_id",
            "model_type",
            "epochs",
            "mae",
            "mae_rank",
        ) == [
            (9, "b", None, None, 2, 1),
            (10, "a", None, "7", 2, 1),
            (11, "c", "linear", None, 3, 3),
            (12, "broken", None, None, None, None),
        ]

    def test_best_runs(self, spark, data):
        expected = [(1, 1, "b", 2, [], 3), (1, 2, "a", 2, [("epochs", "7")], 3)]
        assert (
            collect_sorted_tuples(runs.best_runs_per_experiment(spark, data, top=2))
            == expected
        )

    def test_staging_vs_production(self, spark, data):
        ride = dict(observed_at=at(), distance=1.0, speed=1.0, passenger_count=1)
        travel_times = {100: 30.0, 180: 32.0, 117: 999.0}
        append_rows(
            data,
            "trip_records",
            [
                dict(ride, record_id=n, travel_time=time)
                for n, time in travel_times.items()
            ]
            * 2,
        )
        assert collect_sorted_tuples(evaluation.staging_vs_production(spark, data)) == [
            ("m", 10, 9, 2, 5, 2, 60)
        ]


class TestRequests:
    @pytest.fixture
    def data(self, data):
        requests = [
            make_request(
                3,
                0,
                latency_ms=5.0,
                caller_id=83,
                features={"distance": "4", "speed": " 1"},
            ),
            make_request(
                2,
                59.99,
                latency_ms=NAN,
                caller_id=83,
                features={"distance": "8e0", "Speed": "1"},
            ),
            make_request(
                1,
                59.99,
                latency_ms=10_000.5,
                caller_id=75,
                failed=True,
                features={"speed": "33"},
            ),
            make_request(4, 60, latency_ms=None, worker_id=2, features=None),
        ]
        return append_rows(data, "api_requests", requests * 2)

    def test_counters(self, spark, data):
        assert collect_sorted_tuples(monitoring.request_counters(spark, data)) == [
            ("m", 1, 3, 2, approx(1 / 3), at(0), at(59.99)),
            ("m", 2, 1, 1, 0, at(60), at(60)),
        ]

    def test_latency_histogram(self, spark, data):
        rows = monitoring.latency_histogram(spark, data).collect()
        bounds = "5 10 25 50 75 100 250 500 750 1000 2500 5000 7500 10000".split()
        assert {row.le_ms: row.n_within for row in rows} == dict.fromkeys(bounds, 1) | {
            "+Inf": 2
        }
        assert [(row.n_total, row.sum_seconds) for row in rows] == [
            (2, approx(10.0055))
        ] * 15

    def test_running_latency(self, spark, data):
        assert collect_sorted_tuples(monitoring.running_latency_total(spark, data)) == [
            (1, 1, approx(10.0005), approx(0.005)),
            (2, 1, None, approx(10.0055)),
            (3, 1, approx(0.005), 0),
            (4, 2, None, 0),
        ]

    def test_slo_windows(self, spark, data):
        latencies = [100.1] * 5 + [100.0] * 95
        append_rows(
            data,
            "api_requests",
            [
                make_request(9 + n, 120, latency_ms=ms, failed=not n)
                for n, ms in enumerate(latencies)
            ],
        )
        assert collect_sorted_tuples(monitoring.slo_windows(spark, data)) == [
            ("m", at(0), 3, 1, approx(1 / 3), 2, 1, False, False, False),
            ("m", at(60), 1, 0, 0, 0, 0, True, True, True),
            ("m", at(120), 100, 1, 0.01, 100, 5, True, True, True),
        ]

    def test_traffic_split(self, spark, data):
        """Callers 83 and 75 map to buckets 49 and 50, respectively."""
        expected = [(75, "treatment", 1, 1, False), (83, "control", 2, 2, True)]
        assert (
            collect_sorted_tuples(
                experiments.traffic_split(spark, data, SMALL_SAMPLE_SETTINGS)
            )
            == expected
        )

    def test_feature_skew(self, spark, data):
        rides = [(1, 0.0, 30.0), (1, 0.0, 30.0), (2, 4.0, 30.0), (3, INF, None)]
        append_rows(data, "trip_records", make_rows("record_id distance speed", *rides))
        assert collect_sorted_tuples(serving.serving_feature_skew(spark, data)) == [
            ("m", MONDAY, "distance", 2, 6, 2, 2, 2),
            ("m", MONDAY, "speed", 1, 33, 30, 0, 3),
        ]


def test_departure_time_parsing(spark, data):
    valid_times = {
        "2024-03-04T00:30:00+01:00": (datetime(2024, 3, 3, 23, 30), 6, 23),
        "2024-02-29T23:59:59.999999Z": (
            datetime(2024, 2, 29, 23, 59, 59, 999_999),
            3,
            23,
        ),
        "2024-03-10T02:30:00": (datetime(2024, 3, 10, 2, 30), 6, 2),
        "2024-03-03T06:00:00-18:00": (datetime(2024, 3, 4), 0, 0),
    }
    invalid_times = [
        None,
        "2024-03-04",
        "2023-02-29T00:00:00",
        "2024-03-04T24:00:00",
        "2024-03-04T00:00:00+18:01",
    ]
    invalid_times += [
        "2024-03-04T00:00:00z",
        " 2024-03-04T00:00:00",
        "2024-03-04T00:00:00.1234567",
        "1709510400",
    ]
    append_rows(
        data,
        "api_requests",
        [
            make_request(n, request_time=text)
            for n, text in enumerate([*valid_times, *invalid_times])
        ]
        * 2,
    )
    expected = [(True, *values) for values in valid_times.values()] + [
        (False, None, None, None)
    ] * len(invalid_times)
    assert [
        row[1:]
        for row in collect_sorted_tuples(serving.request_time_features(spark, data))
    ] == expected


def test_stable_split_bucket_boundaries(spark, data):
    expected = [
        (0, 35, "val"),
        (16, 36, "train"),
        (100, 0, "test"),
        (117, 20, "val"),
        (180, 19, "test"),
    ]
    append_rows(data, "trip_records", [dict(record_id=row[0]) for row in expected] * 2)
    assert collect_sorted_tuples(features.stable_split(spark, data)) == expected


def test_label_encoding_orders_strings_by_code_point_and_numbers_by_value(spark, data):
    rides = [
        (1, "a", "9", 10, at(-1), 1.5, INF, 7),
        (2, "B", "10", 2, None, NAN),
        (3, None, "10 ", None, at(0)),
    ]
    columns = "record_id route_id stop_id direction_id observed_at distance speed passenger_count"
    assert collect_sorted_tuples(
        features.encoded_records(
            spark, append_rows(data, "trip_records", make_rows(columns, *rides, *rides))
        )
    ) == [
        (1, 1, 2, 1, 1.5, None, 7, 6, 23),
        (2, 0, 0, 0, *[None] * 5),
        (3, -1, 1, -1, None, None, None, 0, 0),
    ]


def test_trips_with_routes_preserves_duplicates_and_matches_join_key_exactly(
    spark, data
):
    append_rows(
        data,
        "routes",
        make_rows("route_id route_type", ("7A", 3), ("bare", None), ("unused", 0)),
    )
    trips = [
        ("t1", "7A"),
        ("t1", "7A"),
        ("t2", "7a"),
        ("t3", "7A "),
        ("t4", None),
        ("t5", "bare"),
    ]
    joined_df = feeds.trips_with_routes(
        spark, append_rows(data, "trips", make_rows("trip_id route_id", *trips))
    )
    expected = [
        (3, True),
        (3, True),
        (None, False),
        (None, False),
        (None, False),
        (None, True),
    ]
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            joined_df, "trip_id", "route_type", "route_found"
        )
    ] == expected

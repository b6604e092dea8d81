"""Tests for request validation, scoring with saved networks and model evaluation."""

import pytest

from ridecast.models import scoring
from ridecast.plans import evaluation, feedback, runs, serving
from ridecast.skew import groups
from ridecast.sources.incremental import SnapshotTable
from ridecast.sources.schemas import SCHEMAS
from ridecast.sources.tables import create_local_dataframe, read_table
from tests.support import (
    NAN,
    assert_matches_sql,
    at,
    make_constant_network,
    append_rows,
    recorded_plans,
    make_request,
    collect_sorted_tuples,
    read_output_table,
)

MEASUREMENT_FEATURES = {"distance": "1", "speed": "2", "passenger_count": "3"}
VALIDATION_RESULTS = ("valid", "invalid")


def test_request_is_rejected_with_first_validation_error(spark, data, out):
    cases = [
        (
            dict(features=MEASUREMENT_FEATURES | {"hour_of_day": "1.25e1"}),
            (200, None, None),
        ),
        (dict(stop_id=None, features=None), (422, "missing_field", "stop_id")),
        (
            dict(features={"z": "invalid", "Z": None, "a": "1"}),
            (422, "not_numeric", "Z"),
        ),
        (
            dict(features=MEASUREMENT_FEATURES | {"day_of_week": "1,2"}),
            (422, "not_numeric", "day_of_week"),
        ),
        (
            dict(features=MEASUREMENT_FEATURES | {"day_of_week": "1", "": "1e999"}),
            (422, "not_numeric", ""),
        ),
        (
            dict(features=MEASUREMENT_FEATURES | {"day_of_week": "9" * 400}),
            (422, "not_numeric", "day_of_week"),
        ),
        (dict(features={}), (400, "missing_feature", "distance")),
        (
            dict(features=MEASUREMENT_FEATURES | {"Day_of_week": "1"}),
            (400, "missing_feature", "day_of_week or hour_of_day"),
        ),
    ]
    append_rows(
        data,
        "api_requests",
        [make_request(n, **body) for n, (body, _) in enumerate(cases)] * 2,
    )
    with recorded_plans() as plans:
        results = collect_sorted_tuples(serving.request_validation(spark, data, out))
    assert (
        sum(
            "features#" in line
            for line in "".join(plans).splitlines()
            if "FileScan" in line
        )
        == 1
    )
    assert results == [(n, *expected) for n, (_, expected) in enumerate(cases)]
    valid_df, invalid_df = (
        spark.read.parquet(f"{out}/checked_requests.parquet/verdict={name}")
        for name in VALIDATION_RESULTS
    )
    assert valid_df.first().features == cases[0][0]["features"]
    assert collect_sorted_tuples(invalid_df, "request_id") == [
        (n,) for n in range(1, len(cases))
    ]


def get_shuffled_columns(df):
    """Return the names of all columns shuffled in the DataFrame's physical plan."""
    columns = set()
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            columns.update(node.schema().fieldNames())
    return columns


def test_deduplication_shuffles_payloads_only_above_duplicate_key_limit(
    spark, data, monkeypatch
):
    append_rows(data, "api_requests", [make_request(n) for n in (1, 2, 2, *[3] * 50)])
    append_rows(data, "api_requests", [make_request(n) for n in (1, 3, 4)])
    for limit, shuffles_payloads in ((3, False), (2, True)):
        monkeypatch.setattr(groups, "_MAX_REPEATED_KEYS", limit)
        deduplicated_df = groups.drop_duplicate_rows(
            read_table(spark, data, "api_requests"), "request_id"
        )
        assert (
            "features" in get_shuffled_columns(deduplicated_df)
        ) == shuffles_payloads
        assert collect_sorted_tuples(deduplicated_df, "request_id", "route_id") == [
            (n, "r") for n in (1, 2, 3, 4)
        ]


@pytest.mark.parametrize("ids", [[], [1, 2], [1, None, 1, 0], [None, 0, None, 1, 1]])
def test_deduplication_keeps_first_request_per_id_including_null(spark, data, ids):
    rows = [make_request(request_id, worker_id=n) for n, request_id in enumerate(ids)]
    stored_df = read_table(
        spark, append_rows(data, "api_requests", rows), "api_requests"
    )
    duplicated_df = stored_df.selectExpr("*", "explode(array(0, 0))")
    for input_df in (
        stored_df,
        duplicated_df,
        create_local_dataframe(spark, rows, SCHEMAS["api_requests"]),
    ):
        deduplicated_df = groups.drop_duplicate_rows(input_df, "request_id")
        assert deduplicated_df.dtypes == input_df.dtypes
        assert collect_sorted_tuples(deduplicated_df, "worker_id") == sorted(
            {(ids.index(request_id),) for request_id in ids}
        )


def test_input_vectors_use_first_numeric_candidate_feature(spark, data):
    features = dict(
        MEASUREMENT_FEATURES,
        distance="-1.9",
        speed="3e9",
        hour="noon",
        stop_encoded="0.1",
        hour_of_day="7",
    )
    append_rows(
        data,
        "api_requests",
        [
            make_request(1, features=features),
            make_request(2, features=MEASUREMENT_FEATURES),
            make_request(3, features=None),
        ],
    )
    (row,) = assert_matches_sql(spark, serving.model_input_vectors, data).collect()
    assert (row.fourth_feature, row.as_int) == ("stop_encoded", [-1, None, 3, 0])


@pytest.mark.parametrize(
    "job", [serving.request_replay_scoring, evaluation.model_evaluate]
)
def test_scoring_matches_sql_when_networks_exceed_broadcast_limit(
    spark, small_data, monkeypatch, job
):
    monkeypatch.setattr(scoring, "MAX_BROADCAST_NETWORKS", 20)
    assert_matches_sql(spark, job, small_data)


def test_single_version_evaluation_writes_report_charts_and_run(
    spark, data, out, caplog
):
    trip = dict(
        observed_at=at(), distance=1.0, speed=1.0, passenger_count=1, travel_time=30.0
    )
    append_rows(data, "trip_records", [dict(trip, record_id=n) for n in range(40)])
    append_rows(
        data,
        "model_weights",
        [make_constant_network(1, 30.0), make_constant_network(2, 27.0)],
    )
    (row,) = evaluation.model_evaluate(spark, data, out, model_version=2).collect()
    assert (row.scaled, row.mae, row.r2, row.mae_ok, row.passed) == (
        False,
        3.0,
        0.0,
        True,
        False,
    )
    assert "version 2 of m has no scaler" in caplog.text
    assert spark.read.json(
        f"{out}/evaluation/report.json"
    ).first().mape == pytest.approx(10)
    residuals_df, predictions_df = (
        read_output_table(spark, out, f"evaluation/{name}_chart")
        for name in ("residual", "prediction")
    )
    common_columns = ("n", "model_name", "version")
    assert collect_sorted_tuples(
        residuals_df, "predicted_cell", "residual_cell", *common_columns
    ) == [(27.0, 3.0, row.n, "m", 2)]
    assert collect_sorted_tuples(
        predictions_df, "actual_cell", "predicted_cell", *common_columns
    ) == [(30.0, 27.0, row.n, "m", 2)]
    assert dict(runs.run_info(spark, f"{out}/tracking").first().metrics)["rmse"] == 3.0

    evaluation.model_evaluate(spark, data, out, model_version=1)
    with pytest.raises(LookupError, match="version 3"):
        evaluation.model_evaluate(spark, data, out, model_version=3)
    assert collect_sorted_tuples(
        spark.read.json(f"{out}/evaluation/report.json"), "version", "mae"
    ) == [(1, 0.0), (2, 3.0)]


def test_evaluation_without_trip_records_fails_every_check(spark, data):
    append_rows(data, "trip_records", [])
    append_rows(data, "model_weights", [make_constant_network(1, 30.0)])
    assert collect_sorted_tuples(evaluation.model_evaluate(spark, data)) == [
        ("m", 1, False, 0, *[None] * 4, *[False] * 4)
    ]


def test_feedback_backfill_updates_previous_output_incrementally(
    spark, data, out, tmp_path
):
    def make_prediction(prediction_id, actual=None):
        return dict(
            prediction_id=prediction_id,
            run_id="r",
            predicted_at=at(),
            predicted=1.0,
            actual=actual,
        )

    def make_feedback(feedback_id, prediction_id, value):
        return dict(
            feedback_id=feedback_id,
            prediction_id=prediction_id,
            actual_value=value,
            received_at=at(feedback_id),
        )

    def read_unmatched_ids():
        return collect_sorted_tuples(
            SnapshotTable(spark, out, "unmatched_feedback", SCHEMAS["feedback"]).read(),
            "feedback_id",
        )

    append_rows(
        data,
        "run_predictions",
        [
            make_prediction("known", 5.0),
            make_prediction("open", NAN),
            make_prediction("silent"),
        ],
    )
    append_rows(
        data,
        "feedback",
        [
            make_feedback(1, "known", 9.0),
            make_feedback(2, "open", -1.0),
            make_feedback(3, "open", NAN),
        ],
    )
    append_rows(data, "feedback", [make_feedback(4, "soon", 7.0)])
    for _ in range(2):
        assert collect_sorted_tuples(feedback.feedback_backfill(spark, data, out)) == [
            ("known", "r", 5.0, "stored", None),
            ("open", "r", -1.0, "feedback", 2),
            ("silent", "r", None, "missing", None),
        ]
    assert read_unmatched_ids() == [(4,)]

    incremental_data = append_rows(
        tmp_path / "later", "run_predictions", [make_prediction("soon")]
    )
    feedback.feedback_backfill(
        spark,
        append_rows(
            incremental_data,
            "feedback",
            [make_feedback(5, "open", 2.0), make_feedback(6, None, 1.0)],
        ),
        out,
    )
    actuals = collect_sorted_tuples(
        read_table(spark, out, "run_predictions"), "prediction_id", "actual"
    )
    assert actuals == [("known", 5.0), ("open", 2.0), ("silent", None), ("soon", 7.0)]
    assert read_unmatched_ids() == [(6,)]

"""End-to-end tests for model lifecycle jobs chained through a shared output directory."""

from pathlib import Path

import pytest

from ridecast.operators.rides import get_rides_with_route_type
from ridecast.plans import evaluation, registry, release, runs, serving, training
from ridecast.plans.registry_sql import MODELS_CTE
from ridecast.settings import DEFAULTS
from ridecast.sources.incremental import GENERATED_ID_OFFSET
from ridecast.sources.tables import read_tables
from ridecast.stores.registry import Registry
from ridecast.streaming.serving import request_scoring_stream
from tests.support import assert_tables_equal, run_sql, collect_sorted_tuples


def test_network_is_trained_evaluated_released_served_and_rolled_back(
    spark, small_data, out
):
    def get_serving_versions():
        return set(
            collect_sorted_tuples(
                serving.network_batch_score(spark, [out, small_data]).dropna(),
                "model_version",
            )
        )

    settings = DEFAULTS.changed(training={"epochs": 3})
    (train_result,) = training.dense_network_train(
        spark, small_data, out, settings
    ).collect()
    (eval_result,) = evaluation.trained_model_evaluate(spark, small_data, out).collect()
    assert eval_result.passed and eval_result.mae == pytest.approx(
        train_result.test_mae
    )

    registry.stage_transition(
        spark, small_data, out, "eta_core", eval_result.version, "Production"
    )
    assert get_serving_versions() == {(eval_result.version,)}

    previous_version = (
        registry.previous_version(spark, out)
        .filter("model_name = 'eta_core'")
        .first()
        .previous_version
    )
    registry.rollback_transitions(spark, small_data, out, model_name="eta_core")
    assert (
        get_serving_versions() == {(previous_version,)}
        and previous_version < eval_result.version
    )


def test_demo_requires_only_schedule_files(spark, data, out):
    Path(data).mkdir()
    Path(data, "routes.txt").write_text("route_id,route_type\r\n1A,3\r\n1B,NULL\r\n")
    Path(data, "trips.txt").write_text(
        "trip_id,route_id\n" + "".join(f"t{n},1{'ABC'[n % 3]}\n" for n in range(600))
    )
    assert training.demo_model_train(spark, data, out).count() == 600

    (eval_result,) = evaluation.trained_model_evaluate(
        spark, data, out, demo=True
    ).collect()
    assert (
        eval_result.model_name,
        eval_result.version,
        eval_result.n,
        eval_result.passed,
    ) == ("eta_core_demo", 1, 120, True)
    logged_r2 = [
        dict(run.metrics)["r2"]
        for run in runs.run_info(spark, f"{out}/tracking").collect()
    ]
    assert logged_r2 == [pytest.approx(eval_result.r2)] * 2


def test_all_scoring_jobs_use_released_model(spark, small_data, out):
    initial_state = run_sql(
        small_data,
        f"WITH {MODELS_CTE} SELECT * FROM models WHERE model_name = 'eta_core'",
    ).to_pylist()[0]
    version = initial_state["newest"] + 1
    is_request = "source = 'request'"
    for _ in range(2):
        scored_df = release.train_release_score(spark, small_data, out)
        new_events = collect_sorted_tuples(
            Registry(spark, out).events().filter(f"event_id > {GENERATED_ID_OFFSET}"),
            "version",
            "stage",
        )
        assert new_events == [
            (initial_state["live_version"], "Archived"),
            (version, "None"),
            (version, "Production"),
        ]

    rides_df = get_rides_with_route_type(
        *read_tables(spark, small_data, "trip_records", "routes"), DEFAULTS.split
    )
    expected_df = (
        Registry(spark, out)
        .load_model("eta_core")
        .predict(rides_df.filter("split = 'test'"))
    )
    expected_df = expected_df.selectExpr(
        "record_id AS item_id", f"{version}L AS model_version", "predicted"
    )
    assert_tables_equal(
        scored_df.filter(f"NOT {is_request}").select(expected_df.columns), expected_df
    )
    batch_scores_df = serving.network_batch_score(spark, [out, small_data]).toDF(
        *expected_df.columns
    )
    assert_tables_equal(
        batch_scores_df.join(expected_df, "item_id", "left_semi"), expected_df
    )
    responses_df = request_scoring_stream(spark, [out, small_data]).filter(
        f"model_version = {version}"
    )
    stream_scores_df = responses_df.select(
        "request_id", "model_version", "prediction"
    ).toDF(*expected_df.columns)
    assert_tables_equal(
        stream_scores_df, scored_df.filter(is_request).select(expected_df.columns)
    )
    assert stream_scores_df.count() > 0


def test_model_that_fails_evaluation_is_not_released(spark, small_data, out):
    strict_settings = DEFAULTS.changed(
        quality={"evaluation": [{"metric": "mae", "limit": 0}]}
    )
    assert (
        release.train_release_score(spark, small_data, out, strict_settings).count()
        == 0
    )
    assert collect_sorted_tuples(
        Registry(spark, out).events().filter(f"event_id > {GENERATED_ID_OFFSET}"),
        "stage",
    ) == [("None",)]

    live_scores_df = release.registered_model_score(spark, small_data, out).filter(
        "source = 'ride'"
    )
    expected_df = serving.network_batch_score(spark, small_data).withColumnRenamed(
        "record_id", "item_id"
    )
    assert_tables_equal(
        live_scores_df.select(expected_df.columns),
        expected_df.join(live_scores_df, "item_id", "left_semi"),
    )

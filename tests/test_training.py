"""Tests for model training: accuracy on held-out rides, data leakage, and persisted artifacts."""

import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, expr

from ridecast.functions.times import weekday_and_hour
from ridecast.models.fitting import fit_network
from ridecast.models.least_squares import fit_linear
from ridecast.models.network import Network
from ridecast.models.passes import sum_over_tasks
from ridecast.models.regressor import FeatureSpec, Regressor, fit_regressor
from ridecast.operators.rides import (
    MEASUREMENTS,
    NETWORK_INPUTS,
    get_rides_with_route_type,
    get_valid_rides,
)
from ridecast.plans import features, retraining, runs, training
from ridecast.plans.features_sql import RIDES_CTE
from ridecast.settings import DEFAULTS
from ridecast.sources.tables import read_table, read_tables
from ridecast.stores.markers import MarkerStore
from ridecast.stores.registry import Registry, get_model_folder
from tests.support import assert_tables_equal, run_sql, collect_sorted_tuples


@pytest.fixture(scope="module")
def rides(medium_data):
    sql = (
        f"WITH {RIDES_CTE} SELECT *, isodow(observed_at) - 1 AS day_of_week FROM rides"
    )
    return run_sql(medium_data, sql).to_pandas()


def assert_accurate(actual, predicted, mae=5, rmse=7, r2=0.8):
    errors = np.asarray(actual - predicted)
    assert np.abs(errors).mean() <= mae
    assert np.sqrt((errors**2).mean()) <= rmse
    assert 1 - (errors**2).mean() / np.var(actual) >= r2


def fit_least_squares(rides):
    return np.linalg.lstsq(with_intercept(rides), rides.travel_time)[0]


def with_intercept(rides):
    return np.column_stack([np.ones(len(rides)), rides[list(MEASUREMENTS)]])


def read_logged_runs(spark, out):
    return runs.run_info(spark, f"{out}/tracking").collect()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        [
            (rng.normal(size=shape), rng.normal(size=shape[1]))
            for shape in ((3, 5), (5, 4), (4, 1))
        ]
    )
    inputs = rng.normal(size=(9, 3))
    labels = rng.normal(size=9)
    weights = network.flat_weights()

    def loss(perturbed_weights):
        return (
            (network.with_weights(perturbed_weights).predict(inputs) - labels) ** 2
        ).mean()

    numerical_grad = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6
        for delta in np.eye(len(weights)) * 1e-6
    ]
    assert network.gradient(inputs, labels) == pytest.approx(numerical_grad, abs=1e-5)


def test_sum_over_tasks_does_not_double_count_retries(spark):
    def count_rows_failing_first_attempt(batches):
        total = sum(len(batch.labels) for batch in batches)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")
        return np.array([float(total)])

    samples_df = spark.range(100, numPartitions=2).selectExpr("false", "id", "id + 1")
    assert sum_over_tasks(samples_df, count_rows_failing_first_attempt, 1) == [100]


def test_model_is_accurate_logged_registered_and_reloadable(
    spark, medium_data, rides, out
):
    result = training.model_train(spark, medium_data, out)
    scored = result.toPandas()
    assert sorted(scored.record_id) == sorted(rides[rides.split == "test"].record_id)
    assert_accurate(scored.travel_time, scored.predicted)

    (run,) = read_logged_runs(spark, out)
    assert run.status == "FINISHED" and dict(run.params)["patience"] == "5"
    assert dict(run.metrics)["mae"] == pytest.approx(
        (scored.travel_time - scored.predicted).abs().mean()
    )
    model = Registry(spark, out).load_model("eta_core", stage="None")
    tables = read_tables(spark, medium_data, "trip_records", "routes")
    test_rides = get_rides_with_route_type(*tables, DEFAULTS.split).where(
        "split = 'test'"
    )
    assert_tables_equal(model.predict(test_rides).select(*result.columns), result)


def test_full_feature_model_is_accurate_and_reloadable(spark, medium_data, out):
    result = training.full_feature_model_train(spark, medium_data, out)
    scored = result.toPandas()
    assert_accurate(scored.travel_time, scored.predicted)

    model = Regressor.load(
        spark, get_model_folder(out, read_logged_runs(spark, out)[0].run_id)
    )
    records = read_table(spark, medium_data, "trip_records").withColumns(
        weekday_and_hour("observed_at")
    )
    test_rides = get_valid_rides(records, DEFAULTS.split, *model.categories).where(
        "split = 'test'"
    )
    assert_tables_equal(model.predict(test_rides).select(*result.columns), result)


@pytest.mark.parametrize("target_encoded", [False, True])
def test_model_is_invariant_to_test_data_partitioning_and_missing_features(
    spark, small_data, target_encoded
):
    rides = get_valid_rides(
        read_table(spark, small_data, "trip_records"), DEFAULTS.split, "route_id"
    )
    corrupted_rides = rides.repartition(5).withColumns(
        {
            name: expr(f"IF(split = 'test', {value}, {name})")
            for name, value in (("travel_time", -9), ("route_id", "'!'"))
        }
    )
    spec = FeatureSpec(
        "record_id",
        "travel_time",
        (*MEASUREMENTS, "weather"),
        ("route_id",),
        target_encoded,
    )
    models = [
        fit_regressor(df, spec, DEFAULTS.training)[0] for df in (rides, corrupted_rides)
    ]
    assert models[0].numbers == MEASUREMENTS
    assert models[0].network.flat_weights() == pytest.approx(
        models[1].network.flat_weights(), abs=1e-6
    )


def test_demo_training(spark, medium_data, out):
    trips = training.demo_model_train(spark, medium_data, out).toPandas()
    test = trips[trips.split == "test"]
    assert (
        trips.trip_id.is_unique
        and len(test) == math.ceil(len(trips) / 5)
        and np.isfinite(trips.predicted).all()
    )
    assert_accurate(test.trip_duration_minutes, test.predicted, mae=10, rmse=15, r2=0.3)
    assert collect_sorted_tuples(
        Registry(spark, out).events().where("model_name = 'eta_core_demo'"), "version"
    ) == [(1,)]


def test_early_stopping_respects_patience_and_saves_best_epoch(
    spark, medium_data, rides, out
):
    history = training.training_loss_history(spark, medium_data, out).toPandas()
    (best,) = history[history.is_best].itertuples()
    assert list(history.round_no) == list(range(1, min(50, best.round_no + 5) + 1))
    assert best.Index == history.val_mse.idxmin()

    saved_network = Regressor.load(
        spark, get_model_folder(out, read_logged_runs(spark, out)[0].run_id)
    ).network
    val = rides[rides.split == "val"]
    errors = saved_network.predict(val[list(MEASUREMENTS)].to_numpy()) - val.travel_time
    assert (best.n_val, best.val_mse) == (len(val), pytest.approx((errors**2).mean()))
    assert best.val_mse < 0.7 * val.travel_time.var()
    assert (
        runs.early_stopping_replay(spark, f"{out}/tracking").first().best_step
        == best.round_no
    )


def test_dense_network_matches_serving_format(spark, medium_data, rides, out):
    (row,) = training.dense_network_train(spark, medium_data, out).collect()
    network = Network.from_row(row)
    dated = rides.dropna(subset="observed_at")
    train_val = dated[dated.split != "test"][list(NETWORK_INPUTS)]
    test = dated[dated.split == "test"]
    predicted = network.predict(test[list(NETWORK_INPUTS)].to_numpy())
    assert [weights.shape for weights, _ in network.layers] == [
        (4, 64),
        (64, 32),
        (32, 1),
    ]
    assert row.n_train + row.n_val == len(train_val)
    assert row.scaler_mean + row.scaler_std == pytest.approx(
        [*train_val.mean(), *train_val.std(ddof=0)]
    )
    assert row.test_mae == pytest.approx((test.travel_time - predicted).abs().mean())
    assert_accurate(test.travel_time, predicted)
    saved_weights, source_weights = (
        read_table(spark, folder, "model_weights") for folder in (out, medium_data)
    )
    (new_row,) = saved_weights.subtract(source_weights).collect()
    assert new_row.layers == row.layers


def test_linear_baseline_matches_least_squares_fit(spark, medium_data, rides):
    terms = {
        row.term: row
        for row in training.linear_baseline_fit(spark, medium_data).collect()
    }
    train_val = rides[rides.split != "test"]
    test = rides[rides.split == "test"]
    expected = fit_least_squares(train_val)
    errors = test.travel_time - with_intercept(test) @ expected
    assert [
        terms[name].coefficient for name in ("intercept", *MEASUREMENTS)
    ] == pytest.approx(expected)
    assert terms["speed"][2:] == pytest.approx(
        (len(train_val), len(test), errors.abs().mean(), (errors**2).mean() ** 0.5)
    )


def test_linear_fit_handles_constant_and_collinear_features(spark):
    df = spark.range(9).selectExpr(
        "id AS a", "2 * id AS b", "0.1D AS c", "3 * id + 1 AS y"
    )
    assert fit_linear(df, "abc", "y").predict(np.array([[4, 8, 0.1]])) == pytest.approx(
        [13]
    )
    assert fit_linear(df.limit(0), "abc", "y") is None


def test_only_the_best_candidate_is_registered(spark, medium_data, rides, out):
    results = {
        row.candidate: row
        for row in training.candidate_model_selection(spark, medium_data, out).collect()
    }
    train = rides[rides.split == "train"]
    val = rides[rides.split == "val"]
    predictions = {
        "mean": train.travel_time.mean(),
        "linear": with_intercept(val) @ fit_least_squares(train),
    }
    for name, predicted in predictions.items():
        assert results[name].val_mae == pytest.approx(
            (val.travel_time - predicted).abs().mean()
        )
    assert [name for name, row in results.items() if row.chosen] == ["nonlinear"]

    candidates = {
        run.run_id: dict(run.params)["candidate"]
        for run in read_logged_runs(spark, out)
    }
    registered = (
        Registry(spark, out).events().where(col("run_id").isin(*candidates)).collect()
    )
    assert len(candidates) == 3 and [
        candidates[event.run_id] for event in registered
    ] == ["nonlinear"]


def test_retraining_requires_marker_and_reuses_version_on_resume(
    spark, medium_data, out, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    assert retraining.daily_retrain(spark, medium_data, out).count() == 0
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MarkerStore, "clear", raise_interrupted)
        retraining.daily_retrain(spark, medium_data, out, announce=True)
    (summary,) = retraining.daily_retrain(spark, medium_data, out).collect()

    new_events = (
        Registry(spark, out)
        .events()
        .subtract(read_table(spark, medium_data, "registry_events"))
    )
    assert summary.stage == "Staging" and summary.r2 >= 0.8
    assert collect_sorted_tuples(new_events, "version", "stage") == [
        (summary.version, "None"),
        (summary.version, "Staging"),
    ]
    assert (
        spark.read.parquet(f"{out}/retraining/*/quarantine.parquet").count()
        == summary.n_rejected
    )
    assert MarkerStore(spark, out).pending() == []


def test_retraining_skips_promotion_when_quality_gate_fails(spark, small_data, out):
    strict_settings = DEFAULTS.changed(
        quality={
            "promotion": [{"metric": "r2", "limit": 0.999, "higher_is_better": True}]
        }
    )
    (summary,) = retraining.daily_retrain(
        spark, small_data, out, strict_settings, announce=True
    ).collect()
    new_events = (
        Registry(spark, out)
        .events()
        .subtract(read_table(spark, small_data, "registry_events"))
    )
    assert summary.stage == "None" and collect_sorted_tuples(new_events, "stage") == [
        ("None",)
    ]
    assert spark.read.json(f"{out}/retraining/*/evaluation.json").first().r2_ok is False


def test_rewriting_marker_file_triggers_retraining(spark, small_data, out):
    marker = Path(out, "markers", "new", "flag.txt")
    versions = []
    marker.parent.mkdir(parents=True)
    for _ in range(2):
        marker.write_text("new rides")
        versions += collect_sorted_tuples(
            retraining.daily_retrain(spark, small_data, out), "version"
        )[0]
        assert retraining.daily_retrain(spark, small_data, out).count() == 0
    assert versions[1] == versions[0] + 1


def test_configured_batch_size_is_respected_on_large_datasets(spark):
    df = spark.range(300_000).selectExpr(
        "id", "'train' AS split", "id % 97 AS x", "sin(id % 97 / 9) AS y"
    )
    settings = replace(
        DEFAULTS.training, method="gradient", epochs=2, hidden_units=(4,)
    )
    losses = [
        fit_network(df, "id", ["x"], "y", replace(settings, batch_size=size)).losses
        for size in (32, 64)
    ]
    assert losses[0][0] == pytest.approx(losses[1][0]) and losses[0][
        1
    ] != pytest.approx(losses[1][1])


def test_model_trains_on_prepared_sets_only_and_scores_raw_rides(
    spark, medium_data, data, out, tmp_path
):
    prepared_dir = str(tmp_path / "prepared")
    prepared = features.training_set_prepare(spark, medium_data, prepared_dir)
    result = training.prepared_sets_train(spark, data, out, prepared_dir=prepared_dir)
    assert_tables_equal(
        result.drop("predicted"), prepared.where("split = 'test'").drop("split")
    )
    scored = result.toPandas()
    assert_accurate(scored.travel_time, scored.predicted)

    tables = read_tables(spark, medium_data, "trip_records", "routes")
    compare_columns = ["record_id", "predicted"]
    raw_rides = get_rides_with_route_type(*tables, DEFAULTS.split).where(
        "split = 'test'"
    )
    reloaded = Registry(spark, out).load_model("eta_core", version=1)
    assert_tables_equal(
        reloaded.predict(raw_rides).select(compare_columns),
        result.select(compare_columns),
    )

    dataset_path = Path(prepared_dir, "training_set", "rides.parquet")
    spark.range(1).toDF("record_id").write.mode("overwrite").parquet(
        str(dataset_path / "split=val")
    )
    with pytest.raises(ValueError, match="val set .* lacks .*travel_time"):
        training.prepared_sets_train(spark, data, out, prepared_dir=prepared_dir)
    with pytest.raises(FileNotFoundError, match="set is missing"):
        training.prepared_sets_train(spark, data, out, prepared_dir=data)

"""Training jobs. The train split is used for fitting, val for early stopping, and test only for evaluation.

Models are saved under ``models/RUN_ID`` in the output folder, runs are logged under ``tracking``, and
versions are registered in the folder's copy of the registry.
"""

import logging
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import replace
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, when

from ridecast.functions import metrics
from ridecast.functions.columns import stack_rows
from ridecast.functions.times import weekday_and_hour
from ridecast.models.fitting import FitResult, fit_network
from ridecast.models.least_squares import fit_linear
from ridecast.models.network import Network
from ridecast.models.regressor import FeatureSpec, Regressor
from ridecast.models.scoring import network_output
from ridecast.operators.demo import DEMO_LABEL, DEMO_MEASUREMENTS, split_demo_trips
from ridecast.operators.registry import VERSION_KEY
from ridecast.operators.rides import (
    LABEL,
    MEASUREMENTS,
    get_rides_with_route_type,
    get_rides_with_weekday,
    get_valid_rides,
)
from ridecast.operators.splits import SPLITS
from ridecast.plans import features
from ridecast.plans.inputs import read_trips_and_routes
from ridecast.plans.tracked_training import (
    ALL_FEATURES,
    DEMO_FEATURES,
    DEMO_SUFFIX,
    SERVED_FEATURES,
    STANDARD_FEATURES,
    get_fit_params,
    log_losses,
    train_and_log,
    get_training_params,
)
from ridecast.session import run_concurrently
from ridecast.settings import DEFAULTS, Settings, TrainingSettings
from ridecast.sources.incremental import IncrementalReplica
from ridecast.sources.schemas import NETWORK_SCHEMA
from ridecast.sources.scratch import materialize, resolve_output_folder
from ridecast.sources.tables import (
    DataDir,
    create_local_dataframe,
    read_table,
    read_tables,
)
from ridecast.stores.registry import Registry, get_model_folder
from ridecast.stores.tracker import Run, RunTracker
from ridecast.stores.training_sets import SCALED_FEATURES, TrainingSetStore

log = logging.getLogger(__name__)

_HISTORY_SCHEMA = "round_no int, train_mse double, val_mse double, is_best boolean, n_train bigint, n_val bigint"
_CANDIDATES = ("linear", "mean", "nonlinear")
_CANDIDATES_SCHEMA = "candidate string, n_train bigint, n_val bigint, n_test bigint, val_mae double, test_mae double, chosen boolean"


def model_train(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train the travel-time model on the rides' measurements and route type, and register it as a new version.

    The run is logged with its settings, loss curves and test metrics. Returns the test rides with their
    predictions.
    """
    folder = resolve_output_folder(spark, output_dir)
    tracker = RunTracker(spark, folder, data_dir)
    valid_df = get_rides_with_route_type(
        *read_tables(spark, data_dir, "trip_records", "routes"), settings.split
    )
    rides_df, registry = run_concurrently(
        spark, lambda: materialize(valid_df), lambda: Registry(spark, folder, data_dir)
    )
    trained_run = train_and_log(
        rides_df, STANDARD_FEATURES, tracker, settings.training, "model_train"
    )
    registry.register(settings.training.model_name, trained_run.run_id)
    return trained_run.predictions.select("record_id", LABEL, "predicted")


def prepared_sets_train(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Train on the datasets written by ``training_set_prepare``, so preprocessing can be reused across runs.

    ``prepared_dir`` is that job's output folder. If set, no raw rides are read; otherwise the datasets are prepared
    first. They are not split or scaled again. The model is saved with their scaler and route type encodings, so it
    accepts raw rides, and is logged and registered. Returns the prepared test rides with their predictions.
    """
    folder = resolve_output_folder(spark, output_dir)
    training = settings.training
    if prepared_dir is None:
        features.training_set_prepare(spark, data_dir, folder, settings)
    store = TrainingSetStore(spark, prepared_dir or folder)
    tracker = RunTracker(spark, folder, data_dir)
    rides_df, registry = run_concurrently(
        spark, store.read, lambda: Registry(spark, folder, data_dir)
    )
    spec = FeatureSpec("record_id", LABEL, SCALED_FEATURES, standardized=True)
    trained_run = train_and_log(
        rides_df,
        spec,
        tracker,
        training,
        "prepared_sets_train",
        for_saving=store.for_raw_rides,
    )
    registry.register(training.model_name, trained_run.run_id)
    return trained_run.predictions.drop("split")


def full_feature_model_train(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train on route, stop, direction, weekday and hour as well as the measurements.

    Categories are target encoded by their delay in the train split; missing and unseen values add no delay. The
    model is saved with these encodings and logged, but not registered. Returns the test predictions.
    """
    tracker = RunTracker(spark, resolve_output_folder(spark, output_dir), data_dir)
    records_df = read_table(spark, data_dir, "trip_records").withColumns(
        weekday_and_hour("observed_at")
    )
    rides_df = materialize(
        get_valid_rides(records_df, settings.split, *ALL_FEATURES.categories)
    )
    trained_run = train_and_log(
        rides_df, ALL_FEATURES, tracker, settings.training, "full_feature_model_train"
    )
    return trained_run.predictions.select("record_id", LABEL, "predicted")


def demo_model_train(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the full training pipeline on scheduled trips with random synthetic measurements.

    No observed rides are required, and the data folder may contain raw schedule files. The model is registered
    with a ``_demo`` suffix. Returns every trip with its synthetic values, split and prediction.
    """
    folder = resolve_output_folder(spark, output_dir)
    training = replace(
        settings.training, model_name=settings.training.model_name + DEMO_SUFFIX
    )
    trips_df, routes_df = read_trips_and_routes(spark, data_dir)
    demo_df, registry, n_trips, n_routes = run_concurrently(
        spark,
        lambda: materialize(
            split_demo_trips(trips_df, routes_df, settings.split, training.seed)
        ),
        lambda: Registry(spark, folder, data_dir),
        trips_df.count,
        routes_df.count,
    )
    log.info("read %d trips and %d routes", n_trips, n_routes)
    tracker = RunTracker(spark, folder, data_dir)
    row_counts = {"trips_read": n_trips, "routes_read": n_routes}
    trained_run = train_and_log(
        demo_df,
        DEMO_FEATURES,
        tracker,
        training,
        "demo_model_train",
        SPLITS,
        row_counts,
    )
    registry.register(training.model_name, trained_run.run_id)
    return trained_run.predictions.select(
        "trip_id", "route_id", "split", *DEMO_MEASUREMENTS, DEMO_LABEL, "predicted"
    )


def training_loss_history(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train on the three measurements, and return the training and validation loss for every epoch.

    The curves show whether training stops too early or overfits. The losses are also logged per epoch, and
    the model from the epoch marked ``is_best`` is saved.
    """
    folder = resolve_output_folder(spark, output_dir)
    training = settings.training
    rides_df = _read_valid_rides(spark, data_dir, settings)
    with RunTracker(spark, folder, data_dir).start_run(
        training.experiment_name, "training_loss_history"
    ) as run:
        fit_result = _fit_measurement_network(rides_df, training, run)
        Regressor(fit_result.network, MEASUREMENTS).save(
            spark, get_model_folder(folder, run.run_id)
        )
    row_counts = {"n_train": fit_result.n_train, "n_val": fit_result.n_val}
    history = [
        {
            "round_no": epoch,
            "train_mse": train_loss,
            "val_mse": val_loss,
            "is_best": epoch == fit_result.best_epoch,
        }
        | row_counts
        for epoch, (train_loss, val_loss) in enumerate(fit_result.losses, 1)
    ]
    return create_local_dataframe(spark, history, _HISTORY_SCHEMA)


def dense_network_train(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train all layers of the 64-32-1 network used for serving.

    The network is registered and appended to the output folder's copy of ``model_weights``, which is the
    table that the scoring jobs load. Returns one row with the network, its scaler and its test MAE.
    """
    folder = resolve_output_folder(spark, output_dir)
    training = replace(settings.training, method="gradient")
    valid_df = get_rides_with_weekday(
        read_table(spark, data_dir, "trip_records"), settings.split
    )
    rides_df, registry = run_concurrently(
        spark, lambda: materialize(valid_df), lambda: Registry(spark, folder, data_dir)
    )
    trained_run = train_and_log(
        rides_df,
        SERVED_FEATURES,
        RunTracker(spark, folder, data_dir),
        training,
        "dense_network_train",
    )

    network_row = trained_run.fit.network.to_row()
    version_row = registry.register(training.model_name, trained_run.run_id).asDict()
    weights_table = IncrementalReplica(
        spark, folder, "model_weights", data_dir, VERSION_KEY
    )
    weights_table.append(
        trained_run.run_id,
        create_local_dataframe(
            spark, [version_row | network_row], weights_table.schema
        ),
    )
    summary = {
        "n_train": trained_run.fit.n_train,
        "n_val": trained_run.fit.n_val,
        "test_mae": trained_run.test_metrics["mae"],
    }
    return create_local_dataframe(
        spark,
        [summary | network_row],
        f"n_train bigint, n_val bigint, {NETWORK_SCHEMA}, test_mae double",
    )


def linear_baseline_fit(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a least-squares regression of travel time on the measurements, as a baseline for other models.

    All rides outside the test split are used. Returns one row per coefficient, in the features' original units,
    each with the test error metrics.
    """
    rides_df = _read_valid_rides(spark, data_dir, settings)
    is_test = col("split") == "test"
    null_double = lit(None).cast("double")
    terms = ("intercept", *MEASUREMENTS)
    predicted, coefficients = null_double, [null_double] * len(terms)
    if linear_model := fit_linear(rides_df.filter(~is_test), MEASUREMENTS, LABEL):
        *slopes, intercept = map(lit, linear_model.flat_weights().tolist())
        predicted, coefficients = network_output(linear_model, MEASUREMENTS), [
            intercept,
            *slopes,
        ]
    return rides_df.withColumns(
        {"actual": when(is_test, col(LABEL)), "predicted": predicted}
    ).select(
        stack_rows(
            "term",
            {
                term: {"coefficient": value}
                for term, value in zip(terms, coefficients, strict=True)
            },
        ),
        count_if(~is_test).alias("n_fit"),
        count_if(is_test).alias("n_test"),
        metrics.mae().alias("test_mae"),
        metrics.rmse().alias("test_rmse"),
    )


def candidate_model_selection(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit a mean baseline, a linear model and a neural network, and register the one with the lowest validation MAE.

    Each candidate is logged as a run, but only the ``chosen`` one is saved. Test errors are reported
    but not used for selection.
    """
    folder = resolve_output_folder(spark, output_dir)
    training = settings.training
    rides_df = _read_valid_rides(spark, data_dir, settings)
    tracker = RunTracker(spark, folder, data_dir)
    train_df = rides_df.filter("split = 'train'")
    start_run = partial(tracker.start_run, training.experiment_name)
    with ExitStack() as open_runs:
        runs = {
            name: open_runs.enter_context(start_run(f"candidate_{name}"))
            for name in _CANDIDATES
        }
        label_mean, linear_model, fit_result, registry = run_concurrently(
            spark,
            lambda: train_df.agg(avg(LABEL)).first()[0] or 0.0,
            lambda: fit_linear(train_df, MEASUREMENTS, LABEL),
            lambda: _fit_measurement_network(rides_df, training, runs["nonlinear"]),
            lambda: Registry(spark, folder, data_dir),
        )
        mean_model = Network(
            [(np.zeros((len(MEASUREMENTS), 1)), np.array([label_mean]))]
        )
        candidates = dict(
            zip(
                _CANDIDATES,
                (linear_model or mean_model, mean_model, fit_result.network),
                strict=True,
            )
        )
        errors = _compute_holdout_errors(rides_df, candidates)
        best_name = min(
            candidates, key=lambda name: (errors[name]["val_mae"] or 0.0, name)
        )

        runs[best_name].set_tags(
            {"model_name": training.model_name, "model_type": best_name}
        )
        for name, run in runs.items():
            run.log_params(
                {
                    "candidate": name,
                    "features": ",".join(MEASUREMENTS),
                    "n_train": fit_result.n_train,
                }
            )
            run.log_metrics(
                {"val_mae": errors[name]["val_mae"], "mae": errors[name]["test_mae"]}
            )
        Regressor(candidates[best_name], MEASUREMENTS).save(
            spark, get_model_folder(folder, runs[best_name].run_id)
        )
    registry.register(training.model_name, runs[best_name].run_id)
    results = [
        errors[name] | {"n_train": fit_result.n_train, "chosen": name == best_name}
        for name in candidates
    ]
    return create_local_dataframe(spark, results, _CANDIDATES_SCHEMA)


def _read_valid_rides(
    spark: SparkSession, data_dir: DataDir, settings: Settings
) -> DataFrame:
    return materialize(
        get_valid_rides(read_table(spark, data_dir, "trip_records"), settings.split)
    )


def _fit_measurement_network(
    rides_df: DataFrame, training: TrainingSettings, run: Run
) -> FitResult:
    """Fit a network on the three measurements and log the fit. The val split is used only for early stopping."""
    run.log_params(get_training_params(training))
    fit_result = fit_network(
        rides_df,
        "record_id",
        MEASUREMENTS,
        LABEL,
        training,
        ["train"],
        partial(log_losses, run),
    )
    run.log_params(get_fit_params(fit_result))
    return fit_result


def _compute_holdout_errors(
    rides_df: DataFrame, candidates: Mapping[str, Network]
) -> dict[str, dict[str, Any]]:
    """Compute row counts and MAE on the val and test splits for all candidates in a single pass."""
    abs_errors = {
        name: F.abs(col(LABEL) - network_output(network, MEASUREMENTS))
        for name, network in candidates.items()
    }
    aggregations = {name: {} for name in candidates}
    for split in ("val", "test"):
        in_split = col("split") == split
        for name, fields in aggregations.items():
            fields[f"n_{split}"], fields[f"{split}_mae"] = count_if(in_split), avg(
                when(in_split, col(name))
            )
    metrics_df = (
        rides_df.filter("split != 'train'")
        .withColumns(abs_errors)
        .select(stack_rows("candidate", aggregations))
    )
    return {row.candidate: row.asDict() for row in metrics_df.collect()}

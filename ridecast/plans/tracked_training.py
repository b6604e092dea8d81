"""Shared training job steps: fit, save and evaluate a model in a single tracked run."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from ridecast.functions import metrics
from ridecast.functions.times import timestamp_literal, utc_now
from ridecast.models.fitting import FitResult, EpochLosses
from ridecast.models.regressor import FeatureSpec, Regressor, fit_regressor
from ridecast.operators.demo import DEMO_LABEL, DEMO_MEASUREMENTS
from ridecast.operators.gates import with_required_checks
from ridecast.operators.rides import CATEGORIES, LABEL, MEASUREMENTS, NETWORK_INPUTS
from ridecast.session import run_concurrently
from ridecast.settings import Threshold, TrainingSettings
from ridecast.sources.tables import create_local_dataframe, write_report, write_table
from ridecast.stores.registry import get_model_folder
from ridecast.stores.tracker import Run, RunTracker

log = logging.getLogger(__name__)

STANDARD_FEATURES = FeatureSpec("record_id", LABEL, MEASUREMENTS, ("route_type",))
SERVED_FEATURES = FeatureSpec("record_id", LABEL, NETWORK_INPUTS)
DEMO_FEATURES = FeatureSpec("trip_id", DEMO_LABEL, DEMO_MEASUREMENTS, ("route_type",))
ALL_FEATURES = FeatureSpec(
    "record_id",
    LABEL,
    MEASUREMENTS,
    (*CATEGORIES, "day_of_week", "hour_of_day"),
    target_encoded=True,
)

# Appended to the name of a model trained on synthetic data, so it can't be mistaken for a real model.
DEMO_SUFFIX = "_demo"


class TrainedRun(NamedTuple):
    """The outputs of a tracked training run."""

    run_id: str
    fit: FitResult
    predictions: DataFrame
    test_metrics: dict[str, float | None]


def train_and_log(
    df: DataFrame,
    spec: FeatureSpec,
    tracker: RunTracker,
    training: TrainingSettings,
    run_name: str,
    scored_splits: Sequence[str] = ("test",),
    params: Mapping[str, int] | None = None,
    for_saving: Callable[[Regressor], Regressor] = lambda model: model,
) -> TrainedRun:
    """Fit, save and evaluate a model in one tracked run, writing predictions for ``scored_splits`` alongside it.

    ``for_saving`` can convert a model trained on preprocessed features into one that accepts raw rows.
    """
    spark = df.sparkSession
    with tracker.start_run(training.experiment_name, run_name) as run:
        run.set_tags({"model_name": training.model_name, "model_type": training.method})
        run.log_params(get_training_params(training) | dict(params or {}))
        model, fit_result = fit_regressor(df, spec, training, partial(log_losses, run))
        run.log_params(
            {"features": ",".join((*model.numbers, *model.categories))}
            | get_fit_params(fit_result)
        )

        model_dir = get_model_folder(tracker.output_dir, run.run_id)
        predictions_df, _ = run_concurrently(
            spark,
            lambda: write_table(
                model.predict(df.filter(col("split").isin(*scored_splits))),
                model_dir,
                "predictions",
            ),
            lambda: for_saving(model).save(spark, model_dir),
        )
        test_df = predictions_df.filter("split = 'test'").withColumnRenamed(
            spec.label, "actual"
        )
        test_metrics = (
            test_df.agg(metrics.mae(), metrics.rmse(), metrics.r2()).first().asDict()
        )
        run.log_metrics(test_metrics)
    log.info(
        "run %s ended after %d epochs with %s",
        run.run_id,
        len(fit_result.losses),
        test_metrics,
    )
    return TrainedRun(run.run_id, fit_result, predictions_df, test_metrics)


def get_training_params(training: TrainingSettings) -> dict[str, Any]:
    """Return the hyperparameters that apply to the configured training method."""
    excluded_params = ["model_name", "experiment_name"]
    if training.method != "gradient":
        excluded_params += [
            "hidden_units",
            "learning_rate",
            "batch_size",
            "min_shards",
            "rows_per_shard",
        ]
    return {
        name: value
        for name, value in asdict(training).items()
        if name not in excluded_params
    }


def get_fit_params(fit_result: FitResult) -> dict[str, int]:
    """Return the training and validation row counts and the best epoch."""
    return {
        "n_train": fit_result.n_train,
        "n_val": fit_result.n_val,
        "best_epoch": fit_result.best_epoch,
    }


def log_losses(run: Run, epoch: int, losses: EpochLosses) -> None:
    """Log the training and validation loss for an epoch."""
    run.log_metrics({"loss": losses.train, "val_loss": losses.val}, step=epoch)


def evaluate_saved_model(
    model: Regressor,
    rides_df: DataFrame,
    event: Row,
    model_dir: str,
    thresholds: Sequence[Threshold],
) -> Row:
    """Evaluate a registry event's model against thresholds on the test split, then write and return the report."""
    predictions_df = model.predict(rides_df.filter("split = 'test'")).withColumnRenamed(
        LABEL, "actual"
    )
    metrics_df = predictions_df.agg(
        lit(event.model_name).alias("model_name"),
        lit(event.version).alias("version"),
        timestamp_literal(utc_now()).alias("evaluated_at"),
        metrics.mae(),
        metrics.rmse(),
        metrics.mape(),
        metrics.r2(),
    )
    report_df = with_required_checks(metrics_df, thresholds)
    report = report_df.first()
    write_report(
        create_local_dataframe(
            rides_df.sparkSession, [report.asDict()], report_df.schema
        ),
        model_dir,
        "evaluation",
    )
    return report

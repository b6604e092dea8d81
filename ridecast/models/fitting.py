"""Network training with squared error loss and early stopping.

The ``split`` column marks rows as ``train`` or ``val``. Test rows are never read.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from ridecast.models.gradient import iter_gradient_descent_epochs, shard_count
from ridecast.models.least_squares import iter_output_layer_epochs
from ridecast.models.network import Network
from ridecast.models.passes import EpochResult
from ridecast.operators.scaling import fit_scaler
from ridecast.settings import TrainingSettings

log = logging.getLogger(__name__)

_ONE_PASS_UNITS = 128


class EpochLosses(NamedTuple):
    """Training and validation mean squared error after one epoch."""

    train: float
    val: float


# Called with each epoch's number and losses as soon as they are available.
EpochCallback = Callable[[int, EpochLosses], None]


class FitResult(NamedTuple):
    """The best network, its 1-based epoch number, and the losses of every completed epoch."""

    network: Network
    losses: list[EpochLosses]
    best_epoch: int
    n_train: int
    n_val: int


def fit_network(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    settings: TrainingSettings,
    scaler_splits: Sequence[str] = ("train", "val"),
    on_epoch: EpochCallback | None = None,
) -> FitResult:
    """Fit a scaler, train a network using ``settings.method``, and keep the epoch with the lowest validation loss.

    ``key`` is the row ID column. ``one_pass`` fits the output layer on top of one wide random hidden layer.
    ``gradient`` initializes the same way using ``settings.hidden_units``, then trains all layers. If
    ``scaler_splits`` is empty, the features are not scaled.
    """
    feature_stats = fit_scaler(
        df.filter(col("split").isin(*scaler_splits)), features
    ).collect()
    scaler = Network(
        [],
        *(
            np.array([row[name] or 0.0 for row in feature_stats])
            for name in ("mean", "std")
        )
    )
    train_val_df = df.filter("split IN ('train', 'val')")
    columns = [(col("split") == "val").alias("is_val"), label, *features]
    if settings.method == "gradient":
        n_shards = shard_count(train_val_df.count(), settings)
        key_hash = xxhash64(key)
        shards = (
            train_val_df.repartition(n_shards, key_hash)
            .sortWithinPartitions(key_hash)
            .select(*columns)
        )
        result = _fit_all_layers(shards, n_shards, scaler, settings, on_epoch)
    else:
        epochs = iter_output_layer_epochs(
            train_val_df.select(*columns), scaler, [_ONE_PASS_UNITS], settings.seed
        )
        result = _train_with_early_stopping(epochs, settings, on_epoch)
    if not result.n_train:
        log.warning("there are no train rows, so the model predicts zero")
    return result


def _fit_all_layers(
    shards: DataFrame,
    n_shards: int,
    scaler: Network,
    settings: TrainingSettings,
    on_epoch: EpochCallback | None,
) -> FitResult:
    shards.persist()
    try:
        initial_fit = _train_with_early_stopping(
            iter_output_layer_epochs(
                shards, scaler, settings.hidden_units, settings.seed
            ),
            settings,
        )
        if not initial_fit.n_train:
            return initial_fit
        return _train_with_early_stopping(
            iter_gradient_descent_epochs(
                shards, n_shards, initial_fit.network, settings
            ),
            settings,
            on_epoch,
        )
    finally:
        shards.unpersist()


def _train_with_early_stopping(
    epochs: Iterator[EpochResult],
    settings: TrainingSettings,
    on_epoch: EpochCallback | None = None,
) -> FitResult:
    """Train until validation loss (training loss if no val rows) hasn't improved for ``patience`` consecutive epochs."""
    losses: list[EpochLosses] = []
    best_epoch = 0
    for epoch, result in enumerate(islice(epochs, settings.epochs), 1):
        n_train, n_val = map(int, result.n_rows)
        train_loss, val_loss = (
            result.squared_errors / np.maximum(result.n_rows, 1)
        ).tolist()
        losses.append(EpochLosses(train_loss, val_loss if n_val else train_loss))
        if on_epoch:
            on_epoch(epoch, losses[-1])
        if epoch == 1 or losses[-1].val < losses[best_epoch - 1].val:
            best_network, best_epoch = result.network, epoch
        if epoch - best_epoch == settings.patience:
            break
    return FitResult(best_network, losses, best_epoch, n_train, n_val)

"""Train all layers of a network using local gradient descent with model averaging.

In each epoch, every shard runs Adam on its own copy of the weights, and the copies are then averaged,
weighted by training row count. Each epoch is one Spark job with no communication between tasks, so a
failed task can simply be retried.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from ridecast.models.network import Network
from ridecast.models.passes import Batch, EpochResult, sum_over_tasks
from ridecast.settings import TrainingSettings

# Adam's decay rates (beta1, beta2) and the epsilon that prevents division by zero, as recommended by Kingma and Ba.
_MOMENTUM_DECAY = 0.9
_SCALE_DECAY = 0.999
_EPSILON = 1e-8


def shard_count(n_rows: int, settings: TrainingSettings) -> int:
    """Return the number of shards. It is independent of cluster size, so the trained model is too."""
    return max(settings.min_shards, math.ceil(n_rows / settings.rows_per_shard))


def iter_gradient_descent_epochs(
    shards: DataFrame, n_shards: int, network: Network, settings: TrainingSettings
) -> Iterator[EpochResult]:
    """Yield epoch results, starting with the initial network. Each job evaluates the current weights and updates them."""
    result_size = 4 + len(network.flat_weights())
    for epoch in count():
        train_shard = partial(
            _train_shard_epoch,
            network,
            settings.learning_rate,
            settings.batch_size,
            [settings.seed, epoch],
        )
        squared_errors, counts, weighted_sum = np.split(
            sum_over_tasks(shards, train_shard, result_size, n_shards), [2, 4]
        )
        yield EpochResult(network, squared_errors, counts)
        network = network.with_weights(weighted_sum / counts[0])


def _train_shard_epoch(
    start: Network,
    rate: float,
    batch_size: int,
    seed: list[int],
    batches: Iterator[Batch],
) -> np.ndarray:
    """Train on one shard for one epoch.

    Returns the squared errors of ``start``, the row counts, and the updated weights times the training row count.
    Uses float32, which is twice as fast and precise enough once the inputs are scaled.
    """
    weights = start.flat_weights().astype(np.float32)
    local_network = Network(start.layers).with_weights(weights)
    optimizer = _Adam(rate)
    rng = np.random.default_rng(seed)
    empty_batch = Batch(
        np.empty(0, bool), np.empty(0), np.empty((0, len(start.layers[0][0])))
    )
    shard = Batch(*map(np.concatenate, zip(empty_batch, *batches)))
    inputs = start.scaled(shard.inputs).astype(np.float32)
    labels = shard.labels.astype(np.float32)
    squared_errors = np.bincount(
        shard.is_val, (shard.labels - local_network.predict(inputs)) ** 2, 2
    )
    counts = np.bincount(shard.is_val, minlength=2)
    train_indices = rng.permutation(np.flatnonzero(~shard.is_val))
    for offset in range(0, len(train_indices), batch_size):
        batch_indices = train_indices[offset : offset + batch_size]
        weights -= optimizer.step(
            local_network.gradient(inputs[batch_indices], labels[batch_indices])
        )
    return np.concatenate(
        [squared_errors, counts, weights.astype(np.float64) * counts[0]]
    )


class _Adam:
    def __init__(self, rate: float) -> None:
        self._rate, self._steps = rate, 0
        self._momentum = self._scale = 0.0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        """Update the moment estimates and return the step to subtract from the weights."""
        self._steps += 1
        self._momentum += (1 - _MOMENTUM_DECAY) * (gradient - self._momentum)
        self._scale += (1 - _SCALE_DECAY) * (gradient**2 - self._scale)
        bias_corrected_rate = (
            self._rate
            * math.sqrt(1 - _SCALE_DECAY**self._steps)
            / (1 - _MOMENTUM_DECAY**self._steps)
        )
        return bias_corrected_rate * self._momentum / (np.sqrt(self._scale) + _EPSILON)

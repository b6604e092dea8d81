"""Least-squares solvers that need a single pass over the data to compute their sufficient statistics."""

import math
from collections.abc import Iterator, Sequence
from itertools import count, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, covar_pop

from ridecast.models.network import Network
from ridecast.models.passes import Batch, EpochResult, sum_over_tasks

# Relative singular value cutoff below which the standardised features are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12
# Minimum per-row ridge penalty. Keeps the solution stable despite rounding errors in the sums.
_MIN_PENALTY = 1e-6


def fit_linear(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Network | None:
    """Fit ordinary least squares on all rows and return a single-layer network that takes unscaled inputs.

    The solution is computed from means and covariances. Collinear features share their weight.
    Returns None if the input is empty.
    """
    columns = [*feature_cols, label_col]
    n_rows, means, covariances = df.agg(
        F.count("*"),
        array(*map(avg, columns)),
        array(
            *[
                covar_pop(feature, column)
                for feature in feature_cols
                for column in columns
            ]
        ),
    ).first()
    if not n_rows:
        return None
    covariances = np.reshape(covariances, (len(feature_cols), len(columns)))
    std = np.sqrt(np.diag(covariances))
    std[std == 0] = 1.0
    correlations = covariances[:, :-1] / np.outer(std, std)
    label_cov = covariances[:, -1] / std
    coefficients = (
        np.linalg.lstsq(correlations, label_cov, _COLLINEARITY_TOLERANCE)[0] / std
    )
    return Network(
        [(coefficients[:, None], np.array([means[-1] - coefficients @ means[:-1]]))]
    )


def iter_output_layer_epochs(
    df: DataFrame, scaler: Network, hidden_units: Sequence[int], seed: int
) -> Iterator[EpochResult]:
    """Yield successively refined output layers over fixed random hidden layers (Rahimi and Recht's random features).

    A single pass computes the Gram matrix of the hidden activations and the label, which gives the exact loss
    of any output layer. Each epoch then fits a ridge regression to the previous epoch's residuals, with half
    the previous penalty, without rereading the data.
    """
    hidden_layers = _init_random_layers([len(scaler.scaler_mean), *hidden_units], seed)
    initial_network = scaler._replace(
        layers=[*hidden_layers, (np.zeros((hidden_units[-1], 1)), np.zeros(1))]
    )
    # One Gram matrix per split, over the last hidden layer's activations, a constant 1 for the bias, and the label.
    gram_shape = (2, hidden_units[-1] + 2, hidden_units[-1] + 2)

    def compute_gram_matrices(batches: Iterator[Batch]) -> np.ndarray:
        partial_grams = np.zeros(gram_shape)
        for is_val, labels, inputs in batches:
            for gram, mask in zip(partial_grams, (~is_val, is_val), strict=True):
                activations = initial_network.layer_inputs(inputs[mask])[-1]
                augmented = np.column_stack(
                    [activations, np.ones(len(activations)), labels[mask]]
                )
                gram += augmented.T @ augmented
        return partial_grams.ravel()

    grams = sum_over_tasks(df, compute_gram_matrices, math.prod(gram_shape)).reshape(
        gram_shape
    )
    n_rows = grams[:, -2, -2]
    train_moments = grams[0] / max(n_rows[0], 1)
    xtx = train_moments[:-1, :-1]
    xty = train_moments[:-1, -1]
    output_weights = np.zeros(len(xty))
    for epoch in count():
        penalties = np.append(np.full(hidden_units[-1], 0.5**epoch), 0.0) + _MIN_PENALTY
        output_weights = output_weights + np.linalg.solve(
            xtx + np.diag(penalties), xty - xtx @ output_weights
        )
        residual_weights = np.append(-output_weights, 1.0)
        network = scaler._replace(
            layers=[*hidden_layers, (output_weights[:-1, None], output_weights[-1:])]
        )
        yield EpochResult(
            network,
            np.maximum(grams @ residual_weights @ residual_weights, 0.0),
            n_rows,
        )


def _init_random_layers(
    layer_sizes: Sequence[int], seed: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Initialise random hidden layers. Each first-layer unit takes two inputs, so it models one pairwise interaction."""
    rng = np.random.default_rng(seed)
    layers = [
        (
            rng.normal(0, math.sqrt(2 / fan_in), (fan_in, fan_out)),
            rng.normal(0, 1, fan_out),
        )
        for fan_in, fan_out in pairwise(layer_sizes)
    ]
    input_mask = rng.random(layer_sizes[:2]).argsort(axis=0) < 2
    layers[0] = (
        input_mask * rng.normal(0, math.sqrt(0.5), layer_sizes[:2]),
        layers[0][1],
    )
    return layers

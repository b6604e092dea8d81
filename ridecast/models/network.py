"""The architecture shared by all models: an optional scaler followed by dense layers."""

from collections.abc import Iterable, Mapping
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa


class Network(NamedTuple):
    """A feed-forward network with a ReLU after every layer except the last.

    ``layers`` holds (weights, bias) pairs, with weights of shape (n_inputs, n_outputs).
    """

    layers: list[tuple[np.ndarray, np.ndarray]]
    scaler_mean: np.ndarray | None = None
    scaler_std: np.ndarray | None = None

    @classmethod
    def from_row(cls, row: Mapping[str, Any]) -> Self:
        """Deserialise a ``model_weights`` row. The scaler is ignored if its mean or standard deviation is null."""
        layers = [
            (np.array(layer["weights"]), np.array(layer["bias"]))
            for layer in row["layers"]
        ]
        if row["scaler_mean"] is None or row["scaler_std"] is None:
            return cls(layers)
        return cls(layers, np.array(row["scaler_mean"]), np.array(row["scaler_std"]))

    def to_row(self) -> dict[str, Any]:
        """Serialise the network to its ``model_weights`` columns."""
        return {
            "scaler_mean": (
                None if self.scaler_mean is None else self.scaler_mean.tolist()
            ),
            "scaler_std": None if self.scaler_std is None else self.scaler_std.tolist(),
            "layers": [
                {"weights": weights.tolist(), "bias": bias.tolist()}
                for weights, bias in self.layers
            ],
        }

    def scaled(self, inputs: np.ndarray) -> np.ndarray:
        """Apply the scaler, if any, to raw inputs with one row per sample. A standard deviation of 0 is treated as 1."""
        if self.scaler_mean is None:
            return inputs
        return (inputs - self.scaler_mean) / np.where(
            self.scaler_std == 0, 1.0, self.scaler_std
        )

    def layer_inputs(self, inputs: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass on raw inputs and return each layer's input activations."""
        activations = [self.scaled(inputs)]
        for weights, bias in self.layers[:-1]:
            outputs = activations[-1] @ weights
            outputs += bias
            activations.append(np.maximum(outputs, 0.0, out=outputs))
        return activations

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return a prediction for each row of raw inputs. Non-finite values affect only their own row."""
        weights, bias = self.layers[-1]
        with np.errstate(invalid="ignore", over="ignore"):
            return self.layer_inputs(inputs)[-1] @ weights[:, 0] + bias[0]

    def flat_weights(self) -> np.ndarray:
        """Return a copy of all weights and biases as a flat vector."""
        return np.concatenate(
            [param.ravel() for layer in self.layers for param in layer]
        )

    def with_weights(self, flat_params: np.ndarray) -> Self:
        """Return a network of the same shape whose layers are views of ``flat_params`` and reflect in-place updates."""
        params = [param for layer in self.layers for param in layer]
        chunks = np.split(flat_params, np.cumsum([param.size for param in params]))
        views = [chunk.reshape(param.shape) for chunk, param in zip(chunks, params)]
        return self._replace(layers=list(zip(views[::2], views[1::2])))

    def gradient(self, inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean squared error by backpropagation, in ``flat_weights`` order."""
        activations = self.layer_inputs(inputs)
        output_weights, output_bias = self.layers[-1]
        delta = (activations[-1] @ output_weights + output_bias - labels[:, None]) * (
            2 / len(labels)
        )
        gradients: list[np.ndarray] = []
        for (weights, _), layer_input in zip(self.layers[::-1], activations[::-1]):
            gradients[:0] = (layer_input.T @ delta).ravel(), delta.sum(axis=0)
            delta = (delta @ weights.T) * (layer_input > 0)
        return np.concatenate(gradients)


def as_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack Arrow columns into a float64 matrix, converting nulls to NaN."""
    return np.column_stack([np.asarray(column, dtype=np.float64) for column in columns])

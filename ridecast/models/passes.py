"""A single pass over the training data, the unit of work for every fitting method.

Each task aggregates its partition into a vector whose size depends only on the network. The vectors are
summed, and the result determines the next weights. Training rows are never collected to the driver.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.models.network import Network, as_matrix

# Up to this many tasks, vectors are collected directly to the driver. Above it, they are first summed in a shuffle.
_MAX_DIRECT_TASKS = 64


class Batch(NamedTuple):
    """A batch of training data."""

    is_val: np.ndarray
    labels: np.ndarray
    inputs: np.ndarray


class EpochResult(NamedTuple):
    """A network with its sums of squared errors and row counts, both ordered as (train, val)."""

    network: Network
    squared_errors: np.ndarray
    n_rows: np.ndarray


def sum_over_tasks(
    df: DataFrame,
    aggregate_fn: Callable[[Iterator[Batch]], np.ndarray],
    size: int,
    n_tasks: int | None = None,
) -> np.ndarray:
    """Apply ``aggregate_fn`` to each partition's batches and sum the resulting vectors of length ``size``.

    The columns of ``df`` must follow the field order of ``Batch``. ``n_tasks`` is its partition count, if known.
    """

    def unpack_batch(batch: pa.RecordBatch) -> Batch:
        is_val, labels, *inputs = batch.columns
        return Batch(
            np.asarray(is_val), np.asarray(labels, dtype=np.float64), as_matrix(inputs)
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "index": np.arange(size),
                "value": aggregate_fn(map(unpack_batch, batches)),
            }
        )

    sums_df = df.mapInArrow(aggregate_partition, "index bigint, value double")
    if n_tasks is None or n_tasks > _MAX_DIRECT_TASKS:
        sums_df = sums_df.groupBy("index").agg(F.sum("value").alias("value"))
    sums_table = sums_df.toArrow()
    return np.bincount(
        sums_table["index"].to_numpy(), sums_table["value"].to_numpy(), size
    ).astype(np.float64)

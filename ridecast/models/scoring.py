"""Batch inference on DataFrames, using one matrix multiplication per layer and Arrow batch."""

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ridecast.functions.columns import as_column
from ridecast.functions.numbers import is_finite
from ridecast.models.network import Network, as_matrix
from ridecast.operators.registry import VERSION_KEY
from ridecast.operators.rides import NETWORK_INPUTS
from ridecast.skew.joins import get_hashable_columns, join_lookup
from ridecast.skew.sizing import rows_per_task
from ridecast.sources.scratch import materialize
from ridecast.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

# Maximum number of networks to broadcast at once; a served network is about 20 kB.
MAX_BROADCAST_NETWORKS = 1000
_EACH_SCHEMA = "model_name string, version bigint, actual double, predicted double"


def network_output(network: Network, input_cols: Sequence[Column | str]) -> Column:
    """Build a network's prediction column. A single linear layer without a scaler needs no Python UDF."""
    if len(network.layers) == 1 and network.scaler_mean is None:
        *coefficients, intercept = network.flat_weights().tolist()
        return sum(
            (
                as_column(col) * coef
                for col, coef in zip(input_cols, coefficients, strict=True)
            ),
            lit(intercept),
        )

    @arrow_udf("double")
    def predict(*columns: pa.Array) -> pa.Array:
        return pa.array(network.predict(as_matrix(columns)))

    return predict(*input_cols)


class Scorer:
    """Scores each row with the network identified by its ``model_name`` and ``version``.

    The networks are loaded once, on construction, from a table with the ``model_weights`` schema.
    If there are too many to broadcast, they are cogrouped with their rows in a shuffle instead.
    """

    def __init__(self, weights: DataFrame) -> None:
        self._weights = weights
        self._broadcast = _BroadcastNetworks.if_few(weights)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, which is null if the version has no saved network or an input isn't finite."""
        scored_df = (
            self._broadcast.score_by_version(rows)
            if self._broadcast
            else _score_with_shuffle(rows, self._weights)
        )
        return scored_df.select(
            *rows.columns,
            when(is_finite(*NETWORK_INPUTS), F.col("output")).alias("prediction")
        )


def score_with_each(rides: DataFrame, label_col: str, weights: DataFrame) -> DataFrame:
    """Score every ride with every saved network, returning ``model_name``, ``version``, ``actual`` and ``predicted``.

    Up to ``MAX_BROADCAST_NETWORKS`` networks are broadcast. Above that, blocks of networks are cross joined with
    blocks of rides in a shuffle. Aggregate the result immediately to avoid shuffling the full cross product.
    """
    broadcast = _BroadcastNetworks.if_few(weights)
    return (
        broadcast.score_with_each(rides, label_col)
        if broadcast
        else _score_in_blocks(rides, label_col, weights)
    )


class _BroadcastNetworks:
    """A bounded set of broadcast networks, indexed by an integer ``slot`` to avoid sending strings to Python workers."""

    def __init__(self, spark: SparkSession, saved: Sequence[Mapping[str, Any]]) -> None:
        networks, slots = [], []
        for slot, row in enumerate(saved):
            networks.append(Network.from_row(row))
            slots.append(
                {
                    "model_name": row["model_name"],
                    "version": row["version"],
                    "slot": slot,
                }
            )
            if networks[-1].scaler_mean is None:
                log.warning(
                    "version %d of %s has no scaler and gets raw inputs",
                    row["version"],
                    row["model_name"],
                )
        # Use plain tuples, because broadcast variables don't include class definitions.
        self._networks = spark.sparkContext.broadcast(
            [tuple(network) for network in networks]
        )
        self._slots = F.broadcast(
            create_local_dataframe(
                spark, slots, "model_name string, version bigint, slot int"
            )
        )

    @classmethod
    def if_few(cls, weights: DataFrame) -> Self | None:
        """Broadcast all networks in ``weights``, or return None if there are more than ``MAX_BROADCAST_NETWORKS``."""
        weight_rows = weights.limit(MAX_BROADCAST_NETWORKS + 1).toArrow().to_pylist()
        return (
            cls(weights.sparkSession, weight_rows)
            if len(weight_rows) <= MAX_BROADCAST_NETWORKS
            else None
        )

    def score_by_version(self, rows: DataFrame) -> DataFrame:
        """Add an ``output`` column with the prediction from each row's model version."""
        networks = self._networks

        @arrow_udf("double")
        def predict(slot_column: pa.Array, *columns: pa.Array) -> pa.Array:
            slots = np.asarray(slot_column.fill_null(-1))
            inputs = as_matrix(columns)
            outputs = np.zeros(len(slots))
            for slot in np.unique(slots[slots >= 0]):
                outputs[slots == slot] = Network(*networks.value[slot]).predict(
                    inputs[slots == slot]
                )
            return pa.array(outputs, mask=slots < 0)

        return rows.join(self._slots, VERSION_KEY, "left").withColumn(
            "output", predict("slot", *NETWORK_INPUTS)
        )

    def score_with_each(self, rides: DataFrame, label_col: str) -> DataFrame:
        """Score every ride with every network."""
        networks = self._networks

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                inputs = as_matrix(batch.columns[1:])
                for slot, network in enumerate(map(Network._make, networks.value)):
                    slots = np.full(len(batch), slot, dtype=np.int32)
                    yield pa.record_batch(
                        {
                            "slot": slots,
                            "actual": batch[0],
                            "predicted": network.predict(inputs),
                        }
                    )

        samples = rides.select(F.col(label_col).cast("double"), *NETWORK_INPUTS)
        scored_df = samples.mapInArrow(
            predict, "slot int, actual double, predicted double"
        )
        return scored_df.join(self._slots, "slot").select(
            *VERSION_KEY, "actual", "predicted"
        )


def _score_in_blocks(rides: DataFrame, label_col: str, weights: DataFrame) -> DataFrame:
    """Implement ``score_with_each`` as a blockwise cross join, with one group per (ride block, network block) pair."""
    samples = materialize(
        rides.select(F.col(label_col).cast("double").alias("actual"), *NETWORK_INPUTS)
    )
    n_blocks = {
        "ride_block": max(
            1, math.ceil(samples.count() / rows_per_task(rides.sparkSession))
        ),
        "network_block": math.ceil(weights.count() / MAX_BROADCAST_NETWORKS),
    }

    def bucket_and_replicate(
        df: DataFrame, bucket_col: str, replica_col: str, hash_cols: Sequence[str]
    ) -> DataFrame:
        bucketed_df = df.withColumn(
            bucket_col,
            pmod(xxhash64(*hash_cols), lit(n_blocks[bucket_col])).cast("int"),
        )
        return bucketed_df.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_blocks[replica_col] - 1)))
        )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(batches)
        ride_rows = block.filter(block["layers"].is_null())
        inputs = as_matrix(ride_rows.select(NETWORK_INPUTS).columns)
        actual = ride_rows["actual"].combine_chunks()
        for weight_row in block.filter(block["layers"].is_valid()).to_pylist():
            key_cols = {
                name: pa.repeat(weight_row[name], len(ride_rows))
                for name in VERSION_KEY
            }
            yield pa.record_batch(
                key_cols
                | {
                    "actual": actual,
                    "predicted": Network.from_row(weight_row).predict(inputs),
                }
            )

    networks = bucket_and_replicate(weights, "network_block", "ride_block", VERSION_KEY)
    rides = bucket_and_replicate(
        samples, "ride_block", "network_block", samples.columns
    )
    combined_df = rides.unionByName(networks, allowMissingColumns=True)
    return combined_df.groupBy(*n_blocks).applyInArrow(predict, _EACH_SCHEMA)


def _score_with_shuffle(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``output`` by salting each version's rows into task-sized groups and replicating its network to each group."""

    def predict(samples: pa.Table, saved: pa.Table) -> pa.Table:
        outputs = pa.nulls(len(samples), pa.float64())
        if len(samples) and len(saved):
            network = Network.from_row(saved.to_pylist()[0])
            outputs = pa.array(
                network.predict(as_matrix(samples.select(NETWORK_INPUTS).columns))
            )
        return samples.append_column("output", outputs)

    rows = materialize(rows)
    n_salts = F.col("n_salts")
    salt_counts = rows.groupBy(*VERSION_KEY).agg(
        ceil(count("*") / rows_per_task(rows.sparkSession)).alias("n_salts")
    )
    salt_counts = materialize(salt_counts.join(weights, VERSION_KEY, "left_semi"))
    joined_df = join_lookup(rows, salt_counts, VERSION_KEY)
    salted_df = joined_df.filter(n_salts.isNotNull()).withColumn(
        "salt", pmod(xxhash64(*get_hashable_columns(rows)), n_salts)
    )
    salted_weights = weights.join(salt_counts, VERSION_KEY).withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    cogrouped = salted_df.groupBy(*VERSION_KEY, "salt").cogroup(
        salted_weights.drop("n_salts").groupBy(*VERSION_KEY, "salt")
    )
    scored_df = cogrouped.applyInArrow(
        predict, salted_df.withColumn("output", lit(None).cast("double")).schema
    )
    return scored_df.unionByName(
        joined_df.filter(n_salts.isNull()), allowMissingColumns=True
    )

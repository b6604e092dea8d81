"""Materialized intermediate tables with size statistics, and joins that use them to choose a strategy."""

from collections.abc import Callable, Sequence
from contextvars import copy_context
from dataclasses import dataclass, replace
from functools import wraps
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from ridecast.skew.joins import salted_join
from ridecast.skew.sizing import get_broadcast_threshold, decoded_bytes
from ridecast.sources.scratch import materialize, scratch_scope

# Broadcast materialized tables up to this size to avoid shuffling the texts they are joined to.
MAX_BROADCAST_BYTES = 16 << 20


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame with its row count, decoded size in bytes and any additional aggregates."""

    rows: DataFrame
    count: int
    n_bytes: int
    totals: dict[str, Any]

    def select(self, *columns: Column | str) -> Self:
        """Select or rename columns, keeping the original size as an upper bound."""
        return replace(self, rows=self.rows.select(*columns))

    def among(self, other: Self, key: str) -> Self:
        """Prefilter for a join to ``other`` with a broadcast semi join. No-op if ``other`` can't be broadcast."""
        if not _fits_broadcast(other):
            return self
        return replace(
            self,
            rows=self.rows.join(broadcast(other.rows.select(key)), key, "left_semi"),
        )


def materialize_with_stats(df: DataFrame, **aggregates: Column) -> MaterializedTable:
    """Write ``df`` to shared scratch storage, collecting its size and the given aggregates in the same pass."""
    observation = Observation()
    metrics = {
        "count": F.count(lit(1)),
        "n_bytes": decoded_bytes(df.schema),
        **aggregates,
    }
    materialized = materialize(
        df.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    stats = dict(observation.get)
    return MaterializedTable(
        materialized, stats.pop("count"), stats.pop("n_bytes"), stats
    )


def attach(
    df: DataFrame,
    lookup: MaterializedTable,
    keys: Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table, using a broadcast join if it fits and a shuffle join that salts hot keys otherwise."""
    if _fits_broadcast(lookup):
        return df.join(broadcast(lookup.rows), list(keys), how)
    return salted_join(df, lookup.rows, keys, how, sample_from)


def join_lookup_by_id(
    df: DataFrame, lookup: MaterializedTable, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like ``attach``, but without salting, since unique join keys can't be skewed."""
    return df.join(
        lookup.rows.hint("broadcast" if _fits_broadcast(lookup) else "merge"),
        list(keys),
        how,
    )


def prune_if_broadcastable(
    df: DataFrame, excluded: MaterializedTable, key: str
) -> DataFrame:
    """Drop rows whose key is in ``excluded`` with a broadcast anti join. No-op if it can't be broadcast."""
    return (
        join_lookup_by_id(df, excluded, [key], "left_anti")
        if _fits_broadcast(excluded)
        else df
    )


def _fits_broadcast(table: MaterializedTable) -> bool:
    return (
        table.n_bytes <= MAX_BROADCAST_BYTES
        and get_broadcast_threshold(table.rows.sparkSession) >= 0
    )


def tidy[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate an operator to materialize its result and then clean up its intermediate tables."""

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope():
            return caller_context.run(materialize, operator(*args, **kwargs))

    return wrapper

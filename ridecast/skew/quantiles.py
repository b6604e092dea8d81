"""Exact percentiles per group, without sorting an entire group or collecting its values in one task.

The first pass builds a histogram of each group over logarithmic bands to locate the band containing each
percentile. The second pass ranks only the values in those bands.

A *ranked value* is a row with a ``value``, its frequency ``weight``, the number of values ranked
``below`` it and its group size ``n``.
"""

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, when

from ridecast.functions.columns import any_of
from ridecast.functions.numbers import log_bucket
from ridecast.skew.joins import join_lookup
from ridecast.skew.running import (
    sum_before,
    sum_overall,
    with_running,
    with_running_in_small_groups,
)
from ridecast.skew.sizing import is_small, materialize_lookup

# Accuracy for callers that use ``percentile_approx`` instead. The relative rank error is at most 1 / accuracy.
PERCENTILE_ACCURACY = 1000
_BANDS_PER_DOUBLING = 8


class Percentile(NamedTuple):
    """A percentile definition, where ``share`` is a fraction between 0 and 1.

    If ``interpolated``, it is evaluated at zero-based position ``share * (n - 1)`` of the sorted values.
    Otherwise it uses the nearest-rank method: the smallest value with a cumulative fraction of at least ``share``.
    """

    share: float
    interpolated: bool = True

    def position(self) -> Column:
        """Return the percentile's zero-based position among a group's ``n`` sorted values."""
        if self.interpolated:
            return (col("n") - 1) * self.share
        return ceil(col("n") * Decimal(str(self.share))).cast("bigint") - 1

    def of_ranked_values(self) -> Column:
        """Aggregate ranked values into the percentile. They must include the two values around its position."""
        position = self.position()
        low_rank = floor(position)
        high_rank = ceil(position)
        low, high = (
            F.max(when(_overlaps_rank_range(rank, rank), col("value")))
            for rank in (low_rank, high_rank)
        )
        return when(low == high, low).otherwise(
            low + (high - low) * F.max(position - low_rank)
        )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    percentiles: Mapping[str, Percentile],
) -> DataFrame:
    """Return one row per group with its keys, size ``n`` and named percentiles. Keys and values must be non-null."""
    values_df = df.select(*keys, value.alias("value"))
    if is_small(values_df):
        ranked_df = _rank_small_groups(
            values_df.withColumn("weight", lit(1)), keys, "value"
        )
    else:
        ranked_df = _rank_target_bands(values_df, keys, percentiles.values())
    percentile_exprs = [
        percentile.of_ranked_values().alias(name)
        for name, percentile in percentiles.items()
    ]
    return ranked_df.groupBy(*keys).agg(F.max("n").alias("n"), *percentile_exprs)


def rank_candidates(candidates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank a contiguous range of each group's distinct values, given their weights and ``n``.

    ``n_smaller`` is the rank offset: the number of values in the group below the entire range.
    """
    ranked_df = with_running(
        candidates_df, keys, ["value"], {"below": sum_before(col("weight"))}
    )
    return ranked_df.withColumn("below", col("n_smaller") + col("below"))


def _overlaps_rank_range(first_rank: Column, last_rank: Column) -> Column:
    """Check whether a ranked value overlaps the inclusive range from ``first_rank`` to ``last_rank``."""
    below = col("below")
    return (below <= last_rank) & (first_rank < below + col("weight"))


def _rank_small_groups(
    weighted_df: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    weight = col("weight")
    rank_aggregates = {"below": sum_before(weight), "n": sum_overall(weight)}
    return with_running_in_small_groups(weighted_df, keys, [order], rank_aggregates)


def _rank_target_bands(
    values_df: DataFrame, keys: Sequence[str], percentiles: Iterable[Percentile]
) -> DataFrame:
    band_keys = [*keys, "band"]
    banded_df = values_df.withColumn(
        "band", log_bucket(col("value"), _BANDS_PER_DOUBLING)
    )
    # The finite range of a double bounds the number of bands per group.
    histogram_df = _rank_small_groups(
        banded_df.groupBy(*band_keys).agg(count("*").alias("weight")), keys, "band"
    )
    positions = [percentile.position() for percentile in percentiles]
    is_target_band = any_of(
        _overlaps_rank_range(floor(position), ceil(position)) for position in positions
    )
    target_bands_df = histogram_df.filter(is_target_band).select(
        *band_keys, "n", col("below").alias("n_smaller")
    )
    candidates_df = (
        join_lookup(banded_df, materialize_lookup(target_bands_df), band_keys, "inner")
        .groupBy(*target_bands_df.columns, "value")
        .agg(count("*").alias("weight"))
    )
    return rank_candidates(candidates_df, band_keys)

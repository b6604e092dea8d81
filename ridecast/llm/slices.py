"""Prefix sums over hash-ordered rows. Equal-width hash ranges split each group evenly without sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, shiftright

from ridecast.skew.running import sum_before, with_running
from ridecast.sources.scratch import materialize


def hash_slice(hash_col: Column, n_slices: Column | int) -> Column:
    """Map a 64-bit hash to one of ``n_slices`` equal-width ranges. The slice index is non-decreasing in the hash."""
    return floor((shiftright(hash_col, 16) / 2.0**48 + 0.5) * n_slices)


def with_exclusive_prefix_sum(
    df: DataFrame, key: str, order: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``value`` over preceding rows with the same key, scaling to any number of rows per key.

    ``df`` is read twice. It must have a ``slice`` column that is non-decreasing in ``order`` and splits each key
    into small ranges. Only the per-slice totals are accumulated across a whole key.
    """
    totals = materialize(df.groupBy(key, "slice").agg(F.sum(value).alias("total")))
    offsets = with_running(
        totals, [key], ["slice"], {"slice_start": sum_before(col("total"))}, totals
    )
    preceding_window = (
        Window.partitionBy(key, "slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_prefix_sum = coalesce(F.sum(value).over(preceding_window), lit(0))
    joined = df.join(offsets.drop("total"), [key, "slice"])
    return joined.withColumn(output_col, col("slice_start") + slice_prefix_sum).drop(
        "slice", "slice_start"
    )

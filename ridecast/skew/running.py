"""Skew-resistant running aggregates over ordered groups of any size.

A window function processes an entire group in one task. This module samples the data to detect oversized
groups and choose boundaries that split them into ranges. Each range is a separate window partition, whose
results are combined with one-row summaries of the group's other ranges. For a running sum:

    values           3 1 | 4 1 | 5 9
    within a range   0 3 | 0 4 | 0 5
    carry-over       0   | 4   | 9
    sum_before       0 3 | 4 8 | 9 14

Range boundaries affect only load balancing, never the result. With no boundaries, the plan
is a regular window.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    from_json,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from ridecast.skew.sizing import is_small, materialize_if_large, rows_per_task

# Range size grows when the boundary count would exceed this, which bounds the data collected or broadcast.
_MAX_RANGE_BOUNDARIES = 20_000
_SAMPLED_ROWS_PER_RANGE = 16
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class RunningAggregate(NamedTuple):
    """A window function over ``value`` that can be computed separately for each range.

    ``over`` applies the function to a column over a window. ``summarize`` reduces a range's values, given
    their sort keys, to one partial aggregate. ``combine`` merges the local result from a row's own range
    with the carry-over from the other ranges, which is null if the group is not split.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sum_before(value: Column) -> RunningAggregate:
    """Sum ``value`` over the preceding rows, defaulting to 0 if there are none."""
    return RunningAggregate(
        value,
        over=lambda column, window: coalesce(
            F.sum(column).over(_preceding_rows_frame(window)), lit(0)
        ),
        summarize=lambda column, _: F.sum(column),
        combine=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def count_before() -> RunningAggregate:
    """Count the preceding rows."""
    return sum_before(lit(1))


def sum_overall(value: Column) -> RunningAggregate:
    """Sum ``value`` over the entire group."""
    return RunningAggregate(
        value,
        over=lambda column, window: F.sum(column).over(_unbounded_frame(window)),
        summarize=lambda column, _: F.sum(column),
        combine=lambda local, carry: coalesce(carry, local),
    )


def min_before(value: Column) -> RunningAggregate:
    """Get the minimum value over the preceding rows."""
    return RunningAggregate(
        value,
        over=lambda column, window: F.min(column).over(_preceding_rows_frame(window)),
        summarize=lambda column, _: F.min(column),
        combine=least,
    )


def last_before(value: Column) -> RunningAggregate:
    """Get the last non-null value from the preceding rows."""
    return RunningAggregate(
        value,
        over=lambda column, window: last(column, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        summarize=lambda column, sort_key: max_by(
            column, when(column.isNotNull(), sort_key)
        ),
        combine=coalesce,
    )


def next_value(value: Column) -> RunningAggregate:
    """Get the next row's value, like ``lead``. The expression must never be null."""
    return RunningAggregate(
        value,
        over=lambda column, window: lead(column).over(window),
        summarize=min_by,
        combine=coalesce,
    )


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates partitioned by ``keys`` and sorted by ``order``, which must have no ties.

    Range boundaries are sampled from ``sample_from``, which should be cheap to read and have the same key and
    order columns, such as the source table of ``rows``. If it is omitted, a large input is materialized first.
    """
    if sample_from is None:
        rows = sample_from = materialize_if_large(rows)
    range_no = (
        None
        if is_small(sample_from)
        else _assign_balanced_ranges(sample_from.select(*keys, *order), keys, order)
    )
    if range_no is None:
        return with_running_in_small_groups(rows, keys, order, columns)
    return with_running_in_ranges(rows, keys, order, columns, range_no)


def with_running_in_small_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates like ``with_running``, using a regular window for groups of known bounded size."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {name: agg.over(agg.value, window) for name, agg in columns.items()}
    )


def with_running_in_ranges(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
    range_no: Column,
) -> DataFrame:
    """Add running aggregates like ``with_running``, using caller-defined ranges.

    ``range_no`` must be non-decreasing in each group's sort order, and null for all rows of unsplit groups. The
    number of ranges must have a fixed bound, because one row per range is broadcast.
    """
    local_window = Window.partitionBy("_range_no", *keys).orderBy(*order)
    cross_range_window = Window.partitionBy(*[f"_range.{key}" for key in keys]).orderBy(
        "_range._range_no"
    )
    summary_exprs = []
    carry_exprs = []
    result_exprs = []
    for name, agg in columns.items():
        summary_exprs.append(agg.summarize(agg.value, struct(*order)).alias(name))
        carry_exprs.append(
            agg.over(col(name), cross_range_window).alias(f"_carried_{name}")
        )
        result_exprs.append(
            agg.combine(
                agg.over(agg.value, local_window), col(f"_carried_{name}")
            ).alias(name)
        )

    # A struct join key makes the join null-safe, matching how a window groups null keys.
    ranged_df = rows.withColumn("_range_no", range_no).withColumn(
        "_range", struct(*keys, "_range_no")
    )
    carry_df = (
        ranged_df.filter("_range_no IS NOT NULL")
        .groupBy("_range")
        .agg(*summary_exprs)
        .select("_range", *carry_exprs)
    )
    return ranged_df.join(broadcast(carry_df), "_range", "left").select(
        *rows.columns, *result_exprs
    )


def _assign_balanced_ranges(
    sort_keys_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Column | None:
    """Return a range number expression that splits large groups evenly, or None if no group is large."""
    row_count = sort_keys_df.count()
    rows_per_range = max(
        rows_per_task(sort_keys_df.sparkSession), row_count // _MAX_RANGE_BOUNDARIES
    )
    if row_count <= rows_per_range:
        return None
    stride = min(rows_per_range, _SAMPLED_ROWS_PER_RANGE)
    sort_key = struct(*keys, *order)
    key_hash = xxhash64(*keys)
    boundaries = (
        sort_keys_df.sample(stride / rows_per_range, seed=0)
        .withColumn(
            "_index", row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        .filter(col("_index") % stride == 0)
        .select(
            key_hash.alias("key_hash"),
            to_json(sort_key, _JSON_OPTIONS).alias("position"),
        )
        .collect()
    )
    if not boundaries:
        return None
    # A single JSON literal sends all boundaries to the JVM in one call, and Spark constant-folds the parsing.
    boundaries_json = lit(f"[{','.join(boundary.position for boundary in boundaries)}]")
    sorted_boundaries = sort_array(
        from_json(boundaries_json, ArrayType(sort_keys_df.schema), _JSON_OPTIONS)
    )
    is_split = key_hash.isin(sorted({boundary.key_hash for boundary in boundaries}))
    # Making the search non-nullable lets Spark identify split groups without evaluating it.
    return when(
        is_split,
        coalesce(_bisect_right(sort_key, sorted_boundaries, len(boundaries)), lit(0)),
    )


def _bisect_right(value: Column, sorted_array: Column, size: int) -> Column:
    """Count the elements of a sorted array that are less than or equal to ``value``, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            try_element_at(sorted_array, count + step) <= value, count + step
        ).otherwise(count)

    return aggregate(
        lit([1 << power for power in reversed(range(size.bit_length()))]),
        lit(0),
        advance,
    )

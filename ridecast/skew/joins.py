"""Many-to-one joins on skewed join keys.

Spark's adaptive skew join doesn't apply when one side was just aggregated on the join key, or when
the next step relies on the join's partitioning. Both are common here, so hot keys are salted instead.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    log2,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from ridecast.functions.columns import first_match, quoted, unique_column_name
from ridecast.skew.sizing import (
    fits_broadcast,
    is_small,
    rows_per_task,
    get_shuffle_partitions,
    materialize_lookup,
)

# Expected number of sampled rows for a key that is exactly at the per-task row limit.
_SAMPLE_HITS = 20
# Salted keys are hash partitioned, so several salts per task are needed for an even distribution.
_SALTS_PER_TASK = 4
_MAX_PUSHDOWN_VALUES = 1000
_UNHASHABLE_TYPE = re.compile(r"map<|\bvariant\b(?!:)")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row, or a small fixed number of rows, per key.

    The lookup is broadcast if it fits the session's broadcast threshold; otherwise ``salted_join`` is used.
    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how, sample_from)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join like ``join_lookup``, but always shuffle both sides.

    The salt count of each hot key scales with its row count, and its lookup row is replicated once per salt.
    Sampling for hot keys affects only partitioning, never which rows match. If ``df`` is expensive to
    compute, pass a cheaper DataFrame with the same keys as ``sample_from``.
    """
    keys = list(keys)
    n_salts = _salts_per_key(df if sample_from is None else sample_from, keys)
    # The merge hints keep Spark from broadcasting a lookup that is small on disk but large in memory.
    if n_salts is None:
        return df.join(lookup_df.hint("merge"), keys, how)
    # The first hashable non-key column serves as the row ID. Hashing it with the partition ID distributes even
    # identical rows and, unlike a random salt, is deterministic across task retries.
    row_id_cols = [
        quoted(name) for name in get_hashable_columns(df) if name not in keys
    ][:1]
    salt_col = unique_column_name("_salt", df.columns + lookup_df.columns)
    salted_df = df.withColumn(
        salt_col, pmod(F.hash(spark_partition_id(), *row_id_cols), n_salts)
    )
    cast_lookup_df = lookup_df.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in keys}
    )
    replicated_df = cast_lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, salt_col], how).drop(
        salt_col
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join key appears in ``other_df``, which may contain duplicate keys."""
    return join_lookup(
        df, materialize_lookup(other_df.select(*keys).distinct()), keys, "left_semi"
    )


def look_up(source_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter like ``semi_join`` for files sorted by the first key, using predicate pushdown for small key sets."""
    key_values = [
        value
        for (value,) in keys_df.select(keys[0])
        .distinct()
        .take(_MAX_PUSHDOWN_VALUES + 1)
    ]
    if len(key_values) <= _MAX_PUSHDOWN_VALUES:
        source_df = source_df.filter(col(keys[0]).isin(key_values))
        if len(keys) == 1:
            return source_df
    return semi_join(source_df, keys_df, keys).select(*source_df.columns)


def get_hashable_columns(df: DataFrame) -> list[str]:
    """Return the columns that Spark can hash: those that don't contain a map or a variant."""
    return [name for name, dtype in df.dtypes if not _UNHASHABLE_TYPE.search(dtype)]


def _salts_per_key(df: DataFrame, keys: list[str]) -> Column | None:
    """Return an expression for the salt count of each row's key, or None if there are no hot keys.

    A key is hot if its row count exceeds both the per-task limit for a single key and a quarter of the average
    task's rows. At most four keys per task can be that large, which bounds the data collected to the driver.
    """
    if is_small(df):
        return None
    max_rows_per_task = rows_per_task(df.sparkSession)
    sample_fraction = min(1.0, _SAMPLE_HITS / max_rows_per_task)
    key_hash = xxhash64(*keys)
    hot_key_groups = (
        df.select(key_hash.alias("key_hash"))
        .sample(sample_fraction, seed=0)
        .groupBy("key_hash")
        .agg((count("*") / sample_fraction / max_rows_per_task).alias("tasks"))
        .filter("tasks > 1")
        .orderBy(desc("tasks"))
        .limit(_SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession))
        .groupBy(ceil(log2("tasks")).alias("doublings"))
        .agg(collect_list("key_hash").alias("key_hashes"))
        .collect()
    )
    cases = [
        (key_hash.isin(group.key_hashes), _SALTS_PER_TASK << group.doublings)
        for group in hot_key_groups
    ]
    return first_match(cases).otherwise(1) if cases else None

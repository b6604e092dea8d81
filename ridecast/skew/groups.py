"""Per-key row selection, deduplication and numbering. Selection reduces each group map-side before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from ridecast.skew.sizing import get_broadcast_threshold, get_shuffle_partitions
from ridecast.sources.scratch import materialize

# Maximum number of duplicate keys to broadcast, which takes 16 MB for ID keys.
_MAX_REPEATED_KEYS = 1_000_000


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, sorted by ``order`` with nulls first."""
    return _one_per_key(rows, keys, order, max_by)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order`` with nulls first."""
    return _one_per_key(rows, keys, order, min_by)


def _one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    aggregated_df = rows.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order)).alias("_row")
    )
    return aggregated_df.select(*keys, "_row.*")


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows for each key, with a 1-based row number in ``place``.

    Spark also applies a row number limit before the shuffle, so each task emits at most ``count``
    rows per key (for counts up to ``spark.sql.optimizer.windowGroupLimitThreshold``).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= count)


def drop_duplicate_rows(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows with map columns, which ``distinct`` can't compare. Rows that share a key must be identical.

    For a direct Parquet scan, only the keys are shuffled. Full rows are shuffled for any other source, or if
    the duplicate keys are too many to broadcast or include null, which a join would not match.
    """
    source_position = _origin(rows)
    if source_position is not None and get_broadcast_threshold(rows.sparkSession) >= 0:
        duplicate_keys_df = materialize(
            rows.groupBy(key).agg(F.count("*").alias("_n")).filter("_n > 1").select(key)
        )
        n_keys, n_non_null_keys = duplicate_keys_df.agg(
            F.count("*"), F.count(key)
        ).first()
        if n_keys == n_non_null_keys and n_keys <= _MAX_REPEATED_KEYS:
            return _keep_first_occurrence(
                rows.withColumn("_origin", source_position), key, duplicate_keys_df
            ).drop("_origin")
    return top_per_key(rows, [key], [key], 1).drop("place")


def _origin(rows: DataFrame) -> Column | None:
    """Return each row's file path and row index, which are stable however the scan is partitioned.

    Returns None unless the input is a direct Parquet scan, as a join or explode can give several rows one position.
    """
    if rows._jdf.queryExecution().analyzed().children().nonEmpty():
        return None
    try:
        metadata = rows.metadataColumn("_metadata")
        source_position = struct(metadata["file_path"], metadata["row_index"])
        rows.select(source_position)
    except AnalysisException:
        return None
    return source_position


def _keep_first_occurrence(
    rows: DataFrame, key: str, duplicate_keys_df: DataFrame
) -> DataFrame:
    """Keep the row with the lowest ``_origin`` for each duplicate key, dropping the others map-side."""
    duplicates_df = rows.select(key, "_origin").join(
        broadcast(duplicate_keys_df), key, "left_semi"
    )
    first_occurrences_df = top_per_key(duplicates_df, [key], ["_origin"], 1)
    first_hashes_df = first_occurrences_df.select(
        col(key).alias("_key"), xxhash64("_origin").alias("_kept")
    )
    is_duplicate = (col(key) == col("_key")) & (xxhash64("_origin") != col("_kept"))
    return rows.join(broadcast(first_hashes_df), is_duplicate, "left_anti")


def with_surrogate_ids(
    rows: DataFrame, name: str, id_offset: int, unique_by: Sequence[str]
) -> DataFrame:
    """Assign each row a unique, deterministic ID greater than ``id_offset``, without a global sort.

    Rows are hashed into ``n`` buckets, and bucket ``i`` assigns every ``n``-th ID, starting at the ``i``-th.
    """
    n_buckets = get_shuffle_partitions(rows.sparkSession)
    bucket = pmod(xxhash64(*unique_by), lit(n_buckets))
    index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*unique_by))
        .cast("bigint")
        - 1
    )
    return rows.withColumn(name, index * n_buckets + bucket + (id_offset + 1))

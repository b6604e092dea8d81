"""Deterministic train, validation and test splits based only on hashed row keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    concat,
    count_if,
    get,
    lit,
    shiftright,
    try_divide,
    xxhash64,
)

from ridecast.functions.columns import first_matching_label, stack_rows
from ridecast.functions.draws import percent_bucket
from ridecast.settings import SplitSettings
from ridecast.skew.running import count_before, sum_overall, with_running_in_ranges
from ridecast.skew.sizing import get_shuffle_partitions

SPLITS = ("train", "val", "test")
# The leading hash bits partition any number of rows into even ranges: a few per task, and at most 16,384.
_MAX_RANGE_BITS = 14


def with_stable_split(df: DataFrame, key: str, settings: SplitSettings) -> DataFrame:
    """Add ``bucket`` and ``split`` columns. Proportions are approximate, but a row's split is independent of other rows."""
    non_test_buckets = 100 - settings.test_percent
    val_buckets = non_test_buckets * settings.val_percent // 100
    bucket_counts = {
        "test": settings.test_percent,
        "val": val_buckets,
        "train": non_test_buckets - val_buckets,
    }
    # An array lookup references the bucket once, so a pushed-down filter on the split hashes each key only once.
    split_lookup = concat(
        *[array_repeat(lit(name), count) for name, count in bucket_counts.items()]
    )
    bucketed = df.withColumn("bucket", percent_bucket(key, settings.seed))
    return bucketed.withColumn("split", get(split_lookup, "bucket"))


def with_exact_split(df: DataFrame, key: str, settings: SplitSettings) -> DataFrame:
    """Add a ``split`` column with exact proportions, rounded in favour of the held-out sets. Keys must be unique.

    Rows are ranked by a hash of their key, so adding rows can reassign those near a split boundary.
    """
    hashed = df.withColumn("_hash", xxhash64(lit(f"{settings.seed}:split"), key))
    rank_aggs = {"_rank": count_before(), "_n": sum_overall(lit(1))}
    range_bits = min(
        _MAX_RANGE_BITS, (4 * get_shuffle_partitions(df.sparkSession)).bit_length()
    )
    ranked = with_running_in_ranges(
        hashed, [], ["_hash", key], rank_aggs, shiftright("_hash", 64 - range_bits)
    )
    n_non_test = _floor_percent_of(col("_n"), 100 - settings.test_percent)
    n_train = _floor_percent_of(n_non_test, 100 - settings.val_percent)
    split = first_matching_label(
        {"train": col("_rank") < n_train, "val": col("_rank") < n_non_test}
    ).otherwise("test")
    return ranked.select(*df.columns, split.alias("split"))


def _floor_percent_of(count: Column, percent: int) -> Column:
    return call_function("div", count * percent, lit(100))


def compute_split_overlap(
    df: DataFrame, key: str, settings: SplitSettings, evaluation_seed: int
) -> DataFrame:
    """Measure how a test set sampled with another seed overlaps the splits used in training, one row per split."""
    assignments = with_stable_split(
        df.select(key).distinct(), key, settings
    ).withColumn(
        "is_evaluated", percent_bucket(key, evaluation_seed) < settings.test_percent
    )
    overlap_metrics = {}
    for name in SPLITS:
        in_split = col("split") == name
        n_overlap = count_if(in_split & col("is_evaluated"))
        overlap_metrics[name] = {
            "n_records": count_if(in_split),
            "n_in_evaluation": n_overlap,
            "evaluation_share": try_divide(n_overlap, count_if("is_evaluated")),
            "leaks": lit(False) if name == "test" else n_overlap > 0,
        }
    return assignments.select(stack_rows("split", overlap_metrics))

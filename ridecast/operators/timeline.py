"""As-of joins against the registry history to find the model version that was live at a given time."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ridecast.functions.columns import struct_of
from ridecast.operators.registry import EVENT_ORDER, PRODUCTION, VERSION_KEY, in_stage
from ridecast.skew.groups import last_per_key
from ridecast.skew.joins import get_hashable_columns
from ridecast.skew.running import (
    last_before,
    next_value,
    with_running,
    with_running_in_small_groups,
)
from ridecast.skew.sizing import rows_per_task
from ridecast.sources.scratch import materialize

RELEASE_KEY = ["model_name", "released_at"]

# A history is broadcast only within both thresholds. The per-model limit keeps interval lookups fast.
MAX_BROADCAST_EVENTS = 200_000
MAX_BROADCAST_EVENTS_PER_MODEL = 500

# Versions are compared in a radix tree with eight children per node.
_BITS_PER_LEVEL = 3
_CHILDREN = 1 << _BITS_PER_LEVEL


class HistorySize(NamedTuple):
    """Total event count, maximum events per model, and a mask of the version bits that vary within any model."""

    total: int
    longest: int
    differing_bits: int

    def version_bits(self) -> int:
        """Return the number of low-order bits needed to distinguish any model's version numbers."""
        return (self.differing_bits % 2**64).bit_length()

    def fits_broadcast(self) -> bool:
        return (
            self.total <= MAX_BROADCAST_EVENTS
            and self.longest <= MAX_BROADCAST_EVENTS_PER_MODEL
        )


def releases(events: DataFrame) -> DataFrame:
    """Return ``model_name``, ``released_at`` and ``version`` for each continuous period with one live version."""
    changes = _get_live_version_changes(events, measure_history_size(events))
    return changes.select("model_name", "live.released_at", "live.version").filter(
        "version IS NOT NULL"
    )


def with_live_version(rows: DataFrame, time: str, events: DataFrame) -> DataFrame:
    """Add the model's live ``version`` as of each row's timestamp, including events at exactly that time."""
    return with_release(rows, time, events).drop("released_at")


def with_release(rows: DataFrame, time: str, events: DataFrame) -> DataFrame:
    """Add ``version`` as in ``with_live_version``, plus ``released_at``, the time that version went live.

    Only events that change a model's live version matter. If there are few, they are broadcast as
    intervals to avoid shuffling the rows. Otherwise they are unioned with the rows, and the version
    is forward-filled in time order.
    """
    size = measure_history_size(events)
    changes = _get_live_version_changes(events, size)
    if not size.fits_broadcast():
        changes = materialize(changes)
        size = measure_history_size(changes)
    return (
        _join_intervals(rows, time, changes)
        if size.fits_broadcast()
        else _merge_by_time(rows, time, changes)
    )


def measure_history_size(events: DataFrame) -> HistorySize:
    """Compute size statistics for the event history in a single pass."""
    differing_bits = bit_or("version").bitwiseXOR(bit_and("version"))
    model_stats = events.groupBy("model_name").agg(
        count("*").alias("n"), differing_bits.alias("bits")
    )
    return HistorySize(
        *(
            value or 0
            for value in model_stats.agg(F.sum("n"), F.max("n"), bit_or("bits")).first()
        )
    )


def _get_live_version_changes(events: DataFrame, size: HistorySize) -> DataFrame:
    add_running_aggs = with_running
    if size.longest <= rows_per_task(events.sparkSession):
        # Each model's events fit in one task, so all windows can share a single shuffle.
        events = events.repartition("model_name")
        add_running_aggs = with_running_in_small_groups
    timeline = _with_running_live_version(events, size.differing_bits, add_running_aggs)
    deduplicated = last_per_key(timeline, ["model_name", "changed_at"], ["event_id"])
    with_previous = add_running_aggs(
        deduplicated, ["model_name"], EVENT_ORDER, {"before": last_before(col("live"))}
    )
    changes = with_previous.filter("live IS DISTINCT FROM before").drop("before")
    return changes.withColumn(
        "live", col("live").withField("released_at", col("changed_at"))
    )


def _with_running_live_version(
    events: DataFrame, differing_bits: int, add_running_aggs: Callable[..., DataFrame]
) -> DataFrame:
    """The events, each with its model's ``live.version`` right after it.

    A running maximum won't do, because versions also leave Production. So the versions are the leaves
    of a tree, grouped by the digits of their numbers. At any moment a node's highest version in
    Production is the greatest among the latest states of its children. That takes one window per level
    in which the numbers differ, and there is always one row per event.

    ``live`` is a struct so that "no version" can be told from "no event yet".
    """
    event_columns = [*VERSION_KEY, *EVENT_ORDER]
    version, live = col("version"), col("live")
    timeline = events.select(
        *event_columns,
        struct_of(version=when(in_stage(PRODUCTION), version)).alias("live"),
    )
    updates = {
        f"child_{child}": when(col("child") == child, live)
        for child in range(_CHILDREN)
    }
    previous_states = {name: last_before(update) for name, update in updates.items()}
    max_version = greatest(
        *[coalesce(update, name)["version"] for name, update in updates.items()]
    )
    for shift in range(0, 64, _BITS_PER_LEVEL):
        if (differing_bits >> shift) % _CHILDREN:
            prefix = shiftrightunsigned(version, shift)
            nodes = timeline.withColumns(
                {
                    "node": shiftrightunsigned(prefix, _BITS_PER_LEVEL),
                    "child": prefix.bitwiseAND(_CHILDREN - 1),
                }
            )
            nodes = add_running_aggs(
                nodes, ["model_name", "node"], EVENT_ORDER, previous_states
            )
            timeline = nodes.select(
                *event_columns, struct_of(version=max_version).alias("live")
            )
    return timeline


def _join_intervals(rows: DataFrame, time: str, changes: DataFrame) -> DataFrame:
    interval_end = {"_until": next_value(col("changed_at"))}
    intervals = with_running_in_small_groups(
        changes, ["model_name"], EVENT_ORDER, interval_end
    ).select(col("model_name").alias("_model"), "_until", "live.*")
    timestamp = col(time)
    in_interval = (col("released_at") <= timestamp) & (
        isnull("_until") | (timestamp < col("_until"))
    )
    joined = rows.join(
        broadcast(intervals), (col("model_name") == col("_model")) & in_interval, "left"
    )
    return joined.select(*rows.columns, "version", "released_at")


def _merge_by_time(rows: DataFrame, time: str, changes: DataFrame) -> DataFrame:
    # Changes sort before rows with the same timestamp. The hash lets tied rows be split across partitions.
    tagged_rows = rows.withColumns(
        {"_is_row": lit(True), "_tiebreak": xxhash64(*get_hashable_columns(rows))}
    )
    tagged_changes = changes.select(
        "model_name",
        col("changed_at").alias(time),
        lit(False).alias("_is_row"),
        col("event_id").alias("_tiebreak"),
        "live",
    )
    combined = tagged_rows.unionByName(tagged_changes, allowMissingColumns=True)
    filled = with_running(
        combined,
        ["model_name"],
        [time, "_is_row", "_tiebreak"],
        {"_live": last_before(col("live"))},
    )
    return filled.filter("_is_row").select(*rows.columns, "_live.*")

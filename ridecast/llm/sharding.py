"""Assign documents to shards with best-fit-decreasing bin packing, keeping identical texts together as a group.

There are too many groups to pack in one task, so they are hashed into partitions (``lane``) of a few thousand. Each
partition packs its groups into small bundles (``parcel``), which become the items of the next level, until one task
can pack a range of whole shards. The first partition of each level is left unbundled so that its small items can
fill the gaps between bundles.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    xxhash64,
)

from ridecast.llm.bin_packing import best_fit, best_fit_into_n_bins
from ridecast.llm.frames import MaterializedTable, attach, materialize_with_stats, tidy
from ridecast.llm.ids import deduplicate_by_id, select_texts_by_id
from ridecast.llm.slices import hash_slice, with_exclusive_prefix_sum
from ridecast.skew.running import sum_before, with_running
from ridecast.sources.scratch import materialize

_ITEMS_PER_PARCEL = 64
_MIN_PARCELS_PER_SHARD = 32
# The last shard of each partition may be underfilled.
_SHARDS_PER_LANE = 256
_DOCUMENTS_PER_SLICE = 256


@tidy
def assign_shards(
    documents: DataFrame,
    capacity: int | None = None,
    n_shards: int | None = None,
    lane_items: int = 4096,
) -> DataFrame:
    """Assign each document a shard and a slot within it, both numbered consecutively from 0.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``. A document's size is the UTF-8 byte length
    of its text plus 1; a null text counts as zero bytes.

    Pass either ``capacity`` in bytes, to use as few shards as the packing allows, or ``n_shards``, to search for the
    smallest capacity that fits into that many shards, which nearly equalises their sizes. A group larger than the
    capacity gets its own shard, and with very few groups the last shards may be empty. Slots are ordered by a hash
    of the id, giving a pseudo-random order within each shard. The result is independent of input order and
    partitioning.
    """
    if (capacity is None) == (n_shards is None) or min(
        lane_items - 3, capacity or n_shards or 0
    ) < 1:
        raise ValueError(
            "give either a positive capacity or a positive n_shards, and at least 4 lane_items"
        )
    doc_sizes = select_texts_by_id(documents).selectExpr(
        "doc_id",
        "octet_length(text) + 1L AS size",
        "crc32(binary(text)) AS text_crc32",
        "xxhash64(text) AS item",
    )
    doc_sizes = materialize(doc_sizes)
    groups = materialize_with_stats(
        doc_sizes.groupBy("item").agg(F.sum("size").alias("size")),
        size=expr("coalesce(sum(size), 0)"),
    )
    assigned = materialize(
        attach(
            doc_sizes,
            _assign_groups_to_shards(groups, capacity, n_shards, lane_items),
            ["item"],
            "inner",
        )
    )

    slice_counts = materialize_with_stats(
        assigned.groupBy("shard").agg(
            ceil(count("*") / _DOCUMENTS_PER_SLICE).alias("n_slices")
        )
    )
    hashed = attach(assigned, slice_counts, ["shard"], "inner").withColumn(
        "draw", xxhash64("doc_id")
    )
    sliced = hashed.withColumn("slice", hash_slice(col("draw"), col("n_slices")))
    numbered = with_exclusive_prefix_sum(
        sliced, "shard", ["draw", "doc_id"], lit(1), "slot"
    )
    return numbered.select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(documents: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write the documents to a new directory as Parquet, partitioned by ``shard`` and sorted by ``slot`` in each file.

    Existing ``shard`` and ``slot`` columns are replaced. A large shard is written by several tasks.
    """
    sort_cols = ["shard", "slot"]
    sharded = deduplicate_by_id(documents.drop(*sort_cols), "doc_id").join(
        assignment.select("doc_id", *sort_cols), "doc_id"
    )
    sharded.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.partitionBy("shard").parquet(output_dir)


def _assign_groups_to_shards(
    groups: MaterializedTable,
    capacity: int | None,
    n_shards: int | None,
    lane_items: int,
) -> MaterializedTable:
    """Return the mapping from ``item`` to ``shard``."""
    expected_size = capacity or math.ceil(groups.totals["size"] / n_shards)
    expected_shards = n_shards or math.ceil(groups.totals["size"] / capacity)
    items, levels = _bundle_small_items(groups.rows, expected_size, lane_items)

    def pack_into_shards(lane: int, sizes: Sequence[int]) -> list[int]:
        if capacity:
            return best_fit(sizes, capacity)
        return best_fit_into_n_bins(
            sizes, min(_SHARDS_PER_LANE, n_shards - lane * _SHARDS_PER_LANE)
        )

    packed = _pack_partitions(
        items,
        floor(hash_slice(col("item"), expected_shards) / _SHARDS_PER_LANE),
        pack_into_shards,
    )
    bin_counts = (
        packed.groupBy("lane")
        .agg((F.max("bin") + 1).alias("n_bins"))
        .withColumn("corpus", lit(0))
    )
    shard_offsets = with_running(
        materialize(bin_counts),
        ["corpus"],
        ["lane"],
        {"first": sum_before(col("n_bins"))},
    )
    shards = packed.join(shard_offsets, "lane").selectExpr(
        "item", "int(first + bin) AS shard"
    )
    for bundle_items in reversed(levels):
        shards = bundle_items.join(
            shards.withColumnRenamed("item", "parcel"), "parcel"
        ).select("item", "shard")
    return materialize_with_stats(shards)


def _bundle_small_items(
    items: DataFrame, shard_size: int, lane_items: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Bundle items until they are few or large enough. Return the top-level items and each level's bundle mapping."""
    levels, is_unbundled = [], lit(False)
    while True:
        n_items, mean_size = (
            items.filter(~is_unbundled)
            .agg(count("*"), avg(least("size", lit(shard_size))))
            .first()
        )
        if n_items <= lane_items or 4 * mean_size > shard_size / _MIN_PARCELS_PER_SHARD:
            return items, levels
        bundle_capacity = int(
            min(_ITEMS_PER_PARCEL * mean_size, shard_size / _MIN_PARCELS_PER_SHARD)
        )
        lane = hash_slice(col("item"), math.ceil(n_items / lane_items))
        levels.append(
            _pack_partitions(
                items, lane, partial(_pack_unless_first_partition, room=bundle_capacity)
            )
        )
        items = materialize(
            levels[-1]
            .groupBy(col("parcel").alias("item"))
            .agg(F.sum("size").alias("size"))
        )
        is_unbundled = lane == 0


def _pack_unless_first_partition(
    lane: int, sizes: Sequence[int], room: int
) -> Sequence[int]:
    return best_fit(sizes, room) if lane else range(len(sizes))


def _pack_partitions(
    items: DataFrame,
    lane: Column,
    pack_fn: Callable[[int, Sequence[int]], Sequence[int]],
) -> DataFrame:
    """Bin-pack each partition independently.

    Adds ``lane`` (the partition), ``bin`` (the bin within it) and ``parcel`` (the bundle id: the bin's first item).
    """

    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("item", "ascending")])
        bins = pack_fn(table["lane"][0].as_py(), table["size"].to_pylist())
        first_item_by_bin: dict[int, int] = {}
        bundle_ids = [
            first_item_by_bin.setdefault(bin_id, item)
            for bin_id, item in zip(bins, table["item"].to_pylist())
        ]
        return table.append_column("bin", pa.array(bins)).append_column(
            "parcel", pa.array(bundle_ids)
        )

    partitions = items.withColumn("lane", lane).groupBy("lane")
    schema = "item bigint, size bigint, lane bigint, bin bigint, parcel bigint"
    return materialize(partitions.applyInArrow(pack_partition, schema))

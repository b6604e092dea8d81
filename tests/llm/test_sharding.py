"""Tests for bin packing, checked against a linear scan of all bins, and for the shard assignment built on it."""

import math
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridecast.llm import sharding
from ridecast.llm.bin_packing import best_fit, best_fit_into_n_bins
from ridecast.llm.sharding import assign_shards, write_shards
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_tuples

SIZES = st.lists(st.integers(1, 130), max_size=60).map(
    lambda sizes: sorted(sizes, reverse=True)
)


@given(SIZES)
@settings(deadline=None, database=None)
def test_best_fit_assigns_each_item_to_tightest_bin(sizes):
    free_space = []
    for size, bin_index in zip(sizes, best_fit(sizes, 100), strict=True):
        if candidates := [space for space in free_space if space >= size]:
            assert free_space[bin_index] == min(candidates)
        else:
            assert bin_index == len(free_space)
            free_space.append(100)
        free_space[bin_index] -= size


@given(SIZES, st.integers(1, 9))
@settings(deadline=None, database=None)
def test_capacity_search_never_exceeds_n_bins(sizes, n_bins):
    assert set(best_fit_into_n_bins(sizes, n_bins)) <= set(range(n_bins))


def validate_and_get_shard_sizes(assignment_df, texts):
    """Validate a shard assignment and return the sorted shard sizes.

    Every text must be assigned, duplicates must share a shard, and shard and slot numbers must be contiguous.
    """
    assignment_pdf = (
        assignment_df.orderBy("doc_id")
        .toPandas()
        .assign(text=[(text or "").encode() for text in texts])
    )
    assert list(zip(assignment_pdf["size"], assignment_pdf.text_crc32)) == [
        (len(text) + 1, zlib.crc32(text)) for text in assignment_pdf.text
    ]
    assert (assignment_pdf.groupby("text").shard.nunique() == 1).all()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignment_pdf.groupby("shard").slot
    )
    shard_sizes = assignment_pdf.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(len(shard_sizes)))
    return sorted(shard_sizes)


def test_other_shards_stay_balanced_with_oversized_duplicate_group(spark):
    texts = (
        [generate_text(n, 1 + n % 9) for n in range(6000)]
        + [generate_text(0, 9)] * 3000
        + [None, "", "é"]
    )
    *other_sizes, largest_size = validate_and_get_shard_sizes(
        assign_shards(documents(spark, texts), n_shards=4, lane_items=64), texts
    )
    assert (
        largest_size >= 3000 * len(generate_text(0, 9))
        and len(other_sizes) == 3
        and other_sizes[-1] < 1.01 * other_sizes[0]
    )


def test_fixed_capacity_shards_are_tightly_packed_and_writable(spark, out, monkeypatch):
    monkeypatch.setattr(sharding, "_SHARDS_PER_LANE", 20)
    texts = [generate_text(n % 500, 1 + n % 50) for n in range(600)] + ["x" * 200_000]
    corpus_df = documents(spark, texts)
    assignment_df = assign_shards(corpus_df, capacity=9000)
    *other_sizes, largest_size = validate_and_get_shard_sizes(assignment_df, texts)
    assert (
        largest_size == 200_001
        and max(other_sizes) <= 9000
        and len(other_sizes) <= math.ceil(sum(other_sizes) / 9000) + 2
    )
    write_shards(corpus_df, assignment_df, out)
    assert collect_sorted_tuples(
        spark.read.parquet(out), "doc_id", "shard", "slot"
    ) == collect_sorted_tuples(assignment_df, "doc_id", "shard", "slot")


def test_assign_shards_accepts_empty_input_and_requires_count_or_capacity(spark):
    assert assign_shards(documents(spark, []), n_shards=16).count() == 0
    with pytest.raises(ValueError, match="either"):
        assign_shards(documents(spark, []))

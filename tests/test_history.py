"""Tests for micro-batch reads from a stream's event history."""

from pathlib import Path

import pyarrow.parquet as pq

from ridecast.sources.tables import create_local_dataframe
from ridecast.streaming import history as history_module
from ridecast.streaming.history import EventHistory
from tests.support import at, count_scanned_rows, collect_sorted_tuples

SCHEMA = "id bigint, seen_at timestamp_ntz"


def rows(spark, ids):
    """Return a DataFrame with one row per id, timestamped `id` seconds after the base time."""
    return create_local_dataframe(
        spark, [{"id": n, "seen_at": at(n / 60)} for n in ids], SCHEMA
    )


def test_scan_size_stays_bounded_for_in_order_batches(spark, out):
    history = EventHistory(spark, out, "seen", SCHEMA, "seen_at")
    scanned_row_counts = []
    file_counts = []
    for batch_id in range(26):
        batch_df = rows(spark, range(3000 * batch_id, 3000 * batch_id + 3000))
        lookback_df = history.around(batch_id, batch_df, minutes_before=1)
        assert len(lookback_df.collect()) == (60 if batch_id else 0)
        scanned_row_counts.append(count_scanned_rows(lookback_df))
        file_counts.append(len(lookback_df.inputFiles()))
        history.append(batch_id, batch_df)
    assert 0 < max(scanned_row_counts) <= 2000 and max(file_counts) <= 9


def test_late_rows_are_deduplicated_across_compactions_and_restarts(
    spark, out, monkeypatch
):
    monkeypatch.setattr(history_module, "_MERGED_BATCHES", (4, 2))
    monkeypatch.setattr(history_module, "_MAX_RANGES", 2)
    history = EventHistory(spark, out, "seen", SCHEMA, "seen_at")
    for batch_id in range(5):
        history.append_unseen(batch_id, rows(spark, [0, 0, 10**batch_id]), "id")
    assert [folder.name for folder in Path(history.path, "_merged").iterdir()] == [
        "batches-0-3"
    ]
    for _ in range(2):
        history = EventHistory(spark, out, "seen", SCHEMA, "seen_at")
        late_df = rows(spark, [-(10**8), 1, 1000, 1001, 10_000])
        assert collect_sorted_tuples(history.append_unseen(5, late_df, "id"), "id") == [
            (-(10**8),),
            (1001,),
        ]
    expected_ids = [-(10**8), 0, 1, 10, 100, 1000, 1001, 10_000]
    assert [n for (n,) in collect_sorted_tuples(history.read(), "id")] == expected_ids
    assert sorted(pq.read_table(history.path)["id"].to_pylist()) == expected_ids


def test_key_lookup_skips_non_matching_parquet_pages(spark, out):
    history = EventHistory(spark, out, "seen", SCHEMA, "seen_at", sorted_by="id")
    history.append(0, rows(spark, range(50_000)))
    matched_df = history.around(
        1, rows(spark, [7, 40_000]), minutes_before=1440, same=["id"]
    )
    assert [row.id for row in matched_df.collect()] == [
        7,
        40_000,
    ] and count_scanned_rows(matched_df) <= 4000

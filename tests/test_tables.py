"""Tests for reading input tables and for idempotent, fault-tolerant table writes."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridecast.session import run_concurrently
from ridecast.sources.incremental import AppendOnlyTable, SnapshotTable, UpsertTable
from ridecast.sources.schemas import SCHEMAS
from ridecast.sources.scratch import materialize, scratch_scope, get_shared_folder
from ridecast.sources.tables import (
    check_schema,
    create_local_dataframe,
    read_table,
    upsert_by_key,
)
from tests.support import append_rows, run, collect_sorted_tuples


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def test_schema_check_reports_all_mismatches(spark, data):
    append_rows(
        data,
        "trips",
        pa.table({"trip_id": ["t"], "route_id": [7], "service_id": ["s"]}),
    )
    with pytest.raises(
        ValueError, match="route_id is bigint, expected string; shape_id is missing"
    ):
        check_schema(spark, data, "trips")


def test_read_table_uses_first_data_folder_containing_table(spark, data, out):
    append_rows(data, "trips", [dict(trip_id="stored")])
    append_rows(data, "routes", [dict(route_id="stored")])
    append_rows(out, "routes", [dict(route_id="revised")])
    assert [
        read_table(spark, [out, data], name).first()[0] for name in ("trips", "routes")
    ] == ["stored", "revised"]


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_table_folder(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    folder_before = get_table_folder(materialize(spark.range(3)))
    with scratch_scope():
        scoped_folders = run_concurrently(
            spark, *[lambda: get_table_folder(materialize(spark.range(3)))] * 2
        )
    folder_after = get_table_folder(materialize(spark.range(3)))
    assert [
        folder.exists() for folder in (folder_before, *scoped_folders, folder_after)
    ] == [True, False, False, True]


def test_intermediate_tables_are_written_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_append_only_table_is_idempotent_and_ignores_uncommitted_entries(spark, out):
    table = AppendOnlyTable(spark, out, "log", "id bigint")
    assert table.read().count() == 0
    table.append("a", spark.range(2))
    table.append("a", spark.range(9))
    uncommitted_folder = Path(table.path, "entry=b")
    uncommitted_folder.mkdir()
    pq.write_table(pa.table({"id": [99]}), uncommitted_folder / "part-0.parquet")
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]
    table.append("b", spark.range(2, 3))
    table.append_unseen(spark.range(4), ["id"])
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (2,), (3,)]


def test_append_only_table_rejects_path_traversal_in_entry_name(spark, out):
    with pytest.raises(ValueError):
        AppendOnlyTable(spark, out, "log", "id bigint").append(
            "../elsewhere", spark.range(1)
        )


def test_upsert_table_applies_replayed_batch_once_across_compaction(
    spark, out, monkeypatch
):
    monkeypatch.setattr(UpsertTable, "MAX_CHANGES", 2)
    for batch_id in (0, 1, 1, 2, 2, 3):
        table = UpsertTable(spark, out, "counts", "id bigint, n bigint", add_up)
        table.upsert(batch_id, spark.range(batch_id + 1).selectExpr("id", "1L AS n"))
    assert collect_sorted_tuples(table.read()) == [(0, 4), (1, 3), (2, 2), (3, 1)]
    assert collect_sorted_tuples(table.read(before_batch=2)) == [(0, 2), (1, 1)]
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2


def test_upsert_table_removes_obsolete_parts_except_from_previous_runs(
    spark, out, monkeypatch
):
    monkeypatch.setattr(UpsertTable, "MAX_CHANGES", 2)
    previous_run_table, table = (
        UpsertTable(spark, out, "counts", "id bigint, n bigint", add_up)
        for _ in range(2)
    )
    for batch_id in range(7):
        (table if batch_id else previous_run_table).upsert(
            batch_id, spark.range(1).selectExpr("id", "1L AS n")
        )
    part_numbers = sorted(int(part.name[-1]) for part in Path(table.path).iterdir())
    assert collect_sorted_tuples(table.read()) == [(0, 7)] and part_numbers == [
        1,
        5,
        6,
        7,
        7,
    ]


def test_snapshot_revision_writes_only_changed_rows(spark, out):
    table = SnapshotTable(spark, out, "runs", SCHEMAS["runs"])
    rows = [run(str(n), tags={"a": "1", "b": "2"}) for n in range(5)]
    table.revise(create_local_dataframe(spark, rows, table.schema))
    rows[0]["tags"] = {"b": "2", "a": "1"}
    for status in ("FAILED", "KILLED"):
        rows[1]["status"] = status
        table.revise(create_local_dataframe(spark, [*rows, run("new")], table.schema))
    revisions = [
        pq.read_table(folder)["run_id"].to_pylist()
        for folder in sorted(Path(table.path).glob("revision-*"))
    ]
    assert list(map(sorted, revisions)) == [["1", "new"], ["1"]]
    expected = [(row["run_id"], row["status"]) for row in (*rows, run("new"))]
    assert collect_sorted_tuples(table.read(), "run_id", "status") == expected
    assert (
        collect_sorted_tuples(read_table(spark, out, "runs"), "run_id", "status")
        == expected
    )


@pytest.mark.parametrize("kind", ["parquet", "json"])
def test_upsert_by_key_replaces_only_matching_keys_and_limits_file_count(
    spark, out, kind
):
    def upsert_rows(*rows):
        df = create_local_dataframe(
            spark, [dict(name=name, n=n) for name, n in rows], "name string, n bigint"
        )
        upsert_by_key(df, out, "report", ["name"], kind)

    unchanged_rows = [(f"{n:03d}", n) for n in range(100)]
    upsert_rows()
    upsert_rows((None, 1), ("a/b", 2), ("a/b", 3), *unchanged_rows)
    upsert_rows((None, 4), ("a/b", 5))
    upsert_rows()
    assert collect_sorted_tuples(
        spark.read.load(f"{out}/report.{kind}", kind), "name", "n"
    ) == [(None, 4), *unchanged_rows, ("a/b", 5)]
    assert len(list(Path(out).rglob("part-*"))) <= 12

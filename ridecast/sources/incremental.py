"""Parquet tables written incrementally across runs or micro-batches.

Each write goes to its own subfolder, named after its request or batch. This makes writes idempotent:
retrying after a failure neither loses nor duplicates rows, and no write modifies rows committed by
another. Each table assumes a single writer at a time.
"""

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import map_entries, sort_array, struct
from pyspark.sql.types import MapType, StructType

from ridecast.skew.joins import look_up
from ridecast.sources import files, tables
from ridecast.sources.schemas import SCHEMAS
from ridecast.sources.tables import (
    CHANGES,
    DRAFT_SUFFIX,
    ENTRY,
    REVISION,
    SNAPSHOT,
    DataDir,
)

# Generated IDs start at this offset, high enough to avoid collisions with input table IDs as those tables grow.
GENERATED_ID_OFFSET = 1 << 52


class _Table:
    def __init__(
        self, spark: SparkSession, folder: str, name: str, schema: str
    ) -> None:
        self.spark = spark
        self.path = tables.table_path(folder, name)
        self.schema = StructType.fromDDL(schema)
        self._made = files.CreatedFolderTracker(spark)

    def _read(
        self, parts: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        return tables.read_parts(
            self.spark,
            [files.child(self.path, part) for part in parts],
            schema or self.schema,
        )

    def _write_once(self, part: str, rows: DataFrame, **options: str) -> None:
        folder = files.child(self.path, part)
        if not files.is_committed(self.spark, folder):
            rows.write.mode("overwrite").options(
                **files.FOLDER_COMMIT_OPTIONS, **options
            ).parquet(folder)
            self._made.add(folder)

    def _drop_if_own(self, parts: Iterable[str]) -> None:
        """Delete the given superseded parts, skipping any that this run did not write."""
        self._made.remove_any(files.child(self.path, part) for part in parts)


class AppendOnlyTable(_Table):
    """An append-only table of named entries, each committed atomically."""

    def entries(self) -> list[str]:
        """Return the names of the committed entries."""
        parts = files.list_committed_subfolders(self.spark, self.path)
        return [part.removeprefix(ENTRY) for part in tables.get_current_entries(parts)]

    def read(self, entries: Sequence[str] | None = None) -> DataFrame:
        """Read the given entries, or all entries by default."""
        return self._read(
            ENTRY + name for name in (self.entries() if entries is None else entries)
        )

    def append(self, name: str | int, rows: DataFrame) -> DataFrame:
        """Append an entry unless the name already exists, and return the stored entry.

        Columns outside the table schema are stored with the entry, but ``read`` omits them.
        """
        if not re.fullmatch(r"[\w.-]+", str(name), re.ASCII):
            raise ValueError(
                f"{name!r} may hold only letters, digits, '_', '.' and '-'"
            )
        self._write_once(f"{ENTRY}{name}", rows)
        self._drop_if_own([f"{ENTRY}{name}{DRAFT_SUFFIX}"])
        return self._read([f"{ENTRY}{name}"], rows.schema)

    def draft(self, name: str, rows: DataFrame) -> None:
        """Write a draft under a new name. Readers see it until the final entry with that name is appended."""
        self.append(name + DRAFT_SUFFIX, rows)

    def append_unseen(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose keys are not yet in the table. The input must be unique by ``keys``."""
        entries = self.entries()
        new_df = (
            rows.join(self.read(entries), list(keys), "left_anti") if entries else rows
        )
        self.append(f"{len(entries):010d}", new_df.to(self.schema))


class IncrementalReplica(AppendOnlyTable):
    """A replica of an input table in an output folder, which loads new source rows incrementally."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        data_dir: DataDir | None,
        keys: Sequence[str],
    ) -> None:
        super().__init__(spark, folder, name, SCHEMAS[name])
        self._name, self._keys = name, list(keys)
        self._sources = [
            source
            for source in tables.list_data_folders(data_dir)
            if source != str(folder)
        ]
        self.refresh()

    def refresh(self) -> None:
        """Append source rows with new keys, skipping the comparison if the source files are unchanged."""
        if not tables.has_table(self.spark, self._sources, self._name):
            return
        entries = self.entries()
        entry = f"input-{tables.fingerprint(self.spark, self._sources, self._name)}"
        if entry not in entries:
            source_df = tables.read_table(self.spark, self._sources, self._name)
            self.append(
                entry,
                (
                    source_df.join(self.read(entries), self._keys, "left_anti")
                    if entries
                    else source_df
                ),
            )


class SnapshotTable(_Table):
    """A table keyed by its first column and stored as a versioned snapshot plus subsequent revisions.

    This allows the next version to be computed from the current one, which remains active until the write
    commits. Parts older than the latest snapshot are unused and may be expired.
    """

    MAX_CHANGES = 24

    def exists(self) -> bool:
        """Check whether the table has any committed parts."""
        return bool(self._current_parts())

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._read(self._current_parts())

    def on_top_of(self, base_df: DataFrame, key: str) -> DataFrame:
        """Overlay this table on ``base_df``, returning its rows plus base rows with no matching key."""
        current_df = self.read()
        unmatched_df = (
            base_df.join(current_df, key, "left_anti") if self.exists() else base_df
        )
        return current_df.unionByName(unmatched_df, allowMissingColumns=True)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write the rows as a new snapshot and return the stored snapshot.

        Columns outside the table schema are stored with the snapshot, but ``read`` omits them.
        """
        parts = self._current_parts()
        part = _format_part_name(
            SNAPSHOT, _parse_part_number(parts[-1]) + 1 if parts else 0
        )
        self._write_once(part, rows)
        return self._read([part], rows.schema)

    def revise(self, rows: DataFrame) -> DataFrame:
        """Update the table like ``replace``, writing only new or changed rows. ``rows`` must include all current keys.

        After ``MAX_CHANGES`` revisions, the next write is a full snapshot.
        """
        parts = self._current_parts()
        if not parts or len(parts) > self.MAX_CHANGES:
            return self.replace(rows)
        key = self.schema.names[0]
        content = self._comparable().alias("_content")
        current_df = self.read().select(key, content)
        changed_df = (
            rows.to(self.schema)
            .select("*", content)
            .join(current_df, [key, "_content"], "left_anti")
        )
        self._write_once(
            _format_part_name(REVISION, _parse_part_number(parts[-1]) + 1),
            changed_df.drop("_content"),
        )
        return rows

    def _comparable(self) -> Column:
        """Build a comparable struct of all columns, converting maps to sorted entry arrays."""
        map_cols = {
            field.name for field in self.schema if isinstance(field.dataType, MapType)
        }
        values = [
            sort_array(map_entries(name)).alias(name) if name in map_cols else name
            for name in self.schema.names
        ]
        return struct(*values)

    def _current_parts(self, max_part_number: int | None = None) -> list[str]:
        """List the latest snapshot and subsequent parts, ignoring any numbered above ``max_part_number``."""
        active_parts: list[str] = []
        parts = files.list_committed_subfolders(self.spark, self.path)
        for part in sorted(
            parts,
            key=lambda name: (_parse_part_number(name), name.startswith(SNAPSHOT)),
        ):
            if max_part_number is None or _parse_part_number(part) <= max_part_number:
                active_parts = (
                    [part] if part.startswith(SNAPSHOT) else [*active_parts, part]
                )
        return active_parts


class UpsertTable(SnapshotTable):
    """A merge-on-read table with one row per key, where each micro-batch writes only its changed rows.

    Readers merge the changes into the latest snapshot. ``merge`` reduces rows with the same key to one row and
    must be commutative and associative. Batch N writes part N + 1, reserving part 0 for an initial
    snapshot. Files are sorted by the first column.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, folder, name, schema)
        self._merge = merge

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read the current table, or its state just before batch ``before_batch`` first ran."""
        parts = self._current_parts(before_batch)
        return (
            self._merge(self._read(parts)).to(self.schema)
            if len(parts) > 1
            else self._read(parts)
        )

    def look_up(
        self, keys_df: DataFrame, keys: Sequence[str], before_batch: int | None = None
    ) -> DataFrame:
        """Like ``read``, but merge only the rows that match ``keys_df`` on the leading columns ``keys``."""
        return self._merge(
            look_up(self._read(self._current_parts(before_batch)), keys_df, keys)
        ).to(self.schema)

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert a batch's changed rows, which must be unique by key. Compact after ``MAX_CHANGES`` writes."""
        self._write_sorted(
            _format_part_name(CHANGES, batch_id + 1), rows.to(self.schema)
        )
        if len(self._current_parts()) > self.MAX_CHANGES:
            self.compact()

    def compact(self) -> None:
        """Compact the table into a new snapshot if it has changed since the last one.

        The compacted parts are retained for batch retries and active readers. Older parts written by this run are
        deleted so that files don't accumulate in a long-running stream.
        """
        parts = self._current_parts()
        if parts and parts[-1].startswith(CHANGES):
            self._write_sorted(
                _format_part_name(SNAPSHOT, _parse_part_number(parts[-1])), self.read()
            )
            committed_parts = files.list_committed_subfolders(self.spark, self.path)
            self._drop_if_own(set(committed_parts) - {*parts, *self._current_parts()})

    def _write_sorted(self, part: str, rows: DataFrame) -> None:
        self._write_once(
            part,
            rows.sortWithinPartitions(self.schema.names[0]),
            **tables.SMALL_PAGE_OPTIONS,
        )


def _format_part_name(prefix: str, number: int) -> str:
    return f"{prefix}{number:010d}"


def _parse_part_number(name: str) -> int:
    return int(name.rpartition("-")[2])

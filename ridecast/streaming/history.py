"""Persistent event history for stream deduplication and late-data handling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor
from pyspark.sql.types import StructType

from ridecast.functions.times import epoch_millis
from ridecast.skew.joins import look_up
from ridecast.skew.sizing import fits_broadcast, materialize_if_large
from ridecast.sources import files
from ridecast.sources.tables import SMALL_PAGE_OPTIONS, read_parquet, table_path

# Spark doesn't push timestamp_ntz predicates down to Parquet, so event time is also stored as epoch milliseconds.
_MILLIS = "epoch_millis"
_MINUTE, _HOUR = 60_000, 3_600_000
# Number of consecutive batches merged at each compaction level, largest first.
_MERGED_BATCHES = (4096, 512, 64, 8)
# Maximum time ranges per scan. Above this limit the closest ranges are merged, which can only widen the scan.
_MAX_RANGES = 256


class EventHistory:
    """A Parquet table of a stream's rows, with one sorted folder per batch.

    Each batch scans only the time ranges covering its own rows. Predicate pushdown lets Parquet statistics skip all
    other pages, so lookup cost scales with batch size, even for rows that arrive years late. To limit the number of
    files opened, every 8 batches are compacted into an hour-partitioned copy under ``_merged``, every 8 such copies
    are compacted again, and so on. Lookups read only earlier batches, so a batch is safe to retry.

    Files are sorted by ``time``, unless ``sorted_by`` specifies a lookup key to sort by instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        time: str,
        sorted_by: str | None = None,
    ) -> None:
        self.path = table_path(folder, name)
        self.schema = StructType.fromDDL(schema)
        self._spark = spark
        self._time = time
        self._stored = StructType.fromDDL(f"{schema}, {_MILLIS} bigint")
        self._order = sorted_by or _MILLIS
        self._copies = files.CreatedFolderTracker(spark)

    def read(self) -> DataFrame:
        """Return all stored rows."""
        has_rows = files.is_committed(self._spark, self._folder(range(1)))
        return read_parquet(
            self._spark, [self.path] if has_rows else [], self.schema
        ).to(self.schema)

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch unless an earlier attempt already committed it, and return the stored rows."""
        folder = self._folder(range(batch_id, batch_id + 1))
        if not files.is_committed(self._spark, folder):
            with_millis = rows.to(self.schema).withColumn(
                _MILLIS, epoch_millis(col(self._time))
            )
            self._write(
                with_millis.hint("rebalance").sortWithinPartitions(self._order), folder
            )
        return read_parquet(self._spark, [folder], self.schema)

    def unseen(self, batch_id: int, rows: DataFrame, key: str) -> DataFrame:
        """Drop exact duplicates within a batch and rows whose ``key`` appeared in an earlier batch.

        Assumes that a duplicate has the same event time as the original.
        """
        if not batch_id:
            return rows.distinct()
        rows = materialize_if_large(rows.distinct())
        seen_keys = self.around(batch_id, rows).select(key)
        if fits_broadcast(rows.select(key)):
            # An anti-join can't broadcast its left side, so prefilter to avoid shuffling all nearby history rows.
            seen_keys = seen_keys.join(broadcast(rows.select(key)), key, "left_semi")
        return rows.join(seen_keys, key, "left_anti")

    def append_unseen(self, batch_id: int, rows: DataFrame, key: str) -> DataFrame:
        """Deduplicate a batch with ``unseen``, then append and return the new rows."""
        return self.append(batch_id, self.unseen(batch_id, rows.to(self.schema), key))

    def around(
        self,
        batch_id: int,
        rows: DataFrame,
        time: str | None = None,
        minutes_before: int = 0,
        minutes_after: int = 0,
        same: Sequence[str] = (),
    ) -> DataFrame:
        """Return rows from earlier batches within the given window around the ``time`` of any input row.

        The result may also include rows between windows. ``same`` lists join keys on which a returned row must match
        an input row. One time range per distinct input minute is collected to the driver.
        """
        if not batch_id:
            return read_parquet(self._spark, [], self.schema)
        event_ms = epoch_millis(col(time or self._time))
        minute_bounds = (
            rows.groupBy(floor(event_ms / _MINUTE))
            .agg(F.min(event_ms), F.max(event_ms))
            .collect()
        )
        before_ms = minutes_before * _MINUTE
        after_ms = minutes_after * _MINUTE + 1
        ranges = _merge_ranges(
            sorted(
                (min_ms - before_ms, max_ms + after_ms)
                for _, min_ms, max_ms in minute_bounds
            )
        )
        predicate = (
            " OR ".join(
                f"{_MILLIS} >= {start}L AND {_MILLIS} < {end}L" for start, end in ranges
            )
            or "false"
        )
        candidates = read_parquet(
            self._spark, self._folders_for(batch_id, ranges), self._stored
        ).filter(predicate)
        return (look_up(candidates, rows, same) if same else candidates).drop(_MILLIS)

    def _folders_for(
        self, batch_id: int, time_ranges: list[tuple[int, int]]
    ) -> list[str]:
        """List the folders to scan for earlier batches, pruning hourly partitions outside ``time_ranges``."""
        folders = []
        for batches in _get_covering_batch_ranges(range(batch_id)):
            if len(batches) == 1:
                folders.append(self._folder(batches))
                continue
            for name in files.list_names(self._spark, self._merged(batches), "hour=*"):
                hour_start = int(name.removeprefix("hour=")) * _HOUR
                if any(
                    start < hour_start + _HOUR and hour_start < end
                    for start, end in time_ranges
                ):
                    folders.append(files.child(self._folder(batches), name))
        return folders

    def _merged(self, batches: range) -> str:
        """Return the folder for a range of batches, compacting them first if needed."""
        folder = self._folder(batches)
        if len(batches) > 1 and not files.is_committed(self._spark, folder):
            sources = [
                self._merged(part)
                for part in _get_covering_batch_ranges(
                    batches, shorter_than=len(batches)
                )
            ]
            rows = (
                self._spark.read.schema(self._stored)
                .option("recursiveFileLookup", True)
                .parquet(*sources)
            )
            with_hour = rows.withColumn("hour", floor(col(_MILLIS) / _HOUR))
            sort_keys = ["hour", self._order]
            self._write(
                with_hour.repartitionByRange(*sort_keys).sortWithinPartitions(
                    *sort_keys
                ),
                folder,
                "hour",
            )
            self._copies.add(folder)
            self._copies.remove_any(sources)
        return folder

    def _folder(self, batches: range) -> str:
        if len(batches) == 1:
            return files.child(self.path, f"batch_id={batches.start}")
        return files.child(
            self.path, "_merged", f"batches-{batches.start}-{batches.stop - 1}"
        )

    @staticmethod
    def _write(rows: DataFrame, folder: str, *partition_by: str) -> None:
        writer = rows.write.mode("overwrite").options(
            **SMALL_PAGE_OPTIONS, **files.FOLDER_COMMIT_OPTIONS
        )
        writer.partitionBy(*partition_by).parquet(folder)


def _get_covering_batch_ranges(
    batches: range, shorter_than: float = float("inf")
) -> list[range]:
    """Split a batch range into the fewest compacted ranges and single batches that cover it."""
    subranges, start = [], batches.start
    for length in (*_MERGED_BATCHES, 1):
        while length < shorter_than and start + length <= batches.stop:
            subranges.append(range(start, start + length))
            start += length
    return subranges


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge ranges into at most ``_MAX_RANGES`` disjoint ranges, preserving the widest gaps.

    Both the starts and the ends of the input ranges must be in ascending order.
    """
    if not ranges:
        return []
    gaps = sorted(
        (ranges[index][0] - ranges[index - 1][1], index)
        for index in range(1, len(ranges))
    )
    splits = sorted(index for width, index in gaps[1 - _MAX_RANGES :] if width > 0)
    return [
        (ranges[start][0], ranges[stop - 1][1])
        for start, stop in zip([0, *splits], [*splits, len(ranges)])
    ]

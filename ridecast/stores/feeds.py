"""Storage for schedule feeds: one typed table per known file, a quarantine table and a load report.

Each load appends a numbered entry to every table and commits by writing its report. A feed's current
rows come from its latest committed load. As a result, a changed feed is replaced atomically across all
tables, partial loads are never visible, and unchanged feeds aren't reloaded.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ridecast.operators.feed_load import (
    REPORT_SCHEMA,
    checked_lines,
    summarize_feeds,
    load_report,
    cast_valid_records,
)
from ridecast.session import run_concurrently
from ridecast.skew.groups import last_per_key
from ridecast.skew.joins import join_lookup
from ridecast.sources import files
from ridecast.sources.feeds import FEED_FILES, QUARANTINE_SCHEMA
from ridecast.sources.incremental import AppendOnlyTable
from ridecast.sources.scratch import materialize


class FeedStore:
    """Store for loaded feeds, located under ``feeds`` in an output folder."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        def open_table(name: str, schema: str) -> AppendOnlyTable:
            return AppendOnlyTable(
                spark, files.child(output_dir, "feeds"), name, f"{schema}, load_no int"
            )

        self._spark = spark
        self._report = open_table("report", REPORT_SCHEMA)
        self._quarantine = open_table("quarantine", QUARANTINE_SCHEMA)
        self._tables = {
            name: open_table(name.removesuffix(".txt"), _build_typed_schema(name))
            for name in FEED_FILES
        }

    def table(self, file_name: str) -> DataFrame:
        """Return the current typed records for a known file across all feeds."""
        return self._current_rows(self._tables[file_name])

    def quarantine(self) -> DataFrame:
        """Return the current feeds' lines that were quarantined for a wrong field count or a type error."""
        return self._current_rows(self._quarantine)

    def load(self, feed_files: DataFrame) -> DataFrame:
        """Load new or changed feeds and return the report for all given feeds."""
        feeds = summarize_feeds(feed_files)
        if self._report.entries():
            changed = materialize(
                feeds.join(
                    self._latest_reports(), ["feed_id", "fingerprint"], "left_anti"
                )
            )
            if not changed.isEmpty():
                self._write_load(
                    join_lookup(
                        feed_files, changed.select("feed_id"), ["feed_id"], "left_semi"
                    ),
                    changed,
                )
            report = self._latest_reports().join(feed_files, "feed_id", "left_semi")
        else:
            report = self._write_load(feed_files, feeds)
        return report.drop("fingerprint", "load_no")

    def _latest_reports(self) -> DataFrame:
        return last_per_key(self._report.read(), ["feed_id", "file_name"], ["load_no"])

    def _current_rows(self, table: AppendOnlyTable) -> DataFrame:
        latest_loads = (
            self._report.read()
            .groupBy("feed_id")
            .agg(F.max("load_no").alias("load_no"))
        )
        return join_lookup(
            table.read(), latest_loads, ["feed_id", "load_no"], "left_semi"
        ).drop("load_no")

    def _write_load(self, feed_files: DataFrame, feeds: DataFrame) -> DataFrame:
        # Don't reuse the numbers of uncommitted loads, as their rows may be stale.
        load_nos = [
            int(entry)
            for table in (self._quarantine, *self._tables.values())
            for entry in table.entries()
        ]
        load_no = max(load_nos, default=0) + 1

        def append(table: AppendOnlyTable, df: DataFrame) -> DataFrame:
            return table.append(
                load_no, df.withColumn("load_no", lit(load_no)).to(table.schema)
            )

        # Validate all lines in one pass and partition by file name, so each table scans only its own partition.
        lines = materialize(checked_lines(feed_files), "file_name")
        run_concurrently(
            self._spark,
            partial(append, self._quarantine, lines.filter("reason IS NOT NULL")),
            *[
                partial(append, table, cast_valid_records(lines, name))
                for name, table in self._tables.items()
            ],
        )
        return append(self._report, load_report(lines, feeds))


def _build_typed_schema(file_name: str) -> str:
    columns = [
        f"{column} {field_type.spark_type}"
        for column, field_type in FEED_FILES[file_name].items()
    ]
    return ", ".join(["feed_id bigint", *columns])

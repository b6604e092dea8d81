"""Upserts of routes and trips from delivered feeds into the stored tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from ridecast.functions.columns import first_matching_label, struct_of
from ridecast.skew.groups import last_per_key
from ridecast.sources.feeds import (
    parse_feed_lines,
    get_typed_field,
    get_rejection_reason,
)
from ridecast.sources.schemas import SCHEMAS

# Lineage columns identify a row's source and define merge precedence. They are persisted with the row
# so that a late-arriving older feed can't overwrite a newer one. They are null for pre-existing rows.
LINEAGE_COLUMNS = ("delivered_at", "feed_id", "line_no")
_LINEAGE_SCHEMA = "delivered_at timestamp_ntz, feed_id bigint, line_no int"


@dataclass(frozen=True)
class FeedMerge:
    """Upserts the records of one schedule file into the stored table of the same name."""

    table: str
    key: str
    values: tuple[str, ...]

    @property
    def schema(self) -> str:
        """The table's schema, including the lineage columns."""
        return f"{SCHEMAS[self.table]}, {_LINEAGE_SCHEMA}"

    def checked_lines(self, feed_files: DataFrame) -> DataFrame:
        """Parse the file's lines into typed columns, setting a rejection ``reason`` on invalid lines."""
        file_name = f"{self.table}.txt"
        return parse_feed_lines(feed_files, file_name).select(
            *LINEAGE_COLUMNS,
            "file_name",
            "line",
            *[
                get_typed_field(file_name, column).alias(column)
                for column in (self.key, *self.values)
            ],
            get_rejection_reason(file_name, self.values, self.key).alias("reason"),
        )

    def newest(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the most recently delivered row."""
        return last_per_key(
            df.select(self.key, *self.values, *LINEAGE_COLUMNS),
            [self.key],
            LINEAGE_COLUMNS,
        )

    def revisions(self, lines: DataFrame) -> DataFrame:
        """Return the latest valid record per key from the output of ``checked_lines``."""
        return self.newest(lines.filter("reason IS NULL"))

    def merge(self, target: DataFrame, lines: DataFrame) -> DataFrame:
        """Return ``target`` with the valid lines upserted. ``target`` must include the lineage columns.

        Each row's ``action`` is inserted, updated, unchanged, or kept if its key has no valid incoming record.
        """
        record_struct = struct_of(
            data=struct(*self.values), origin=struct(*LINEAGE_COLUMNS)
        )
        old, new = col("old"), col("new")
        latest = when(old.isNull() | (new["origin"] >= old["origin"]), new).otherwise(
            old
        )
        action_conditions = {
            "inserted": old.isNull(),
            "kept": new.isNull(),
            "unchanged": latest["data"] == old["data"],
        }
        return (
            target.select(self.key, record_struct.alias("old"))
            .join(
                self.revisions(lines).select(self.key, record_struct.alias("new")),
                self.key,
                "full",
            )
            .withColumns(
                {
                    "winner": latest,
                    "action": first_matching_label(action_conditions).otherwise(
                        "updated"
                    ),
                }
            )
            .select(self.key, "winner.data.*", "winner.origin.*", "action")
        )


ROUTES_MERGE = FeedMerge(
    "routes",
    "route_id",
    ("route_short_name", "agency_id", "route_long_name", "route_type"),
)
TRIPS_MERGE = FeedMerge("trips", "trip_id", ("route_id", "service_id", "shape_id"))


def select_quarantined_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines in the quarantine table schema."""
    return lines.filter("reason IS NOT NULL").select(
        "feed_id", "file_name", "line_no", "line", "reason"
    )

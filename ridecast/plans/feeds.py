"""Schedule feed jobs: load and validate feed files, and report on routes, fares and service days."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ridecast.operators import feed_checks, routes, schedule
from ridecast.operators.feed_load import checked_lines, cast_valid_records
from ridecast.operators.feed_merge import (
    LINEAGE_COLUMNS,
    TRIPS_MERGE,
    select_quarantined_lines,
)
from ridecast.session import run_concurrently
from ridecast.skew.sizing import materialize_if_large
from ridecast.sources import files
from ridecast.sources.feeds import FEED_FILES, QUARANTINE_SCHEMA, read_feed_files
from ridecast.sources.incremental import AppendOnlyTable, SnapshotTable
from ridecast.sources.plain_feeds import read_plain_feeds
from ridecast.sources.scratch import materialize, resolve_output_folder
from ridecast.sources.tables import (
    DataDir,
    list_data_folders,
    read_table,
    read_tables,
    write_report,
    write_table,
)
from ridecast.stores.feeds import FeedStore


def feed_load(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Load schedule feed files into typed tables, and report loaded and rejected line counts.

    Writes one table per supported file under ``feeds``, and quarantines lines with the wrong field count
    or a type mismatch. Read the output through ``FeedStore``. Reloading a feed overwrites
    its rows.

    Returns line counts per feed and supported file, including missing files. A feed is ``trainable`` if it
    has routes, trips, stops and stop times.
    """
    return FeedStore(spark, resolve_output_folder(spark, output_dir)).load(
        read_feed_files(spark, data_dir)
    )


def schedule_folder_load(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Load a folder of plain schedule files into one typed table per file. Fields may be quoted.

    Writes the tables under ``schedule``, which can then be used as a data folder with ``routes`` and ``trips``.
    Lines with the wrong field count, a type mismatch or a missing id go to its ``quarantine`` table, and ``report``
    holds the read and quarantined line counts per file. A rerun overwrites all outputs.

    Returns the loaded routes, each with its number of loaded trips.
    """
    folder = files.child(resolve_output_folder(spark, output_dir), "schedule")
    feed_files = read_plain_feeds(spark, list_data_folders(data_dir)[0], FEED_FILES)
    lines = materialize(checked_lines(feed_files, needs_id=True), "file_name")
    report = lines.groupBy("file_name").agg(
        count("*").alias("n_read"), count("reason").alias("n_quarantined")
    )

    def load_file(file_name: str) -> DataFrame:
        return write_table(
            cast_valid_records(lines, file_name).drop("feed_id"),
            folder,
            file_name.removesuffix(".txt"),
        )

    *loaded_tables, _, _ = run_concurrently(
        spark,
        *[partial(load_file, file_name) for file_name in FEED_FILES],
        lambda: write_table(
            select_quarantined_lines(lines).drop("feed_id"), folder, "quarantine"
        ),
        lambda: write_report(report, folder, "report"),
    )
    tables_by_file = dict(zip(FEED_FILES, loaded_tables, strict=True))
    return routes.with_trip_counts(
        tables_by_file["routes.txt"], tables_by_file["trips.txt"]
    )


def trips_upsert(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming trips into a snapshot of the stored trips.

    The latest record for a trip overwrites existing values, even with nulls, and no rows are deleted. Later runs
    continue from the snapshot, so reprocessing the same files is idempotent. Invalid lines go to ``trips_quarantine``.

    Returns every trip with its ``action``: inserted, updated, unchanged, or kept if it has no incoming record.
    """
    folder = resolve_output_folder(spark, output_dir)
    trips_table = SnapshotTable(spark, folder, "trips", TRIPS_MERGE.schema)
    quarantine_table = AppendOnlyTable(
        spark, folder, "trips_quarantine", QUARANTINE_SCHEMA
    )
    lines = materialize_if_large(
        TRIPS_MERGE.checked_lines(read_feed_files(spark, data_dir))
    )
    existing_trips = trips_table.on_top_of(
        read_table(spark, data_dir, "trips").distinct(), "trip_id"
    )
    merged, _ = run_concurrently(
        spark,
        lambda: trips_table.revise(TRIPS_MERGE.merge(existing_trips, lines)),
        lambda: quarantine_table.append_unseen(
            select_quarantined_lines(lines), ["feed_id", "line_no", "line"]
        ),
    )
    return merged.drop(*LINEAGE_COLUMNS)


def feed_duplicate_keys(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find duplicate keys within each schedule file.

    Returns one row per feed, file and duplicate key. ``n_variants`` counts the distinct lines for the key:
    one means harmless exact duplicates, more means a conflict that the publisher should resolve.
    """
    return feed_checks.find_duplicate_keys(read_feed_files(spark, data_dir))


def feed_null_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the null rate of every expected column in each feed file.

    ``in_header`` distinguishes a missing column from one that is present but empty. Files without
    records are omitted.
    """
    return feed_checks.compute_null_rates(read_feed_files(spark, data_dir))


def feed_orphan_references(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find orphaned foreign keys: route, trip, stop, service, agency and fare ids a feed uses but doesn't define.

    Returns one row per feed, referencing file, column and id, with the number of records that reference it.
    """
    return feed_checks.find_orphan_references(read_feed_files(spark, data_dir))


def route_fares(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Join each feed's routes to their fares.

    Returns one row per route and fare. A route with no matching fare rule has one row with a null fare.
    """
    return schedule.join_route_fares(read_feed_files(spark, data_dir))


def agency_route_directory(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Join each feed's routes to their agencies.

    Includes routes without a matching agency and agencies without routes; ``link`` holds the match status.
    """
    return schedule.build_agency_directory(read_feed_files(spark, data_dir))


def service_dates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Expand each weekly service calendar into one row per service date.

    A calendar with an unparseable date, or an end date before its start date, produces no rows.
    """
    return schedule.get_service_dates(read_feed_files(spark, data_dir))


def scheduled_trips_per_day(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count each feed's trips, routes and services for every date with at least one scheduled trip."""
    return schedule.count_trips_per_day(read_feed_files(spark, data_dir))


def scheduled_trip_features(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each scheduled trip's duration, distance and speed from its stop times and stop coordinates.

    Distance is the sum of great-circle distances between consecutive stops, or null if any stop lacks coordinates.
    """
    return schedule.compute_trip_measurements(read_feed_files(spark, data_dir))


def trips_with_routes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Left join route details onto the stored trips.

    No rows are dropped or deduplicated; ``route_found`` is false where the route id is null or unmatched.
    """
    route_columns = ("route_short_name", "agency_id", "route_long_name", "route_type")
    return routes.with_route(
        *read_tables(spark, data_dir, "trips", "routes"), *route_columns
    )


def agency_trip_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the stored trips and the routes they serve by agency and route type, with subtotals and a grand total.

    ``level`` (type, agency or total) distinguishes a subtotal from a group whose agency or type is null.
    """
    return routes.count_trips_by_agency(
        *read_tables(spark, data_dir, "trips", "routes")
    )


def route_endpoints(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse each stored route's origin and destination from its name, and its line and direction from its id.

    Route ``7012A`` named "Quay to Hill" is direction A of line 7012, from Quay to Hill. This is a fallback
    for the direction column that many feeds lack.
    """
    return routes.parse_route_endpoints(read_table(spark, data_dir, "routes"))

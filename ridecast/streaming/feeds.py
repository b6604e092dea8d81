"""Streaming job that updates the routes table from incoming schedule feeds."""

from pyspark.sql import DataFrame, SparkSession

from ridecast.operators.feed_merge import ROUTES_MERGE, select_quarantined_lines
from ridecast.session import run_concurrently
from ridecast.settings import DEFAULTS, Settings
from ridecast.skew.sizing import materialize_if_large
from ridecast.sources.feeds import QUARANTINE_SCHEMA
from ridecast.sources.incremental import AppendOnlyTable, UpsertTable
from ridecast.sources.tables import DataDir, read_table
from ridecast.streaming.runner import StreamRunner


def feed_arrival_stream(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the routes from each incoming feed into a copy of the stored routes table.

    The record with the latest delivery time is kept for each route, regardless of arrival order. Invalid lines go to
    ``routes_quarantine``. Returns the ``routes`` table, where ``feed_id`` is null for routes that no feed updated.
    """
    runner = StreamRunner(spark, "feed_arrival", data_dir, output_dir, settings.stream)
    routes = UpsertTable(
        spark, runner.folder, "routes", ROUTES_MERGE.schema, ROUTES_MERGE.newest
    )
    quarantine = AppendOnlyTable(
        spark, runner.folder, "routes_quarantine", QUARANTINE_SCHEMA
    )
    if not routes.exists():
        routes.replace(
            routes.on_top_of(read_table(spark, data_dir, "routes"), "route_id")
        )

    def handle_batch(feed_files: DataFrame, batch_id: int) -> None:
        lines = materialize_if_large(ROUTES_MERGE.checked_lines(feed_files))
        run_concurrently(
            spark,
            lambda: routes.upsert(batch_id, ROUTES_MERGE.revisions(lines)),
            lambda: quarantine.append(batch_id, select_quarantined_lines(lines)),
        )

    runner.run(runner.source("feed_files"), handle_batch)
    # Compact because downstream jobs using this output as their data directory read the latest snapshot.
    routes.compact()
    return routes.read().drop("delivered_at", "line_no")

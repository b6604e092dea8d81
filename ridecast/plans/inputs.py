"""Load the input schedule data for the demo jobs."""

from pyspark.sql import DataFrame, SparkSession

from ridecast.operators.feed_merge import LINEAGE_COLUMNS, ROUTES_MERGE, TRIPS_MERGE
from ridecast.sources.feeds import read_feed_files
from ridecast.sources.scratch import materialize
from ridecast.sources.tables import DataDir, has_table, read_tables


def read_trips_and_routes(spark: SparkSession, data_dir: DataDir) -> list[DataFrame]:
    """Read the trips and routes tables, falling back to the schedule files if there is no trips table."""
    if has_table(spark, data_dir, "trips"):
        return read_tables(spark, data_dir, "trips", "routes")
    feed_files = read_feed_files(spark, data_dir)
    feed_tables = (
        merge.revisions(merge.checked_lines(feed_files))
        for merge in (TRIPS_MERGE, ROUTES_MERGE)
    )
    return [materialize(table.drop(*LINEAGE_COLUMNS)) for table in feed_tables]

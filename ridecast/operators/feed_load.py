"""Validation of delivered schedule files: split lines into typed records and rejects, and report the counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    bit_xor,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from ridecast.functions.columns import all_of
from ridecast.sources.feeds import (
    FEED_FILES,
    switch_on_file_name,
    content_hash,
    parse_feed_lines,
    get_raw_field,
    get_rejection_reason,
)

# The files a feed must contain to be usable for training.
REQUIRED_TRAINING_FILES = ("routes.txt", "stop_times.txt", "stops.txt", "trips.txt")

# The required id column of each file. agency.txt is excluded because a single-agency feed may omit the agency id.
_ID_COLUMNS = {
    "calendar.txt": "service_id",
    "fare_attributes.txt": "fare_id",
    "fare_rules.txt": "fare_id",
    "routes.txt": "route_id",
    "stop_times.txt": "trip_id",
    "stops.txt": "stop_id",
    "trips.txt": "trip_id",
}

REPORT_SCHEMA = (
    "feed_id bigint, file_name string, delivered boolean, n_lines bigint, n_ragged bigint, n_mistyped bigint, "
    "n_loaded bigint, trainable boolean, fingerprint bigint"
)


def summarize_feeds(feed_files: DataFrame) -> DataFrame:
    """Return one row per feed, with the known ``file_names`` it contains and a ``fingerprint`` of all its files."""
    file_name = col("file_name")
    return feed_files.groupBy("feed_id").agg(
        collect_set(when(file_name.isin(*FEED_FILES), file_name)).alias("file_names"),
        bit_xor(content_hash(feed_files)).alias("fingerprint"),
    )


def checked_lines(feed_files: DataFrame, needs_id: bool = False) -> DataFrame:
    """Parse and validate the lines of all known files, setting a rejection ``reason`` on ragged or mistyped ones.

    With ``needs_id``, lines missing their required id are also rejected. Only rejected rows keep the raw ``line``.
    """
    id_columns = _ID_COLUMNS if needs_id else {}
    reason = switch_on_file_name(
        {
            name: get_rejection_reason(name, columns, id_columns.get(name))
            for name, columns in FEED_FILES.items()
        }
    )
    return (
        parse_feed_lines(feed_files)
        .withColumn("reason", reason)
        .withColumn("line", when(isnotnull("reason"), col("line")))
        .drop("delivered_at", "positions", "ragged")
    )


def cast_valid_records(lines: DataFrame, file_name: str) -> DataFrame:
    """Select a file's valid records from the output of ``checked_lines`` and cast them to its declared types."""
    typed_columns = [
        field_type.convert(get_raw_field(file_name, name)).alias(name)
        for name, field_type in FEED_FILES[file_name].items()
    ]
    return lines.filter((col("file_name") == file_name) & isnull("reason")).select(
        "feed_id", *typed_columns
    )


def load_report(lines: DataFrame, feed_summaries: DataFrame) -> DataFrame:
    """Report loaded and rejected line counts per feed and known file, including files that were not delivered.

    Takes the outputs of ``checked_lines`` and ``summarize_feeds``.
    """
    reason = col("reason")
    count_aggs = {
        "n_lines": count("*"),
        "n_ragged": count_if(reason == "ragged"),
        "n_mistyped": count_if(reason == "mistyped"),
        "n_loaded": count_if(reason.isNull()),
    }
    counts = lines.groupBy("feed_id", "file_name").agg(
        *[expr.alias(name) for name, expr in count_aggs.items()]
    )
    return (
        feed_summaries.withColumn("file_name", explode(lit(list(FEED_FILES))))
        .join(counts, ["feed_id", "file_name"], "left")
        .fillna(0, list(count_aggs))
        .withColumn("delivered", array_contains("file_names", col("file_name")))
        .withColumn(
            "trainable",
            all_of(
                array_contains("file_names", name) for name in REQUIRED_TRAINING_FILES
            ),
        )
    )

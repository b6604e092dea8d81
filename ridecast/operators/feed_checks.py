"""Data quality checks on delivered schedule files. Each check scans the files once, regardless of its rule count.

Checks that compare records within a feed first co-locate that feed's files. The files are shuffled
as compact text, which avoids shuffling the far more numerous parsed records. Each file is a single input
row, so a feed is only a handful of rows, each already small enough for one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    count_if,
    dense_rank,
    get,
    inline,
    lead,
    lit,
    posexplode,
    row_number,
)

from ridecast.functions.columns import stack_rows, struct_of
from ridecast.sources.feeds import (
    FEED_FILES,
    switch_on_file_name,
    parse_feed_lines,
    get_raw_field,
    known_columns,
)

# The columns that identify a record within its file.
PRIMARY_KEYS = {
    "agency.txt": ("agency_id",),
    "calendar.txt": ("service_id",),
    "fare_attributes.txt": ("fare_id",),
    "routes.txt": ("route_id",),
    "stop_times.txt": ("trip_id", "stop_sequence"),
    "stops.txt": ("stop_id",),
    "trips.txt": ("trip_id",),
}

# Each foreign key references the file whose primary key has the same column name.
FOREIGN_KEYS = {
    "fare_rules.txt": ("route_id", "fare_id"),
    "routes.txt": ("agency_id",),
    "stop_times.txt": ("trip_id", "stop_id"),
    "trips.txt": ("route_id", "service_id"),
}

_FILE_KEY_COLUMNS = ("feed_id", "file_name", "key_value")


def find_duplicate_keys(feed_files: DataFrame) -> DataFrame:
    """Find duplicate primary keys within each file. ``n_variants`` is 1 for exact duplicates and higher for conflicts.

    Whole-file input (one row per file) is repartitioned before parsing, so the parsed records need no shuffle.
    """
    key_value = switch_on_file_name(
        {name: _primary_key_string(name) for name in PRIMARY_KEYS}
    )
    is_whole_file = "content" in feed_files.columns
    records = (
        parse_feed_lines(
            (
                feed_files.repartition("feed_id", "file_name")
                if is_whole_file
                else feed_files
            ),
            *PRIMARY_KEYS,
        )
        .filter("NOT ragged")
        .select("feed_id", "file_name", key_value.alias("key_value"), "line")
        .filter("key_value IS NOT NULL")
    )
    return (
        _count_keys_by_sorting(records)
        if is_whole_file
        else _count_keys_by_grouping(records)
    ).filter("n_records > 1")


def _count_keys_by_sorting(records: DataFrame) -> DataFrame:
    """Count records and distinct lines per key, using the row number and dense rank of the key's last row.

    One sort uses less memory than two aggregations.
    """
    key_window = Window.partitionBy(*_FILE_KEY_COLUMNS).orderBy("line")
    ranked = records.select(
        *_FILE_KEY_COLUMNS,
        row_number().over(key_window).cast("bigint").alias("n_records"),
        dense_rank().over(key_window).cast("bigint").alias("n_variants"),
        lead("line").over(key_window).isNull().alias("is_last"),
    )
    return ranked.filter("is_last").drop("is_last")


def _count_keys_by_grouping(records: DataFrame) -> DataFrame:
    """Count records and distinct lines per key for plain files, where a skewed key may be too large for one task."""
    return (
        records.groupBy(*_FILE_KEY_COLUMNS, "line")
        .agg(count("*").alias("n_copies"))
        .groupBy(*_FILE_KEY_COLUMNS)
        .agg(F.sum("n_copies").alias("n_records"), count("*").alias("n_variants"))
    )


def _primary_key_string(file_name: str) -> Column:
    """Return a record's primary key as a comma-separated string, or null if any key field is null."""
    key_string, *remaining_fields = (
        get_raw_field(file_name, column) for column in PRIMARY_KEYS[file_name]
    )
    for field in remaining_fields:
        key_string = concat(key_string, lit(","), field)
    return key_string


def compute_null_rates(feed_files: DataFrame) -> DataFrame:
    """Compute the null rate of each known column, for every file that has records."""
    column_aggs = [
        struct_of(
            in_header=F.max(get("positions", index)) > 0,
            n_filled=count(f"text_{index}"),
        )
        for index in range(max(map(len, FEED_FILES.values())))
    ]
    column_stats = get("tallies", "index")
    n_null = col("n_records") - column_stats["n_filled"]
    return (
        parse_feed_lines(feed_files)
        .filter("NOT ragged")
        .groupBy("feed_id", "file_name")
        .agg(count("*").alias("n_records"), array(*column_aggs).alias("tallies"))
        .select(
            "*", posexplode(known_columns(FEED_FILES)).alias("index", "column_name")
        )
        .select(
            "feed_id",
            "file_name",
            "column_name",
            column_stats["in_header"].alias("in_header"),
            "n_records",
            n_null.alias("n_null"),
            (n_null / col("n_records")).alias("null_rate"),
        )
    )


def find_orphan_references(feed_files: DataFrame) -> DataFrame:
    """Find foreign key values that have no matching primary key in the same feed.

    Primary and foreign keys are matched in a single aggregation instead of one anti-join per foreign key.
    """
    reference_counts = {
        name: count_if(col("file_name") == name).alias(name) for name in FOREIGN_KEYS
    }
    counts_per_file = stack_rows(
        "file_name",
        {name: {"n_records": col(f"`{name}`")} for name in reference_counts},
    )
    return (
        parse_feed_lines(feed_files)
        .filter("NOT ragged")
        .select(
            "feed_id",
            "file_name",
            inline(
                switch_on_file_name(
                    {name: _extract_key_ids(name) for name in FEED_FILES}
                )
            ),
        )
        .filter("id IS NOT NULL")
        .groupBy("feed_id", "column_name", "id")
        .agg(bool_or("defines").alias("is_defined"), *reference_counts.values())
        .filter("NOT is_defined")
        .select(
            "feed_id", "column_name", col("id").alias("missing_value"), counts_per_file
        )
        .filter("n_records > 0")
        .select("feed_id", "file_name", "column_name", "missing_value", "n_records")
    )


def _extract_key_ids(file_name: str) -> Column:
    """Return an array of a record's ids. ``defines`` is true for a single-column primary key and false for foreign keys."""
    is_primary_by_column = dict.fromkeys(FOREIGN_KEYS.get(file_name, ()), False)
    if len(primary_key := PRIMARY_KEYS.get(file_name, ())) == 1:
        is_primary_by_column[primary_key[0]] = True
    key_structs = [
        struct_of(
            column_name=lit(column),
            id=get_raw_field(file_name, column),
            defines=lit(is_primary),
        )
        for column, is_primary in is_primary_by_column.items()
    ]
    return array(*key_structs)

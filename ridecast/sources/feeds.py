"""Schemas, field types and parsing for GTFS schedule files.

Files are comma-separated and whitespace is not trimmed. Plain files may quote their fields; content in the
``feed_files`` table has no quoting. The first non-empty line is the header and lists the columns in any order.
A subsequent line is a *record* if its field count matches the header, and *ragged* otherwise.
A field is null if it is empty, is the literal ``NULL`` or its column is missing from the header.

Headers can differ between files, and Spark's CSV source can't resolve them by name in a single scan,
so lines and fields are split with string functions.
"""

from collections.abc import Callable, Collection, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    concat_ws,
    get,
    lit,
    posexplode,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
    xxhash64,
)

from ridecast.functions.columns import (
    any_of,
    evaluate_once,
    first_matching_label,
    first_match,
)
from ridecast.sources.plain_feeds import read_plain_feeds, split_quoted
from ridecast.sources.tables import DataDir, resolve_data_folder, has_table, read_table


class FieldType(NamedTuple):
    """A field's Spark type, with an optional regex that must match in full and an optional custom conversion.

    ``has_range`` marks types where a string can match the regex but still be out of range, such as February 30.
    """

    name: str
    spark_type: str
    pattern: str | None = None
    conversion: Callable[[Column], Column] | None = None
    has_range: bool = False

    def convert(self, text: Column) -> Column:
        """Convert an already validated string to this type."""
        return (
            self.conversion(text) if self.conversion else text.try_cast(self.spark_type)
        )

    def parse(self, text: Column) -> Column:
        """Validate and convert a string, returning null if it is invalid."""
        return when(self._matches(text), self.convert(text)) if self.pattern else text

    def rejects(self, text: Column) -> Column:
        """Check whether a string is invalid for this type. Null is valid for every type."""
        return text.isNotNull() & (
            self.parse(text).isNull() if self.has_range else ~self._matches(text)
        )

    def _matches(self, text: Column) -> Column:
        return text.rlike(rf"\A{self.pattern}\z")


def _parse_date(text: Column) -> Column:
    return concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    ).try_cast("date")


def _parse_time_seconds(text: Column) -> Column:
    hours = substring_index(text, ":", 1)
    minutes = text.substr(-5, 2)
    seconds = text.substr(-2, 2)
    return (
        3600 * hours.try_cast("int")
        + 60 * minutes.try_cast("int")
        + seconds.try_cast("int")
    )


TEXT = FieldType("text", "string")
INT = FieldType("int", "int", "-?[0-9]+", has_range=True)
BIGINT = FieldType("bigint", "bigint", "-?[0-9]+", has_range=True)
NUMBER = FieldType("number", "double", "-?[0-9]+(?:[.][0-9]+)?")
PRICE = FieldType("price", "decimal(10,2)", "[0-9]{1,8}(?:[.][0-9]{1,2})?")
FLAG = FieldType("flag", "boolean", "[01]")
DATE = FieldType("date", "date", "(?!0000)[0-9]{8}", _parse_date, has_range=True)
# GTFS times can exceed 24:00:00, so they are stored as seconds.
TIME = FieldType("time", "int", "[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]", _parse_time_seconds)

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# Column names and types for each supported file.
FEED_FILES = {
    "agency.txt": {
        "agency_id": BIGINT,
        "agency_name": TEXT,
        "agency_url": TEXT,
        "agency_timezone": TEXT,
    },
    "calendar.txt": {
        "service_id": TEXT,
        **dict.fromkeys(WEEKDAYS, FLAG),
        "start_date": DATE,
        "end_date": DATE,
    },
    "fare_attributes.txt": {
        "fare_id": TEXT,
        "price": PRICE,
        "currency_type": TEXT,
        "payment_method": INT,
        "transfers": INT,
        "transfer_duration": INT,
    },
    "fare_rules.txt": dict.fromkeys(
        ("route_id", "fare_id", "contains_id", "destination_id", "origin_id"), TEXT
    ),
    "routes.txt": {
        "route_id": TEXT,
        "route_short_name": TEXT,
        "agency_id": BIGINT,
        "route_long_name": TEXT,
        "route_type": INT,
    },
    "stop_times.txt": {
        "trip_id": TEXT,
        "arrival_time": TIME,
        "departure_time": TIME,
        "stop_id": TEXT,
        "stop_sequence": INT,
    },
    "stops.txt": {
        "stop_id": TEXT,
        "stop_name": TEXT,
        "stop_lat": NUMBER,
        "stop_lon": NUMBER,
    },
    "trips.txt": {
        "route_id": TEXT,
        "service_id": TEXT,
        "trip_id": TEXT,
        "shape_id": BIGINT,
        "direction_id": INT,
    },
}

QUARANTINE_SCHEMA = (
    "feed_id bigint, file_name string, line_no int, line string, reason string"
)


def read_feed_files(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the ``feed_files`` table if it exists, falling back to the lines of the folder's plain files.

    Both formats have ``feed_id``, ``file_name`` and ``delivered_at``, and ``parse_feed_lines`` accepts either.
    """
    if has_table(spark, data_dir, "feed_files"):
        return read_table(spark, data_dir, "feed_files")
    return read_plain_feeds(
        spark, resolve_data_folder(spark, data_dir, "feed_files"), FEED_FILES
    )


def content_hash(feed_files_df: DataFrame) -> Column:
    """Hash the file name and content of each row returned by ``read_feed_files``."""
    return xxhash64(
        "file_name",
        *(["content"] if "content" in feed_files_df.columns else ["line_no", "line"]),
    )


def switch_on_file_name(exprs_by_file: Mapping[str, Column]) -> Column:
    """Select the expression that matches the row's ``file_name``."""
    file_name = col("file_name")
    return first_match(
        (file_name == name, expr) for name, expr in exprs_by_file.items()
    )


def known_columns(file_names: Iterable[str]) -> Column:
    """Return the declared column names for the row's file, which must be one of ``file_names``."""
    return split(
        switch_on_file_name(
            {name: lit(",".join(FEED_FILES[name])) for name in file_names}
        ),
        ",",
    )


def parse_feed_lines(feed_files_df: DataFrame, *file_names: str) -> DataFrame:
    """Parse the given files (all supported files by default) in a single scan, with one row per non-empty data line.

    In addition to ``feed_id``, ``file_name`` and ``delivered_at``, each row has:

    - ``line_no`` (the one-based physical line number), ``line`` and ``ragged``;
    - ``text_N``, the raw value of the file's N-th declared column, accessible by name with ``get_raw_field``;
    - ``positions``, the one-based header position of each declared column (0 if it is missing).
    """
    file_names = file_names or tuple(FEED_FILES)
    metadata_cols = ["feed_id", "file_name", "delivered_at"]
    selected_df = feed_files_df.filter(col("file_name").isin(*file_names))
    positions = transform(
        known_columns(file_names), lambda name: array_position("names", name)
    )
    if "content" in selected_df.columns:
        lines_df = _explode_file_contents(selected_df, positions).withColumn(
            "fields", split("line", ",")
        )
    else:
        lines_df = selected_df.select(
            "*", evaluate_once(positions=positions, fields=split_quoted(col("line")))
        )
    indexes = range(max(len(FEED_FILES[name]) for name in file_names))
    raw_fields = {
        f"text_{index}": get("fields", get("positions", index).cast("int") - 1)
        for index in indexes
    }
    normalized_fields = {
        name: when(~col(name).isin("", "NULL"), col(name)) for name in raw_fields
    }
    is_ragged = size("fields") != size("names")
    return (
        lines_df.filter("line_no > header_no AND line != ''")
        .withColumns(raw_fields)
        .select(
            *metadata_cols,
            "line_no",
            "line",
            "positions",
            evaluate_once(ragged=is_ragged, **normalized_fields),
        )
    )


def _explode_file_contents(feed_files_df: DataFrame, positions: Column) -> DataFrame:
    """Explode file contents into one row per line. All steps before the explode run once per file."""
    return (
        feed_files_df.select(
            "*",
            evaluate_once(
                lines=split(replace("content", lit("\r\n"), lit("\n")), "\n")
            ),
        )
        .withColumn("header", get(array_remove("lines", ""), 0))
        .withColumns(
            {
                "header_no": array_position("lines", col("header")),
                "names": split("header", ","),
            }
        )
        .withColumn("positions", positions)
        .select("*", posexplode("lines").alias("line_index", "line"))
        .withColumn("line_no", col("line_index") + 1)
    )


def get_raw_field(file_name: str, column: str) -> Column:
    """Return a field from ``parse_feed_lines`` as a raw string."""
    return col(f"text_{list(FEED_FILES[file_name]).index(column)}")


def get_typed_field(file_name: str, column: str) -> Column:
    """Return a field from ``parse_feed_lines`` as its declared type, or null if it is invalid."""
    return FEED_FILES[file_name][column].parse(get_raw_field(file_name, column))


def get_rejection_reason(
    file_name: str, checked_cols: Collection[str], key: str | None = None
) -> Column:
    """Label a ``parse_feed_lines`` row as ragged, missing_key or mistyped (in ``checked_cols``); null if valid."""
    checks = {"ragged": col("ragged")}
    if key:
        checks["missing_key"] = get_raw_field(file_name, key).isNull()
    dtypes = {
        column: dtype
        for column, dtype in FEED_FILES[file_name].items()
        if column in checked_cols and dtype is not TEXT
    }
    checks["mistyped"] = any_of(
        dtype.rejects(get_raw_field(file_name, column))
        for column, dtype in dtypes.items()
    )
    return first_matching_label(checks)


def parse_feed_records(
    feed_files_df: DataFrame,
    file_name: str,
    raw: Iterable[str],
    typed: Iterable[str] = (),
) -> DataFrame:
    """Parse a file's records from all feeds into ``feed_id``, ``line_no`` and the requested raw and typed columns."""
    return (
        parse_feed_lines(feed_files_df, file_name)
        .filter("NOT ragged")
        .select(
            "feed_id",
            "line_no",
            *[get_raw_field(file_name, column).alias(column) for column in raw],
            *[get_typed_field(file_name, column).alias(column) for column in typed],
        )
    )

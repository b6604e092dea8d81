"""Reader for plain-text schedule files with RFC 4180 quoting.

All files are read in one splittable scan, so large files are spread across tasks. Spark's CSV source can
neither resolve per-file headers in one scan nor provide line numbers, so this uses the text source and an
aggregation to find each file's header and split offsets. As in GTFS, fields must not contain line breaks.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    unix_millis,
    when,
)

from ridecast.functions.times import from_epoch_millis
from ridecast.skew.joins import join_lookup
from ridecast.sources import files
from ridecast.sources.scratch import materialize

# Matches a comma followed by a quoted field (with quotes escaped by doubling) or any text up to the next comma.
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'
# Captures the feed folder and file name. A file may also be a folder of part files, each with its own header.
_FEED_PATH_PATTERN = r"([^/]*)/([^/]+\.txt)(?:/part-[^/]*)?\z"
_SPLIT_KEY = ["path", "split_start"]


def read_plain_feeds(
    spark: SparkSession, folder: str, known_file_names: Iterable[str]
) -> DataFrame:
    """Read one row per line from ``FEED_ID/NAME.txt`` files, or from files directly in the folder as feed 0.

    Each row has ``line_no`` and ``line``, plus its file's ``feed_id``, ``file_name``, ``delivered_at``, header
    ``names`` and ``header_no``.
    """
    is_single_feed = any(
        files.exists(spark, files.child(folder, name)) for name in known_file_names
    )
    pattern = files.child(
        files.escape_glob(folder), "*.txt" if is_single_feed else "[0-9]*/*.txt"
    )
    raw_df = spark.read.text(pattern).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        from_epoch_millis(unix_millis("_metadata.file_modification_time")).alias(
            "delivered_at"
        ),
        monotonically_increasing_id().alias("row_id"),
        col("value").alias("line"),
    )
    # Materialize because a second scan could produce different file splits if the cluster is resized.
    lines_df = materialize(raw_df)
    feed_id = (
        lit(0) if is_single_feed else regexp_extract("path", _FEED_PATH_PATTERN, 1)
    )
    file_cols = {
        "feed_id": feed_id.cast("bigint"),
        "file_name": regexp_extract("path", _FEED_PATH_PATTERN, 2),
    }
    return join_lookup(
        lines_df,
        materialize(_compute_split_metadata(lines_df).withColumns(file_cols)),
        _SPLIT_KEY,
        "inner",
    ).select(
        *file_cols,
        "delivered_at",
        "names",
        "header_no",
        expr("int(row_id + shift) AS line_no"),
        "line"
    )


def split_quoted(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Quotes that don't enclose a field are treated as literal text."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.like('"%"'), unescaped).otherwise(field)

    fields = transform(
        regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN)), unquote
    )
    return when(line.contains('"'), fields).otherwise(split(line, ","))


def _compute_split_metadata(lines_df: DataFrame) -> DataFrame:
    """Compute each split's offset from row IDs to line numbers (``shift``) and file header (first non-empty line)."""
    file_window = Window.partitionBy("path")
    preceding_line_count = F.sum("n_lines").over(
        file_window.orderBy("split_start")
    ) - col("n_lines")
    header_candidate = when(
        isnotnull("opening"),
        expr("struct(opening.row_id + shift AS line_no, opening.line)"),
    )
    return (
        lines_df.groupBy(*_SPLIT_KEY)
        .agg(
            count("*").alias("n_lines"),
            F.min("row_id").alias("first_id"),
            F.min(when(col("line") != "", struct("row_id", "line"))).alias("opening"),
        )
        .withColumn("shift", preceding_line_count + 1 - col("first_id"))
        .withColumn("header", F.min(header_candidate).over(file_window))
        .withColumns(
            {
                "header_no": col("header.line_no"),
                "names": split_quoted(col("header.line")),
            }
        )
        .select(*_SPLIT_KEY, "shift", "header_no", "names")
    )

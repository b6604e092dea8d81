"""Read and write plain Parquet tables. Table ``NAME`` is stored as the file or folder ``NAME.parquet``."""

from collections.abc import Mapping, Sequence
from os import PathLike
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    regexp_extract,
    replace,
    struct,
    url_decode,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridecast.skew.groups import last_per_key
from ridecast.sources import files
from ridecast.sources.schemas import SCHEMAS
from ridecast.sources.scratch import materialize

# One or more input folders. Each table is read from the first folder that contains it.
DataDir = str | Sequence[str]

# Subfolder prefixes used by the tables in ``incremental``.
ENTRY = "entry="
SNAPSHOT = "snapshot-"
REVISION = "revision-"
CHANGES = "changes-"
# Suffix of a draft entry, which is superseded once the final entry is written.
DRAFT_SUFFIX = ".draft"

# Small Parquet pages let a lookup in a sorted table skip all but a few thousand rows.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}

# Part of the on-disk layout of tables written by ``upsert_by_key``; must not change while those tables exist.
_NUM_KEY_BUCKETS = 8

# Captures the run id from the folder containing a run's Parquet data, named RUN or run_id=RUN.
_RUN_FOLDER_PATTERN = r"/(?:run_id=)?([^/]+)(?<!\.parquet)(?:/[^/]+\.parquet)+$"


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in a folder."""
    return files.child(folder, f"{name}.parquet")


def list_data_folders(data_dir: DataDir | None) -> list[str]:
    """Return the data folders in order of precedence."""
    return [
        str(folder)
        for folder in (
            [data_dir] if isinstance(data_dir, str | PathLike) else data_dir or ()
        )
    ]


def resolve_data_folder(spark: SparkSession, data_dir: DataDir, name: str) -> str:
    """Return the first data folder that contains the table, falling back to the last folder."""
    *preferred, fallback = list_data_folders(data_dir)
    return next(
        (
            folder
            for folder in preferred
            if files.exists(spark, table_path(folder, name))
        ),
        fallback,
    )


def has_table(spark: SparkSession, data_dir: DataDir | None, name: str) -> bool:
    """Return whether the table exists in any data folder."""
    return any(
        files.exists(spark, table_path(folder, name))
        for folder in list_data_folders(data_dir)
    )


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet paths with an explicit schema. Return an empty DataFrame if there are no paths."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_dataframe(spark, [], schema)
    )


def read_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read an input table with its declared schema. Tables in another job's output folder are also supported."""
    return read_parts(spark, _get_current_paths(spark, data_dir, name), SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: DataDir, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_optional_table(
    spark: SparkSession, data_dir: DataDir | None, name: str
) -> DataFrame:
    """Read an input table, or return an empty DataFrame if no data folder contains it."""
    if has_table(spark, data_dir, name):
        return read_table(spark, data_dir, name)
    return create_local_dataframe(spark, [], SCHEMAS[name])


def read_parts(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read a table's parts, applying revisions as upserts keyed on the first column."""
    revision_paths = [
        path for path in paths if path.rpartition("/")[2].startswith(REVISION)
    ]
    base_df = read_parquet(
        spark, [path for path in paths if path not in revision_paths], schema
    )
    if not revision_paths:
        return base_df
    key_columns = base_df.columns[:1]
    revisions_df = read_parquet(spark, revision_paths, schema).withColumn(
        "_part", col("_metadata.file_path")
    )
    latest_df = last_per_key(revisions_df, key_columns, ["_part"]).drop("_part")
    return base_df.join(revisions_df, key_columns, "left_anti").unionByName(latest_df)


def get_current_entries(parts: Sequence[str]) -> list[str]:
    """Return the entries among a table's committed parts, excluding superseded drafts."""
    superseded = {part + DRAFT_SUFFIX for part in parts}
    return [part for part in parts if part.startswith(ENTRY) and part not in superseded]


def _get_current_paths(spark: SparkSession, data_dir: DataDir, name: str) -> list[str]:
    """Return the paths to read: append-only entries, the latest snapshot and later revisions, or the table root."""
    path = table_path(resolve_data_folder(spark, data_dir, name), name)
    parts = files.list_committed_subfolders(spark, path)
    versions = [part for part in parts if part.startswith(SNAPSHOT)][-1:]
    if versions:
        base_revision = versions[0].replace(SNAPSHOT, REVISION)
        versions += [
            part for part in parts if part.startswith(REVISION) and part > base_revision
        ]
    return [
        files.child(path, part) for part in get_current_entries(parts) or versions
    ] or [path]


def fingerprint(spark: SparkSession, data_dir: DataDir, name: str) -> str:
    """Return a hash of an input table's file metadata that changes when a file is added, removed or rewritten."""
    df = read_parquet(spark, _get_current_paths(spark, data_dir, name), SCHEMAS[name])
    file_hash = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    return (
        df.select(file_hash.alias("stamp"))
        .distinct()
        .agg(F.hex(bit_xor("stamp")))
        .first()[0]
        or "empty"
    )


def check_schema(spark: SparkSession, data_dir: DataDir, name: str) -> None:
    """Raise ``ValueError`` if a declared column has the wrong stored type or is missing (it would read as nulls)."""
    actual_types = dict(
        spark.read.parquet(*_get_current_paths(spark, data_dir, name)).dtypes
    )
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in StructType.fromDDL(SCHEMAS[name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(f"{name} doesn't match its schema: {'; '.join(mismatches)}")


def stream_table(
    spark: SparkSession,
    data_dir: DataDir,
    name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    folder = resolve_data_folder(spark, data_dir, name)
    path = table_path(folder, name)
    if files.is_file(spark, path):
        # The file source only accepts folders and globs, so match a single file with a glob.
        path = files.child(files.escape_glob(folder), f"{{{name}.parquet}}")
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path)


def read_run_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Read predictions stored as one Parquet folder per run, in a single scan.

    A missing run id is derived from the folder name, which is ``RUN`` or ``run_id=RUN``.
    """
    df = (
        spark.read.schema(SCHEMAS["run_predictions"])
        .option("recursiveFileLookup", True)
        .parquet(str(folder))
    )
    folder_name = regexp_extract("_metadata.file_path", _RUN_FOLDER_PATTERN, 1)
    # Plus signs are literal in a URI path, so escape them to avoid decoding them as spaces.
    decoded_name = url_decode(replace(folder_name, lit("+"), lit("%2B")))
    return df.withColumn("run_id", coalesce("run_id", decoded_name))


def write_table(df: DataFrame, folder: str, name: str, *partition_by: str) -> DataFrame:
    """Overwrite a table and read it back."""
    path = table_path(folder, name)
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition_by else written_df


def write_report(df: DataFrame, folder: str, name: str) -> None:
    """Write a report to ``NAME.json`` as JSON Lines, overwriting any existing report."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(
        files.child(folder, f"{name}.json")
    )


def upsert_by_key(
    df: DataFrame, folder: str, name: str, keys: Sequence[str], fmt: str = "parquet"
) -> None:
    """Upsert into a table or JSON report, replacing all rows with matching keys. Not safe for concurrent writers.

    Keys are hashed into a fixed number of ``key_bucket`` partitions, so the file count doesn't grow with key
    cardinality. Only the affected buckets are rewritten.
    """
    spark = df.sparkSession
    path = files.child(folder, f"{name}.{fmt}")
    df = df.withColumn("key_bucket", pmod(F.hash(*keys), lit(_NUM_KEY_BUCKETS)))
    if files.exists(spark, path):
        df = materialize(df)
        is_affected = col("key_bucket").isin(
            df.agg(collect_set("key_bucket")).first()[0]
        )
        existing_df = spark.read.load(path, fmt, df.schema).where(is_affected)
        key = struct(*keys).alias("_key")
        df = df.unionByName(
            existing_df.select("*", key)
            .join(df.select(key), "_key", "left_anti")
            .drop("_key")
        )
    writer = (
        df.write.format(fmt)
        .mode("overwrite")
        .options(partitionOverwriteMode="dynamic", ignoreNullFields=False)
    )
    writer.partitionBy("key_bucket").save(path)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, such as fitted parameters. Keys not in the schema are ignored."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(1)

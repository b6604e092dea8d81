"""Intermediate tables and default output folders, in the shared folder that ``spark.checkpoint.dir`` names.

Intermediate results are written as Parquet. They outlive any executor, later readers can prune their
columns, and their size is measured instead of estimated.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ridecast.sources import files

log = logging.getLogger(__name__)

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridecast-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    if output_dir is not None:
        return str(output_dir)
    folder = files.child(
        get_shared_folder(spark), f"ridecast-output-{uuid.uuid4().hex}"
    )
    log.info("no output folder given; writing to %s", folder)
    return folder


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table and read it back to avoid recomputation.

    The table is deleted when the enclosing ``scratch_scope`` exits, or at application exit if there is no scope.
    """
    spark = rows.sparkSession
    temp_folder = files.TemporaryFolder(
        spark, get_shared_folder(spark), "ridecast-scratch"
    )
    if cleanup := _cleanup.get():
        cleanup.callback(temp_folder.remove)
    # Disabling dictionary encoding speeds up the write and keeps the on-disk size closer to the in-memory size.
    writer = rows.write.mode("append").option("parquet.enable.dictionary", False)
    writer.partitionBy(*partition_by).parquet(temp_folder.path)
    return spark.read.schema(rows.schema).parquet(temp_folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized inside the block on exit, so they don't accumulate in streaming jobs."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield

"""Streaming query lifecycle and the tables stored in a stream's output folder."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ridecast.settings import StreamSettings
from ridecast.skew.groups import last_per_key
from ridecast.sources import files
from ridecast.sources.incremental import UpsertTable
from ridecast.sources.scratch import resolve_output_folder, scratch_scope
from ridecast.sources.tables import DataDir, stream_table
from ridecast.streaming.history import EventHistory

log = logging.getLogger(__name__)


class ResultTable:
    """An upsert table that keeps the row from the latest batch for each key."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        keys: Sequence[str],
    ) -> None:
        keep_latest = partial(last_per_key, keys=keys, order=["batch_id"])
        self._table = UpsertTable(
            spark, folder, name, f"{schema}, batch_id bigint", keep_latest
        )

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert the rows computed by a micro-batch."""
        self._table.upsert(batch_id, df.withColumn("batch_id", lit(batch_id)))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._table.read().drop("batch_id")


class StreamRunner:
    """Manages the input, output folder and checkpoint of a streaming job.

    The checkpoint is stored alongside the output tables, so reusing an output folder resumes the stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: DataDir,
        output_dir: str | None,
        settings: StreamSettings,
    ) -> None:
        self.folder = resolve_output_folder(spark, output_dir)
        self._spark = spark
        self._name = name
        self._data_dir = data_dir
        self._settings = settings

    def source(self, table_name: str) -> DataFrame:
        """Read an input table as a file stream with its declared schema."""
        return stream_table(
            self._spark, self._data_dir, table_name, self._settings.files_per_batch
        )

    def history(
        self, name: str, schema: str, time: str, sorted_by: str | None = None
    ) -> EventHistory:
        """Return an event history table organised by the timestamp column ``time``."""
        return EventHistory(self._spark, self.folder, name, schema, time, sorted_by)

    def result_table(self, name: str, schema: str, keys: Sequence[str]) -> ResultTable:
        """Return a result table that micro-batches upsert into."""
        return ResultTable(self._spark, self.folder, name, schema, keys)

    def run(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` on each micro-batch until the query finishes, times out or is interrupted.

        ``process_batch`` must be idempotent: on restart, Spark can replay the last batch with the same id.
        """

        def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch_df, batch_id)
            log.info("%s finished batch %d", self._name, batch_id)

        checkpoint = files.child(self.folder, "checkpoints", self._name)
        writer = stream_df.writeStream.option(
            "checkpointLocation", checkpoint
        ).foreachBatch(process_batch_with_cleanup)
        if self._settings.poll_seconds is None:
            query = writer.trigger(availableNow=True).start()
        else:
            query = writer.trigger(
                processingTime=f"{self._settings.poll_seconds} seconds"
            ).start()
        # Wait on a separate thread so that an interrupt doesn't abort an in-flight JVM call.
        with ThreadPoolExecutor(1) as pool:
            try:
                pool.submit(query.awaitTermination, self._settings.run_seconds).result()
            finally:
                query.stop()

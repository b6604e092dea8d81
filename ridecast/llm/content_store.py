"""Content-addressed WARC record store. Payloads are deduplicated by SHA-256 and headers are stored verbatim."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    raise_error,
    sha2,
    struct,
    when,
    xxhash64,
)

from ridecast.llm.frames import attach, join_lookup_by_id, materialize_with_stats
from ridecast.skew.joins import salted_join
from ridecast.sources.incremental import AppendOnlyTable
from ridecast.sources.scratch import scratch_scope

_LOCATION_COLUMNS = ["archive", "offset"]
_HEADS_SCHEMA = (
    "archive string, offset bigint, record_type string, record_id string, refers_to string, "
    "head binary, tail binary, digest string, as_declared boolean"
)


class ContentStore:
    """Two append-only Parquet tables in a folder, ``heads`` and ``payloads``, loaded one crawl at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.heads = AppendOnlyTable(spark, folder, "heads", _HEADS_SCHEMA)
        self.payloads = AppendOnlyTable(
            spark, folder, "payloads", "digest string, payload binary"
        )

    def add(self, crawl_id: str, records: DataFrame) -> None:
        """Store records from ``read_warc``, skipping the crawl if it has already been ingested.

        The source record for each new payload is selected from the headers alone, so duplicate payloads are never
        shuffled together. Payloads are committed first, so a stored header never references a missing payload and
        an interrupted call is safe to retry.
        """
        if crawl_id in self.heads.entries():
            return
        with scratch_scope():
            headers = materialize_with_stats(records.select(*self.heads.schema.names))
            payload_sources = headers.rows.groupBy("digest").agg(
                F.min(_compact_location_key()).alias("place")
            )
            if self.payloads.entries():
                payload_sources = payload_sources.join(
                    self.payloads.read(), "digest", "left_anti"
                )
            # Use the smaller of the include and exclude sets: it is likelier to broadcast, avoiding a payload shuffle.
            locations, how = (
                materialize_with_stats(payload_sources.select("place")),
                "left_semi",
            )
            if 2 * locations.count > headers.count:
                excluded = join_lookup_by_id(
                    headers.rows.select(_compact_location_key()),
                    locations,
                    ["place"],
                    "left_anti",
                )
                locations, how = materialize_with_stats(excluded), "left_anti"
            new_payloads = join_lookup_by_id(
                records.select("digest", "payload", _compact_location_key()),
                locations,
                ["place"],
                how,
            )
            self.payloads.append(crawl_id, new_payloads.drop("place"))
            self.heads.append(crawl_id, headers.rows)

    def records(self) -> DataFrame:
        """Reconstruct all stored records.

        Returns the ``heads`` columns plus ``record`` (the exact original bytes), ``content`` (the full payload, taken
        from the referenced record for a revisit), ``content_bytes``, ``content_digest`` and, for revisits,
        ``original_head``. If a revisit's original isn't stored, all added columns except ``record`` are null.

        Every payload is verified against its digest on read, and a mismatch fails the job.
        """
        headers = self.heads.read()
        is_revisit = col("record_type").eqNullSafe("revisit")
        headers = headers.withColumn("original_id", when(is_revisit, col("refers_to")))
        referenced_ids = materialize_with_stats(
            headers.select(col("original_id").alias("record_id")).dropna().distinct()
        )
        originals = (
            attach(
                headers.filter(~is_revisit), referenced_ids, ["record_id"], "left_semi"
            )
            .groupBy(col("record_id").alias("original_id"))
            .agg(F.min(struct(*_LOCATION_COLUMNS, "digest", "head")).alias("original"))
        )
        resolved_headers = attach(
            headers, materialize_with_stats(originals), ["original_id"]
        ).withColumn(
            "address", when(is_revisit, col("original.digest")).otherwise(col("digest"))
        )
        payload = when(is_revisit, lit(b"")).otherwise(col("content"))
        return salted_join(
            resolved_headers, self._verified_payloads(), ["address"]
        ).select(
            *self.heads.schema.names,
            concat("head", payload, "tail").alias("record"),
            "content",
            "content_bytes",
            "content_digest",
            col("original.head").alias("original_head"),
        )

    def _verified_payloads(self) -> DataFrame:
        checksum_error = raise_error(concat(lit("damaged payload "), "digest"))
        verified = self.payloads.read().filter(
            when(sha2("payload", 256) == col("digest"), True).otherwise(checksum_error)
        )
        return verified.selectExpr(
            "digest AS address",
            "payload AS content",
            "bigint(length(payload)) AS content_bytes",
            "digest AS content_digest",
        )


def _compact_location_key() -> Column:
    """Build a 16-byte record location key from the archive name's hash and the offset."""
    return struct(xxhash64("archive").alias("archive"), "offset").alias("place")

"""Read and write WARC archives (ISO 28500).

A record is stored as ``head``, ``payload`` and ``tail``, which concatenate to its exact bytes. The head contains
the WARC header and, for an HTTP message, the HTTP header.
"""

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ridecast.llm.frames import join_lookup_by_id
from ridecast.llm.ids import find_duplicates, deduplicate_by_id
from ridecast.sources.scratch import materialize

PAGE_ID_FIELD = "WARC-Page-ID"
MALFORMED = "malformed"

_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/1."
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HEADER_FIELD_PATTERN = re.compile(r"\r\n([\w-]+):[ \t]*([^\r\n]*)")
# A record whose declared length is too large for a Spark row is treated as malformed.
_MAX_RECORD_BYTES = 1 << 30
# Maximum size of a WARC header, and of the malformed data emitted in one row.
_SEARCH_BYTES = 32 << 20
_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "head": pa.binary(),
        "payload": pa.binary(),
        "tail": pa.binary(),
        "digest": pa.string(),
        "as_declared": pa.bool_(),
    }
)


def build_page_records(
    pages: DataFrame, fetched_at: datetime, min_revisit_bytes: int = 100
) -> DataFrame:
    """Build one record per page (``page_id``, ``url``, ``html``) with a UTF-8 HTML payload, dated ``fetched_at`` (UTC).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest page ID gets a response record
    and the rest get revisit records with no payload. Null HTML is treated as empty, and a null URL becomes
    ``about:blank``. Line breaks in URLs are percent-encoded to prevent header injection.
    """
    pages = deduplicate_by_id(
        pages.selectExpr(
            "bigint(page_id)", "url", "binary(coalesce(html, '')) AS html"
        ),
        "page_id",
    )
    pages = pages.withColumn("digest", sha2("html", 256))
    digests = pages.where(length("html") >= min_revisit_bytes).select(
        "page_id", unhex("digest").alias("digest")
    )
    revisits = find_duplicates(materialize(digests), "page_id", ["digest"])

    is_revisit = col("first_id").isNotNull()
    http_header = format_string(_HTTP_HEADER, length("html"))
    payload = when(is_revisit, lit(b"")).otherwise(col("html"))
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", fetched_at),
        "WARC-Date": lit(f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce(url, lit("about:blank")),
        PAGE_ID_FIELD: col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("first_id", fetched_at),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + length(payload),
    }
    header_lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    head = concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit(""), http_header).cast(
        "binary"
    )
    joined = join_lookup_by_id(pages, revisits, ["page_id"])
    return joined.select(
        head.alias("head"), payload.alias("payload"), lit(_BLANK_LINE).alias("tail")
    )


def write_warc(records: DataFrame, output_dir: str) -> None:
    """Write well-formed records to a new directory, as one gzip-compressed archive per task.

    Spark's text writer passes the bytes through unchanged and commits the files, so task retries create no duplicates.
    """
    lines = records.select(concat("head", "payload").cast("string"))
    lines.write.text(output_dir, compression="gzip", lineSep=_BLANK_LINE.decode())


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read the records of all ``*.gz`` and ``*.warc`` archives in a directory.

    Besides ``head``, ``payload`` and ``tail``, each row has the ``archive``, uncompressed ``offset``, ``record_type``,
    ``record_id``, ``refers_to``, the payload's hex SHA-256 ``digest``, and ``as_declared``: whether the payload
    matches the digest in the header, or null if it can't be verified. Unparseable bytes become a row of type
    ``malformed``, and parsing resumes at the next record.

    Each archive is streamed through a single task regardless of size. Long malformed sections span several rows.
    """
    records = _parse_archive_lines(
        _read_archive_lines(spark, input_dir, "*.gz"), size=lit(None).cast("bigint")
    )
    if not _read_archive_lines(spark, input_dir, "*.warc").inputFiles():
        return records
    uncompressed_lines = _read_archive_lines(
        _session_without_file_splits(spark), input_dir, "*.warc"
    )
    return records.union(
        materialize(
            _parse_archive_lines(uncompressed_lines, size=col("_metadata.file_size"))
        )
    )


def header_field(head_col: str, name: str) -> Column:
    """Extract a WARC header field from ``head_col``, or null if it is missing."""
    header = substring_index(col(head_col).cast("string"), _BLANK_LINE.decode(), 1)
    return nullif(
        regexp_extract(header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1),
        lit(""),
    )


def _record_id(page_id_col: str, fetched_at: datetime) -> Column:
    """Build a deterministic name-based UUID, so task retries write identical bytes."""
    digest = md5(
        concat(lit(f"{fetched_at.isoformat()}/"), col(page_id_col).cast("string"))
    )
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _read_archive_lines(spark: SparkSession, input_dir: str, pattern: str) -> DataFrame:
    return spark.read.text(
        input_dir,
        lineSep=_BLANK_LINE.decode(),
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )


def _session_without_file_splits(spark: SparkSession) -> SparkSession:
    """Clone the session with file splitting disabled, since record boundaries can only be found sequentially."""
    session = spark.newSession()
    no_split_conf = dict.fromkeys(
        ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"),
        str(1 << 40),
    )
    for name, value in (
        spark.conf.getAll | no_split_conf
    ).items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def _parse_archive_lines(lines: DataFrame, size: Column) -> DataFrame:
    """Parse records from the lines of unsplit archives. ``size`` is the uncompressed archive size, if known."""
    content = concat(col("value").cast("binary"), lit(_BLANK_LINE))
    chunks = lines.select(
        "_metadata.file_path", size.alias("size"), content.alias("content")
    )
    return chunks.mapInArrow(_parse_archives, from_arrow_schema(_RECORD_SCHEMA))


class _ArchiveStream:
    """Buffered reader over one archive's byte chunks. Input is truncated to ``size``, if known."""

    def __init__(self, chunks: Iterator[bytes], size: int | None) -> None:
        self._pieces = chunks
        self._size = size
        self._buffer = bytearray()
        self.offset = 0

    def peek(self, start: int, end: int) -> bytes:
        while len(self._buffer) < end and self._read_more():
            pass
        return bytes(self._buffer[start:end])

    def find(self, marker: bytes, start: int = 0) -> int:
        """Return the position of the next marker, or of EOF if there is none, capped at ``_SEARCH_BYTES``."""
        while (
            position := self._buffer.find(marker, start, _SEARCH_BYTES + len(marker))
        ) < 0:
            start = max(start, len(self._buffer) - len(marker) + 1)
            if start > _SEARCH_BYTES or not self._read_more():
                return min(len(self._buffer), _SEARCH_BYTES)
        return position

    def take(self, n_bytes: int) -> bytes:
        data = self.peek(0, n_bytes)
        del self._buffer[:n_bytes]
        self.offset += n_bytes
        return data

    def _read_more(self) -> bool:
        chunk = next(self._pieces, None)
        self._buffer += chunk or b""
        if self._size is not None:
            del self._buffer[self._size - self.offset :]
        return chunk is not None


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (chunk for batch in batches for chunk in zip(*batch.to_pydict().values()))
    rows, n_bytes = [], 0
    for (archive, size), archive_chunks in groupby(chunks, itemgetter(0, 1)):
        stream = _ArchiveStream(map(itemgetter(2), archive_chunks), size)
        # The text source doesn't report whether the last chunk ended with a separator, so an extra one may remain.
        eof_markers = (b"", _BLANK_LINE) if size is None else (b"",)
        while stream.peek(0, len(_BLANK_LINE) + 1) not in eof_markers:
            record = {"archive": archive, "offset": stream.offset} | _read_record(
                stream
            )
            rows.append(
                record | {"digest": hashlib.sha256(record["payload"]).hexdigest()}
            )
            n_bytes += stream.offset - record["offset"]
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_record(stream: _ArchiveStream) -> dict:
    is_record = stream.peek(0, len(_VERSION_PREFIX)) == _VERSION_PREFIX
    header = (
        stream.peek(0, stream.find(_BLANK_LINE) + len(_BLANK_LINE))
        if is_record
        else b""
    )
    fields = {
        name.lower(): value.strip()
        for name, value in reversed(
            _HEADER_FIELD_PATTERN.findall(header.decode(errors="replace"))
        )
    }
    content_length = fields.get("content-length", "")
    end = len(header) + (
        int(content_length)
        if re.fullmatch("[0-9]{1,18}", content_length)
        else _MAX_RECORD_BYTES
    )
    if (
        end >= _MAX_RECORD_BYTES
        or stream.peek(end, end + len(_BLANK_LINE)) != _BLANK_LINE
    ):
        malformed_bytes = stream.take(stream.find(_VERSION_PREFIX, 1))
        return {
            "record_type": MALFORMED,
            "head": b"",
            "payload": malformed_bytes,
            "tail": b"",
        }

    record = stream.take(end)
    record_type = fields.get("warc-type")
    payload_start = len(header)
    if record_type == "revisit":
        payload_start = end
    elif fields.get("content-type", "").startswith("application/http"):
        payload_start = end - len(record[payload_start:].partition(_BLANK_LINE)[2])
    payload = record[payload_start:]
    declared_digest = fields.get("warc-payload-digest", "")
    return {
        "record_type": record_type,
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "head": record[:payload_start],
        "payload": payload,
        "tail": stream.take(len(_BLANK_LINE)),
        "as_declared": (
            None
            if record_type == "revisit"
            else _matches_digest(payload, declared_digest)
        ),
    }


def _matches_digest(payload: bytes, declared_digest: str) -> bool | None:
    """Verify the payload against a hex or base32 ``algorithm:value`` digest. Return None for unsupported algorithms."""
    algorithm, _, value = declared_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digest = hashlib.new(algorithm, payload).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")

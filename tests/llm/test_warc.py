"""Round-trip tests for WARC archives and the content store.

The records are synthetic, and some are intentionally malformed.
"""

import base64
import gzip
import hashlib
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import concat, length

from ridecast.llm import warc
from ridecast.llm.content_store import ContentStore
from ridecast.llm.warc import (
    PAGE_ID_FIELD,
    header_field,
    build_page_records,
    read_warc,
    write_warc,
)
from tests.conftest import session_options
from tests.llm.support import table
from tests.support import collect_sorted_tuples

BINARY_PAYLOAD = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n\r\n\r"
PAYLOAD_DIGEST = (
    "sha1:" + base64.b32encode(hashlib.sha1(BINARY_PAYLOAD).digest()).decode()
)


def record(kind, record_id, block, *headers):
    lines = [
        "WARC/1.0",
        f"warc-type:  {kind}",
        f"WARC-Record-ID: <{record_id}>",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def response(record_id, payload, *headers, kind="response"):
    http_message = b"HTTP/1.1 200 OK\r\nX: \xff\r\n\r\n" + payload
    return record(
        kind, record_id, http_message, "Content-Type: application/http", *headers
    )


ARCHIVES = {
    "first/a.warc.gz": [
        record("warcinfo", "info", b""),
        response("one", BINARY_PAYLOAD, f"WARC-Payload-Digest: {PAYLOAD_DIGEST}"),
        b"stray bytes",
        response("two", BINARY_PAYLOAD, "WARC-Payload-Digest: sha256:00"),
    ],
    "second/b.warc": [
        response("three", b"", "WARC-Refers-To: <one>", kind="revisit"),
        response("four", b"", "WARC-Refers-To: <lost>", kind="revisit"),
        response("five", BINARY_PAYLOAD),
        response("cut", b"some payload")[:-9],
    ],
}


def test_external_archives_round_trip_byte_for_byte(spark, data, out):
    store = ContentStore(spark, out)
    for name, records in ARCHIVES.items():
        path = Path(data, name)
        path.parent.mkdir(parents=True)
        path.write_bytes(
            b"".join(map(gzip.compress, records) if name.endswith(".gz") else records)
        )
        for _ in range(2):
            store.add(path.parent.name, read_warc(spark, str(path.parent)))

    restored_rows = store.records().orderBy("archive", "offset").collect()
    assert [row.record for row in restored_rows] == [
        record for records in ARCHIVES.values() for record in records
    ]
    assert [
        (
            row.record_type,
            row.as_declared,
            row.content and row.content == BINARY_PAYLOAD,
        )
        for row in restored_rows[1:]
    ] == [
        ("response", True, True),
        ("malformed", None, False),
        ("response", False, True),
        ("revisit", None, True),
        ("revisit", None, None),
        ("response", None, True),
        ("malformed", None, False),
    ]
    assert [row.payload for row in store.payloads.read().collect()].count(
        BINARY_PAYLOAD
    ) == 1


def test_uncompressed_archive_larger_than_split_is_streamed_with_bounded_malformed_rows(
    spark, data
):
    records = [response(f"page{n}", BINARY_PAYLOAD * 40) for n in range(200)]
    # The next valid record starts just before the second malformed row reaches its size limit.
    corrupt_bytes = bytes(2 * warc._SEARCH_BYTES - 3)
    Path(data).mkdir()
    Path(data, "large.warc").write_bytes(
        b"".join([*records[:100], corrupt_bytes, *records[100:]])
    )
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "1000000"}):
        records_df = read_warc(spark, data).withColumn(
            "n_bytes", length(concat("head", "payload", "tail"))
        )
        actual = [
            row[1:]
            for row in collect_sorted_tuples(
                records_df, "offset", "record_type", "n_bytes"
            )
        ]
    valid_rows = [("response", len(record)) for record in records]
    malformed_rows = [
        ("malformed", warc._SEARCH_BYTES),
        ("malformed", warc._SEARCH_BYTES - 3),
    ]
    assert actual == [*valid_rows[:100], *malformed_rows, *valid_rows[100:]]


def test_pages_round_trip_with_revisit_records(spark, data, out, as_if_large):
    payloads = [
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        None,
        "",
        "\r\n\r\nWARC/1.1\r\n" * 90_000,
    ]
    rows = [
        (n, None if n else "http://a.example/\r\nWARC-Page-ID: 9", html)
        for n, html in enumerate(payloads)
    ]
    pages_df = table(
        spark,
        "page_id bigint, url string, html string",
        [*rows, rows[1], (None, "u", "h")],
    )
    write_warc(build_page_records(pages_df, datetime(2024, 3, 4)), data)
    store = ContentStore(spark, out)
    store.add("pages", read_warc(spark, data))

    page_id_columns = [
        header_field(header_column, PAGE_ID_FIELD).cast("int")
        for header_column in ("head", "original_head")
    ]
    actual = collect_sorted_tuples(
        store.records().select(
            *page_id_columns, "record_type", "as_declared", "content"
        )
    )
    expected = [
        (n, None, "response", True, (html or "").encode())
        for n, html in enumerate(payloads)
    ]
    assert actual == [
        expected[0],
        (1, 0, "revisit", None, expected[0][-1]),
        *expected[2:],
    ]


def test_read_fails_on_payload_digest_mismatch(spark, out):
    store = ContentStore(spark, out)
    store.payloads.append(
        "crawl",
        spark.sql("SELECT sha2('stored', 256) AS digest, binary('st0red') AS payload"),
    )
    store.heads.append("crawl", spark.sql("SELECT sha2('stored', 256) AS digest"))
    with pytest.raises(Exception, match="damaged payload"):
        store.records().collect()


def test_empty_input_produces_no_records(spark, data, out):
    write_warc(
        build_page_records(
            table(spark, "page_id bigint, url string, html string", []),
            datetime(2024, 3, 4),
        ),
        data,
    )
    store = ContentStore(spark, out)
    store.add("pages", read_warc(spark, data))
    assert store.records().count() == 0

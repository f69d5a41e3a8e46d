"""WARC read and write tests on synthetic pages and archives, some deliberately corrupted."""

import gzip
import hashlib

import pytest

from shelfwash.llm import queries
from shelfwash.llm.warc_format import serialize_record, extract_response_payload
from shelfwash.llm.warc_reader import compute_page_digests, read_warc
from shelfwash.llm.warc_writer import write_warc
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    create_df,
)

PAGE_SCHEMA = "page_id long, url string, html string, content string"
CHUNKED_RESPONSE_HEADERS = (
    b"HTTP/1.1 200 OK\r\nTRANSFER-ENCODING: Chunked\r\nServer: x\r\n\r\n"
)


def test_reassembles_valid_segments_and_reports_invalid_ones(spark, tmp_path):
    def make_segment(
        origin_id: str, number: int, block: bytes, total_length: int | None = None
    ) -> bytes:
        id_header = "WARC-Record-ID" if number == 1 else "WARC-Segment-Origin-ID"
        fields = {
            id_header: origin_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": total_length,
        }
        return serialize_record(fields, block)

    records = {
        "sound": [
            (11, b"k", 11),
            *((n, bytes([96 + n])) for n in (2, *range(10, 0, -1))),
        ],
        "gap": [(1, b"a"), (3, b"c", 2)],
        "headless": [(2, b"b", 1)],
        "endless": [(1, b"a"), (2, b"b")],
        "short": [(1, b"a"), (2, b"b", 3)],
        "torn": [(1, b"a"), (2, b"b", 2), (2, b"c", 2)],
    }
    segments = [
        make_segment(record_id, *part)
        for record_id, parts in records.items()
        for part in parts
    ]
    (tmp_path / "a + b.warc").write_bytes(b"".join(segments[::2]))
    (tmp_path / "c.warc.gz").write_bytes(b"".join(map(gzip.compress, segments[1::2])))
    assert_same_rows(
        read_warc(spark, str(tmp_path)).drop("fields"),
        [
            ("sound", None, b"abcdefghijk"),
            ("gap", "missing segment", None),
            ("headless", "missing segment", None),
            ("endless", "missing segment", None),
            ("short", "wrong total length", None),
            ("torn", "conflicting segments", None),
        ],
    )


@pytest.mark.parametrize(
    ("response", "payload"),
    [
        (
            CHUNKED_RESPONSE_HEADERS
            + b"A;n=1\r\n0123456789\r\n1 \r\n\n\r\n0\r\nTrailer: x\r\n\r\n",
            b"0123456789\n",
        ),
        (CHUNKED_RESPONSE_HEADERS + b"5\r\nab\r\n0\r\n\r\n", None),
        (CHUNKED_RESPONSE_HEADERS + b"2\r\nab\r\n", None),
        (CHUNKED_RESPONSE_HEADERS + b"xyz\r\n", None),
        (b"HTTP/1.0 200 OK\n\n2\r\nab", b"2\r\nab"),
        (b"HTTP/1.0 200 OK", None),
    ],
)
def test_payload_extraction_handles_chunked_transfer_encoding(response, payload):
    assert extract_response_payload(response) == payload


def test_empty_input_writes_no_records_and_existing_directory_is_rejected(
    spark, tmp_path
):
    output_dir = str(tmp_path / "crawl")
    assert write_warc(create_df(spark, [], PAGE_SCHEMA), output_dir) == 0
    assert compute_page_digests(read_warc(spark, output_dir)).count() == 0
    with pytest.raises(FileExistsError):
        write_warc(create_df(spark, [], PAGE_SCHEMA), output_dir)


def test_query_matches_reference_sql(spark, given_data):
    result_df = queries.archived_pages(spark, given_data).drop(
        "record_type", "refers_to", "fault"
    )
    sql = "SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS payload_digest FROM pages"
    assert_matches_sql(result_df, connect_duckdb(given_data), sql)

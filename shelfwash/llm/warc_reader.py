"""Read WARC files and reassemble segmented records.

A record's segments may be spread across files in any order. Only segments are shuffled: they are
partitioned by origin id and sorted by segment number. Unsegmented records need no shuffle.
"""

import io
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha1, substring_index
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwash.llm.task_files import resolve_folder_uri, open_file
from shelfwash.llm.tasks import Batches, map_batches
from shelfwash.llm.warc_format import parse_records, extract_response_payload
from shelfwash.operators.joins import salted_join
from shelfwash.workspace import materialize

BYTES_PER_BATCH = 4 * 1024 * 1024
_BYTES_PER_HEADER = 512

_HEADERS_FIELD = ("fields", pa.map_(pa.string(), pa.string()))
_SEGMENT_SCHEMA = pa.schema(
    [
        ("origin", pa.string()),
        ("number", pa.int64()),
        _HEADERS_FIELD,
        ("block", pa.binary()),
    ]
)
_RECORD_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("fault", pa.string()),
        _HEADERS_FIELD,
        ("payload", pa.binary()),
    ]
)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's `.warc` and `.warc.gz` files, reassembling segmented records.

    Each row has the `record_id`, the header `fields` with lowercased names, and the `payload`: the
    de-chunked body for an HTTP message, otherwise the whole block. An unrecoverable record has a
    null payload and a `fault` of `missing segment`, `conflicting segments`, `wrong total length`
    or `malformed http`. Repeated segments are deduplicated. A file with invalid record framing
    fails the job, and an empty folder returns no rows.
    """
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    # Spark packs files into tasks by size. Tasks stream each file instead of loading it in full.
    names = files.select(substring_index("path", "/", -1).alias("file"))
    uri = resolve_folder_uri(spark, folder)
    unsegmented = map_batches(
        names,
        partial(_read_unsegmented_records, folder=uri),
        from_arrow_schema(_RECORD_SCHEMA),
    )
    segments = map_batches(
        names, partial(_read_segments, folder=uri), from_arrow_schema(_SEGMENT_SCHEMA)
    )
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "number"
    )
    return unsegmented.unionByName(
        map_batches(
            sorted_segments, _reassemble_records, from_arrow_schema(_RECORD_SCHEMA)
        )
    )


def compute_page_digests(records: DataFrame) -> DataFrame:
    """Compute the length and SHA-1 of each archived page from the payload that was read back.

    A revisit inherits both from the response it `refers_to`, or gets nulls if that is missing.
    Repeated records with the same id are deduplicated.
    """
    fields = col("fields")
    pages = records.where(fields["warc-type"].isin("response", "revisit")).select(
        "record_id",
        fields["warc-page-id"].try_cast("long").alias("page_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["warc-refers-to"].alias("target"),
        "fault",
    )
    pages = materialize(pages.distinct())
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = pages.where("record_type = 'response'")
    targets = responses.select(
        col("record_id").alias("target"),
        col("page_id").alias("refers_to"),
        *payload_cols,
        "fault",
    )
    revisits = pages.where("record_type = 'revisit'").drop(*payload_cols, "fault")
    resolved = salted_join(revisits, targets, "target", "left")
    all_pages = responses.unionByName(resolved, allowMissingColumns=True)
    return all_pages.select(
        "page_id", *payload_cols, "record_type", "refers_to", "fault"
    )


def _iter_raw_records(
    names: Batches, folder: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    for name in chain.from_iterable(batch[0].to_pylist() for batch in names):
        with open_file(folder, name) as stream:
            yield from parse_records(io.BufferedReader(stream, 1 << 20))


def _read_unsegmented_records(names: Batches, folder: str) -> Batches:
    records = (
        _decode_record(fields.get("warc-record-id"), fields, block)
        for fields, block in _iter_raw_records(names, folder)
        if "warc-segment-number" not in fields
    )
    return _to_batches(records, _RECORD_SCHEMA)


def _read_segments(names: Batches, folder: str) -> Batches:
    segments = (
        (
            fields.get("warc-segment-origin-id", fields.get("warc-record-id")),
            int(segment_number),
            fields,
            block,
        )
        for fields, block in _iter_raw_records(names, folder)
        if (segment_number := fields.get("warc-segment-number")) is not None
    )
    return _to_batches(segments, _SEGMENT_SCHEMA)


def _reassemble_records(batches: Batches) -> Batches:
    slices = (batch.slice(i, 64) for batch in batches for i in range(0, len(batch), 64))
    segments = chain.from_iterable(rows.to_pylist() for rows in slices)
    records = (
        _merge_segments(*group) for group in groupby(segments, itemgetter("origin"))
    )
    return _to_batches(records, _RECORD_SCHEMA)


def _merge_segments(origin_id: str, segments: Iterable[dict]) -> tuple:
    blocks = {}
    first_fields = None
    total_length = None
    for segment in segments:
        fields = dict(segment["fields"])
        first_fields = first_fields or fields
        total_length = fields.get("warc-segment-total-length")
        if blocks.setdefault(segment["number"], segment["block"]) != segment["block"]:
            return origin_id, "conflicting segments", first_fields, None
    if total_length is None or list(blocks) != list(range(1, len(blocks) + 1)):
        return origin_id, "missing segment", first_fields, None
    block = b"".join(blocks.values())
    if not total_length.isdecimal() or int(total_length) != len(block):
        return origin_id, "wrong total length", first_fields, None
    return _decode_record(origin_id, first_fields, block)


def _decode_record(
    record_id: str | None, fields: dict[str, str], block: bytes
) -> tuple:
    is_http = fields.get("content-type", "").startswith("application/http")
    if fields.get("warc-type") == "revisit":
        return record_id, None, fields, b""
    payload = extract_response_payload(block) if is_http else block
    return record_id, "malformed http" if payload is None else None, fields, payload


def _to_batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    """Group rows into size-bounded record batches. The last column must be binary."""
    for first_row in rows:
        buffer, size = [], 0
        for row in chain([first_row], rows):
            buffer.append(row)
            size += _BYTES_PER_HEADER + len(row[-1] or b"")
            if size >= BYTES_PER_BATCH:
                break
        yield pa.record_batch([list(column) for column in zip(*buffer)], schema=schema)

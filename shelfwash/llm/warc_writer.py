"""Write web pages to WARC files, segmenting large records and storing duplicates as revisits."""

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length, sha2, struct, when

from shelfwash.llm.corpus import text_or_empty
from shelfwash.llm.task_files import create_file, create_output_folder
from shelfwash.llm.tasks import Batches, map_batches, slice_by_text_bytes
from shelfwash.llm.warc_format import build_chunked_response, serialize_record
from shelfwash.operators.joins import lookup_join
from shelfwash.workspace import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 31


@dataclass(frozen=True)
class ArchiveLayout:
    """File, segment and HTTP chunk sizes, and the minimum payload size to deduplicate, in bytes."""

    file_bytes: int = 1_000_000_000
    segment_bytes: int = 16 * 1024
    chunk_bytes: int = 4 * 1024
    revisit_bytes: int = 1_000
    gzip_level: int = 1


def write_warc(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> int:
    """Write `page_id`, `url` and `html` to a new folder of `.warc.gz` files; return the file count.

    Identical payloads of at least `layout.revisit_bytes` are deduplicated: the page with the
    highest id is written as the response and the rest as revisits. A response larger than one
    segment is split into continuation records, which may land in later files. Each record is a
    separate gzip member.

    Null html is treated as empty, and a null id or URL omits that header field. Whitespace and
    non-ASCII characters in URLs are percent-encoded. Duplicate rows produce duplicate records with
    the same record id. Empty input writes no files, and other columns are ignored.
    """
    uri = create_output_folder(pages.sparkSession, folder)
    html = text_or_empty("html")
    rows = pages.select(
        struct(col("page_id").cast("long").alias("page_id"), "url").alias("page"),
        html.alias("text"),
        when(octet_length(html) >= layout.revisit_bytes, sha2(html, 256)).alias(
            "content"
        ),
    )
    canonical_pages = (
        rows.groupBy("content")
        .agg(F.max("page").alias("original"), F.count("content").alias("pages"))
        .filter("pages > 1")
        .select("content", "original.page_id", "original.url")
    )
    rows = lookup_join(rows, materialize(canonical_pages), "content", "left")
    canonical = struct("page_id", "url")
    has_canonical = coalesce(col("page_id").cast("string"), "url").isNotNull()
    revisit_target = when(has_canonical & (canonical != col("page")), canonical)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_files, folder=uri, layout=layout, date=date)
    rows = rows.select("page", "text", revisit_target.alias("revisited"))
    return map_batches(rows, write_partition, "file string").count()


def _write_files(
    batches: Batches, folder: str, layout: ArchiveLayout, date: str
) -> Batches:
    rows = chain.from_iterable(
        batch.to_pylist() for batch in slice_by_text_bytes(batches)
    )
    gzip_members = (
        zlib.compress(record, layout.gzip_level, _GZIP_WBITS)
        for row in rows
        for record in _serialize_page_records(
            row["page"], row["text"].encode(), row["revisited"], layout, date
        )
    )
    for file_index, first_member in zip(count(), gzip_members):
        name = f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        size = 0
        with create_file(folder, name) as stream:
            for member in chain([first_member], gzip_members):
                size += stream.write(member)
                if size >= layout.file_bytes:
                    break
        yield pa.record_batch({"file": [name]})


def _serialize_page_records(
    page: dict,
    payload: bytes,
    revisit_target: dict | None,
    layout: ArchiveLayout,
    date: str,
) -> Iterator[bytes]:
    digest = hashlib.sha1(payload).hexdigest()
    origin_id = _make_record_id(*page.values(), digest)
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] and quote(page["url"], punctuation),
    }
    first_fields = {
        "WARC-Type": "revisit" if revisit_target else "response",
        "WARC-Record-ID": origin_id,
        **common_fields,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if revisit_target:
        target_id = _make_record_id(*revisit_target.values(), digest)
        yield serialize_record(
            first_fields
            | {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": target_id},
            b"",
        )
        return

    first_fields["Content-Type"] = "application/http;msgtype=response"
    block = build_chunked_response(payload, layout.chunk_bytes)
    if len(block) <= layout.segment_bytes:
        yield serialize_record(first_fields, block)
        return
    yield serialize_record(
        first_fields | {"WARC-Segment-Number": 1}, block[: layout.segment_bytes]
    )
    starts = range(layout.segment_bytes, len(block), layout.segment_bytes)
    for segment_number, start in enumerate(starts, 2):
        fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _make_record_id(origin_id, segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": len(block) if start == starts[-1] else None,
        }
        yield serialize_record(fields, block[start : start + layout.segment_bytes])


def _make_record_id(*key_parts: object) -> str:
    """Build a deterministic id that task retries and revisits in other tasks can recompute."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"

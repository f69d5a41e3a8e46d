"""Read and write a tokenized corpus as binary files sorted by document id.

Each task writes one `.s8b` file for a range of document ids, as a series of little-endian frames:

    header         magic, document/token/word counts, CRC-32 of body   8 bytes each
    document ids   one per document                                    8 bytes each
    lengths        tokens per document, negated if its id is null      8 bytes each
    block offsets  word offset of each block, then the end offset      8 bytes each
    words          token ids of all documents, Simple-8b encoded       8 bytes each

The Parquet table `manifest` lists the files. It is written last and serves as the commit marker.
"""

import posixpath
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from shelfwash.llm import simple8b
from shelfwash.llm.corpus import select_id_and_text
from shelfwash.llm.task_files import (
    create_file,
    resolve_folder_uri,
    create_output_folder,
    open_file,
    repartition_files,
)
from shelfwash.llm.tasks import (
    Batches,
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    slice_by_text_bytes,
)
from shelfwash.llm.tokens import TOKEN_ID, worker_tokenizer
from shelfwash.operators.running import running_sum, with_global_running_aggregates
from shelfwash.session import choose_partition_count

MANIFEST = "manifest"
MAGIC = b"SIMPLE8B"
_HEADER = struct.Struct("<8s4q")


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int
) -> None:
    """Tokenize each text in full, append `end_id`, and write the token ids to a new folder.

    `tokenizer` is the JSON from `read_tokenizer`. A null text is treated as empty and produces only
    `end_id`. Null document ids sort first, and rows with duplicate ids are stored consecutively.
    Empty input produces an empty manifest. Columns other than `doc_id` and `text` are ignored.
    """
    uri = create_output_folder(documents.sparkSession, folder)
    sort_keys = ["doc_id", xxhash64("text")]
    # Salt with the source partition id so that many identical rows can span several files.
    df = select_id_and_text(documents).withColumn("origin", spark_partition_id())
    df = df.repartitionByRange(choose_partition_count(documents), *sort_keys, "origin")
    write = partial(_write_file, folder=uri, tokenizer=tokenizer, end_id=end_id)
    manifest_df = map_batches(
        df.sortWithinPartitions(*sort_keys), write, "file string, n_tokens long"
    )
    manifest_df.write.parquet(posixpath.join(folder, MANIFEST))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `n_tokens`, `token_ids` and global token offset `start`.

    `token_ids` holds little-endian unsigned 32-bit integers. A corrupt file fails the job.
    """
    manifest_df = spark.read.parquet(posixpath.join(folder, MANIFEST))
    manifest_df = with_global_running_aggregates(
        manifest_df, ["file"], end=running_sum(col("n_tokens"))
    )
    return map_batches(
        repartition_files(manifest_df),
        partial(_read_files, folder=resolve_folder_uri(spark, folder)),
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


def encode_frame(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
) -> bytes:
    """Encode documents as a single frame. Each document must have at least one token."""
    words, block_offsets = simple8b.encode(token_ids)
    sign = np.where(doc_ids.is_null().to_numpy(zero_copy_only=False), -1, 1)
    sections = doc_ids.fill_null(0).to_numpy(), sign * np.diff(offsets), block_offsets
    body = np.concatenate(sections).astype("<i8").tobytes() + words.tobytes()
    return (
        _HEADER.pack(MAGIC, len(doc_ids), len(token_ids), len(words), zlib.crc32(body))
        + body
    )


def decode_frames(
    stream: BinaryIO,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield (doc_ids, token_ids, offsets) for each frame in a file, reversing `encode_frame`."""
    while header := stream.read(_HEADER.size):
        if len(header) < _HEADER.size or not header.startswith(MAGIC):
            raise ValueError("This is not the start of a frame of token ids")
        _, n_documents, n_tokens, n_words, checksum = _HEADER.unpack(header)
        n_offsets = -(-n_tokens // simple8b.IDS_PER_BLOCK) + 1
        section_ends = np.cumsum([n_documents, n_documents, n_offsets, n_words])
        body = stream.read(8 * int(section_ends[-1]))
        if zlib.crc32(body) != checksum:
            raise ValueError("A frame of token ids is damaged")
        doc_ids, lengths, block_offsets, words = np.split(
            np.frombuffer(body, "<i8"), section_ends[:-1]
        )
        token_ids = simple8b.decode(words.view("<u8"), block_offsets, n_tokens).astype(
            TOKEN_ID, copy=False
        )
        yield pa.array(doc_ids, mask=lengths < 0), token_ids, lengths_to_offsets(
            np.abs(lengths)
        )


def _write_file(batches: Batches, folder: str, tokenizer: str, end_id: int) -> Batches:
    slices = iter(slice_by_text_bytes(batches))
    if (first := next(slices, None)) is None:
        return
    name = f"tokens-{TaskContext.get().partitionId():07d}.s8b"
    n_tokens = 0
    encoder = worker_tokenizer(tokenizer)
    with create_file(folder, name) as stream:
        for batch in chain([first], slices):
            token_ids, offsets = encoder.encode(batch["text"], end_id)
            stream.write(encode_frame(batch["doc_id"], token_ids, offsets))
            n_tokens += len(token_ids)
    yield pa.record_batch({"file": [name], "n_tokens": [n_tokens]})


def _read_files(batches: Batches, folder: str) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = entry["end"] - entry["n_tokens"]
        with open_file(folder, entry["file"]) as stream:
            for doc_ids, token_ids, offsets in decode_frames(stream):
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": to_binary_array(token_ids, offsets),
                    }
                )
                start += len(token_ids)
        if start != entry["end"]:
            raise ValueError(
                f"{entry['file']} does not hold the ids that the manifest lists"
            )

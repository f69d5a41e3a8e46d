"""Utilities for running NumPy code on Arrow batches in Spark tasks with bounded memory."""

import io
import math
import posixpath
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwash.sources.folders import hadoop_path
from shelfwash.workspace import get_shared_folder, unique_name

Batches = Iterable[pa.RecordBatch]

TEXT_BYTES_PER_SLICE = 1024 * 1024

# Spark's default batch size suits small rows. With full documents, the JVM and the Python worker
# would each hold several 64 MB batches per task.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and lower the Arrow batch size unless already set."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    with _prepare_lock:
        if spark.sparkContext in _prepared_contexts:
            return
        package_dir = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        if (
            package_dir.is_dir()
        ):  # Otherwise it runs from an archive shipped by spark-submit.
            with zipfile.ZipFile(zip_buffer, "w") as archive:
                for source in package_dir.rglob("*.py"):
                    archive.writestr(
                        str(source.relative_to(package_dir.parent)), source.read_bytes()
                    )
            uri = posixpath.join(
                get_shared_folder(spark), f"{unique_name(package_dir.name)}.zip"
            )
            file_system, path = hadoop_path(spark, uri)
            stream = file_system.create(path, False)
            stream.write(zip_buffer.getvalue())
            stream.close()
            file_system.deleteOnExit(path)
            spark.sparkContext.addPyFile(file_system.makeQualified(path).toString())
        _prepared_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, first making this package importable on the executors."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_by_text_bytes(
    batches: Batches, most_bytes: int = TEXT_BYTES_PER_SLICE
) -> Batches:
    """Slice batches into roughly `most_bytes` of `text` each, without splitting any row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in pairwise(
            find_run_boundaries(lengths_to_offsets(sizes)[:-1] // most_bytes)
        ):
            yield batch.slice(start, stop - start)


def group_batches(
    batches: Batches, *keys: str, most_bytes: float = math.inf
) -> Batches:
    """Yield one batch per run of consecutive rows with equal `keys` (non-null integer columns).

    Once a run reaches `most_bytes`, it continues in a new batch.
    """

    def iter_runs() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, stop in pairwise(find_run_boundaries(*key_columns).tolist()):
                yield [column[start] for column in key_columns], batch.slice(
                    start, stop - start
                )

    for _, run in groupby(iter_runs(), key=itemgetter(0)):
        parts, size = [], 0
        for _, part in run:
            size += parts[-1].nbytes if parts else 0
            if size >= most_bytes:
                yield pa.concat_batches(parts)
                parts, size = [], 0
            parts.append(part)
        yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of `values` delimited by `offsets`."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

"""Binary file I/O from within Spark tasks, on any file system that Arrow supports."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from shelfwash.session import shuffle_partitions
from shelfwash.sources.folders import hadoop_path


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified URI. Fail if it already exists."""
    file_system, path = hadoop_path(spark, folder)
    if file_system.exists(path):
        raise FileExistsError(f"{folder} exists already")
    file_system.mkdirs(path)
    return resolve_folder_uri(spark, folder)


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Resolve the folder as Spark would and return an Arrow-compatible URI."""
    file_system, path = hadoop_path(spark, folder)
    uri = file_system.makeQualified(path).toUri()
    return f"{uri.getScheme().replace('s3a', 's3')}://{uri.getAuthority() or ''}{uri.getRawPath()}"


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to `name` once the write completes.

    A failed task leaves only a hidden temporary file. A retried task overwrites the output with
    identical content.
    """
    file_system, path = FileSystem.from_uri(folder)
    temp_path = posixpath.join(path, f".{name}.{uuid.uuid4().hex}.open")
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, posixpath.join(path, name))


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file as an input stream, decompressing it if its name ends in `.gz`."""
    file_system, path = FileSystem.from_uri(folder)
    return file_system.open_input_stream(posixpath.join(path, name))


def repartition_files(files: DataFrame) -> DataFrame:
    """Distribute a file listing across tasks, since its size does not reflect the work per file."""
    return files.repartition(shuffle_partitions(files.sparkSession))

"""Shared storage for intermediate tables and the output of ad-hoc runs."""

import atexit
import logging
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shelfwash.sources.folders import hadoop_path

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
PARQUET_CODEC = "zstd"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that is accessible to all executors and survives executor loss.

    It must be configured on a cluster. A local session falls back to a temporary folder, which is
    deleted when the process exits.
    """
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="shelfwash-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a unique name that is valid for a folder, database or table."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def new_run_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder for a run with no explicit output location."""
    folder = posixpath.join(get_shared_folder(spark), unique_name(label))
    log.info("%s writes to %s", label, folder)
    return folder


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to Parquet in the shared folder and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss. Unlike `DataFrame.checkpoint`, it also
    allows column pruning downstream and gives the optimizer accurate size statistics. The files are
    deleted when the enclosing `scratch_scope` exits, or otherwise when the application ends. The
    result is bound to `spark`, which defaults to the session of `rows`.
    """
    spark = spark or rows.sparkSession
    folder = posixpath.join(get_shared_folder(spark), unique_name("intermediate"))
    file_system, path = hadoop_path(spark, folder)
    writer = rows.write.option("parquet.enable.dictionary", "false")
    writer.parquet(folder, mode="error", compression=PARQUET_CODEC)
    if scope := _scope.get():
        scope.callback(file_system.delete, path, True)
    else:
        file_system.deleteOnExit(path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _materialized_paths[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. Do not read them again."""
    for df in dfs:
        file_system, path = hadoop_path(df.sparkSession, _materialized_paths.pop(df))
        file_system.delete(path, True)


def replace_materialized(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize `rows` as the next iteration's state, then release `previous_df`."""
    next_df = materialize(rows)
    release(previous_df)
    return next_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that the current thread materialized inside the block."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield

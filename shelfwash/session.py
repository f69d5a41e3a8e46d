"""Spark session setup, partition sizing and concurrent job submission."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

PLANNED_BYTES_PER_PARTITION = 4 * 1024 * 1024
MAX_PARTITION_MULTIPLIER = 64

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streams never drop late rows, so their state is unbounded. RocksDB keeps it off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing call sites costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session for the CLI. Master and memory settings are left to spark-submit."""
    conf = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("shelfwash").config(map=conf).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with SQL config overrides that do not affect concurrent jobs."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, based on file sizes, without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def choose_partition_count(df: DataFrame) -> int:
    """Choose a partition count for a shuffle that Spark cannot coalesce.

    Uses the session's shuffle partition count, or fewer partitions for small inputs.
    """
    spark = df.sparkSession
    size_based_count = estimate_size_bytes(df) // PLANNED_BYTES_PER_PARTITION
    return min(
        shuffle_partitions(spark),
        max(size_based_count, spark.sparkContext.defaultParallelism),
    )


def scale_partitions_by_size(df: DataFrame) -> int:
    """Return a partition count that scales with input size, to keep the data per task stable.

    The optimiser can greatly overestimate the size of a join result, so the count is capped at a
    multiple of the session's shuffle partitions.
    """
    max_partitions = MAX_PARTITION_MULTIPLIER * shuffle_partitions(df.sparkSession)
    size_based_count = min(
        estimate_size_bytes(df) // PLANNED_BYTES_PER_PARTITION, max_partitions
    )
    return max(size_based_count, choose_partition_count(df))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent jobs concurrently, so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]

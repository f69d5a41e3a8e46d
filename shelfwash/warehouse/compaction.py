"""Compact the small files that frequent appends leave in a partitioned table."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, map_from_arrays, pmod

from shelfwash.operators.skew import salt_hash
from shelfwash.warehouse.catalog import Warehouse
from shelfwash.warehouse.layout import TableSpec

TARGET_FILE_BYTES = 128 * 1024 * 1024


def get_partition_file_stats(warehouse: Warehouse, table: TableSpec) -> DataFrame:
    """Return the number of data `files` and total `bytes` per partition, without opening them."""
    partition_name = table.partition.name
    files = warehouse.spark.read.load(warehouse.location(table.name), "binaryFile")
    value = col(partition_name) if partition_name in files.columns else lit(None)
    partition = value.cast(warehouse.read(table).schema[partition_name].dataType).alias(
        partition_name
    )
    return files.groupBy(partition).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact_partitions(
    warehouse: Warehouse,
    table: TableSpec,
    is_eligible: Column,
    target_bytes: int = TARGET_FILE_BYTES,
    spare_files: int = 0,
) -> None:
    """Rewrite eligible partitions into files of roughly `target_bytes` each.

    Skips the null partition and any partition with at most `spare_files` excess files. The data is
    unchanged even if the run is interrupted, and rerunning completes the compaction.
    """
    warehouse.recover(table)
    partition = col(table.partition.name)
    target_files = ceil(col("bytes") / target_bytes)
    needs_compaction = (
        partition.isNotNull()
        & is_eligible
        & (col("files") > target_files + spare_files)
    )
    to_compact = get_partition_file_stats(warehouse, table).filter(needs_compaction)
    if not (file_counts := dict(to_compact.select(partition, target_files).collect())):
        return

    def lookup_by_partition(values: list[int]) -> Column:
        return map_from_arrays(lit(list(file_counts)), lit(values))[partition]

    def repartition_by_file(df: DataFrame) -> DataFrame:
        *offsets, num_tasks = accumulate(file_counts.values(), initial=0)
        task_id = lookup_by_partition(offsets) + pmod(
            salt_hash(df), lookup_by_partition(list(file_counts.values()))
        )
        repartitioned_df = df.withColumn("_task", task_id.cast("int")).repartitionById(
            num_tasks, "_task"
        )
        return table.sort(repartitioned_df.drop("_task"))

    warehouse.replace_partitions(
        table, warehouse.read_partitions(table, file_counts), repartition_by_file
    )

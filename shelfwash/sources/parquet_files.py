"""Readers and writers for plain Parquet folders, used for staging and quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwash.session import clone_session
from shelfwash.workspace import PARQUET_CODEC, materialize, scratch_scope

# Only the DataSource V2 Parquet reader can push aggregates down to the file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def read_parquet(
    spark: SparkSession, folder: str, pattern: str = "*.parquet"
) -> DataFrame:
    """Read all files in the folder that match the glob pattern, using their stored schema."""
    return spark.read.parquet(folder, pathGlobFilter=pattern)


def count_parquet_rows(spark: SparkSession, folder: str, schema: StructType) -> int:
    """Return the folder's exact row count from Parquet footer metadata."""
    return (
        clone_session(spark, _AGGREGATE_PUSHDOWN_SETTINGS)
        .read.schema(schema)
        .parquet(folder)
        .count()
    )


def write_parquet(df: DataFrame, folder: str) -> None:
    """Write the DataFrame as Parquet, overwriting the folder."""
    df.write.parquet(folder, mode="overwrite", compression=PARQUET_CODEC)


def write_single_parquet_file(df: DataFrame, folder: str) -> None:
    """Overwrite the folder with exactly one data file, for consumers that require a single file.

    One task has to write that file. The data is first materialized in parallel in a compressed
    columnar format, so that task reads far less than it would from a shuffle.
    """
    with scratch_scope():
        writer = materialize(df).coalesce(1).write.option("maxRecordsPerFile", 0)
        writer.parquet(folder, mode="overwrite")

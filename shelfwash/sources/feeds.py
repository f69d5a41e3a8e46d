"""Helpers for feeds: incrementally delivered rows with a `landed_at` arrival timestamp."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType


def compute_landing_boundaries(feed: DataFrame, num_splits: int) -> list[int]:
    """Return `landed_at` boundaries, in epoch microseconds, that split the feed about evenly."""
    fractions = [i / num_splits for i in range(1, num_splits + 1)]
    quantiles = feed.agg(
        percentile_approx(unix_micros("landed_at"), fractions)
    ).first()[0]
    return quantiles[:-1] if quantiles else []


def split_by_landing_time(feed: DataFrame, boundaries: list[int]) -> list[DataFrame]:
    """Split the feed by `landed_at` at each inclusive upper boundary, with the remainder last."""
    splits = []
    for boundary in boundaries:
        has_landed = col("landed_at") <= timestamp_micros(lit(boundary))
        splits.append(feed.filter(has_landed))
        feed = feed.filter(~has_landed)
    return [*splits, feed]


def read_feed_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in `input_dir`, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)

"""Parallel reader for a single large CSV file with multiline records.

A line starts inside a quoted field if and only if an odd number of quotes precedes it, which can
be computed with a running sum over the lines. This reader is opt-in: no job selects it
automatically.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from shelfwash.functions.text import count_occurrences
from shelfwash.operators.joins import lookup_join
from shelfwash.operators.running import running_sum, with_global_running_aggregates
from shelfwash.session import clone_session
from shelfwash.sources.csv_files import parse_record
from shelfwash.workspace import materialize

SPLIT_BYTES = 128 * 1024 * 1024


def read_large_csv(
    spark: SparkSession, path: str, schema: StructType, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read a CSV file in parallel splits, returning the same rows as `read_csv`.

    The file must have a header, valid quoting and Unix line endings. Each task reads at most about
    `split_bytes`, and the result does not depend on the split size. An unbalanced quote merges all
    lines up to the next one into a single record.
    """
    read_session = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    )
    lines = read_session.read.text(path, lineSep="\n").select(
        "value",
        col("_metadata.file_block_start").alias("share"),
        monotonically_increasing_id().alias("line"),
        (count_occurrences(col("value"), '"') % 2).alias("flips"),
    )
    lines = materialize(lines, spark)
    toggles = col("flips")
    splits = lines.groupBy("share").agg(
        F.sum(toggles).alias("flips"), F.min("line").alias("first")
    )
    splits = with_global_running_aggregates(
        splits, ["share"], through=running_sum(toggles)
    )
    splits = splits.select(
        "share", "first", (col("through") - toggles).alias("earlier")
    )

    running_toggles = F.sum(toggles).over(Window.partitionBy("share").orderBy("line"))
    data_lines = (
        lookup_join(lines, splits, "share")
        .withColumn("before", col("earlier") + running_toggles - toggles)
        .filter("share > 0 OR line > first")
    )
    is_fragment = (col("before") % 2 == 1) | (toggles == 1)
    fragments = sort_array(collect_list(struct("share", "line", "value")))["value"]
    reassembled = (
        data_lines.filter(is_fragment)
        .groupBy(shiftright("before", 1))
        .agg(array_join(fragments, "\n").alias("value"))
    )
    records = (
        data_lines.filter(~is_fragment)
        .select("value")
        .union(reassembled.select("value"))
    )
    return records.filter(col("value").rlike(r"\S")).select(
        parse_record(col("value"), schema)
    )

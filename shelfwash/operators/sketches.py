"""Approximate profiling with sketches and histograms, for inputs too large to shuffle in full."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from shelfwash.operators.columns import union_all
from shelfwash.operators.profile import aggregate_report_rows
from shelfwash.operators.running import running_sum, with_running_aggregates
from shelfwash.workspace import materialize

# 2^14 registers take 8 KB and give a standard error of 0.8%.
HLL_BITS = 14
MAX_TRACKED_VALUES = 10_000
MERGE_TASKS = 256


def _group_by_merge_task(df: DataFrame) -> GroupedData:
    """Group input partitions so that no single task has to merge every partition's sketch."""
    return df.groupBy((spark_partition_id() % MERGE_TASKS).alias("_merge_task"))


def distinct_profile(df: DataFrame) -> DataFrame:
    """Estimate the distinct count of each string or integer column, counting null as one value."""

    def build_sketch(name: str) -> Column:
        has_null = F.max(col(name).isNull().cast("long")).alias("has_null")
        return struct(hll_sketch_agg(name, HLL_BITS).alias("sketch"), has_null).alias(
            name
        )

    def build_report_row(name: str) -> dict[str, Column]:
        estimate = hll_sketch_estimate(hll_union_agg(col(name)["sketch"]))
        return {
            "column_name": lit(name),
            "row_count": zeroifnull(F.sum("_rows")),
            "approx_distinct": zeroifnull(estimate + F.max(col(name)["has_null"])),
        }

    sketches = _group_by_merge_task(df).agg(
        count("*").alias("_rows"), *map(build_sketch, df.columns)
    )
    return aggregate_report_rows(sketches, map(build_report_row, df.columns))


def quantile_profile(
    measures: Mapping[str, DataFrame], percentiles: Sequence[int]
) -> DataFrame:
    """Compute percentiles for each of a few single-column integer DataFrames, ignoring nulls.

    Percentiles are derived from a histogram that is aggregated in parallel.
    """
    values = union_all(
        df.select(lit(name).alias("measure"), df[0].cast("long").alias("value"))
        for name, df in measures.items()
    )
    histogram = materialize(values.dropna().groupBy("measure", "value").count())
    ranked = with_running_aggregates(
        histogram, "measure", ["value"], rank=running_sum(col("count"))
    )
    totals = histogram.groupBy("measure").agg(F.sum("count").alias("value_count"))
    return (
        ranked.join(broadcast(totals), "measure")
        .withColumn("percent", explode(lit(list(percentiles))))
        .filter(100 * col("rank") >= col("percent") * col("value_count"))
        .groupBy("measure", "percent", "value_count")
        .agg(F.min("value").alias("approx_value"))
    )


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find, in one pass, the non-null values estimated to make up at least `min_share` of the rows.

    The estimation error is below 0.05% of the total row count, regardless of how the values are
    ordered or distributed.
    """
    top_k = call_function(
        "approx_top_k", col(column), lit(MAX_TRACKED_VALUES), lit(MAX_TRACKED_VALUES)
    )
    non_null_df = df.select(column).dropna()
    return (
        _group_by_merge_task(non_null_df)
        .agg(top_k.alias("frequent"))
        .select(inline("frequent"))
        .groupBy(col("item").alias(column))
        .agg(F.sum("count").alias("approx_rows"))
        .withColumn("total_rows", non_null_df.agg(count("*")).scalar())
        .filter(col("approx_rows") >= min_share * col("total_rows"))
    )

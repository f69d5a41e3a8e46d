"""Test that the skew-safe operators match their native equivalents without straggler tasks."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    lit,
    repeat,
    row_number,
    spark_partition_id,
    when,
)

from shelfwash.operators import joins, picks, running
from shelfwash.operators.columns import conform_to_schema
from shelfwash.operators.skew import HotKeys
from shelfwash.schemas import LONG, TEXT, schema_of
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_rows,
    settings,
)

NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def events(spark):
    rng = Random(1)
    keys = ["hot"] * 6 + [None] * 4 + list("abcdefgh")
    values = [None, None, *range(-3, 9)]
    rows = [(rng.choice(keys), step, rng.choice(values)) for step in range(300)]
    return create_df(spark, rows, "key string, step int, value int")


def get_largest_partition_fraction(df) -> float:
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_hot_keys_detects_only_frequent_keys_including_null(spark):
    key = when(col("id") % 3 == 0, -1).when(col("id") % 3 == 1, col("id"))
    df = spark.range(90_000).select(key.alias("key"))
    hot_keys = HotKeys.find(df, "key")
    assert_same_rows(df.filter(hot_keys.is_hot()).distinct(), [(-1,), (None,)])


def test_salted_join_spreads_exact_duplicates_across_partitions(spark):
    duplicates_df = spark.range(0, 64_000, 1, 64).select(
        floor(col("id") / 64_000).alias("key")
    )
    lookup_df = spark.range(10).select(col("id").alias("key"))
    with settings(spark, NO_BROADCAST_NO_AQE_CONF):
        assert get_largest_partition_fraction(duplicates_df.join(lookup_df, "key")) == 1
        assert (
            get_largest_partition_fraction(
                joins.salted_join(duplicates_df, lookup_df, "key")
            )
            < 0.5
        )


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark, events):
    with pytest.raises(ValueError):
        joins.salted_join(events, events, "key", "full")
    with pytest.raises(TypeError):
        joins.salted_join(events, spark.range(3).toDF("step"), "step")


def test_lookup_join_broadcasts_only_when_measured_size_is_small(spark, events):
    def create_lookup(text_length: int):
        text = repeat(lit("x"), text_length).alias("text")
        return spark.range(1_000).select(col("id").cast("int").alias("step"), text)

    with settings(spark, NO_BROADCAST_NO_AQE_CONF):
        assert "Broadcast" in get_physical_plan(
            joins.lookup_join(events, create_lookup(10), "step")
        )
        assert "Broadcast" not in get_physical_plan(
            joins.lookup_join(events, create_lookup(50_000), "step")
        )


@pytest.fixture
def totals(spark):
    return {
        "number": running.running_count(),
        "total": running.running_sum(col("value")),
        "highest_before": running.running_max(col("value"), include_current=False),
        "lowest": running.running_min(col("value")),
    }


def apply_native_windows(events, *keys: str):
    window = Window.partitionBy(*keys).orderBy(desc("step"))
    return events.select(
        "*",
        row_number().over(window),
        F.sum("value").over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min("value").over(window),
    )


def test_global_running_aggregates_avoid_single_partition(events, totals):
    result_df = running.with_global_running_aggregates(events, [desc("step")], **totals)
    assert_same_rows(result_df, collect_rows(apply_native_windows(events)))
    assert "SinglePartition" not in get_physical_plan(result_df)


def test_top_per_group_applies_group_limit_before_shuffle(events):
    plan = get_physical_plan(picks.top_per_group(events, ["key"], ["step"], 3))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_first_and_latest_per_key_keep_whole_rows_and_respect_null_ordering(spark):
    df = create_df(
        spark,
        [(1, None, "c"), (1, 5, "b"), (1, 7, "a")],
        "key int, at int, note string",
    )
    assert collect_rows(picks.latest_per_key(df, ["key"], ["at"])) == [(1, 7, "a")]
    assert collect_rows(picks.first_per_key(df, ["key"], ["at"])) == [(1, None, "c")]
    first_df = picks.first_per_key(
        df, ["key"], picks.nulls_last("at"), rows_seen=count("*")
    )
    assert collect_rows(first_df) == [(1, 5, "b", 3)]


def test_conform_to_schema_matches_by_name_and_rejects_missing_column(spark):
    df = create_df(spark, [(7, "x", "y")], "year int, ISBN string, extra string")
    conformed_df = conform_to_schema(df, schema_of(isbn=TEXT, year=LONG))
    assert conformed_df.dtypes == [("isbn", "string"), ("year", "bigint")]
    with pytest.raises(ValueError, match="title"):
        conform_to_schema(df, schema_of(isbn=TEXT, title=TEXT))

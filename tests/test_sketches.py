"""Test that sketch estimates stay within their documented error bounds."""

from collections import Counter

from pyspark.sql.functions import col, when

from shelfwash.marts.queries import approx_rolling_readers
from shelfwash.operators import sketches
from shelfwash.quality import queries
from tests.support import collect_rows


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_distinct_profile_when_cardinality_exceeds_sketch_size(spark):
    [(_, _, estimate)] = collect_rows(
        sketches.distinct_profile(spark.range(0, 2_000_000, 1, 300))
    )
    assert is_close(estimate, 2_000_000)


def assert_finds_heavy_hitters(
    heavy_hitters: list[tuple], exact_counts: Counter
) -> None:
    total = exact_counts.total()
    assert {row[0] for row in heavy_hitters} >= {
        key for key in exact_counts if exact_counts[key] >= 0.002 * total
    }
    for value, estimate, total_rows in heavy_hitters:
        assert total_rows == total and exact_counts[value] >= 0.001 * total
        assert abs(estimate - exact_counts[value]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    row_id = col("id")
    value = (
        when(row_id % 500 == 0, -1)
        .when(row_id < 2_100, -2)
        .when(row_id % 1_100 == 1, -3)
    )
    df = spark.range(0, 1_000_000, 1, 7).select(value.otherwise(row_id).alias("value"))
    heavy_hitters = collect_rows(
        sketches.find_heavy_hitters(df, "value", queries.HEAVY_BOOK_SHARE)
    )
    assert_finds_heavy_hitters(
        heavy_hitters, Counter(row[0] for row in collect_rows(df))
    )

"""Active readers per country over time, estimated from mergeable daily HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from shelfwash.functions.places import coalesce_unknown
from shelfwash.functions.times import utc_date
from shelfwash.operators.sketches import HLL_BITS


def daily_reader_sketches(rating_feed: DataFrame, users: DataFrame) -> DataFrame:
    """Return the row count and a reader HLL sketch (at most 8 KB) per country and UTC day."""
    daily_user_counts = (
        rating_feed.dropna(subset=["user_id", "rated_at"])
        .groupBy("user_id", utc_date(col("rated_at")).alias("rating_day"))
        .count()
    )
    return (
        daily_user_counts.join(users.select("user_id", "country"), "user_id", "left")
        .groupBy(coalesce_unknown(col("country")).alias("country"), "rating_day")
        .agg(
            F.sum("count").alias("feed_rows"),
            hll_sketch_agg("user_id", HLL_BITS).alias("readers"),
        )
    )


def rolling_readers(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct readers for each day and for the trailing `days`-day window."""
    is_current_day = col("days_later") == 0
    return (
        sketches.withColumn("days_later", explode(lit(list(range(days)))))
        .groupBy("country", date_add("rating_day", "days_later").alias("rating_day"))
        .agg(
            F.max(when(is_current_day, col("feed_rows"))).alias("feed_rows"),
            F.max(when(is_current_day, hll_sketch_estimate("readers"))).alias(
                "day_readers"
            ),
            hll_sketch_estimate(hll_union_agg("readers")).alias("week_readers"),
        )
        .filter(col("feed_rows").isNotNull())
    )

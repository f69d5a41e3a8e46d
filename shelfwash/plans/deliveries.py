"""Loading and small-file compaction for the rating deliveries table, partitioned by landing day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from shelfwash.operators.joins import lookup_join
from shelfwash.operators.running import running_sum, with_global_running_aggregates
from shelfwash.warehouse.catalog import Warehouse
from shelfwash.warehouse.compaction import (
    TARGET_FILE_BYTES,
    compact_partitions,
    get_partition_file_stats,
)
from shelfwash.warehouse.layout import Days, TableSpec
from shelfwash.workspace import materialize

DELIVERED_RATINGS = TableSpec(
    "ratings_delivered", partition=Days("landed_at", "landed_day")
)
ROWS_PER_DELIVERY_FILE = 5_000_000


def load_deliveries(warehouse: Warehouse, rating_feed: DataFrame) -> None:
    """Load a recorded feed with separate files per delivery, as incremental loads would write it."""
    file_count = ceil(count("*") / ROWS_PER_DELIVERY_FILE).alias("_files")
    deliveries = rating_feed.groupBy("landed_at").agg(file_count)
    deliveries = with_global_running_aggregates(
        deliveries, ["landed_at"], _end=running_sum(col("_files"))
    )
    total_files = deliveries.agg(F.max("_end")).first()[0] or 1
    file_index = col("_end") - 1 - pmod(xxhash64("feed_id"), "_files")

    def repartition_by_delivery(df: DataFrame) -> DataFrame:
        joined_df = lookup_join(df, deliveries, "landed_at")
        return joined_df.repartitionById(total_files, file_index.cast("int")).select(
            *df.columns
        )

    warehouse.replace(DELIVERED_RATINGS, rating_feed, repartition_by_delivery)


def compact_closed_days(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact every day except the latest, which is still receiving data, and return per-day stats."""
    stats_before = materialize(get_partition_file_stats(warehouse, DELIVERED_RATINGS))
    is_closed = col("landed_day") < lit(
        stats_before.agg(F.max("landed_day")).first()[0]
    )
    compact_partitions(warehouse, DELIVERED_RATINGS, is_closed, target_bytes)

    stats_after = get_partition_file_stats(warehouse, DELIVERED_RATINGS)
    daily_totals = (
        warehouse.read(DELIVERED_RATINGS)
        .groupBy("landed_day", is_closed.alias("closed"))
        .agg(
            count_distinct("landed_at").alias("deliveries"),
            count("*").alias("row_count"),
            zeroifnull(F.sum("book_rating")).alias("rating_sum"),
        )
    )
    before_df = stats_before.selectExpr(
        "landed_day", "bytes AS bytes_before", "files AS files_before"
    )
    after_df = stats_after.selectExpr("landed_day", "files AS files_after")
    return daily_totals.join(before_df, "landed_day").join(after_df, "landed_day")

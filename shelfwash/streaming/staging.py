"""Streaming jobs that stage, clean, deduplicate or upsert incoming records."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from shelfwash.cleaning.books import clean_books
from shelfwash.functions.times import utc_date
from shelfwash.operators.columns import with_ingested_at
from shelfwash.plans.upserts import merge_users
from shelfwash.schemas import INT, LONG, TEXT, TIME, schema_of
from shelfwash.sources.parquet_files import write_parquet
from shelfwash.streaming.runner import StreamRunner
from shelfwash.warehouse.catalog import Warehouse
from shelfwash.warehouse.tables import DECADES

# A redelivered rating differs from the original only in `feed_id` and `landed_at`.
RATING_DEDUP_SCHEMA = schema_of(user_id=LONG, isbn=TEXT, book_rating=INT, rated_at=TIME)


def select_dated_ratings(ratings: DataFrame) -> DataFrame:
    """Select the deduplication key columns of ratings with a non-null `rated_at`."""
    return ratings.filter(col("rated_at").isNotNull()).select(
        *RATING_DEDUP_SCHEMA.names
    )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row only in the first micro-batch that contains it, however late.

    Previously seen rows stay in the state store, so each batch shuffles only its own rows. Unlike
    `dropDuplicates`, an aggregation combines duplicates map-side before the shuffle.
    """
    batch_time = current_timestamp()
    grouped = df.withColumn("_seen", batch_time).groupBy(*df.columns)
    return (
        grouped.agg((F.min("_seen") == F.max("_seen")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def read_distinct_ratings(spark: SparkSession, target: str) -> DataFrame:
    """Read the deduplicated ratings written by `dedupe_ratings`."""
    return (
        spark.read.schema(RATING_DEDUP_SCHEMA)
        .parquet(target)
        .select(*RATING_DEDUP_SCHEMA.names)
    )


def prepare_ratings_for_staging(ratings: DataFrame) -> DataFrame:
    """Add the UTC landing date and an ingestion timestamp to incoming ratings."""
    return with_ingested_at(
        ratings.withColumn("landed_day", utc_date(col("landed_at")))
    )


def prepare_books_for_staging(books: DataFrame) -> DataFrame:
    """Clean incoming books with the batch job's rules and add the decade partition column."""
    cleaned = clean_books(books).drop("landed_at")
    return cleaned.withColumn(DECADES.name, DECADES.assign(col("year")))


def stage_ratings(
    runner: StreamRunner, ratings: DataFrame, *, target: str
) -> list[StreamingQuery]:
    """Append incoming ratings to `target`, partitioned by landing date."""
    return [
        runner.append(
            "stage_ratings", prepare_ratings_for_staging(ratings), target, "landed_day"
        )
    ]


def stage_books(
    runner: StreamRunner, books: DataFrame, *, target: str
) -> list[StreamingQuery]:
    """Clean incoming books and append them to `target`, partitioned by decade."""
    return [
        runner.append(
            "stage_books", prepare_books_for_staging(books), target, DECADES.name
        )
    ]


def dedupe_ratings(
    runner: StreamRunner, ratings: DataFrame, *, target: str, undated_target: str
) -> list[StreamingQuery]:
    """Write deduplicated ratings to one partition per batch, which is overwritten on retry.

    Rows with a null `rated_at` cannot be deduplicated and are written to `undated_target` instead.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_parquet(batch_df, posixpath.join(target, f"batch_id={batch_id}"))

    undated = ratings.filter(col("rated_at").isNull())
    return [
        runner.for_each_batch(
            "first_copies",
            deduplicate_stream(select_dated_ratings(ratings)),
            write_batch,
        ),
        runner.append("undated_ratings", undated, undated_target),
    ]


def upsert_users(
    runner: StreamRunner,
    users: DataFrame,
    *,
    warehouse: Warehouse,
    spellings: DataFrame,
) -> list[StreamingQuery]:
    """Upsert each batch of profile changes into the current users table, which must be loaded."""
    return [
        runner.for_each_batch(
            "upsert_users",
            users,
            lambda batch_df, _: merge_users(warehouse, batch_df, spellings),
        )
    ]

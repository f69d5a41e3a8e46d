"""Streaming jobs that maintain aggregate tables. Each batch rewrites only the affected days."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    count_if,
    current_timestamp,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    transform,
    try_divide,
    unix_seconds,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from shelfwash.functions.places import coalesce_unknown
from shelfwash.functions.scores import VALID_RATING_RANGE, score
from shelfwash.functions.times import add_elapsed_time
from shelfwash.operators.columns import alias_columns
from shelfwash.operators.joins import prefilter_by_keys
from shelfwash.operators.picks import latest_per_key, top_per_group
from shelfwash.operators.profile import null_count
from shelfwash.schemas import LONG, TEXT, TIME, schema_of
from shelfwash.streaming.logs import DailyLog, collect_distinct_days
from shelfwash.streaming.runner import StreamRunner
from shelfwash.streaming.staging import select_dated_ratings, deduplicate_stream
from shelfwash.warehouse.catalog import Warehouse
from shelfwash.warehouse.layout import Days, TableSpec
from shelfwash.workspace import materialize

LATENESS_THRESHOLD = timedelta(hours=24)
NULL_COUNTS = {
    "null_user_ids": "user_id",
    "null_isbns": "isbn",
    "null_ratings": "book_rating",
    "null_times": "rated_at",
}

WINDOW_SLIDE = timedelta(hours=6)
SLIDES_PER_WINDOW = 4

DELIVERY_PROFILES = TableSpec(
    "delivery_profiles", partition=Days("landed_at", "landed_day")
)
DAILY_TOTALS = TableSpec(
    "daily_country_ratings", partition=Days("day_start", "rating_day")
)
TRENDING_BOOKS = TableSpec(
    "trending_books", partition=Days("window_start", "window_day")
)

_INCREMENT_SCHEMA = schema_of(window_start=TIME, isbn=TEXT, readers=LONG)


def profile_deliveries(
    runner: StreamRunner, ratings: DataFrame, *, warehouse: Warehouse
) -> list[StreamingQuery]:
    """Maintain `DELIVERY_PROFILES`: counts of total, null, invalid and late rows per delivery."""
    is_late = col("landed_at") > add_elapsed_time(col("rated_at"), LATENESS_THRESHOLD)
    counts = {
        "row_count": F.count("*"),
        **{name: null_count(column) for name, column in NULL_COUNTS.items()},
        "bad_ratings": count_if(~col("book_rating").between(*VALID_RATING_RANGE)),
        "late_rows": count_if(is_late),
    }
    merge_exprs = {
        **_add_to_stored_totals(counts),
        "oldest_rated_at": least("oldest_rated_at", "stored.oldest_rated_at"),
        "warn": greatest("warn", "stored.warn"),
    }

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        increments = (
            batch.groupBy("landed_at")
            .agg(*alias_columns(counts), F.min("rated_at").alias("oldest_rated_at"))
            .withColumn("warn", greatest(*NULL_COUNTS) > 0)
        )
        _upsert_totals(warehouse, DELIVERY_PROFILES, increments, batch_id, merge_exprs)

    return [runner.for_each_batch("delivery_profiles", ratings, upsert_batch)]


def total_daily_ratings(
    runner: StreamRunner, ratings: DataFrame, *, warehouse: Warehouse, users: DataFrame
) -> list[StreamingQuery]:
    """Maintain `DAILY_TOTALS` per UTC day and country, assigning late ratings by event time."""
    sum_columns = ("ratings", "scores", "score_total")
    merge_exprs = _add_to_stored_totals(sum_columns)
    merge_exprs["mean_score"] = try_divide(
        merge_exprs["score_total"], merge_exprs["scores"]
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        new_ratings = materialize(batch)
        day_start = window("rated_at", "1 day")["start"].alias("day_start")
        user_totals = new_ratings.groupBy("user_id", day_start).agg(
            F.count("*").alias("ratings"),
            F.count(score()).alias("scores"),
            zeroifnull(F.sum(score())).alias("score_total"),
        )
        countries = prefilter_by_keys(
            users.select("user_id", "country"), new_ratings, ["user_id"]
        )
        increments = (
            user_totals.join(countries, "user_id", "left")
            .groupBy("day_start", coalesce_unknown(col("country")).alias("country"))
            .agg(*(F.sum(name).alias(name) for name in sum_columns))
            .withColumn("mean_score", try_divide("score_total", "scores"))
        )
        _upsert_totals(warehouse, DAILY_TOTALS, increments, batch_id, merge_exprs)

    return [
        runner.for_each_batch(
            "daily_totals",
            deduplicate_stream(select_dated_ratings(ratings)),
            upsert_batch,
        )
    ]


def rank_trending_books(
    runner: StreamRunner, ratings: DataFrame, *, warehouse: Warehouse, count: int = 10
) -> list[StreamingQuery]:
    """Maintain `TRENDING_BOOKS`: the most-read books per 24-hour window, sliding every six hours.

    Each batch logs reader count increments and recomputes totals only for the affected books.
    Counts never decrease, so a window's new top books come from these and its previous top books.
    """
    group_keys = ["window_start", "isbn"]
    increment_log = DailyLog(
        warehouse, "reader_gains", _INCREMENT_SCHEMA, "window_start"
    )

    def get_top_books(books: DataFrame) -> DataFrame:
        return top_per_group(books, ["window_start"], [desc("readers"), "isbn"], count)

    def update_rankings(batch: DataFrame, batch_id: int) -> None:
        increments = materialize(
            batch.groupBy(*group_keys).agg(F.count("*").alias("readers"))
        )
        increment_log.append(increments, batch_id)
        days = collect_distinct_days(increments, col("window_start"))
        history = prefilter_by_keys(
            increment_log.read(days, batch_id), increments, group_keys
        ).distinct()
        reader_counts = history.groupBy(*group_keys).agg(
            F.sum("readers").alias("readers")
        )
        batch_top_books = TRENDING_BOOKS.shape(get_top_books(reader_counts))
        if not warehouse.has(TRENDING_BOOKS):
            warehouse.replace(TRENDING_BOOKS, batch_top_books)
            return
        warehouse.recover(TRENDING_BOOKS)
        candidates = warehouse.read_partitions(TRENDING_BOOKS, days).unionByName(
            batch_top_books
        )
        latest_counts = candidates.groupBy(*group_keys).agg(
            F.max("readers").alias("readers")
        )
        warehouse.replace_partitions(TRENDING_BOOKS, get_top_books(latest_counts))

    return [
        runner.for_each_batch(
            "trending_books", _emit_new_readers(ratings), update_rankings
        )
    ]


def _emit_new_readers(ratings: DataFrame) -> DataFrame:
    """Emit a (`window_start`, `isbn`) row the first time a user rates a book within a window.

    The state has one entry per user and book: the set of (batch time, slide index) pairs seen.
    """
    slide_seconds = int(WINDOW_SLIDE.total_seconds())
    slide_index = floor(unix_seconds("rated_at") / slide_seconds).alias("step")
    user_book_state = (
        ratings.dropna(subset=["user_id", "isbn", "rated_at"])
        .withColumn(
            "meeting", struct(current_timestamp().alias("batch_time"), slide_index)
        )
        .groupBy("user_id", "isbn")
        .agg(collect_set("meeting").alias("meetings"))
        .withColumn("now", current_timestamp())
    )

    def get_windows(events: Column) -> Column:
        start_indices = transform(
            events["step"], lambda index: sequence(index - SLIDES_PER_WINDOW + 1, index)
        )
        return flatten(start_indices)

    prior_events = F.filter("meetings", lambda event: event["batch_time"] != col("now"))
    new_window = explode(
        array_except(get_windows(col("meetings")), get_windows(prior_events))
    )
    window_start = timestamp_seconds(col("first_step") * slide_seconds).alias(
        "window_start"
    )
    return user_book_state.withColumn("first_step", new_window).select(
        window_start, "isbn"
    )


def _add_to_stored_totals(columns: Iterable[str]) -> dict[str, Column]:
    return {name: col(name) + zeroifnull(col("stored")[name]) for name in columns}


def _upsert_totals(
    warehouse: Warehouse,
    table: TableSpec,
    increments: DataFrame,
    batch_id: int,
    merge_exprs: dict[str, Column],
) -> None:
    """Upsert increments into the stored totals. Columns not in `merge_exprs` form the merge key.

    Each row records the last batch that updated it, so replaying a batch is idempotent.
    """
    keys = [name for name in increments.columns if name not in merge_exprs]
    source_df = increments.withColumn("batch_id", lit(batch_id).cast("long"))
    if not warehouse.has(table):
        warehouse.replace(table, source_df)
        return
    warehouse.recover(table)
    source_df = materialize(table.shape(source_df))
    stored_df = warehouse.read_partitions(
        table, collect_distinct_days(source_df, col(table.partition.column))
    )
    updates_df = (
        source_df.join(
            stored_df.select(*keys, struct("*").alias("stored")), keys, "left"
        )
        .filter(col("stored").isNull() | (col("stored.batch_id") < batch_id))
        .withColumns(merge_exprs)
        .drop("stored")
    )
    totals = latest_per_key(stored_df.unionByName(updates_df), keys, ["batch_id"])
    warehouse.replace_partitions(table, totals)

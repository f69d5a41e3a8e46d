"""Queries that replay recorded feeds through the streaming jobs, restarting between rounds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfwash.cleaning.users import USER_COLUMNS
from shelfwash.marts.dimensions import user_dimension
from shelfwash.plans import upserts
from shelfwash.sources.dataset import Dataset
from shelfwash.streaming import staging, totals, visits
from shelfwash.streaming.replay import replay
from shelfwash.streaming.unlisted import WaitingRoom
from shelfwash.warehouse.catalog import Warehouse
from shelfwash.warehouse.layout import TableSpec
from shelfwash.workspace import new_run_folder


def stream_stage_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage incoming ratings with exactly-once semantics."""
    feed = Dataset(spark, data_dir).rating_feed
    target = new_run_folder(spark, "staged_ratings")
    replay(partial(staging.stage_ratings, target=target), feed)
    return _read_sink(target, like=staging.prepare_ratings_for_staging(feed))


def stream_stage_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair, clean and stage incoming book records."""
    feed = Dataset(spark, data_dir).book_feed
    target = new_run_folder(spark, "staged_books")
    replay(partial(staging.stage_books, target=target), feed)
    return _read_sink(target, like=staging.prepare_books_for_staging(feed))


def stream_dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the rating stream so that redelivered ratings are emitted only once."""
    feed = Dataset(spark, data_dir).rating_feed
    target = new_run_folder(spark, "first_copies")
    undated_target = new_run_folder(spark, "undated_ratings")
    replay(
        partial(staging.dedupe_ratings, target=target, undated_target=undated_target),
        feed,
    )
    return staging.read_distinct_ratings(spark, target)


def stream_upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert profile changes, including late-arriving ones, into the cleaned users table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.for_one_run(spark)
    spellings = dataset.country_spellings
    upserts.init_current_users(warehouse, user_dimension(dataset.raw_users, spellings))
    replay(
        partial(staging.upsert_users, warehouse=warehouse, spellings=spellings),
        dataset.user_feed,
    )
    return upserts.CURRENT_USERS.read(warehouse).select(*USER_COLUMNS, "feed_id")


def stream_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each incoming rating delivery: row count, nulls, invalid values and lateness."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.for_one_run(spark)
    replay(partial(totals.profile_deliveries, warehouse=warehouse), dataset.rating_feed)
    return warehouse.read(totals.DELIVERY_PROFILES).drop("batch_id", "landed_day")


def stream_daily_country_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily rating totals by user country, updating past days for late ratings."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.for_one_run(spark)
    countries = user_dimension(dataset.raw_users, dataset.country_spellings).select(
        "user_id", "country"
    )
    users = warehouse.replace(TableSpec("reader_countries"), countries)
    replay(
        partial(totals.total_daily_ratings, warehouse=warehouse, users=users),
        dataset.rating_feed,
    )
    daily_totals = warehouse.read(totals.DAILY_TOTALS)
    return daily_totals.select(
        "rating_day", "country", "ratings", "scores", "mean_score"
    )


def stream_trending_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten books by reader count over 24-hour windows that slide every six hours."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.for_one_run(spark)
    replay(
        partial(totals.rank_trending_books, warehouse=warehouse), dataset.rating_feed
    )
    trending = warehouse.read(totals.TRENDING_BOOKS)
    return trending.select("window_start", "position", "isbn", "readers")


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's streamed ratings, splitting on inactivity gaps over 30 minutes."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.for_one_run(spark)
    replay(partial(visits.track_sessions, warehouse=warehouse), dataset.rating_feed)
    return visits.read_sessions(warehouse)


def stream_ratings_awaiting_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer ratings of unknown books for up to three days, until the book record arrives."""
    dataset = Dataset(spark, data_dir)
    matcher = WaitingRoom(dataset.raw_books, Warehouse.for_one_run(spark))
    replay(matcher.start, dataset.rating_feed, dataset.book_feed)
    matcher.settle()
    return matcher.verdicts()


def _read_sink(folder: str, like: DataFrame) -> DataFrame:
    """Read a sink's committed rows, restoring partition column types and order from `like`."""
    return (
        like.sparkSession.read.schema(like.schema).parquet(folder).select(*like.columns)
    )

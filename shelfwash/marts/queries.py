"""Entry points that build the dimensions, fact table and reports from a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfwash.cleaning.users import clean_users
from shelfwash.marts import activity, books, dimensions, history, readers
from shelfwash.sources.dataset import Dataset
from shelfwash.warehouse.catalog import Warehouse
from shelfwash.warehouse.layout import TableSpec


def book_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the book dimension table, with one cleaned row per ISBN."""
    return _write_to_warehouse("book_dimension", _books(Dataset(spark, data_dir)))


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user dimension table, with one cleaned row per user ID."""
    return _write_to_warehouse(
        "user_dimension", _build_user_dimension(Dataset(spark, data_dir))
    )


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ratings by user and ISBN, and flag conflicting duplicates."""
    return dimensions.dedupe_ratings(Dataset(spark, data_dir).raw_ratings)


def ratings_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table of ratings enriched with book and user attributes."""
    dataset = Dataset(spark, data_dir)
    enriched = dimensions.ratings_enriched(
        dataset.raw_ratings, _books(dataset), _build_user_dimension(dataset)
    )
    return _write_to_warehouse("ratings_enriched", enriched)


def book_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics per book, counting unscored ratings separately from scores."""
    return books.book_rating_stats(Dataset(spark, data_dir).raw_ratings)


def top_rated_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 books by Bayesian average score."""
    dataset = Dataset(spark, data_dir)
    return books.top_rated_books(dataset.raw_ratings, _books(dataset))


def top_books_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each country's ten most-read books."""
    dataset = Dataset(spark, data_dir)
    return books.top_books_per_country(
        dataset.raw_ratings, _books(dataset), _build_user_dimension(dataset)
    )


def author_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's book count, reader count and mean score."""
    dataset = Dataset(spark, data_dir)
    return books.author_rating_stats(dataset.raw_ratings, _books(dataset))


def publisher_decade_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publisher's book count and share of the catalogue per decade."""
    return books.publisher_decade_share(_books(Dataset(spark, data_dir)))


def popularity_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated books by reader count, with their cumulative share of reader-book pairs."""
    return books.popularity_long_tail(Dataset(spark, data_dir).raw_ratings)


def users_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users, age anomalies and missing ages per standardised country."""
    dataset = Dataset(spark, data_dir)
    return readers.users_per_country(
        clean_users(dataset.raw_users, dataset.country_spellings)
    )


def users_place_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up user counts and mean age by city, region and country, with a grand total."""
    dataset = Dataset(spark, data_dir)
    return readers.users_place_rollup(
        clean_users(dataset.raw_users, dataset.country_spellings)
    )


def ratings_audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ratings cube over country, age range and publication decade."""
    dataset = Dataset(spark, data_dir)
    return readers.ratings_audience_cube(
        dataset.raw_ratings, _books(dataset), _build_user_dimension(dataset)
    )


def reader_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile of each reader's activity, mean score and favourite author."""
    dataset = Dataset(spark, data_dir)
    return readers.reader_profiles(
        dataset.raw_ratings, _books(dataset), _build_user_dimension(dataset)
    )


def user_place_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's location history as an SCD Type 2 table."""
    dataset = Dataset(spark, data_dir)
    versions = history.user_place_history(
        _build_user_dimension(dataset), dataset.user_feed, dataset.country_spellings
    )
    return _write_to_warehouse("user_place_history", versions)


def ratings_asof_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each feed rating to the user's country as of the rating time."""
    versions = user_place_history(spark, data_dir)
    return history.ratings_asof_country(Dataset(spark, data_dir).rating_feed, versions)


def approx_rolling_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a reader sketch per country and day, and estimate daily and weekly distinct readers."""
    dataset = Dataset(spark, data_dir)
    sketches = activity.daily_reader_sketches(
        dataset.rating_feed, _build_user_dimension(dataset)
    )
    return activity.rolling_readers(
        _write_to_warehouse("daily_reader_sketches", sketches)
    )


def _books(dataset: Dataset) -> DataFrame:
    return dimensions.book_dimension(dataset.raw_books)


def _build_user_dimension(dataset: Dataset) -> DataFrame:
    return dimensions.user_dimension(dataset.raw_users, dataset.country_spellings)


def _write_to_warehouse(table_name: str, df: DataFrame) -> DataFrame:
    return Warehouse.for_one_run(df.sparkSession).replace(TableSpec(table_name), df)

"""Entry points that run each batch job end to end on a dataset folder.

Each query writes or stages its job's inputs in a new subfolder of the shared folder, runs the job
and returns its output.
"""

import posixpath
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from shelfwash import schemas
from shelfwash.cleaning.books import clean_books
from shelfwash.cleaning.users import clean_users
from shelfwash.functions.encoding import CORRECTED_TITLE_RULES
from shelfwash.functions.places import PLACEHOLDER_TOKENS, UNKNOWN
from shelfwash.marts.dimensions import book_dimension
from shelfwash.operators.columns import empty_text_to_null, with_ingested_at, union_all
from shelfwash.operators.profile import count_distinct_with_null
from shelfwash.plans import deliveries, exports, upserts
from shelfwash.plans.refresh import (
    summarize_partitions,
    refresh,
    summarize_refresh,
    value_counts,
)
from shelfwash.plans.settings import RAW_FILES, CleaningConfig, Settings, SourceConfig
from shelfwash.plans.staging import Staging, write_raw_sources
from shelfwash.sources.csv_files import CsvDialect, write_csv
from shelfwash.sources.dataset import Dataset
from shelfwash.sources.feeds import compute_landing_boundaries, split_by_landing_time
from shelfwash.sources.parquet_files import read_parquet, write_parquet
from shelfwash.warehouse import tables
from shelfwash.warehouse.catalog import Warehouse
from shelfwash.warehouse.layout import TableSpec
from shelfwash.workspace import new_run_folder

MERGE_RUNS = 2


def staged_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the books CSV, profile it, repair and clean it, and stage it as Parquet."""
    return _stage_from_csv(Dataset(spark, data_dir), "books")


def staged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the users CSV, parse ages and locations, profile the result, and stage it as Parquet."""
    return _stage_from_csv(Dataset(spark, data_dir), "users")


def staged_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ratings CSV, profile it, add the ingestion timestamp, and stage it as Parquet."""
    return _stage_from_csv(Dataset(spark, data_dir), "ratings")


def stage_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage books, users and ratings in one run, and return each source's status and counts."""
    staging = _prepare_staging(Dataset(spark, data_dir), *RAW_FILES)
    return staging.summary(staging.stage_all())


def clean_books_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a books CSV that uses the published header names, and export it as fully quoted CSV."""
    folder = new_run_folder(spark, "books_csv")
    source = posixpath.join(folder, RAW_FILES["books"])
    write_csv(Dataset(spark, data_dir).raw_books.toDF(*schemas.BOOK_HEADERS), source)
    return exports.export_books_csv(spark, source, posixpath.join(folder, "books"))


def clean_users_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the users CSV and export it as a single Parquet file."""
    dataset = Dataset(spark, data_dir)
    folder = new_run_folder(spark, "users_file")
    source = posixpath.join(folder, RAW_FILES["users"])
    target = posixpath.join(folder, "users")
    write_csv(dataset.raw_users, source)
    return exports.export_users_single_file(
        spark, source, target, dataset.country_spellings
    )


def recent_books_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the title, author and year of books published after 2000."""
    target = posixpath.join(new_run_folder(spark, "export"), "recent_books")
    return exports.export_recent_books(
        clean_books(Dataset(spark, data_dir).raw_books), target
    )


def author_counts_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all authors with their book counts, in descending order of count."""
    target = posixpath.join(new_run_folder(spark, "export"), "author_counts")
    return exports.export_author_counts(
        clean_books(Dataset(spark, data_dir).raw_books), target
    )


def load_books_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged books into a table partitioned by decade and clustered by author."""
    return _warehouse_with_books(Dataset(spark, data_dir)).read(tables.BOOKS)


def load_users_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged users into a table partitioned by age range and clustered by country."""
    return _warehouse_with_users(Dataset(spark, data_dir)).read(tables.USERS)


def load_ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged ratings into an unpartitioned table with a declared schema."""
    staged_df = _round_trip_staging(
        empty_text_to_null(Dataset(spark, data_dir).raw_ratings)
    )
    return Warehouse.for_one_run(spark).replace(tables.RATINGS, staged_df)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all three declared tables from CSV, and return their summary statistics."""
    warehouse = Warehouse.for_one_run(spark)
    results = refresh(_prepare_staging(Dataset(spark, data_dir), *RAW_FILES), warehouse)
    return summarize_refresh(warehouse, results)


def refresh_warehouse_file_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh tables using the staged schema, with books partitioned by year, and summarize partitions."""
    warehouse = Warehouse.for_one_run(spark)
    table_specs = tables.FILE_SCHEMA_TABLES
    refresh(
        _prepare_staging(Dataset(spark, data_dir), *RAW_FILES), warehouse, table_specs
    )
    return union_all(
        summarize_partitions(warehouse, table) for table in table_specs.values()
    )


def refresh_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh with custom paths, CSV dialects and cleaning rules, and return loaded value counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.for_one_run(spark)

    def build_source_config(name: str, **dialect: object) -> SourceConfig:
        export_folder, staging_folder = (
            new_run_folder(spark, f"{name}_{suffix}")
            for suffix in ("export", "staging")
        )
        paths = posixpath.join(export_folder, f"{name}.txt"), posixpath.join(
            staging_folder, "clean"
        )
        return SourceConfig(*paths, CsvDialect(**dialect))

    sources = {
        "books": build_source_config("catalogue"),
        "users": build_source_config("readers", quote="'", escape="'"),
        "ratings": build_source_config("votes", header=False),
    }
    cleaning = CleaningConfig(
        title_rules=CORRECTED_TITLE_RULES,
        realign_urls=True,
        noise_words=(*PLACEHOLDER_TOKENS, "eu"),
        abbreviations=("dc", "ny", "nyc"),
    )
    settings = Settings(sources, cleaning)
    write_raw_sources(spark, {name: dataset.raw(name) for name in sources}, settings)
    refresh(Staging(spark, settings, dataset.country_spellings), warehouse)
    columns_to_count = [
        (tables.BOOKS, ["title", "image_url_small"]),
        (tables.USERS, ["city", "region"]),
        (tables.RATINGS, ["book_rating"]),
    ]
    return union_all(
        value_counts(warehouse, table, columns) for table, columns in columns_to_count
    )


def compact_rating_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files from hourly deliveries in past days' partitions, preserving all rows."""
    warehouse = Warehouse.for_one_run(spark)
    deliveries.load_deliveries(warehouse, Dataset(spark, data_dir).rating_feed)
    return deliveries.compact_closed_days(warehouse)


def replace_table_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the books table from years to decades, and summarize the new partitions."""
    staged_df = _round_trip_staging(clean_books(Dataset(spark, data_dir).raw_books))
    warehouse = _load_warehouse(
        replace(tables.BOOKS, partition=tables.SINGLE_YEARS), staged_df
    )
    return (
        warehouse.replace(tables.BOOKS, staged_df)
        .withColumn("old_bucket", tables.SINGLE_YEARS.assign(col("year")))
        .groupBy("year_bucket")
        .agg(
            count("*").alias("row_count"),
            count_distinct_with_null("old_bucket").alias("old_partitions"),
            F.min("year").alias("min_year"),
            F.max("year").alias("max_year"),
        )
    )


def books_year_range_read(
    spark: SparkSession, data_dir: str, *, years: tuple[int, int] = (1985, 1994)
) -> DataFrame:
    """Read a range of years from the books table, pruning decade partitions outside the range."""
    books = _warehouse_with_books(Dataset(spark, data_dir)).read_range(
        tables.BOOKS, *years
    )
    return books.select("isbn", "title", "author", "year", "publisher")


def users_age_country_read(
    spark: SparkSession, data_dir: str, *, ages: tuple[int, int] = (25, 44)
) -> DataFrame:
    """Read users in an age range from the most common country, using partition pruning and file skipping."""
    warehouse = _warehouse_with_users(Dataset(spark, data_dir))
    country_counts = warehouse.read(tables.USERS).groupBy("country").count()
    top_country = (
        country_counts.filter(col("country") != UNKNOWN)
        .orderBy(desc("count"), "country")
        .first()
    )
    return (
        warehouse.read_range(tables.USERS, *ages)
        .filter(col("country") == lit(top_country and top_country["country"]))
        .select("user_id", "age", "city", "region", "country")
    )


def upsert_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the book feed in batches into the partitioned table of current books."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.for_one_run(spark)
    upserts.init_current_books(warehouse, book_dimension(dataset.raw_books))
    for batch in split_by_landing_time(
        dataset.book_feed, compute_landing_boundaries(dataset.book_feed, MERGE_RUNS)
    ):
        upserts.merge_books(warehouse, batch)
    upserts.CURRENT_BOOKS.compact(warehouse)
    books = upserts.CURRENT_BOOKS.read(warehouse)
    return books.select("isbn", *schemas.BOOK_ATTRIBUTES, "year_bucket", "feed_id")


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rating feed in batches into a table with one rating per user and book."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.for_one_run(spark)
    upserts.init_current_ratings(warehouse, dataset.raw_ratings)
    feed = dataset.rating_feed
    for batch in split_by_landing_time(
        feed, compute_landing_boundaries(feed, MERGE_RUNS)
    ):
        upserts.merge_ratings(warehouse, batch)
    ratings = upserts.CURRENT_RATINGS.read(warehouse)
    return ratings.select("user_id", "isbn", "book_rating", "rated_at", "origin")


def books_load_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level diff of the changes that merging the book feed would make."""
    dataset = Dataset(spark, data_dir)
    return upserts.books_load_diff(book_dimension(dataset.raw_books), dataset.book_feed)


def _prepare_staging(dataset: Dataset, *sources: str) -> Staging:
    """Write the given sources as CSV to a new raw folder, and return a staging run for them."""
    folder = new_run_folder(dataset.spark, "load")
    settings = Settings.for_folders(
        *(posixpath.join(folder, name) for name in ("raw", "staging"))
    )
    write_raw_sources(
        dataset.spark, {source: dataset.raw(source) for source in sources}, settings
    )
    spellings = dataset.country_spellings if "users" in sources else None
    return Staging(dataset.spark, settings, spellings)


def _stage_from_csv(dataset: Dataset, source: str) -> DataFrame:
    staging = _prepare_staging(dataset, source)
    staging.stage(source)
    return staging.read(source)


def _round_trip_staging(cleaned_df: DataFrame) -> DataFrame:
    """Write cleaned rows with an ingestion timestamp to a staging folder, and read them back."""
    folder = new_run_folder(cleaned_df.sparkSession, "staging")
    write_parquet(with_ingested_at(cleaned_df), folder)
    return read_parquet(cleaned_df.sparkSession, folder)


def _load_warehouse(table: TableSpec, staged_df: DataFrame) -> Warehouse:
    warehouse = Warehouse.for_one_run(staged_df.sparkSession)
    warehouse.replace(table, staged_df)
    return warehouse


def _warehouse_with_books(dataset: Dataset) -> Warehouse:
    return _load_warehouse(
        tables.BOOKS, _round_trip_staging(clean_books(dataset.raw_books))
    )


def _warehouse_with_users(dataset: Dataset) -> Warehouse:
    return _load_warehouse(
        tables.USERS,
        _round_trip_staging(clean_users(dataset.raw_users, dataset.country_spellings)),
    )

"""Jobs that export cleaned data to consumers outside the warehouse."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, desc, struct

from shelfwash import schemas
from shelfwash.cleaning.books import clean_books, has_shift_marker, repair_shifted_rows
from shelfwash.cleaning.users import clean_users
from shelfwash.operators.columns import rename_columns, with_ingested_at
from shelfwash.operators.profile import Profiler, preview
from shelfwash.operators.running import running_count, with_global_running_aggregates
from shelfwash.sources.csv_files import infer_csv_schema, read_csv, write_csv
from shelfwash.sources.parquet_files import read_parquet, write_single_parquet_file
from shelfwash.workspace import materialize

log = logging.getLogger(__name__)


def export_books_csv(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Clean a books CSV, mapping columns by header, write it as fully quoted CSV and read it back.

    The inferred schema is logged, but values are read as strings: a numeric type would drop leading
    zeros from ISBNs and make year parsing depend on each file's malformed values. After schema
    inference, the source is parsed only once.
    """
    inferred_schema = infer_csv_schema(spark, source)
    log.info("%s holds %s", source, inferred_schema.simpleString())
    raw_df = rename_columns(
        read_csv(spark, source, schemas.to_string_schema(inferred_schema)),
        schemas.BOOK_HEADERS,
    )
    raw_df = materialize(raw_df)

    shifted_df = raw_df.filter(has_shift_marker()).withColumn(
        "before_the_repair", struct("*")
    )
    preview(repair_shifted_rows(shifted_df), "repaired")

    profiler = Profiler("books", raw_df)
    cleaned_df = clean_books(profiler.rows)
    write_csv(cleaned_df, target, quote_all=True, trim=True)
    profiler.report(distinct_isbns=raw_df.select("isbn").distinct().count())
    return read_csv(spark, target, cleaned_df.schema)


def export_users_single_file(
    spark: SparkSession,
    source: str,
    target: str,
    spellings: DataFrame,
    run_time: datetime | None = None,
) -> DataFrame:
    """Clean a users CSV, write it as a single Parquet file and read it back."""
    raw_df = read_csv(spark, source, schemas.RAW_USERS)
    preview(raw_df, "raw users")
    profiler = Profiler("users", raw_df)
    cleaned_df = clean_users(profiler.rows, spellings).select(
        "user_id", "location", "age", "city", "region", "country"
    )
    # Sorting by location greatly improves compression, reducing the load on the single writer task.
    sorted_df = cleaned_df.sortWithinPartitions("location")
    write_single_parquet_file(with_ingested_at(sorted_df, run_time), target)
    profiler.report()
    exported_df = read_parquet(spark, target)
    preview(exported_df, "clean users")
    return exported_df


def recent_books(books: DataFrame, after_year: int = 2000) -> DataFrame:
    """Return the title, author and year of cleaned books published after `after_year`."""
    return books.filter(col("year") > after_year).select("title", "author", "year")


def books_per_author(books: DataFrame) -> DataFrame:
    """Count cleaned rows per exact author value, treating null as its own group."""
    return books.groupBy("author").agg(count("*").alias("book_count"))


def rank_authors_by_count(books: DataFrame) -> DataFrame:
    """Rank all authors by descending book count, storing the rank in `position`."""
    order_by = [desc("book_count"), asc_nulls_last("author")]
    return with_global_running_aggregates(
        books_per_author(books), order_by, position=running_count()
    )


def export_recent_books(books: DataFrame, target: str) -> DataFrame:
    """Write the result of `recent_books` as CSV and return it."""
    recent_df = recent_books(books)
    write_csv(recent_df, target)
    return recent_df


def export_author_counts(books: DataFrame, target: str) -> DataFrame:
    """Write the result of `rank_authors_by_count` as CSV sorted by `position`, and return it."""
    ranked_df = rank_authors_by_count(books)
    write_csv(ranked_df.orderBy("position"), target)
    return ranked_df

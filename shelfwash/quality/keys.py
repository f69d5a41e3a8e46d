"""Validation and referential integrity checks for the keys joining ratings to books and users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from shelfwash.functions.isbn import is_well_formed, normalize_isbn, to_isbn13
from shelfwash.functions.scores import has_user_id_and_isbn, valid_rating
from shelfwash.marts.dimensions import join_dimensions
from shelfwash.operators.joins import salted_join
from shelfwash.operators.profile import reconcile_row_counts
from shelfwash.sources.parquet_files import read_parquet, write_parquet
from shelfwash.warehouse.catalog import Warehouse
from shelfwash.warehouse.layout import TableSpec
from shelfwash.workspace import materialize

ACCEPTED_RATINGS = TableSpec("ratings_accepted")


def isbn_validation(raw_books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each distinct ISBN in either table with its status, ISBN-13 and row counts."""
    all_isbns = raw_books.select("isbn", lit(True).alias("listed")).union(
        ratings.select("isbn", lit(False))
    )
    status = (
        when(col("isbn13").isNotNull(), "valid")
        .when(is_well_formed(col("code")), "bad_check")
        .otherwise("bad_form")
    )
    return (
        all_isbns.filter(col("isbn").isNotNull())
        .groupBy("isbn")
        .agg(
            count_if("listed").alias("book_rows"),
            count_if(~col("listed")).alias("rating_rows"),
        )
        .withColumn("code", normalize_isbn(col("isbn")))
        .withColumn("isbn13", to_isbn13(col("code")))
        .select("isbn", status.alias("status"), "isbn13", "book_rows", "rating_rows")
    )


def orphan_isbn_recovery(raw_books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the rated ISBNs missing from the catalogue, with any catalogue match on ISBN-13."""
    isbns = materialize(isbn_validation(raw_books, ratings).drop("status"))
    in_catalogue = col("book_rows") > 0
    candidates = (
        isbns.filter(in_catalogue)
        .groupBy("isbn13")
        .agg(count("*").alias("candidates"), F.min("isbn").alias("matched_isbn"))
    )
    return (
        salted_join(isbns.filter(~in_catalogue), candidates, "isbn13", "left")
        .fillna({"candidates": 0})
        .select("isbn", "rating_rows", "candidates", "matched_isbn")
    )


def check_ratings(
    ratings: DataFrame, raw_books: DataFrame, raw_users: DataFrame
) -> DataFrame:
    """Add the first reject `reason` to each rating (null if valid)."""
    books = raw_books.select("isbn").distinct().withColumn("book_found", lit(True))
    users = raw_users.select("user_id").distinct().withColumn("user_found", lit(True))
    reason = (
        when(~has_user_id_and_isbn() | (col("isbn") == ""), "missing_key")
        .when(valid_rating().isNull(), "bad_rating")
        .when(col("user_found").isNull(), "unknown_user")
        .when(col("book_found").isNull(), "unknown_book")
    )
    joined = join_dimensions(ratings, books, users, "left")
    return joined.select(*ratings.columns, reason.alias("reason"))


def quarantine_ratings(
    ratings: DataFrame,
    raw_books: DataFrame,
    raw_users: DataFrame,
    warehouse: Warehouse,
    quarantine_path: str,
) -> DataFrame:
    """Load valid ratings into `ACCEPTED_RATINGS`, then quarantine and return the rejected ones."""
    validated = materialize(check_ratings(ratings, raw_books, raw_users))
    is_valid = col("reason").isNull()
    accepted = warehouse.replace(
        ACCEPTED_RATINGS, validated.filter(is_valid).drop("reason")
    )
    write_parquet(validated.filter(~is_valid), quarantine_path)
    rejected = read_parquet(validated.sparkSession, quarantine_path)
    reconcile_row_counts("ratings", ratings, accepted, rejected)
    return rejected

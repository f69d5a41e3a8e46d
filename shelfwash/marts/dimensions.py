"""The star schema: one cleaned row per book and per reader, and the ratings joined to both."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelfwash.cleaning.books import clean_books
from shelfwash.cleaning.users import (
    USER_COLUMNS,
    clean_users,
    enrich_users,
    split_location,
)
from shelfwash.functions.places import UNKNOWN
from shelfwash.functions.scores import has_user_id_and_isbn, valid_rating
from shelfwash.operators.joins import salted_join
from shelfwash.operators.picks import first_per_key, nulls_last
from shelfwash.operators.skew import HotKeys
from shelfwash.schemas import BOOK_ATTRIBUTES


def book_dimension(raw_books: DataFrame) -> DataFrame:
    """Each ISBN's most complete cleaned row, kept whole, and the number of rows it was one of."""
    books = clean_books(raw_books).filter(col("isbn").isNotNull())
    gaps = sum(col(name).isNull().cast("int") for name in BOOK_ATTRIBUTES)
    order = [gaps, *nulls_last(*BOOK_ATTRIBUTES)]
    return first_per_key(books, ["isbn"], order, source_rows=count("*"))


def user_dimension(raw_users: DataFrame, spellings: DataFrame) -> DataFrame:
    """One whole cleaned row per reader, preferring one with a country and then one with an age."""
    users = clean_users(raw_users.filter(col("user_id").isNotNull()), spellings)
    order = [
        col("country") == UNKNOWN,
        col("age").isNull(),
        *nulls_last("location"),
        "age",
    ]
    # The other columns follow from these. Derived afterwards, they cost nothing unless read.
    essentials = users.select("user_id", "location", "age", "country")
    chosen = first_per_key(essentials, ["user_id"], order, source_rows=count("*"))
    return enrich_users(split_location(chosen)).select(*USER_COLUMNS, "source_rows")


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """One row per reader and book: the greatest valid rating, and whether the copies disagreed."""
    agree = F.min("book_rating").eqNullSafe(F.max("book_rating"))
    return (
        ratings.filter(has_user_id_and_isbn())
        .groupBy("user_id", "isbn")
        .agg(
            F.max(valid_rating()).alias("book_rating"),
            count("*").alias("copies"),
            (~agree).alias("conflicting"),
        )
    )


def join_dimensions(
    ratings: DataFrame, books: DataFrame, users: DataFrame, how: str
) -> DataFrame:
    """Ratings with the columns of both dimensions, with hot books and hot readers spread out.

    The narrow reader side comes first, so the books' long texts pass through no second shuffle.
    """
    hot_readers, hot_books = HotKeys.find_each(ratings, "user_id", "isbn")
    return salted_join(
        salted_join(ratings, users, hot_readers, how), books, hot_books, how
    )


def ratings_enriched(
    ratings: DataFrame, books: DataFrame, users: DataFrame
) -> DataFrame:
    """Every rating with its book's and its reader's attributes, null where either is unknown."""
    book_columns = ("title", "author", "year", "publisher")
    user_columns = ("age", "age_anomaly", "country")
    joined = join_dimensions(
        ratings,
        books.select("isbn", *book_columns, lit(True).alias("book_found")),
        users.select("user_id", *user_columns, lit(True).alias("user_found")),
        "left",
    )
    found = (col(flag).isNotNull().alias(flag) for flag in ("book_found", "user_found"))
    return joined.select(*ratings.columns, *book_columns, *user_columns, *found)

"""Tables with one current row per key, initialized from the snapshot and upserted from change feeds.

For each key, the change with the latest event time wins, with ties broken by the highest `feed_id`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, struct, when

from shelfwash.cleaning.books import clean_books
from shelfwash.cleaning.users import USER_COLUMNS, clean_users
from shelfwash.functions.scores import has_user_id_and_isbn, valid_rating
from shelfwash.operators.picks import latest_per_key
from shelfwash.schemas import BOOK_ATTRIBUTES, LONG, TIME
from shelfwash.warehouse.catalog import Warehouse
from shelfwash.warehouse.layout import TableSpec
from shelfwash.warehouse.merge import KeyedTable
from shelfwash.warehouse.tables import DECADES

CHANGE_VERSION = ("changed_at", "feed_id")


def _origin_columns() -> dict[str, Column]:
    in_snapshot = col("stored.origin") != "inserted"
    return {"origin": when(in_snapshot, "updated").otherwise("inserted")}


CURRENT_BOOKS = KeyedTable(
    TableSpec("books_current", partition=DECADES, cluster_by="author"),
    ("isbn",),
    CHANGE_VERSION,
)
CURRENT_USERS = KeyedTable(TableSpec("users_current"), ("user_id",), CHANGE_VERSION)
CURRENT_RATINGS = KeyedTable(
    TableSpec("ratings_current"),
    ("user_id", "isbn"),
    ("rated_at", "feed_id"),
    _origin_columns,
)


def init_current_books(warehouse: Warehouse, book_dimension: DataFrame) -> None:
    """Initialize the current books table from the snapshot."""
    books = _cast_year_to_long(book_dimension.select("isbn", *BOOK_ATTRIBUTES))
    CURRENT_BOOKS.start(warehouse, _with_null_version(books, "changed_at"))


def merge_books(warehouse: Warehouse, book_feed: DataFrame) -> None:
    """Clean and upsert book changes. Compaction moves a book to its new decade partition."""
    CURRENT_BOOKS.merge(warehouse, _cast_year_to_long(_clean_book_changes(book_feed)))


def books_load_diff(book_dimension: DataFrame, book_feed: DataFrame) -> DataFrame:
    """Return a column-level diff of what merging the feed would add or change, without merging it.

    Books absent from the feed cannot differ, so only the latest change per ISBN is compared.
    """

    def pack_attributes(books: DataFrame, name: str) -> DataFrame:
        return books.select("isbn", struct(*BOOK_ATTRIBUTES).alias(name))

    latest_changes = latest_per_key(
        _clean_book_changes(book_feed), CURRENT_BOOKS.keys, CHANGE_VERSION
    )
    old, new = col("old"), col("new")
    changed_columns = (
        when(~old[name].eqNullSafe(new[name]), name) for name in BOOK_ATTRIBUTES
    )
    return (
        pack_attributes(latest_changes, "new")
        .join(pack_attributes(book_dimension, "old"), "isbn", "left")
        .filter(~old.eqNullSafe(new))
        .select(
            "isbn",
            when(old.isNull(), "added").otherwise("changed").alias("change_type"),
            when(old.isNotNull(), concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            old["title"].alias("old_title"),
            new["title"].alias("new_title"),
        )
    )


def init_current_users(warehouse: Warehouse, user_dimension: DataFrame) -> None:
    """Initialize the current users table from the snapshot."""
    CURRENT_USERS.start(
        warehouse,
        _with_null_version(user_dimension.select(*USER_COLUMNS), "changed_at"),
    )


def merge_users(
    warehouse: Warehouse, user_feed: DataFrame, spellings: DataFrame
) -> None:
    """Clean and upsert user changes."""
    changes = clean_users(user_feed.filter(col("user_id").isNotNull()), spellings)
    CURRENT_USERS.merge(warehouse, changes)


def init_current_ratings(warehouse: Warehouse, raw_ratings: DataFrame) -> None:
    """Initialize the current ratings table with the snapshot's highest valid rating per user and book."""
    ratings = (
        _filter_valid_ratings(raw_ratings)
        .groupBy(*CURRENT_RATINGS.keys)
        .agg(F.max("book_rating").alias("book_rating"), lit("kept").alias("origin"))
    )
    CURRENT_RATINGS.start(warehouse, _with_null_version(ratings, "rated_at"))


def merge_ratings(warehouse: Warehouse, rating_feed: DataFrame) -> None:
    """Upsert valid ratings. `origin` marks each as inserted or updated relative to the snapshot."""
    CURRENT_RATINGS.merge(warehouse, _filter_valid_ratings(rating_feed))


def _with_null_version(df: DataFrame, event_time_column: str) -> DataFrame:
    """Add null version columns to snapshot rows so that any change supersedes them."""
    null = lit(None)
    return df.withColumns(
        {event_time_column: null.cast(TIME), "feed_id": null.cast(LONG)}
    )


def _clean_book_changes(book_feed: DataFrame) -> DataFrame:
    return clean_books(book_feed).filter(col("isbn").isNotNull())


def _cast_year_to_long(books: DataFrame) -> DataFrame:
    return books.withColumn("year", col("year").cast(LONG))


def _filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.filter(has_user_id_and_isbn() & valid_rating().isNotNull())

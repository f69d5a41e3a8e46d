"""Specifications of the tables loaded by a full refresh."""

from shelfwash.schemas import LONG, TEXT, TIME, schema_of
from shelfwash.warehouse.layout import RangeBuckets, TableSpec

DECADES = RangeBuckets("year", start=1800, end=2030, step=10)
SINGLE_YEARS = RangeBuckets("year", start=1800, end=2030, step=1)
AGE_RANGES = RangeBuckets("age", start=0, end=100, step=10)

BOOKS = TableSpec(
    "books_stg",
    columns=schema_of(
        isbn=TEXT,
        title=TEXT,
        author=TEXT,
        year=LONG,
        publisher=TEXT,
        image_url_small=TEXT,
        image_url_medium=TEXT,
        image_url_large=TEXT,
        ingested_at=TIME,
    ),
    partition=DECADES,
    cluster_by="author",
)
USERS = TableSpec(
    "users_stg",
    columns=schema_of(
        user_id=LONG,
        location=TEXT,
        age=LONG,
        age_anomaly=LONG,
        city=TEXT,
        region=TEXT,
        country=TEXT,
        ingested_at=TIME,
    ),
    partition=AGE_RANGES,
    cluster_by="country",
)
RATINGS = TableSpec(
    "ratings_stg",
    columns=schema_of(user_id=LONG, isbn=TEXT, book_rating=LONG, ingested_at=TIME),
)

# Target table per source for the two refresh modes: declared schema and file-derived schema.
DECLARED_TABLES = {"books": BOOKS, "users": USERS, "ratings": RATINGS}
FILE_SCHEMA_TABLES = {
    "books": TableSpec("books_data", partition=SINGLE_YEARS, cluster_by="author"),
    "users": TableSpec("users_data", partition=AGE_RANGES, cluster_by="country"),
    "ratings": TableSpec("ratings_data"),
}

"""Input schemas. All fields are nullable; years and ages arrive as unvalidated strings."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIME = TimestampType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same column names, all typed as strings."""
    return StructType([StructField(name, TEXT) for name in schema.names])


def _build_feed_schema(
    snapshot_schema: StructType, event_time_column: str
) -> StructType:
    timestamp_fields = [
        StructField(event_time_column, TIME),
        StructField("landed_at", TIME),
    ]
    return StructType(
        [StructField("feed_id", LONG), *snapshot_schema.fields, *timestamp_fields]
    )


RAW_BOOKS = schema_of(
    isbn=TEXT,
    title=TEXT,
    author=TEXT,
    year=TEXT,
    publisher=TEXT,
    image_url_small=TEXT,
    image_url_medium=TEXT,
    image_url_large=TEXT,
)
RAW_USERS = schema_of(user_id=LONG, location=TEXT, age=TEXT)
RAW_RATINGS = schema_of(user_id=LONG, isbn=TEXT, book_rating=INT)
RAW_SCHEMAS = {"books": RAW_BOOKS, "users": RAW_USERS, "ratings": RAW_RATINGS}

BOOK_FEED = _build_feed_schema(RAW_BOOKS, "changed_at")
USER_FEED = _build_feed_schema(RAW_USERS, "changed_at")
RATING_FEED = _build_feed_schema(RAW_RATINGS, "rated_at")

COUNTRY_SPELLINGS = schema_of(spelling=TEXT, country=TEXT)
AUTHOR_CREDITS = schema_of(credit_id=LONG, author=TEXT, title=TEXT, publisher=TEXT)
CSV_RECORDS = schema_of(record_id=LONG, csv_text=TEXT)

BOOK_ATTRIBUTES = tuple(RAW_BOOKS.names[1:])

# Maps each header in the published catalogue file to its column name.
BOOK_HEADERS = {
    "ISBN": "isbn",
    "Book-Title": "title",
    "Book-Author": "author",
    "Year-Of-Publication": "year",
    "Publisher": "publisher",
    "Image-URL-S": "image_url_small",
    "Image-URL-M": "image_url_medium",
    "Image-URL-L": "image_url_large",
}

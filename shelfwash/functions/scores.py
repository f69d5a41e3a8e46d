"""Rating semantics: 1 to 10 is an explicit score, 0 is an implicit rating, others are invalid."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from shelfwash.functions.numbers import null_if_out_of_range

SCORE_RANGE = (1, 10)
VALID_RATING_RANGE = (0, 10)


def score() -> Column:
    """Return `book_rating` if it is an explicit score, otherwise null."""
    return null_if_out_of_range(col("book_rating"), SCORE_RANGE)


def valid_rating() -> Column:
    """Return `book_rating` if it is an explicit score or an implicit rating, otherwise null."""
    return null_if_out_of_range(col("book_rating"), VALID_RATING_RANGE)


def has_user_id_and_isbn() -> Column:
    """Check that both `user_id` and `isbn` are non-null."""
    return col("user_id").isNotNull() & col("isbn").isNotNull()

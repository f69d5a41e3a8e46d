"""Exact null and key profiles of the books, users and ratings sources."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfwash.operators.columns import empty_text_to_null, union_all
from shelfwash.operators.profile import key_profile, null_profile

# Join and deduplication keys for each source.
SOURCE_KEYS = {
    "books": [["isbn"]],
    "users": [["user_id"]],
    "ratings": [["user_id"], ["isbn"], ["user_id", "isbn"]],
}


def with_table_name(table_name: str, profile: DataFrame) -> DataFrame:
    """Prepend a `table_name` column to a profile."""
    return profile.select(lit(table_name).alias("table_name"), "*")


def null_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the nulls in every column of every table, scanning each table once."""
    return union_all(
        with_table_name(name, null_profile(df)) for name, df in tables.items()
    )


def key_profiles(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile duplicate values for each key in `SOURCE_KEYS`. Empty strings count as null."""
    return union_all(
        with_table_name(source, key_profile(empty_text_to_null(df), key))
        for source, df in raw_tables.items()
        for key in SOURCE_KEYS[source]
    )

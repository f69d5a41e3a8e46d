"""Access to a folder of Parquet tables: a source snapshot and the change feeds that follow it."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwash import schemas


@dataclass(frozen=True)
class Dataset:
    """The tables in a folder, each stored as a file or folder named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    @property
    def raw_books(self) -> DataFrame:
        """The raw books snapshot."""
        return self.raw("books")

    @property
    def raw_users(self) -> DataFrame:
        """The raw users snapshot."""
        return self.raw("users")

    @property
    def raw_ratings(self) -> DataFrame:
        """The raw ratings snapshot."""
        return self.raw("ratings")

    @property
    def country_spellings(self) -> DataFrame:
        """The lookup table from spellings to standard country names."""
        return self._read("country_spellings", schemas.COUNTRY_SPELLINGS)

    @property
    def author_credits(self) -> DataFrame:
        """Author names as credited in retailer and library listings."""
        return self._read("author_credits", schemas.AUTHOR_CREDITS)

    @property
    def book_feed(self) -> DataFrame:
        """The book change feed. Each row is the full updated record."""
        return self._read("book_feed", schemas.BOOK_FEED)

    @property
    def user_feed(self) -> DataFrame:
        """The user change feed. Each row is the full updated record."""
        return self._read("user_feed", schemas.USER_FEED)

    @property
    def rating_feed(self) -> DataFrame:
        """The feed of new and updated ratings."""
        return self._read("rating_feed", schemas.RATING_FEED)

    def raw(self, source: str) -> DataFrame:
        """Read the raw snapshot of `books`, `users` or `ratings`."""
        return self._read(f"raw_{source}", schemas.RAW_SCHEMAS[source])

    def csv_records(self, source: str) -> DataFrame:
        """Read the unparsed CSV export of `books`, `users` or `ratings`, one record per row."""
        return self._read(f"{source}_csv", schemas.CSV_RECORDS)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        path = posixpath.join(self.folder, f"{table}.parquet")
        return self.spark.read.schema(schema).parquet(path)

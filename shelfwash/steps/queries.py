"""Queries that apply one step to a full raw table and show its input and output side by side."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    split,
    zeroifnull,
)

from shelfwash.cleaning import books, users
from shelfwash.functions import encoding, numbers, places, text
from shelfwash.operators.columns import (
    conform_to_schema,
    empty_text_to_null,
    alias_columns,
)
from shelfwash.schemas import RAW_RATINGS
from shelfwash.sources.csv_files import read_csv_inferred, write_csv
from shelfwash.sources.dataset import Dataset
from shelfwash.warehouse.tables import DECADES, SINGLE_YEARS
from shelfwash.workspace import new_run_folder


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ratings from CSV with schema inference, then cast to the declared schema."""
    folder = new_run_folder(spark, "ratings_csv")
    write_csv(Dataset(spark, data_dir).raw_ratings, folder)
    return conform_to_schema(
        read_csv_inferred(spark, folder, keep_as_text=["isbn"]), RAW_RATINGS
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the first ten raw books, sorted by all columns for a deterministic result."""
    raw_books = Dataset(spark, data_dir).raw_books
    return raw_books.orderBy(*map(asc_nulls_last, raw_books.columns)).limit(10)


def shifted_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all raw book rows, those with the column-shift marker and those that get repaired."""
    return Dataset(spark, data_dir).raw_books.agg(
        count("*").alias("row_count"),
        count_if(books.has_shift_marker()).alias("marked_rows"),
        count_if(books.is_shifted()).alias("repaired_rows"),
    )


def repair_shifted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the raw books with column-shifted rows repaired, before further cleaning."""
    return books.repair_shifted_rows(
        empty_text_to_null(Dataset(spark, data_dir).raw_books)
    )


def split_and_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the parts of each title after splitting on the column-shift marker."""
    title_parts = split("title", books.SHIFTED_ROW_MARKER)
    return Dataset(spark, data_dir).raw_books.select(
        "isbn",
        array_size(title_parts).alias("piece_count"),
        text.element_at_or_null(title_parts, 1).alias("first_piece"),
        text.element_at_or_null(title_parts, 2).alias("second_piece"),
        text.element_at_or_null(title_parts, -1).alias("last_piece"),
    )


def regex_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which author values are exactly four digits and which contain any digit."""
    return Dataset(spark, data_dir).raw_books.select(
        "isbn",
        "author",
        text.is_four_digits(col("author")).alias("is_four_digits"),
        text.has_digit(col("author")).alias("has_digit"),
    )


def fix_mojibake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each title with mojibake repaired."""
    return _apply_title_step(Dataset(spark, data_dir), encoding.fix_mojibake)


def strip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each title with backslashes and double quotes removed."""
    return _apply_title_step(Dataset(spark, data_dir), text.strip_quotes)


def decode_ampersand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each title with `&amp;` decoded."""
    return _apply_title_step(Dataset(spark, data_dir), text.decode_ampersand)


def slash_to_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each title with slashes replaced by commas."""
    return _apply_title_step(Dataset(spark, data_dir), text.slash_to_comma)


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each title with whitespace collapsed and trimmed."""
    return _apply_title_step(Dataset(spark, data_dir), text.collapse_whitespace)


def cast_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each raw year alongside its parsed integer value."""
    typed_year = numbers.parse_int(col("year")).alias("typed_year")
    return Dataset(spark, data_dir).raw_books.select("isbn", "year", typed_year)


def range_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the decade and single-year partition values of each cleaned book."""
    return books.clean_books(Dataset(spark, data_dir).raw_books).select(
        "isbn",
        "year",
        DECADES.assign(col("year")).alias("decade_bucket"),
        SINGLE_YEARS.assign(col("year")).alias("single_year_bucket"),
    )


def parse_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each raw age alongside its parsed integer value."""
    typed_age = numbers.parse_age(col("age")).alias("typed_age")
    return Dataset(spark, data_dir).raw_users.select("user_id", "age", typed_age)


def flag_age_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which ages are flagged as implausible."""
    anomaly_flag = numbers.age_anomaly(col("typed_age"))
    return parse_age(spark, data_dir).withColumn("age_anomaly", anomaly_flag)


def split_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each location's part count and its city, region and country parts."""
    return users.split_location(_select_locations(Dataset(spark, data_dir)))


def normalize_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each distinct location part with the normalized token used for matching."""
    part = explode(places.location_parts(col("location"))).alias("part")
    parts = _select_locations(Dataset(spark, data_dir)).select(part).distinct()
    return parts.withColumn("token", places.normalize_token(col("part")))


def display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the display name of each distinct location part."""
    return normalize_token(spark, data_dir).withColumn(
        "shown", places.display_name(col("token"))
    )


def derive_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the city of each location, skipping any leading street address."""
    return _select_with_location(
        spark, data_dir, city=places.display_name(col("city_part"))
    )


def derive_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the region of each location, taken from its second-to-last part."""
    return _select_with_location(
        spark, data_dir, region=places.display_name(col("region_part"))
    )


def standardize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the standardized country of each location."""
    spellings = Dataset(spark, data_dir).country_spellings
    standardized = users.standardize_country(split_location(spark, data_dir), spellings)
    return standardized.select("user_id", "location", "country")


def country_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the country lookup table with the number of user rows that use each spelling."""
    lookup = users.build_country_lookup(Dataset(spark, data_dir).country_spellings)
    counts = (
        split_location(spark, data_dir)
        .groupBy(col("last_part").alias("spelling"))
        .count()
    )
    return lookup.join(counts, "spelling", "left").select(
        "spelling", "country", zeroifnull("count").alias("user_rows")
    )


def _apply_title_step(dataset: Dataset, step: Callable[[Column], Column]) -> DataFrame:
    return dataset.raw_books.select(
        "isbn", "title", step(col("title")).alias("new_title")
    )


def _select_locations(dataset: Dataset) -> DataFrame:
    return empty_text_to_null(dataset.raw_users.select("user_id", "location"))


def _select_with_location(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return split_location(spark, data_dir).select(
        "user_id", "location", *alias_columns(columns)
    )

"""Data quality queries: profiles, audits and validations that run on a dataset directory."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfwash.cleaning.books import clean_books
from shelfwash.cleaning.users import clean_users
from shelfwash.functions.encoding import CORRECTED_TITLE_RULES
from shelfwash.functions.numbers import parse_age
from shelfwash.operators import sketches
from shelfwash.operators.columns import empty_text_to_null, with_ingested_at, union_all
from shelfwash.quality import audits, csv_checks, keys, profiles
from shelfwash.schemas import RAW_SCHEMAS
from shelfwash.session import run_concurrently
from shelfwash.sources import large_csv
from shelfwash.sources.csv_files import read_csv, write_csv_records
from shelfwash.sources.dataset import Dataset
from shelfwash.sources.folders import folder_bytes, list_folder
from shelfwash.warehouse.catalog import Warehouse
from shelfwash.workspace import new_run_folder

PROFILE_PERCENTS = (1, 10, 25, 50, 75, 90, 99)

# Heavy-hitter threshold, midway between 0.2% (must be reported) and 0.1% (must not be reported).
HEAVY_BOOK_SHARE = 0.0015


def csv_scan_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the malformed books export with a fixed schema, including multi-line fields."""
    return _scan_export(Dataset(spark, data_dir), "books")


def csv_scan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the malformed ratings export with a typed schema. Invalid numbers become null."""
    return _scan_export(Dataset(spark, data_dir), "ratings")


def csv_scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the malformed users export with a typed schema. Invalid IDs become null."""
    return _scan_export(Dataset(spark, data_dir), "users")


def csv_scan_one_large_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the books export from one multi-line file, in splits of at most 1/8 of its size."""
    folder = new_run_folder(spark, "books_file")
    schema = RAW_SCHEMAS["books"]
    write_csv_records(
        Dataset(spark, data_dir).csv_records("books").coalesce(1), folder, schema
    )
    [path] = (posixpath.join(folder, name) for name in list_folder(spark, folder))
    split_bytes = min(max(folder_bytes(spark, path) // 8, 1), large_csv.SPLIT_BYTES)
    return large_csv.read_large_csv(spark, path, schema, split_bytes)


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid records from all three exports and return the quarantined records."""
    dataset = Dataset(spark, data_dir)
    folder = new_run_folder(spark, "csv_checks")
    output_dirs = posixpath.join(folder, "staging"), posixpath.join(
        folder, "quarantine"
    )

    def validate_source(source: str) -> DataFrame:
        return csv_checks.quarantine_records(
            dataset.csv_records(source), source, *output_dirs
        )

    return union_all(run_concurrently(spark, validate_source, RAW_SCHEMAS))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each export column and count its empty, numeric and text values."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        csv_checks.infer_field_types(dataset.csv_records(source), schema).select(
            lit(source).alias("source"), "*"
        )
        for source, schema in RAW_SCHEMAS.items()
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the raw books, the cleaned users and the raw ratings."""
    dataset = Dataset(spark, data_dir)
    return profiles.null_profiles(
        {
            "books": empty_text_to_null(dataset.raw_books),
            "users": with_ingested_at(
                clean_users(dataset.raw_users, dataset.country_spellings)
            ),
            "ratings": empty_text_to_null(dataset.raw_ratings),
        }
    )


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts with exact key counts to find duplicate and hot keys before loading."""
    dataset = Dataset(spark, data_dir)
    return profiles.key_profiles(
        {source: dataset.raw(source) for source in RAW_SCHEMAS}
    )


def shifted_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List book rows that look column-shifted, showing where the marker and the repair disagree."""
    return audits.shifted_row_audit(Dataset(spark, data_dir).raw_books)


def clean_books_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the books with cover URLs realigned and every encoding rule made reachable."""
    raw_books = Dataset(spark, data_dir).raw_books
    return clean_books(raw_books, rules=CORRECTED_TITLE_RULES, realign_urls=True)


def encoding_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches for each title encoding rule to find rules that never apply."""
    return audits.encoding_rule_hits(Dataset(spark, data_dir).raw_books)


def cleaning_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalogue rows changed and the values lost by each cleaning step."""
    return audits.cleaning_change_audit(Dataset(spark, data_dir).raw_books)


def redecode_misread_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair mojibake in titles, authors and locations by re-decoding the text."""
    dataset = Dataset(spark, data_dir)
    return audits.find_mojibake(
        {
            "title": dataset.raw_books,
            "author": dataset.raw_books,
            "location": dataset.raw_users,
        }
    )


def isbn_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every ISBN in the catalogue and the ratings, and convert valid ones to ISBN-13."""
    dataset = Dataset(spark, data_dir)
    return keys.isbn_validation(dataset.raw_books, dataset.raw_ratings)


def orphan_isbn_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated ISBNs missing from the catalogue and match those that differ only in format."""
    dataset = Dataset(spark, data_dir)
    return keys.orphan_isbn_recovery(dataset.raw_books, dataset.raw_ratings)


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid ratings into a table and return the quarantined ones with their reject reason."""
    dataset = Dataset(spark, data_dir)
    targets = Warehouse.for_one_run(spark), new_run_folder(spark, "quarantine")
    return keys.quarantine_ratings(
        dataset.raw_ratings, dataset.raw_books, dataset.raw_users, *targets
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every raw column."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        profiles.with_table_name(
            source, sketches.distinct_profile(empty_text_to_null(dataset.raw(source)))
        )
        for source in RAW_SCHEMAS
    )


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of years, ages and rating activity to help choose ranges and bounds."""
    dataset = Dataset(spark, data_dir)

    def count_ratings_by(key: str) -> DataFrame:
        return (
            dataset.raw_ratings.select(key)
            .dropna()
            .groupBy(key)
            .count()
            .select("count")
        )

    measures = {
        "year": clean_books(dataset.raw_books).select("year"),
        "age": dataset.raw_users.select(parse_age(col("age")).alias("age")),
        "ratings_per_user": count_ratings_by("user_id"),
        "ratings_per_book": count_ratings_by("isbn"),
    }
    return sketches.quantile_profile(measures, PROFILE_PERCENTS)


def approx_heavy_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every ISBN that accounts for at least 0.2% of the ratings, with an estimated count."""
    return sketches.find_heavy_hitters(
        Dataset(spark, data_dir).raw_ratings, "isbn", HEAVY_BOOK_SHARE
    )


def _scan_export(dataset: Dataset, source: str) -> DataFrame:
    folder = new_run_folder(dataset.spark, f"{source}_export")
    write_csv_records(dataset.csv_records(source), folder, RAW_SCHEMAS[source])
    return read_csv(dataset.spark, folder, RAW_SCHEMAS[source])

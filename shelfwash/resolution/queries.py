"""Entity resolution queries that run on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfwash.cleaning.books import clean_books
from shelfwash.cleaning.users import clean_users
from shelfwash.resolution import authors, countries, editions, places
from shelfwash.sources.dataset import Dataset


def author_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spellings of an author that differ in case, spacing or punctuation to a preferred one."""
    return authors.author_name_variants(clean_books(Dataset(spark, data_dir).raw_books))


def resolve_author_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge variants of an author's name that differ in initials, word order or encoding."""
    return authors.author_identities(clean_books(Dataset(spark, data_dir).raw_books))


def resolve_author_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each external credit to an author, disambiguating people who share a spelling."""
    return authors.resolve_credit_identities(Dataset(spark, data_dir).author_credits)


def edition_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ISBNs into works by matching on ISBN-13 or on title and author."""
    return editions.edition_clusters(clean_books(Dataset(spark, data_dir).raw_books))


def unmatched_country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List location suffixes missing from the country lookup, so that it can be extended."""
    dataset = Dataset(spark, data_dir)
    return countries.unmatched_country_spellings(
        dataset.raw_users, dataset.country_spellings
    )


def infer_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing countries from other users with the same city name."""
    dataset = Dataset(spark, data_dir)
    return countries.infer_missing_country(
        clean_users(dataset.raw_users, dataset.country_spellings)
    )


def resolve_ambiguous_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve partial or ambiguous locations using other users' complete locations."""
    dataset = Dataset(spark, data_dir)
    return places.resolve_places(dataset.raw_users, dataset.country_spellings)

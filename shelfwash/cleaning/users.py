"""User cleaning: parse ages, flag age anomalies and derive the city, region and country."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lower

from shelfwash.functions import places
from shelfwash.functions.numbers import age_anomaly, parse_age
from shelfwash.operators.columns import empty_text_to_null
from shelfwash.operators.joins import lookup_join

USER_COLUMNS = (
    "user_id",
    "location",
    "age",
    "age_anomaly",
    "country",
    "city",
    "region",
)

PlaceFormatter = Callable[[Column], Column]


def build_country_lookup(spellings: DataFrame) -> DataFrame:
    """Deduplicate on lowercase `spelling` so that joining to the lookup cannot duplicate users."""
    return spellings.groupBy(lower("spelling").alias("spelling")).agg(
        F.min("country").alias("country")
    )


def split_location(users: DataFrame) -> DataFrame:
    """Add the location's part count and its normalised city, region and country tokens."""
    parts = col("_parts")
    location_columns = {
        "part_count": array_size(parts),
        "city_part": places.city_token(parts),
        "region_part": places.region_token(parts),
        "last_part": places.country_token(parts),
    }
    split_df = users.withColumn("_parts", places.location_parts(col("location")))
    return split_df.withColumns(location_columns).drop("_parts")


def standardize_country(users: DataFrame, spellings: DataFrame) -> DataFrame:
    """Add `country` by looking up `last_part`, defaulting to `Unknown`."""
    lookup_df = build_country_lookup(spellings).withColumnRenamed(
        "spelling", "last_part"
    )
    joined_df = lookup_join(users, lookup_df, "last_part", "left")
    return joined_df.withColumn("country", places.coalesce_unknown(col("country")))


def enrich_users(
    users: DataFrame, formatter: PlaceFormatter = places.display_name
) -> DataFrame:
    """Add `age_anomaly`, `city` and `region`. Requires a parsed age and a split location."""
    return users.withColumns(
        {
            "age_anomaly": age_anomaly(col("age")),
            "city": formatter(col("city_part")),
            "region": formatter(col("region_part")),
        }
    )


def clean_users(
    raw_users: DataFrame,
    spellings: DataFrame,
    formatter: PlaceFormatter = places.display_name,
) -> DataFrame:
    """Clean all users, returning `USER_COLUMNS` followed by any extra input columns.

    `formatter` is applied to city and region names.
    """
    with_country_df = standardize_country(
        split_location(empty_text_to_null(raw_users)), spellings
    )
    cleaned_df = enrich_users(
        with_country_df.withColumn("age", parse_age(col("age"))), formatter
    )
    extra_columns = [name for name in raw_users.columns if name not in USER_COLUMNS]
    return cleaned_df.select(*USER_COLUMNS, *extra_columns)

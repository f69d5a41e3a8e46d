"""Fuzzy matching and imputation of countries for user locations with no recognized country."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    levenshtein,
    min_by,
    sequence,
    struct,
    when,
)

from shelfwash.cleaning.users import build_country_lookup, split_location
from shelfwash.functions.places import UNKNOWN, is_placeholder
from shelfwash.operators.joins import lookup_join, salted_join
from shelfwash.workspace import materialize


def unmatched_country_spellings(
    raw_users: DataFrame, spellings: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return location suffixes missing from the country lookup, with any nearest spelling."""
    suffixes = (
        split_location(raw_users)
        .groupBy("last_part")
        .agg(count("*").alias("user_rows"))
        .filter(~is_placeholder(col("last_part")))
    )
    return (
        with_nearest_spelling(suffixes, spellings, max_distance)
        .filter(~col("nearest.distance").eqNullSafe(0))
        .select(
            "last_part",
            "user_rows",
            col("nearest.spelling").alias("nearest_spelling"),
            col("nearest.country").alias("suggested_country"),
            "nearest.distance",
        )
    )


def with_nearest_spelling(
    suffixes: DataFrame, spellings: DataFrame, max_distance: int
) -> DataFrame:
    """Add a `nearest` struct (distance, spelling, country) to each distinct `last_part`.

    The struct is null if no spelling is within `max_distance` edits. An edit changes the length by
    at most one, so the join uses length as a blocking key to limit comparisons.
    """
    length = F.length("spelling")
    lookup_by_length = build_country_lookup(spellings).withColumn(
        "length", explode(sequence(length - max_distance, length + max_distance))
    )
    distance = col("distance")
    match = when(distance <= max_distance, struct(distance, "spelling", "country"))
    suffixes_with_length = suffixes.withColumn("length", F.length("last_part"))
    return (
        lookup_join(suffixes_with_length, lookup_by_length, "length", "left")
        .withColumn("distance", levenshtein("last_part", "spelling"))
        .groupBy(*suffixes.columns)
        .agg(F.min(match).alias("nearest"))
    )


def infer_missing_country(cleaned_users: DataFrame) -> DataFrame:
    """Impute each missing country as the most common one among users with the same city name."""
    has_country = col("country") != UNKNOWN
    users = materialize(cleaned_users.select("user_id", "location", "city", "country"))
    top_country_by_city = (
        users.filter(has_country & (col("city") != UNKNOWN))
        .groupBy("city", "country")
        .count()
        .groupBy("city")
        .agg(
            min_by("country", struct(-col("count"), "country")).alias(
                "inferred_country"
            ),
            F.max("count").alias("votes"),
            (F.max("count") / F.sum("count")).alias("vote_share"),
        )
    )
    return (
        salted_join(users.filter(~has_country), top_country_by_city, "city", "left")
        .fillna({"votes": 0})
        .select(
            "user_id", "location", "city", "inferred_country", "votes", "vote_share"
        )
    )

"""SCD Type 2 history of user locations, and point-in-time lookups for ratings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfwash.cleaning.users import clean_users
from shelfwash.marts.readers import PLACE_COLUMNS
from shelfwash.operators.history import as_of_join, build_scd2_versions
from shelfwash.operators.joins import salted_join
from shelfwash.operators.picks import latest_per_key
from shelfwash.operators.skew import HotKeys


def build_location_history(
    users: DataFrame, user_feed: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Union each user's initial location (null `changed_at`) with their timestamped changes.

    Changes with the same user and timestamp are deduplicated, keeping the highest `feed_id`.
    """
    changes = clean_users(user_feed.dropna(subset=["user_id", "changed_at"]), spellings)
    deduplicated = latest_per_key(changes, ["user_id", "changed_at"], ["feed_id"])
    return deduplicated.select("user_id", *PLACE_COLUMNS, "changed_at").unionByName(
        users.select("user_id", *PLACE_COLUMNS), allowMissingColumns=True
    )


def user_place_history(
    users: DataFrame, user_feed: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Build SCD Type 2 versions of each user's location, without gaps or overlaps."""
    locations = build_location_history(users, user_feed, spellings)
    return build_scd2_versions(
        locations, HotKeys.find(user_feed, "user_id"), "changed_at", PLACE_COLUMNS
    )


def ratings_asof_country(rating_feed: DataFrame, history: DataFrame) -> DataFrame:
    """Return each feed rating with the user's country as of `rated_at` and their current country."""
    ratings = rating_feed.select("feed_id", "user_id", "isbn", "rated_at")
    hot_users = HotKeys.find(
        ratings.select("user_id").union(history.select("user_id")), "user_id"
    )
    versions = history.withColumnRenamed("country", "country_then")
    current = history.filter(col("valid_to").isNull()).select(
        "user_id", col("country").alias("country_now")
    )
    joined = as_of_join(ratings, versions, hot_users, "rated_at", ["country_then"])
    return salted_join(joined, current, hot_users, "left").select(
        *joined.columns, "country_now"
    )

"""Reader and location reports. `books` and `users` are the dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfwash.functions.numbers import (
    VALID_AGE_RANGE,
    VALID_YEAR_RANGE,
    floor_to_ten,
    null_if_out_of_range,
)
from shelfwash.functions.places import UNKNOWN, coalesce_unknown
from shelfwash.functions.scores import score
from shelfwash.operators.joins import salted_join
from shelfwash.operators.skew import HotKeys
from shelfwash.session import scale_partitions_by_size

PLACE_COLUMNS = ("country", "region", "city")
CUBE_DIMENSIONS = ("country", "age_range", "decade")
ANY_LABEL = "*"


def users_per_country(cleaned_users: DataFrame) -> DataFrame:
    """Count user rows, age anomalies and missing ages per standardised country."""
    return cleaned_users.groupBy("country").agg(
        count("*").alias("user_rows"),
        F.sum("age_anomaly").alias("age_anomalies"),
        count_if(col("age").isNull()).alias("missing_ages"),
    )


def users_place_rollup(cleaned_users: DataFrame) -> DataFrame:
    """Roll up user counts and mean valid age by city, region and country, with a grand total."""
    valid_age = null_if_out_of_range(col("age"), VALID_AGE_RANGE)
    city_stats = cleaned_users.groupBy(*PLACE_COLUMNS).agg(
        count("*").alias("user_rows"),
        F.sum("age_anomaly").alias("age_anomalies"),
        F.sum(valid_age).alias("age_total"),
        count(valid_age).alias("ages"),
    )
    measures = [
        zeroifnull(F.sum("user_rows")).alias("user_rows"),
        zeroifnull(F.sum("age_anomalies")).alias("age_anomalies"),
        try_divide(F.sum("age_total"), F.sum("ages")).alias("mean_age"),
    ]
    subtotals = city_stats.groupingSets(
        [PLACE_COLUMNS, PLACE_COLUMNS[:2], PLACE_COLUMNS[:1]], *PLACE_COLUMNS
    ).agg(*measures)
    # Unlike a grouping set, a global aggregate returns a grand total row even for empty input.
    rollup = subtotals.unionByName(city_stats.agg(*measures), allowMissingColumns=True)
    level_labels = (
        when(col(name).isNotNull(), name) for name in reversed(PLACE_COLUMNS)
    )
    return rollup.select(coalesce(*level_labels, lit("all")).alias("level"), "*")


def ratings_audience_cube(
    ratings: DataFrame, books: DataFrame, users: DataFrame
) -> DataFrame:
    """Build a ratings cube over reader country, reader age range and publication decade.

    Each reader has one country and one age. After aggregating to one row per reader and decade,
    plus an all-decades row per reader, distinct reader counts are therefore additive.
    """
    book_decades = books.select(
        "isbn",
        floor_to_ten(null_if_out_of_range(col("year"), VALID_YEAR_RANGE)).alias(
            "decade"
        ),
    )
    age_range = floor_to_ten(null_if_out_of_range(col("age"), VALID_AGE_RANGE)).cast(
        "string"
    )
    demographics = users.select("user_id", "country", age_range.alias("age_range"))
    num_partitions = scale_partitions_by_size(ratings)
    base_aggregates = (
        _ratings_per_reader(ratings, book_decades, num_partitions)
        .join(demographics.repartition(num_partitions, "user_id"), "user_id", "left")
        .fillna(UNKNOWN, ["country", "age_range"])
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            count("user_id").alias("readers"),
            *(F.sum(name).alias(name) for name in ("ratings", "scores", "total")),
        )
    )
    grouping_sets = [[], ["country"], ["age_range"], ["country", "age_range"]]
    return (
        base_aggregates.groupingSets(
            [[*keys, "decade"] for keys in grouping_sets], *CUBE_DIMENSIONS
        )
        .agg(
            *(F.sum(name).alias(name) for name in ("ratings", "readers", "scores")),
            try_divide(F.sum("total"), F.sum("scores")).alias("mean_score"),
        )
        .fillna(ANY_LABEL, ["country", "age_range"])
    )


def _ratings_per_reader(
    ratings: DataFrame, book_decades: DataFrame, num_partitions: int
) -> DataFrame:
    """Aggregate each reader's ratings by decade and overall, partitioned by `user_id`.

    Only hot keys are pre-aggregated before the shuffle. Most readers have too few ratings to
    benefit, and pre-aggregating them would need a hash table as large as the task's input.
    """

    def sum_by_user_and_decade(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("ratings", "scores", "total"))
        return df.groupBy("user_id", "decade").agg(*sums)

    hot_users, hot_books = HotKeys.find_each(ratings, "user_id", "isbn")
    join_keys = hot_books.join_columns
    is_hot_user = hot_users.is_hot()
    with_decade = (
        hot_books.salt(ratings)
        .repartition(num_partitions, *join_keys)
        .join(
            hot_books.replicate(book_decades).repartition(num_partitions, *join_keys),
            join_keys,
            "left",
        )
        .select(
            "user_id",
            "decade",
            lit(1).alias("ratings"),
            score().isNotNull().cast("int").alias("scores"),
            score().alias("total"),
        )
    )
    return sum_by_user_and_decade(
        with_decade.filter(~is_hot_user)
        .union(sum_by_user_and_decade(with_decade.filter(is_hot_user)))
        .repartition(num_partitions, "user_id")
        .withColumn(
            "decade", explode(array(coalesce_unknown(col("decade")), lit(ANY_LABEL)))
        )
    )


def reader_profiles(
    ratings: DataFrame, books: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute activity, mean score and favourite author for every user, even without ratings."""
    user_ratings = ratings.filter(col("user_id").isNotNull())
    user_author_stats = (
        salted_join(user_ratings, books.select("isbn", "author"), "isbn", "left")
        .groupBy("user_id", "author")
        .agg(
            count_distinct("isbn").alias("books"),
            count(score()).alias("scores"),
            F.sum(score()).alias("total"),
        )
    )
    author_sort_key = when(
        col("author").isNotNull(), struct(-col("books"), "author", "books")
    )
    user_stats = user_author_stats.groupBy("user_id").agg(
        F.min(author_sort_key).alias("favourite"),
        *(F.sum(name).alias(name) for name in ("books", "scores", "total")),
    )
    return users.join(user_stats, "user_id", "left").select(
        "user_id",
        "country",
        "age",
        zeroifnull("books").alias("books"),
        zeroifnull("scores").alias("scores"),
        try_divide("total", "scores").alias("mean_score"),
        col("favourite.author").alias("favourite_author"),
        zeroifnull("favourite.books").alias("favourite_books"),
    )

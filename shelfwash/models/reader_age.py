"""Predict a reader's age from the ages of other readers of the same books."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from shelfwash.functions.numbers import VALID_AGE_RANGE, null_if_out_of_range
from shelfwash.graph.links import reading_links
from shelfwash.models.evaluation import clamp, report_rmse
from shelfwash.operators.joins import salted_join, with_group_totals
from shelfwash.operators.skew import HotKeys
from shelfwash.workspace import materialize

# Readers whose ID is divisible by this value are held out as the test set.
HOLDOUT_MODULUS = 5

# Pseudo-counts for shrinkage towards the mean age: extra readers of average age per book, and extra
# books with an average-age audience per reader.
BOOK_SHRINKAGE = 2.0
READER_SHRINKAGE = 1.0


def predict_reader_age(
    ratings: DataFrame, users: DataFrame, min_books: int = 3
) -> DataFrame:
    """Predict the age of each user with at least `min_books` books, and log the holdout RMSE.

    Fits a linear regression on the training split, using the feature from
    `compute_audience_age_offset`.
    """
    stated_age = null_if_out_of_range(col("age"), VALID_AGE_RANGE)
    split = (
        when(stated_age.isNull(), "missing")
        .when(col("user_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    readers = materialize(
        users.select("user_id", stated_age.alias("stated_age"), split.alias("role"))
    )
    is_training = col("role") == "train"
    features = compute_audience_age_offset(
        ratings, readers.filter(is_training).select("user_id", "stated_age")
    )
    examples = materialize(
        readers.join(features.filter(col("books") >= min_books), "user_id")
    )

    mean_age, mean_offset, slope = (
        examples.filter(is_training)
        .agg(
            coalesce(avg("stated_age"), lit(sum(VALID_AGE_RANGE) / 2)),
            zeroifnull(avg("lean")),
            zeroifnull(try_divide(covar_pop("stated_age", "lean"), var_pop("lean"))),
        )
        .first()
    )
    predicted_age = clamp(
        mean_age + slope * (col("lean") - mean_offset), VALID_AGE_RANGE
    )
    predictions = examples.select(
        *readers.columns, predicted_age.alias("predicted_age")
    )
    report_rmse(
        predictions.filter(col("role") == "test"),
        "stated_age",
        "predicted_age",
        mean_age,
    )
    return predictions


def compute_audience_age_offset(ratings: DataFrame, known_ages: DataFrame) -> DataFrame:
    """Compute each reader's book count (`books`) and audience age offset (`lean`).

    The offset is a smoothed estimate of how many years above the mean age the other readers of
    their books are. The reader's own age is excluded (leave-one-out) to prevent target leakage,
    which would make the regression overweight this feature.
    """
    mean_age = known_ages.agg(avg("stated_age")).scalar()
    centred_ages = known_ages.select(
        "user_id", (col("stated_age") - mean_age).alias("excess")
    )
    edges = materialize(
        salted_join(
            reading_links(ratings),
            centred_ages,
            HotKeys.find(ratings, "user_id"),
            "left",
        )
    )
    with_book_totals = with_group_totals(
        edges,
        "isbn",
        aged_readers=count("excess"),
        total_excess=zeroifnull(F.sum("excess")),
    )
    num_other_readers = col("aged_readers") - col("excess").isNotNull().cast("int")
    book_offset = (col("total_excess") - zeroifnull("excess")) / (
        num_other_readers + BOOK_SHRINKAGE
    )
    book_weight = num_other_readers / (num_other_readers + BOOK_SHRINKAGE)
    return with_book_totals.groupBy("user_id").agg(
        count("*").alias("books"),
        (F.sum(book_offset) / (F.sum(book_weight) + READER_SHRINKAGE)).alias("lean"),
    )

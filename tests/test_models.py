"""Test exact models against brute force, and approximate models by holdout accuracy."""

import numpy
import pandas
import pytest
from pyspark.sql.functions import col, when

from shelfwash import schemas
from shelfwash.marts.dimensions import user_dimension
from shelfwash.models import discovery, reader_age, score_offsets, segments
from shelfwash.models.discovery import CommunityRecommender
from shelfwash.sources.dataset import Dataset
from tests.support import assert_same_rows, create_df, collect_rows, sum_shuffle_metric

USER_BOOK_KEY = ["user_id", "isbn"]
EXPLICIT_RATING_FILTER = (
    "user_id IS NOT NULL AND isbn IS NOT NULL AND book_rating BETWEEN 1 AND 10"
)


def error(predicted, actual) -> float:
    return float(numpy.sqrt(((predicted - actual) ** 2).mean()))


def test_future_ratings_do_not_leak_into_predictions(spark, given_data):
    dataset = Dataset(spark, given_data)
    explicit_df = dataset.rating_feed.where(EXPLICIT_RATING_FILTER)
    inverted_df = explicit_df.withColumn("book_rating", 11 - col("book_rating"))
    expected = collect_rows(
        score_offsets.predict_ratings(dataset.raw_ratings, explicit_df)
    )
    assert_same_rows(
        score_offsets.predict_ratings(dataset.raw_ratings, inverted_df), expected
    )


def test_first_unread_shuffles_one_row_per_user_and_page(spark, monkeypatch):
    rows = [
        (user, f"{book:02}", 0)
        for user in range(100)
        for book in range(5 if user else 40)
    ]
    model = CommunityRecommender(create_df(spark, rows, schemas.RAW_RATINGS))
    monkeypatch.setattr(discovery, "PLACES_PER_PAGE", 16)
    read_ranks = [(0, rank) for rank in range(1, 42) if rank != 16] + [(1, 2), (-1, 1)]
    unread_df = model._first_unread(
        create_df(spark, read_ranks, "user_id long, place long")
    )

    assert sum_shuffle_metric(unread_df) < 3 * 100
    other_user_rows = [(user, list(range(1, 11))) for user in range(2, 100)]
    assert_same_rows(
        unread_df,
        [(0, [16, *range(42, 51)]), (1, [1, *range(3, 12)]), *other_user_rows],
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 5])
def test_assigns_one_segment_per_distinct_point_up_to_five(spark, distinct_points):
    duplicate_points = [(100 + user, "a", 1) for user in range(200)]
    rows = duplicate_points + [(user, "a", user + 1) for user in range(distinct_points)]
    result_df = segments.reader_segments(create_df(spark, rows, schemas.RAW_RATINGS))
    assert {row.segment for row in result_df.collect()} == set(range(distinct_points))


def test_age_model_beats_mean_baseline_without_label_leakage(spark, given_data):
    dataset = Dataset(spark, given_data)
    users_df = user_dimension(dataset.raw_users, dataset.country_spellings)
    result_df = reader_age.predict_reader_age(dataset.raw_ratings, users_df)
    result_pdf = result_df.toPandas()
    train = result_pdf[result_pdf.role == "train"]
    test = result_pdf[result_pdf.role == "test"]
    baseline_rmse = error(train.stated_age.mean(), test.stated_age)
    assert error(test.predicted_age, test.stated_age) <= 0.92 * baseline_rmse

    masked_users_df = users_df.withColumn(
        "age", when(col("user_id") % 5 != 0, col("age"))
    )
    masked_result_df = reader_age.predict_reader_age(
        dataset.raw_ratings, masked_users_df
    )
    prediction_cols = ["user_id", "predicted_age"]
    assert_same_rows(
        masked_result_df.select(*prediction_cols),
        collect_rows(result_df.select(*prediction_cols)),
    )

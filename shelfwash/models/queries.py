"""Entry points that fit and apply each model on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfwash.marts.dimensions import user_dimension
from shelfwash.models import reader_age, score_offsets, segments
from shelfwash.models.discovery import CommunityRecommender
from shelfwash.sources.dataset import Dataset


def bias_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each book's score, adjusted for reader bias."""
    return score_offsets.bias_adjusted_scores(Dataset(spark, data_dir).raw_ratings)


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the snapshot and predict scores for reader-book pairs that are new in the feed."""
    dataset = Dataset(spark, data_dir)
    return score_offsets.predict_ratings(dataset.raw_ratings, dataset.rating_feed)


def recommend_beyond_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten non-bestsellers to each active reader, and log hit counts against the feed."""
    dataset = Dataset(spark, data_dir)
    recommender = CommunityRecommender(dataset.raw_ratings)
    recommendations = recommender.suggestions()
    recommender.report_hits(recommendations, dataset.rating_feed)
    return recommendations


def reader_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster readers into five segments by rating count, unscored share and mean score."""
    return segments.reader_segments(Dataset(spark, data_dir).raw_ratings)


def predict_reader_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict readers' ages from their reading history, to impute missing and invalid values."""
    dataset = Dataset(spark, data_dir)
    users = user_dimension(dataset.raw_users, dataset.country_spellings)
    return reader_age.predict_reader_age(dataset.raw_ratings, users)

"""Bias model that predicts a score as the global mean plus a book offset and a reader offset.

The offsets are fitted by alternating ridge regression: books given readers, then readers given
books. Most readers score only a few books, enough to estimate a bias term but not latent factors.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, zeroifnull

from shelfwash.functions.scores import SCORE_RANGE, has_user_id_and_isbn, score
from shelfwash.graph.links import reading_links
from shelfwash.models.evaluation import clamp, report_rmse
from shelfwash.operators.joins import salted_join
from shelfwash.operators.propagation import UpdateRule, propagate
from shelfwash.operators.skew import HotKeys
from shelfwash.workspace import materialize


@dataclass(frozen=True)
class ScoreOffsets:
    """A fitted model. `books` has a `book_offset` per ISBN, `readers` a `reader_offset` per ID."""

    mean: float
    books: DataFrame
    readers: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, *, iterations: int, shrinkage: float
    ) -> "ScoreOffsets":
        """Fit the model, initialising reader offsets to zero.

        Each offset is regularised with `shrinkage` pseudo-observations whose residual is zero.
        """
        scores = materialize(filter_scored_ratings(ratings))
        mean = scores.agg(avg("book_rating")).first()[0] or sum(SCORE_RANGE) / 2
        residual = col("book_rating") - mean
        update_rule = UpdateRule(weight=-1.0, term=residual, prior=shrinkage)
        book_offsets = propagate(
            scores, "isbn", "user_id", update_rule, start=0.0, trips=iterations - 1
        )

        reader_offset = F.sum(residual - col("value")) / (count("*") + shrinkage)
        reader_offsets = (
            salted_join(scores, book_offsets, "isbn")
            .groupBy("user_id")
            .agg(reader_offset)
        )
        return cls(
            mean,
            book_offsets.toDF("isbn", "book_offset"),
            reader_offsets.toDF("user_id", "reader_offset"),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `predicted_score`, and a `cold_start` flag for readers or books unseen in training."""
        with_books = salted_join(pairs, self.books, "isbn", "left")
        with_offsets = salted_join(
            with_books, self.readers, HotKeys.find(pairs, "user_id"), "left"
        )
        book_offset = col("book_offset")
        reader_offset = col("reader_offset")
        prediction = self.mean + zeroifnull(book_offset) + zeroifnull(reader_offset)
        return with_offsets.select(
            *pairs.columns,
            clamp(prediction, SCORE_RANGE).alias("predicted_score"),
            (book_offset.isNull() | reader_offset.isNull()).alias("cold_start"),
        )


def filter_scored_ratings(ratings: DataFrame) -> DataFrame:
    """Return the ratings that have a user ID, an ISBN and a valid score."""
    scored = ratings.filter(has_user_id_and_isbn() & score().isNotNull())
    return scored.select("user_id", "isbn", "book_rating")


def bias_adjusted_scores(
    ratings: DataFrame, iterations: int = 10, shrinkage: float = 5
) -> DataFrame:
    """Return each book's raw mean score and its score adjusted for reader bias."""
    model = ScoreOffsets.fit(ratings, iterations=iterations, shrinkage=shrinkage)
    adjusted_score = (model.mean + col("book_offset")).alias("adjusted_score")
    return (
        filter_scored_ratings(ratings)
        .groupBy("isbn")
        .agg(count("*").alias("scores"), avg("book_rating").alias("mean_score"))
        .join(model.books, "isbn")
        .select("isbn", "scores", "mean_score", adjusted_score)
    )


def predict_ratings(
    ratings: DataFrame,
    later_ratings: DataFrame,
    iterations: int = 3,
    shrinkage: float = 2,
) -> DataFrame:
    """Train on `ratings`, predict the new scored pairs in `later_ratings`, and log the RMSE."""
    model = ScoreOffsets.fit(ratings, iterations=iterations, shrinkage=shrinkage)
    key_columns = ["user_id", "isbn"]
    holdout = materialize(
        salted_join(
            filter_scored_ratings(later_ratings),
            reading_links(ratings),
            key_columns,
            "anti",
        )
    )
    predictions = materialize(model.predict(holdout))
    report_rmse(predictions, "book_rating", "predicted_score", model.mean)
    return predictions.drop("book_rating").dropDuplicates(key_columns)

"""K-means segmentation of readers by rating count, unscored share and mean score."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    struct,
    when,
)

from shelfwash.functions.scores import score, valid_rating
from shelfwash.workspace import materialize

log = logging.getLogger(__name__)

FEATURE_COLUMNS = ("ratings", "unscored_share", "mean_score")
MAX_ITERATIONS = 50
TOLERANCE = 0.005

Point = list[float]


def build_reader_features(ratings: DataFrame) -> DataFrame:
    """Compute the `FEATURE_COLUMNS` for each reader with at least one score."""
    return (
        ratings.filter(col("user_id").isNotNull() & valid_rating().isNotNull())
        .groupBy("user_id")
        .agg(
            count("*").alias("ratings"),
            (count_if(col("book_rating") == 0) / count("*")).alias("unscored_share"),
            avg(score()).alias("mean_score"),
        )
        .filter(col("mean_score").isNotNull())
    )


def reader_segments(
    ratings: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each reader's features and k-means `segment`, and log segment sizes and means."""
    features_df = materialize(build_reader_features(ratings))
    readers = features_df.withColumn("point", _standardize_features(features_df))
    centroids = _fit_centroids(readers, num_segments, seed)
    while True:
        assignments = readers.withColumn(
            "nearest", _nearest_centroid(centroids)
        ).select("*", "nearest.*")
        summary = (
            assignments.groupBy("segment")
            .agg(
                count("*").alias("readers"),
                struct(*(avg(name).alias(name) for name in FEATURE_COLUMNS)).alias(
                    "means"
                ),
                F.max(struct("distance", "point")).alias("farthest"),
            )
            .orderBy("segment")
            .collect()
        )
        max_distance, farthest_point = max(
            (row.farthest for row in summary), default=(0, None)
        )
        if len(summary) == num_segments or max_distance == 0:
            break
        # k-means can leave a cluster empty. Reseed it with the point farthest from its centroid.
        centroids = [*(centroids[row.segment] for row in summary), farthest_point]

    for row in summary:
        log.info(
            "Segment %d: %d readers, %s", row.segment, row.readers, row.means.asDict()
        )
    return assignments.select(*features_df.columns, "segment")


def _standardize_features(features_df: DataFrame) -> Column:
    """Scale log rating count, unscored share and mean score to zero mean and unit variance."""
    features = [F.log("ratings"), col("unscored_share"), col("mean_score")]
    moments = features_df.agg(
        *(struct(avg(x), when(F.min(x) < F.max(x), stddev_pop(x))) for x in features)
    ).first()
    return array(
        *(
            (feature - mean) / stddev if stddev else lit(0.0)
            for feature, (mean, stddev) in zip(features, moments)
        )
    )


def _fit_centroids(readers: DataFrame, num_segments: int, seed: int) -> list[Point]:
    if readers.isEmpty():
        return [[0.0] * len(FEATURE_COLUMNS)]
    kmeans = KMeans(k=num_segments, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE)
    model = kmeans.fit(readers.select(array_to_vector(col("point")).alias("features")))
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its `segment` index."""

    def distance_struct(segment: int, centroid: Point) -> Column:
        distance = sum(
            (col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )
        return struct(distance.alias("distance"), lit(segment).alias("segment"))

    return array_min(array(*(distance_struct(*item) for item in enumerate(centroids))))

"""Recommend non-bestsellers from implicit feedback, using both scored and unscored ratings.

Readers are grouped into communities (the `circle` column) by label propagation. A book's affinity
is the fraction of the community that has read it. Every reader-book edge is used, yet the cost
scales only with the edge count: no book pairs are generated, and no reader is scored against the
full catalogue.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    flatten,
    floor,
    least,
    lit,
    mode,
    posexplode,
    sequence,
    size,
    sort_array,
)

from shelfwash.graph.links import book_audiences, reading_links, shelf_sizes
from shelfwash.operators.joins import lookup_join, salted_join
from shelfwash.operators.running import (
    running_count,
    with_running_aggregates,
    with_global_running_aggregates,
)
from shelfwash.operators.skew import HotKeys
from shelfwash.workspace import materialize

log = logging.getLogger(__name__)

# Each iteration merges communities. Too many would collapse all readers into a single one.
LABEL_PROPAGATION_ITERATIONS = 2

# Positions of read books are collected per page, so no reader's history has to fit in one row.
PLACES_PER_PAGE = 4_096


class HitMetrics(NamedTuple):
    """Counts of recommendations that the reader later rated, for the model and the baseline."""

    model: int
    popularity: int


class CommunityRecommender:
    """Recommend books to readers with at least `min_books`, excluding the top `num_bestsellers`.

    Books are keyed by their popularity `rank`, which is also the tie-breaker.
    """

    def __init__(
        self,
        ratings: DataFrame,
        *,
        count: int = 10,
        num_bestsellers: int = 50,
        min_books: int = 5,
    ) -> None:
        self._count = count
        self._bestsellers = num_bestsellers
        edges = materialize(reading_links(ratings))
        order_by = [desc("readers"), "isbn"]
        self._books = materialize(
            with_global_running_aggregates(
                book_audiences(edges), order_by, rank=running_count()
            ).drop("readers")
        )
        self._readers = materialize(
            shelf_sizes(edges).filter(col("books") >= min_books)
        )
        self._links = materialize(salted_join(edges, self._books, "isbn").drop("isbn"))
        # Every reader's first `count` unread books lie within this depth of a ranked list.
        max_depth = (self._readers.agg(F.max("books")).first()[0] or 0) + count
        position = (col("rank") - num_bestsellers).alias("place")
        is_candidate = col("place").between(1, max_depth)
        self._runners_up = materialize(
            self._books.select("rank", "isbn", position).filter(is_candidate)
        )
        read_positions = self._links.select("user_id", position).filter(is_candidate)
        self._popular = materialize(self._first_unread(read_positions))

    def suggestions(self) -> DataFrame:
        """Return each reader's top books by `affinity`, padded with popular books at affinity 0."""
        edges = self._links.filter(col("rank") > self._bestsellers)
        communities = materialize(_detect_communities(edges))
        community_edges = materialize(salted_join(edges, communities, "user_id"))
        community_sizes = (
            communities.join(self._readers, "user_id", "left")
            .groupBy("circle")
            .agg(
                F.count("*").alias("members"),
                (F.max("books") + self._count).alias("depth"),
            )
        )
        candidates = materialize(
            _rank_community_books(community_edges, community_sizes)
        )
        candidates = materialize(salted_join(candidates, self._books, "rank"))
        read_positions = lookup_join(
            community_edges,
            candidates.select("circle", "rank", "place"),
            ["circle", "rank"],
        )
        unread_positions = materialize(
            self._first_unread(read_positions).join(communities, "user_id")
        ).select("user_id", "circle", posexplode("places").alias("index", "place"))
        community_recs = materialize(
            lookup_join(unread_positions, candidates, ["circle", "place"]).drop(
                "circle", "place"
            )
        )
        all_recs = community_recs.unionByName(self._fill_up(community_recs))
        return all_recs.select(
            "user_id", (col("index") + 1).alias("position"), "isbn", "affinity"
        )

    def report_hits(
        self, recommendations: DataFrame, later_ratings: DataFrame
    ) -> HitMetrics:
        """Log and return hit counts for the recommendations and for a popularity baseline."""
        key_columns = ["user_id", "isbn"]
        positions = self._popular.select("user_id", explode("places").alias("place"))
        baseline_recs = lookup_join(positions, self._runners_up, "place")
        all_recs = recommendations.select(
            *key_columns, lit(True).alias("by_model")
        ).union(baseline_recs.select(*key_columns, lit(False)))
        hits = all_recs.join(reading_links(later_ratings), key_columns, "semi")
        metrics = HitMetrics(
            *hits.agg(count_if("by_model"), count_if(~col("by_model"))).first()
        )
        log.info("Suggestions: %s", metrics)
        return metrics

    def _fill_up(self, community_recs: DataFrame) -> DataFrame:
        """Return popular books as a fallback for readers with too few community recommendations."""
        recs_per_user = community_recs.groupBy("user_id").agg(
            collect_list(col("rank") - self._bestsellers).alias("offered")
        )
        recommended = coalesce("offered", array())
        fallback = F.slice(
            array_except("places", recommended), 1, self._count - size(recommended)
        )
        positions = self._popular.join(recs_per_user, "user_id", "left").select(
            "user_id",
            size(recommended).alias("taken"),
            posexplode(fallback).alias("index", "place"),
        )
        return lookup_join(positions, self._runners_up, "place").select(
            "user_id",
            (col("taken") + col("index")).alias("index"),
            "rank",
            "isbn",
            lit(0.0).alias("affinity"),
        )

    def _first_unread(self, read_positions: DataFrame) -> DataFrame:
        """Return each reader's first `count` unread positions (1-based) in a list, as `places`.

        The search depth is bounded by the reader's book count plus `count`.
        """
        page = floor((col("place") - 1) / PLACES_PER_PAGE).alias("page")
        pages = sequence(lit(0), floor((col("books") + self._count) / PLACES_PER_PAGE))
        pages_to_search = self._readers.select("user_id", explode(pages).alias("page"))
        offset = col("page") * PLACES_PER_PAGE
        length = least(size("read") + self._count, lit(PLACES_PER_PAGE))
        unread = F.slice(
            array_except(sequence(offset + 1, offset + length), "read"), 1, self._count
        )
        first_unread = F.slice(
            sort_array(flatten(collect_list(unread))), 1, self._count
        )
        return (
            read_positions.select("user_id", page, "place")
            .unionByName(pages_to_search, allowMissingColumns=True)
            .groupBy("user_id", "page")
            .agg(
                collect_list("place").alias("read"),
                bool_or(col("place").isNull()).alias("is_searched"),
            )
            .filter("is_searched")
            .groupBy("user_id")
            .agg(first_unread.alias("places"))
        )


def _detect_communities(edges: DataFrame) -> DataFrame:
    """Assign each reader a community label (`circle`) by label propagation.

    A reader's initial label is the rank of their most popular book. In each iteration, books take
    the most common label of their readers, then readers take the most common label of their books.
    Ties go to the smallest label.
    """

    def propagate_labels(
        labels: DataFrame, source_keys: HotKeys, target_column: str
    ) -> DataFrame:
        mode_label = mode("circle", deterministic=True)
        return (
            salted_join(edges, labels, source_keys)
            .groupBy(target_column)
            .agg(mode_label.alias("circle"))
        )

    hot_users, hot_books = HotKeys.find_each(edges, "user_id", "rank")
    labels = edges.groupBy("user_id").agg(F.min("rank").alias("circle"))
    for _ in range(LABEL_PROPAGATION_ITERATIONS):
        labels = propagate_labels(
            propagate_labels(labels, hot_users, "rank"), hot_books, "user_id"
        )
    return labels


def _rank_community_books(
    community_edges: DataFrame, community_sizes: DataFrame
) -> DataFrame:
    """Rank each community's books by reader count, adding `affinity` and position (`place`).

    Each list is truncated at the community's `depth`, the furthest any member needs to search to
    find enough unread books.
    """
    reader_counts = materialize(community_edges.groupBy("circle", "rank").count())
    hot_communities = HotKeys.find(reader_counts, "circle")
    ranked = with_running_aggregates(
        reader_counts, hot_communities, [desc("count"), "rank"], place=running_count()
    )
    return (
        salted_join(ranked, community_sizes, hot_communities)
        .filter(col("place") <= col("depth"))
        .select(
            "circle", "rank", "place", (col("count") / col("members")).alias("affinity")
        )
    )

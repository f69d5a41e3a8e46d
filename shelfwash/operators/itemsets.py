"""Frequent itemset mining by pattern growth, extending itemsets one item at a time.

Each itemset has a projection: for every basket containing the itemset, the items that could still
extend it. Items are ordered by ascending frequency, so the most frequent ones come last in an
itemset and never start one. Projections contain only frequent items, whose number is bounded by
the number of basket-item rows divided by the minimum support.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from shelfwash.operators.columns import union_all
from shelfwash.operators.cooccurrence import shared_baskets
from shelfwash.operators.joins import lookup_join, salted_join
from shelfwash.workspace import materialize, replace_materialized


def find_frequent_itemsets(
    basket_items: DataFrame, basket_col: str, item_col: str, min_support: int
) -> DataFrame:
    """Return all itemsets of two or more items that occur in at least `min_support` baskets.

    Each row has a sorted `items` array and its `support`. `basket_items` must be distinct and
    contain no nulls. It is read several times, so materialize it first.
    """
    basket_items = basket_items.select(
        col(basket_col).alias("basket"), col(item_col).alias("item")
    )
    frequent_items = materialize(
        basket_items.groupBy("item").count().filter(col("count") >= min_support)
    )
    basket_items = materialize(lookup_join(basket_items, frequent_items, "item"))

    levels = [materialize(_find_frequent_pairs(basket_items, min_support))]
    projections = materialize(
        _extend_projections(_build_initial_projections(basket_items, levels[0]))
    )
    while not levels[-1].isEmpty():
        projections = replace_materialized(
            projections,
            _extend_projections(_prune_projections(projections, levels[-1])),
        )
        levels.append(materialize(_find_frequent_extensions(projections, min_support)))
    items = sort_array(array_append("prefix", col("item")))
    return union_all(levels).select(items.alias("items"), "support")


def _frequency_sort_key(count_col: str, item_col: str) -> Column:
    return struct(col(count_col).alias("count"), col(item_col).alias("item"))


def _find_frequent_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return frequent pairs, with the less frequent item as `prefix` and the other as `item`."""
    sort_keys = _frequency_sort_key("baskets_a", "item_a"), _frequency_sort_key(
        "baskets_b", "item_b"
    )
    return shared_baskets(basket_items, "basket", "item", min_support).select(
        array(least(*sort_keys)["item"]).alias("prefix"),
        greatest(*sort_keys)["item"].alias("item"),
        col("shared").alias("support"),
    )


def _build_initial_projections(basket_items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build the projection of the empty itemset.

    Only items in at least two frequent pairs are kept, as no others can be in a larger itemset.
    """
    pair_items = pairs.select(
        explode(array_append("prefix", col("item"))).alias("item")
    )
    candidate_items = (
        pair_items.groupBy("item").count().filter(col("count") >= 2).select("item")
    )
    return (
        lookup_join(basket_items, candidate_items, "item", "semi")
        .groupBy("basket")
        .agg(
            sort_array(collect_list(_frequency_sort_key("count", "item")))[
                "item"
            ].alias("rest")
        )
        .select(F.slice("rest", 1, 0).alias("prefix"), "rest", lit(1).alias("support"))
        .filter(size("rest") >= 3)
    )


def _extend_projections(projections: DataFrame) -> DataFrame:
    """Extend each prefix by one item, merging identical projections and summing their `support`."""
    return (
        projections.select("*", posexplode("rest").alias("index", "item"))
        .filter(col("index") + 1 < size("rest"))
        .groupBy(
            array_append("prefix", col("item")).alias("prefix"),
            F.slice("rest", col("index") + 2, size("rest")).alias("rest"),
        )
        .agg(F.sum("support").alias("support"))
    )


def _prune_projections(projections: DataFrame, extensions: DataFrame) -> DataFrame:
    """Prune each projection to the items known to extend its prefix to a frequent itemset."""
    allowed_items = extensions.groupBy("prefix").agg(
        collect_list("item").alias("allowed")
    )
    return salted_join(
        projections, allowed_items.filter(size("allowed") >= 2), "prefix"
    ).select("prefix", array_intersect("rest", "allowed").alias("rest"), "support")


def _find_frequent_extensions(projections: DataFrame, min_support: int) -> DataFrame:
    return (
        projections.select("prefix", explode("rest").alias("item"), "support")
        .groupBy("prefix", "item")
        .agg(F.sum("support").alias("support"))
        .filter(col("support") >= min_support)
    )

"""Exact set similarity join: all pairs of sets with Jaccard similarity at or above a threshold.

This is a prefix-filter join with positional bounds (Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection", 2008). Each set is sorted by ascending element frequency. Two sets that
need an overlap of `k` must share an element followed by at least `k - 1` more frequent elements in
both. The most frequent elements therefore never generate candidate pairs and are counted only
during verification.

Elements are dictionary-encoded by frequency once, and only the integer codes are shuffled
afterwards. A code also indicates whether its element is frequent enough to require tiling.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from shelfwash.functions.numbers import integer_divide
from shelfwash.operators.joins import salted_join, with_group_totals
from shelfwash.operators.running import (
    running_count,
    with_running_aggregates,
    with_global_running_aggregates,
)
from shelfwash.operators.skew import HotKeys
from shelfwash.session import choose_partition_count
from shelfwash.workspace import materialize

SETS_PER_TILE = 1_000

# A candidate pair needs one extra prefix match for every this many elements of required overlap.
# This lengthens the prefixes slightly but prunes most pairs of large sets before verification.
OVERLAP_PER_EXTRA_MATCH = 4


def find_similar_sets(
    df: DataFrame,
    set_id_col: str,
    element_col: str,
    threshold: Fraction,
    min_size: int = 1,
) -> DataFrame:
    """Return similar pairs `owner_a` < `owner_b` with their `shared` element count and `similarity`.

    Sets with fewer than `min_size` elements are excluded. `df` must be distinct and contain no
    nulls. It is read several times, so materialize it first.
    """
    df = df.select(col(set_id_col).alias("owner"), col(element_col).alias("element"))
    codes = materialize(_encode_elements(df))
    max_hot_code = codes.filter(col("owners") > SETS_PER_TILE).count()
    ranked_elements = materialize(_rank_elements(df, codes, min_size))
    candidates = materialize(
        _generate_candidate_pairs(ranked_elements, max_hot_code, threshold, min_size)
    )
    overlap = col("shared")
    size_sum = col("sizes")
    return (
        _count_overlap(candidates, ranked_elements)
        .filter(overlap >= _min_overlap(size_sum, threshold))
        .select(
            least("small", "large").alias("owner_a"),
            greatest("small", "large").alias("owner_b"),
            overlap,
            (overlap / (size_sum - overlap)).alias("similarity"),
        )
    )


def _encode_elements(df: DataFrame) -> DataFrame:
    """Assign a `code` to each element found in at least two sets, with 1 for the most frequent."""
    frequencies = df.groupBy("element").agg(count("*").alias("owners"))
    shared_elements = materialize(frequencies.filter(col("owners") > 1))
    return with_global_running_aggregates(
        shared_elements, [desc("owners"), "element"], code=running_count()
    )


def _rank_elements(df: DataFrame, codes: DataFrame, min_size: int) -> DataFrame:
    """Return each encoded element with its set's `size` and its `rank`, 1 for the most frequent.

    Elements without a code occur in only one set. They rank last and only count towards the size.
    """
    encoded = materialize(
        salted_join(df, codes, "element", "left").select("owner", "code")
    )
    hot_keys = HotKeys.find(encoded, "owner")
    order_by = [asc_nulls_last("code")]
    size = count("*")
    rank = running_count()
    # Rank and size share one shuffle and sort, except for sets too large for a single task.
    regular_sets = (
        encoded.filter(~hot_keys.is_hot())
        .withColumn("rank", rank.over(["owner"], order_by))
        .withColumn("size", size.over(Window.partitionBy("owner")))
    )
    hot_sets = with_group_totals(encoded.filter(hot_keys.is_hot()), hot_keys, size=size)
    ranked = regular_sets.unionByName(
        with_running_aggregates(hot_sets, hot_keys, order_by, rank=rank)
    )
    return ranked.filter((col("size") >= min_size) & col("code").isNotNull())


def _ceil_multiply(value: Column, factor: Fraction) -> Column:
    """Return `ceil(value * factor)` using integer arithmetic."""
    return integer_divide(
        value * factor.numerator + factor.denominator - 1, factor.denominator
    )


def _min_overlap(size_sum: Column, threshold: Fraction) -> Column:
    """Return the overlap two sets need to reach `threshold`, given the sum of their sizes."""
    return _ceil_multiply(size_sum, threshold / (1 + threshold))


def _extra_prefix_matches(required_overlap: Column) -> Column:
    return integer_divide(required_overlap, OVERLAP_PER_EXTRA_MATCH)


def _prefix_rank_bound(size_sum: Column, threshold: Fraction) -> Column:
    """Return the minimum prefix rank. A similar pair has its required matches at or above it."""
    required_overlap = _min_overlap(size_sum, threshold)
    return required_overlap - _extra_prefix_matches(required_overlap)


def _generate_candidate_pairs(
    ranked_elements: DataFrame, max_hot_code: int, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return pairs of a `small` and a `large` set with enough prefix matches to be candidates.

    Sets that share an element are compared in tiles, so a hot element cannot overload one task.
    Only codes up to `max_hot_code` occur in enough sets to need more than one tile.
    """
    size, rank = col("size"), col("rank")
    min_other_size = greatest(_ceil_multiply(size, threshold), lit(min_size))
    prefix_elements = ranked_elements.filter(
        rank >= _prefix_rank_bound(size + min_other_size, threshold)
    )
    is_hot = col("code") <= max_hot_code
    num_tiles = ceil(count("*") / SETS_PER_TILE)
    hot_prefixes = materialize(
        with_group_totals(prefix_elements.filter(is_hot), "code", tiles=num_tiles)
    )
    prefixes = (
        prefix_elements.filter(~is_hot)
        .withColumn("tiles", lit(1))
        .unionByName(hot_prefixes)
    )
    tile_key = ["code", "small_tile", "large_tile"]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.select(
            "code",
            col("owner").alias(side),
            size.alias(f"{side}_size"),
            rank.alias(f"{side}_rank"),
            pmod(xxhash64("owner"), "tiles").alias(f"{side}_tile"),
            explode(sequence(lit(0), col("tiles") - 1)).alias(f"{other_side}_tile"),
        ).repartition(choose_partition_count(ranked_elements), *tile_key)

    small_sets = assign_tiles(
        prefixes.filter(rank >= _prefix_rank_bound(2 * size, threshold)),
        "small",
        "large",
    )
    size_sum = col("small_size") + col("large_size")
    return (
        small_sets.join(
            assign_tiles(prefixes, "large", "small").hint("merge"), tile_key
        )
        .filter(struct("small_size", "small") < struct("large_size", "large"))
        .filter(
            least("small_rank", "large_rank") >= _prefix_rank_bound(size_sum, threshold)
        )
        .groupBy("small", "large", size_sum.alias("sizes"))
        .agg(count("*").alias("meetings"), F.min("code").alias("met_down_to"))
        .filter(
            col("meetings")
            > _extra_prefix_matches(_min_overlap(col("sizes"), threshold))
        )
    )


def _count_overlap(candidates: DataFrame, ranked_elements: DataFrame) -> DataFrame:
    """Compute each pair's overlap: its prefix matches plus the more frequent elements it shares."""
    small_sets = ranked_elements.select(col("owner").alias("small"), "code")
    large_sets = ranked_elements.select(col("owner").alias("large"), "code")
    # Include the last prefix match again so that every candidate keeps a row, then subtract it.
    return (
        salted_join(small_sets, candidates, "small")
        .filter(col("code") <= col("met_down_to"))
        .join(large_sets, ["large", "code"], "semi")
        .groupBy("small", "large", "sizes")
        .agg((F.max("meetings") + count("*") - 1).alias("shared"))
    )

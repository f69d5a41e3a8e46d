"""Detect documents that contain benchmark items, including partial or reordered copies.

Documents and items are joined on their seeds (word n-gram hashes). Every tile (matching word span)
contains a seed, so the join has no false negatives. Pairs whose seeds could cover enough of the
item are then verified with greedy string tiling.
"""

from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    flatten,
    inline,
    md5,
    sequence,
    size,
    struct,
    to_json,
    when,
    zeroifnull,
)

from shelfwash.llm.corpus import text_or_empty
from shelfwash.llm.expressions import unwrap_row, wrap_row
from shelfwash.llm.tasks import Batches, map_batches, slice_by_text_bytes
from shelfwash.llm.tiling import greedy_string_tiling
from shelfwash.llm.words import Words
from shelfwash.operators.joins import lookup_join, salted_join, with_group_totals
from shelfwash.workspace import materialize

# The bitmap of benchmark seeds is only a prefilter for the join. Once it reaches its maximum size,
# more seeds just raise its false positive rate.
FILTER_BITS_PER_SEED = 1024
MAX_FILTER_BYTES = 32 * 1024 * 1024

# A seed shared by more items than this is template text, such as "which of the following".
MAX_ITEMS_PER_RARE_SEED = 4

# Half of a short question is often a common phrase, such as "of the united states". A match with
# fewer words than this therefore counts as a leak only if it covers nearly the whole item.
MIN_LEAK_WORDS = 8
HIGH_COVERAGE_PERCENT = 80

Counts = TypeVar("Counts", Column, np.ndarray)

_TILES_TYPE = "array<struct<pattern_start: long, text_start: long, length: long>>"
_TILES_ARROW_TYPE = pa.list_(
    pa.struct(
        [(name, pa.int64()) for name in ("pattern_start", "text_start", "length")]
    )
)


def with_contamination(
    documents: DataFrame, benchmark: DataFrame, shortest: int = 4, percent: int = 50
) -> DataFrame:
    """Add or replace the `contaminated`, `leaked_items`, `item_id`, `coverage` and `tiles` columns.

    A document leaks an item if tiles of at least `shortest` words cover at least `percent` of the
    item's words, ignoring case and punctuation. The tiles must also total at least eight words, or
    80% of a short item. The last three columns describe the item with the highest coverage, with
    ties broken by smallest id, and are null for a clean document. Each tile records its starting
    word offset in the item and in the text, and its length.

    Texts are not truncated, and null is treated as empty. Items with fewer than `shortest` words
    are ignored, and duplicate items count once. Each row is evaluated on its text alone, regardless
    of its id. If either table is empty, no leaks are reported.
    """
    keyed = documents.select(md5(text_or_empty()).alias("key"), wrap_row())
    texts = keyed.select("key", text_or_empty("row.text").alias("text"))
    worst_leak = F.min(struct(-col("coverage"), "item_id", "coverage", "tiles"))
    leak_summary = (
        _find_leaks(texts, benchmark, shortest, percent)
        .groupBy("key")
        .agg(count("*").alias("leaked_items"), worst_leak.alias("worst"))
    )
    flagged = lookup_join(keyed, materialize(leak_summary), "key", "left").withColumns(
        {
            "contaminated": col("worst").isNotNull(),
            "leaked_items": zeroifnull("leaked_items"),
        }
    )
    detail_columns = "worst.item_id", "worst.coverage", "worst.tiles"
    return unwrap_row(flagged, "contaminated", "leaked_items", *detail_columns)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, shortest: int = 4, percent: int = 50
) -> DataFrame:
    """Return the documents that `with_contamination` does not flag, with their original schema."""
    wrapped = documents.select("text", struct("*").alias("document"))
    flagged = with_contamination(wrapped, benchmark, shortest, percent)
    return flagged.filter("NOT contaminated").select("document.*")


def _is_leak(covered_words: Counts, item_words: Counts, percent: int) -> Counts:
    """Return whether the coverage meets the leak thresholds. Monotonic in `covered_words`."""
    is_significant = (covered_words >= MIN_LEAK_WORDS) | (
        100 * covered_words >= HIGH_COVERAGE_PERCENT * item_words
    )
    return is_significant & (100 * covered_words >= percent * item_words)


def _find_leaks(
    texts: DataFrame, benchmark: DataFrame, shortest: int, percent: int
) -> DataFrame:
    """Return one row per pair of distinct text and leaked item."""
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    items = materialize(
        items.withColumn("key", md5(to_json(struct("item_id", "text"))))
    )
    pairs = materialize(_find_candidate_pairs(texts, items, shortest, percent))
    candidate_texts = lookup_join(
        texts, pairs.select("key").distinct(), "key", "semi"
    ).distinct()
    pairs = lookup_join(pairs, items.toDF("item_id", "pattern", "item"), "item")
    return map_batches(
        salted_join(pairs, candidate_texts, "key"),
        partial(_tile, shortest=shortest, percent=percent),
        f"key string, item_id {dict(items.dtypes)['item_id']}, coverage double, tiles {_TILES_TYPE}",
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, shortest: int, percent: int
) -> DataFrame:
    """Return the `key` and `item` of every pair that tiling could confirm as a leak."""
    seeds = materialize(
        _extract_seeds(items, shortest).withColumnRenamed("key", "item")
    )
    seeds = with_group_totals(seeds, "seed", holders=count_distinct("item"))
    is_template = col("holders") > MAX_ITEMS_PER_RARE_SEED
    template_span = when(is_template, sequence("start", col("start") + shortest - 1))
    by_item = seeds.groupBy("item", "words").agg(
        size(array_distinct(flatten(collect_list(template_span)))).alias(
            "template_words"
        ),
        collect_list(struct("seed", "start", is_template.alias("is_template"))).alias(
            "seeds"
        ),
    )
    # If the template alone is too short to be a leak, assume it matches and leave it out of the join.
    skip_template = ~_is_leak(col("template_words"), col("words"), percent)
    assumed_words = (
        when(skip_template, col("template_words")).otherwise(0).alias("granted")
    )
    item_seeds = by_item.select("item", "words", assumed_words, inline("seeds"))
    item_seeds = materialize(item_seeds.filter("granted = 0 OR NOT is_template"))

    text_seeds = _extract_seeds(
        texts, shortest, _broadcast_seed_filter(item_seeds)
    ).select("key", "seed")
    return (
        lookup_join(text_seeds, item_seeds, "seed")
        .groupBy("key", "item", "words", "granted")
        .agg(count_distinct("start").alias("seeds"))
        .filter(
            _is_leak(col("granted") + shortest * col("seeds"), col("words"), percent)
        )
        .select("key", "item")
    )


def _broadcast_seed_filter(seeds: DataFrame) -> Broadcast:
    num_bytes = min(
        1 << (seeds.count() * FILTER_BITS_PER_SEED // 8).bit_length(), MAX_FILTER_BYTES
    )
    cells = seeds.groupBy(expr(f"seed >> 3 & {num_bytes - 1}").alias("cell"))
    cells = cells.agg(expr("bit_or(1 << int(seed & 7))").alias("bits")).toArrow()
    bitmap = np.zeros(num_bytes, np.uint8)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitmap)


def _extract_seeds(
    texts: DataFrame, width: int, bitmap: Broadcast | None = None
) -> DataFrame:
    return map_batches(
        texts.select("key", "text"),
        partial(_extract_seed_batches, width=width, bitmap=bitmap),
        "key string, words long, start long, seed long",
    )


def _extract_seed_batches(
    batches: Batches, width: int, bitmap: Broadcast | None
) -> Batches:
    for batch in slice_by_text_bytes(batches):
        words = Words.alphanumeric(batch["text"])
        seeds, offsets = words.shingles(width)
        seeds = seeds.view(np.int64)
        if bitmap:
            cells = bitmap.value[seeds >> 3 & len(bitmap.value) - 1]
            seed_indices = np.flatnonzero(cells >> (seeds.astype(np.uint8) & 7) & 1)
        else:
            seed_indices = np.arange(len(seeds))
        row_indices = np.searchsorted(offsets, seed_indices, "right") - 1
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "words": words.counts[row_indices],
                "start": seed_indices - offsets[row_indices],
                "seed": seeds[seed_indices],
            }
        )


def _tile(batches: Batches, shortest: int, percent: int) -> Batches:
    for pairs in slice_by_text_bytes(batches):
        patterns, texts = _tokenize(pairs["pattern"]), _tokenize(pairs["text"])
        tiles = [greedy_string_tiling(*pair, shortest) for pair in zip(patterns, texts)]
        covered_words = np.array(
            [sum(tile.length for tile in pair_tiles) for pair_tiles in tiles]
        )
        item_words = np.array([len(pattern) for pattern in patterns])
        result = pairs.select(["key", "item_id"]).append_column(
            "coverage", covered_words / item_words
        )
        result = result.append_column("tiles", pa.array(tiles, _TILES_ARROW_TYPE))
        yield result.filter(_is_leak(covered_words, item_words, percent))


def _tokenize(texts: pa.Array) -> list[np.ndarray]:
    words = Words.alphanumeric(texts)
    return np.split(words.hashes, words.offsets[1:-1])

"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004).

The lexicon consists of terms that are neither very common nor very rare in the corpus. A text's
signature is the hash of its sorted, distinct lexicon terms, so it is unaffected by word order, stop
words and typos that produce unique words. Changing a single lexicon term does change it, so extra
signatures are computed over random subsets of the lexicon. Smaller subsets tolerate larger edits.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    array_size,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    lit,
    log,
    lower,
    lpad,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    shiftleft,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from shelfwash.llm.corpus import text_or_empty
from shelfwash.llm.expressions import let, unique_column_name
from shelfwash.operators.joins import lookup_join
from shelfwash.workspace import materialize

# Fraction of the lexicon sampled into each subset.
SUBSET_FRACTIONS = (
    1,
    2 / 3,
    2 / 3,
    2 / 3,
    1 / 4,
    1 / 4,
    1 / 16,
    1 / 16,
    1 / 64,
    1 / 64,
    1 / 256,
)

# With fewer lexicon terms than this, unrelated texts would collide.
MIN_TERMS = 5

_SEPARATOR = ":"


@dataclass(frozen=True)
class IdfRange:
    """Range of inverse document frequencies, ln(documents / documents with the term), to keep.

    The upper limit bounds the lexicon size in terms of an average text's vocabulary, regardless of
    the corpus size.
    """

    lowest: float = math.log(10)
    highest: float = math.log(10_000)


def build_lexicon(documents: DataFrame, idf_range: IdfRange = IdfRange()) -> DataFrame:
    """Return each `term` hash whose IDF, computed over all rows, is within `idf_range`.

    Terms that occur in only one row are always excluded. `entry` is the term hash shifted left,
    with a subset membership bitmask in the low bits.
    """
    doc_frequencies = (
        documents.select(explode(_term_hashes()).alias("term")).groupBy("term").count()
    )
    idf = log(documents.count() / col("count"))
    entry = shiftleft("term", len(SUBSET_FRACTIONS))
    for subset, fraction in enumerate(SUBSET_FRACTIONS):
        in_subset = pmod(xxhash64("term", lit(subset)), lit(1 << 20)) < fraction * (
            1 << 20
        )
        entry = entry.bitwiseOR(shiftleft(in_subset.cast("long"), subset))
    lexicon_terms = doc_frequencies.filter(
        (col("count") > 1) & idf.between(idf_range.lowest, idf_range.highest)
    )
    return materialize(lexicon_terms.select("term", entry.alias("entry")))


def compute_fingerprints(
    texts: DataFrame, lexicon: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `keys` and a `fingerprint` of colon-separated signatures for each full `text`.

    A signature is blank if its subset contains none of the text's terms. A text with too few
    lexicon terms, such as a null or empty one, gets a single signature over all of its terms.

    Rows with the same keys and terms are deduplicated, null keys are treated as regular values, and
    other columns are ignored. Input already partitioned by a subset of the keys is not reshuffled.
    """
    helper_names = ("terms", "all_terms_hash", "place", "term", "entry")
    terms_col, hash_col, pos_col, term_col, entry_col = (
        unique_column_name(texts, name) for name in helper_names
    )
    exploded_terms = (
        texts.select(*keys, _term_hashes().alias(terms_col))
        .withColumn(hash_col, xxhash64(sort_array(terms_col)))
        .select(*keys, hash_col, posexplode_outer(terms_col).alias(pos_col, term_col))
    )
    entries_by_text = (
        lookup_join(exploded_terms, lexicon.toDF(term_col, entry_col), term_col, "left")
        .filter(col(entry_col).isNotNull() | (zeroifnull(pos_col) == 0))
        .groupBy(*keys, hash_col)
        .agg(sort_array(collect_set(entry_col)).alias(entry_col))
    )
    signatures = (
        _signature(col(entry_col), subset) for subset in range(len(SUBSET_FRACTIONS))
    )
    fallback = concat(
        _to_hex(col(hash_col)), lit(_SEPARATOR * (len(SUBSET_FRACTIONS) - 1))
    )
    fingerprint = when(size(entry_col) < MIN_TERMS, fallback)
    fingerprint = fingerprint.otherwise(concat_ws(_SEPARATOR, *signatures))
    return entries_by_text.select(*keys, fingerprint.alias("fingerprint"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, ignoring those blank in both fingerprints."""
    matches = zip_with(
        split(left, _SEPARATOR),
        split(right, _SEPARATOR),
        lambda left_sig, right_sig: when(
            concat(left_sig, right_sig) != "", left_sig == right_sig
        ),
    )
    return let(
        array_compact(matches),
        lambda flags: try_divide(
            array_size(array_remove(flags, False)), array_size(flags)
        ),
    )


def _term_hashes() -> Column:
    words = regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return array_distinct(transform(words, lambda word: xxhash64(word)))


def _signature(entries: Column, subset: int) -> Column:
    subset_entries = F.filter(entries, lambda entry: entry.bitwiseAND(1 << subset) > 0)
    return let(
        subset_entries,
        lambda terms: when(size(terms) > 0, _to_hex(xxhash64(terms))).otherwise(""),
    )


def _to_hex(value: Column) -> Column:
    return lpad(lower(F.hex(value)), 16, "0")

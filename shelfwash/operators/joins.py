"""Skew-resistant joins that salt hot keys and broadcast only data of measured or bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from shelfwash.operators.columns import alias_columns
from shelfwash.operators.skew import SALT_COLUMN, HotKeys, Key

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
BYTES_PER_CELL = 16
MAX_BITMAP_CELLS = 2**21


def fits_broadcast(df: DataFrame) -> bool:
    """Scan `df` to estimate its size and return whether it is small enough to broadcast."""

    def variable_width_bytes(field: StructField) -> Column:
        if isinstance(field.dataType, StringType | BinaryType):
            return zeroifnull(octet_length(field.name))
        is_atomic = isinstance(field.dataType, AtomicType)
        return lit(0) if is_atomic else zeroifnull(octet_length(to_json(field.name)))

    row_bytes = sum(
        map(variable_width_bytes, df.schema), lit(BYTES_PER_CELL * len(df.columns))
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: Key, how: str = "inner"
) -> DataFrame:
    """Join a skewed fact table to a lookup table of any size with only a few rows per key.

    Fact rows with a hot key are salted across tasks, and the matching lookup rows are replicated
    for each salt value.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A {how} join would repeat unmatched lookup rows")
    hot_keys = HotKeys.of(facts, key)
    for column in hot_keys.columns:
        if dict(facts.dtypes)[column] != dict(lookup.dtypes)[column]:
            raise TypeError(
                f"Key column {column} must have the same type on both sides"
            )
    return (
        hot_keys.salt(facts)
        .join(hot_keys.replicate(lookup), hot_keys.join_columns, how)
        .drop(SALT_COLUMN)
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the lookup table is small enough, otherwise a salted join."""
    if fits_broadcast(lookup):
        return facts.join(
            broadcast(lookup), key if isinstance(key, str) else list(key), how
        )
    return salted_join(facts, lookup, key, how)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose keys are not in `keys_df`, without shuffling `df`. Matching is null-safe.

    The keys are broadcast as a bitmap whose size is bounded regardless of their number. As with a
    Bloom filter, false positives are possible, so use this only to reduce input to an exact step.
    """
    return split_by_keys(df, keys_df, keys)[0]


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that pass `prefilter_by_keys` and rows with definitely no matching key."""
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(MAX_BITMAP_CELLS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_cell")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == col("_cell")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    bitmap = broadcast(bitmap)
    return df.join(bitmap, is_bit_set, "semi"), df.join(bitmap, is_bit_set, "anti")


def with_group_totals(df: DataFrame, key: Key, **aggregates: Column) -> DataFrame:
    """Add per-key aggregates using a salted join instead of a window. Null keys are dropped.

    `df` is read more than once, so materialize it first if it is expensive to compute.
    """
    hot_keys = HotKeys.of(df, key)
    return salted_join(
        df, df.groupBy(*hot_keys.columns).agg(*alias_columns(aggregates)), hot_keys
    )

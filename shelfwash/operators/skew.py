"""Hot key detection and salting to mitigate data skew."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegralType, StringType, TimestampType

from shelfwash.session import estimate_size_bytes, shuffle_partitions

SALT_COLUMN = "_salt"

SAMPLE_FRACTION = 0.02
MIN_HOT_KEY_ROWS = 1_000
SPLITS_PER_PARTITION = 4

# If more keys than this are hot, a second pass fetches them all.
INITIAL_KEY_LIMIT = 200

# Parquet input below this size fits in one task, even if it is a single, highly compressed repeated row.
MIN_SKEW_CHECK_BYTES = 32 * 1024

_EXACT_TYPES = (IntegralType, StringType, DateType, TimestampType)


def salt_hash(df: DataFrame) -> Column:
    """Return a hash that distinguishes rows of one key, including duplicates in different partitions.

    A retried task must route each row the same way, so the hash excludes anything random or
    order-dependent. That also rules out floating-point sums and collected arrays.
    """
    exact_columns = (
        field.name for field in df.schema if isinstance(field.dataType, _EXACT_TYPES)
    )
    return xxhash64(*map(_quote_identifier, exact_columns), spark_partition_id())


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a set of key columns. `pieces` maps each to its number of salt buckets.

    The choice of hot keys affects only load balancing, never the result. Values are stored as
    hashes, so null and composite keys need no special handling.
    """

    columns: tuple[str, ...]
    pieces: Mapping[int, int]

    @classmethod
    def find(cls, df: DataFrame, columns: str | Sequence[str]) -> "HotKeys":
        """Estimate which keys would fill more than half a shuffle partition on their own.

        There are at most two hot keys per partition, and each is split in proportion to its size.
        Only this estimate uses a sample. The operators that rely on it process every row.
        """
        return cls.find_each(df, columns)[0]

    @classmethod
    def find_each(cls, df: DataFrame, *keys: str | Sequence[str]) -> list["HotKeys"]:
        """Return the result of `find` for each of several keys, in one pass over the data."""
        keys = [(key,) if isinstance(key, str) else tuple(key) for key in keys]
        if estimate_size_bytes(df) < MIN_SKEW_CHECK_BYTES:
            return [cls(columns, {}) for columns in keys]
        num_partitions = shuffle_partitions(df.sparkSession)
        hashes = array(*(xxhash64(*columns) for columns in keys), lit(None))
        key_counts = (
            df.sample(SAMPLE_FRACTION, seed=0)
            .select(posexplode(hashes).alias("key", "value"))
            .groupBy("key", "value")
            .agg((F.count("*") / SAMPLE_FRACTION).alias("rows"))
        )
        # The trailing null in `hashes` occurs in every row, so its count is the total and sorts first.
        top_keys = key_counts.orderBy(desc("rows")).take(INITIAL_KEY_LIMIT)
        rows_per_partition = top_keys[0].rows / num_partitions if top_keys else 0
        threshold = max(rows_per_partition / 2, MIN_HOT_KEY_ROWS)
        if len(top_keys) == INITIAL_KEY_LIMIT and top_keys[-1].rows >= threshold:
            top_keys = key_counts.filter(col("rows") >= threshold).collect()
        bucket_counts = [{} for _ in keys]
        for key_index, key_hash, row_count in top_keys:
            if key_hash is not None and row_count >= threshold:
                min_buckets = SPLITS_PER_PARTITION * row_count / rows_per_partition
                bucket_counts[key_index][key_hash] = 2 ** math.ceil(
                    math.log2(min_buckets)
                )
        return list(map(cls, keys, bucket_counts))

    @classmethod
    def of(cls, df: DataFrame, key: "Key") -> "HotKeys":
        """Return `key` if it is already a `HotKeys`, otherwise detect its hot values in `df`."""
        return key if isinstance(key, cls) else cls.find(df, key)

    def is_hot(self) -> Column:
        """Return whether the row's key is hot. Never null."""
        return self._is_among(list(self.pieces)) if self.pieces else lit(False)

    @property
    def join_columns(self) -> list[str]:
        """The join keys between the salted side and the replicated side."""
        return [*self.columns, SALT_COLUMN] if self.pieces else list(self.columns)

    def salt(self, df: DataFrame) -> DataFrame:
        """Assign each row of a hot key to one of the key's salt buckets."""
        if not self.pieces:
            return df
        bucket = pmod(salt_hash(df), self._piece_count()).cast("int")
        return df.withColumn(SALT_COLUMN, when(self.is_hot(), bucket).otherwise(0))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row of a hot key once per salt bucket."""
        if not self.pieces:
            return df
        return df.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self._piece_count() - 1))
        )

    def _piece_count(self) -> Column:
        """Return the number of salt buckets for the row's key.

        Counts are powers of two, so a few set lookups cover any number of keys.
        """
        hashes_by_count = defaultdict(list)
        for key_hash, count in self.pieces.items():
            hashes_by_count[count].append(key_hash)
        cases = (
            when(self._is_among(hashes), count)
            for count, hashes in hashes_by_count.items()
        )
        return coalesce(*cases, lit(1))

    def _is_among(self, hashes: Sequence[int]) -> Column:
        # A single SQL expression avoids one JVM call per literal.
        columns = ", ".join(map(_quote_identifier, self.columns))
        values = "L, ".join(map(str, hashes))
        return expr(f"xxhash64({columns}) IN ({values}L)")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# Key column names, or key columns with their hot values. Detecting hot values scans the key
# columns, so pass `HotKeys` when they are already known or can be detected on a cheaper input.
Key = str | Sequence[str] | HotKeys

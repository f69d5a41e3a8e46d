"""Merge-on-read tables with one current row per key. Upsert cost scales with the incoming rows.

A merge only appends to a change table, and a read applies the latest change per key on top of the
base table. Compaction merges the changes into the base once they are large enough to justify a
rewrite.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, struct, when

from shelfwash.operators.joins import fits_broadcast, split_by_keys
from shelfwash.operators.picks import latest_per_key
from shelfwash.sources.folders import folder_bytes
from shelfwash.warehouse.catalog import Warehouse
from shelfwash.warehouse.layout import TableSpec

# Compaction runs when the change table exceeds both thresholds. This caps amortized write
# amplification at six times the bytes ingested.
COMPACTION_THRESHOLD_RATIO = 0.2
COMPACT_AT_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class KeyedTable:
    """A base table and its change table. The current row per key has the highest `version`.

    Merges are therefore idempotent, independent of order and batching, and safe to interrupt. Keys
    must not be null. `derive` returns column expressions for a changed row that depend on the base
    row it replaces. That row is exposed as the struct `stored`, which is null for an insert.
    """

    base: TableSpec
    keys: tuple[str, ...]
    version: tuple[str, ...]
    derive: Callable[[], Mapping[str, Column]] = dict

    @property
    def changes(self) -> TableSpec:
        """The table that stores the changes since the last compaction."""
        return TableSpec(f"{self.base.name}_changes")

    def start(self, warehouse: Warehouse, df: DataFrame) -> None:
        """Overwrite the base table with `df` (one row per key) and truncate the change table."""
        warehouse.replace(self.base, df)
        if warehouse.has(self.changes):
            warehouse.recover(self.changes)
            warehouse.replace(self.changes, warehouse.read(self.changes).limit(0))

    def merge(self, warehouse: Warehouse, updates_df: DataFrame) -> None:
        """Append the latest update per key to the change table, then compact if needed."""
        warehouse.append(
            self.changes, latest_per_key(updates_df, self.keys, self.version)
        )
        base_bytes, change_bytes = (
            folder_bytes(warehouse.spark, warehouse.location(table.name))
            for table in (self.base, self.changes)
        )
        if change_bytes > max(
            COMPACTION_THRESHOLD_RATIO * base_bytes, COMPACT_AT_BYTES
        ):
            self.compact(warehouse)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the current row per key. Only base rows that may have changed are shuffled."""
        base_df = warehouse.read(self.base)
        keys = list(self.keys)
        if (
            not warehouse.has(self.changes)
            or (changes_df := warehouse.read(self.changes)).isEmpty()
        ):
            return base_df
        changed_keys = changes_df.select(
            *(col(key).try_cast(dict(base_df.dtypes)[key]) for key in keys)
        )
        if fits_broadcast(changed_keys):
            changed_keys = broadcast(changed_keys)
            affected_df, unaffected_df = (
                base_df.join(changed_keys, keys, how) for how in ("semi", "anti")
            )
        else:
            affected_df, unaffected_df = split_by_keys(base_df, changed_keys, keys)

        stored_version = struct(
            *(col("stored")[name].alias(name) for name in self.version)
        )
        is_newer = col("stored").isNull() | (struct(*self.version) > stored_version)
        should_apply = col("_is_change") & is_newer
        merged_df = (
            self.base.shape(latest_per_key(changes_df, keys, self.version))
            .withColumn("_is_change", lit(True))
            .join(
                affected_df.select(*keys, struct(*base_df.columns).alias("stored")),
                keys,
                "full",
            )
            .withColumns(dict(self.derive()))
            .select(
                when(should_apply, struct(*base_df.columns))
                .otherwise(col("stored"))
                .alias("row")
            )
        )
        return merged_df.select("row.*").unionByName(unaffected_df)

    def compact(self, warehouse: Warehouse) -> None:
        """Rewrite the base table with changes applied and repartitioned, then clear the changes."""
        for table in (self.base, self.changes):
            warehouse.recover(table)
        self.start(warehouse, self.read(warehouse))

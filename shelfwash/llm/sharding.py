"""Size-balanced sharding using a fixed set of virtual slots.

Each document is hashed to one of a few thousand slots, and a small map assigns each slot to a
shard. Rebalancing or changing the shard count updates the map and stores it as a new version, so
only the documents in reassigned slots have to move.
"""

import posixpath
from bisect import bisect_left, insort
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from shelfwash.llm.corpus import text_or_empty
from shelfwash.llm.expressions import constant, unwrap_row, wrap_row
from shelfwash.operators.joins import lookup_join
from shelfwash.sources.folders import list_folder

DEFAULT_SLOTS = 4096

# Hash buckets (lanes) per shard for row numbering, so that no task has to sort a whole shard.
LANES_PER_SHARD = 1024


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping, with each slot's size in bytes at that time.

    Identical texts share a slot and therefore a shard. The exceptions are in `spread_texts`: hashes
    of texts whose duplicates would overfill a shard. There are fewer of these than shards.
    """

    version: int
    shards: int
    slot_shards: tuple[int, ...]
    slot_bytes: tuple[int, ...]
    spread_texts: tuple[int, ...] = ()

    def moved_slots(self, previous: "SlotMap") -> list[int]:
        """Return the slots whose shard has changed since the `previous` version."""
        pairs = zip(previous.slot_shards, self.slot_shards, strict=True)
        return [
            slot
            for slot, (old_shard, new_shard) in enumerate(pairs)
            if old_shard != new_shard
        ]


def with_size_and_hash(documents: DataFrame) -> DataFrame:
    """Add the `size` and `text_hash` columns required for sharding.

    The size is the text's length in UTF-8 bytes plus one for a separator. Null texts are treated as
    empty. Existing columns with these names are replaced.
    """
    text = text_or_empty()
    return documents.withColumns(
        {"size": octet_length(text).cast("long") + 1, "text_hash": xxhash64(text)}
    )


@dataclass(frozen=True)
class SlotMapStore:
    """A folder that stores every version of a slot map. Versions are immutable once written."""

    spark: SparkSession
    folder: str

    def versions(self) -> list[int]:
        """Return the fully written versions in ascending order."""
        return [
            version
            for version in self._begun()
            if list_folder(self.spark, self._at(version))
        ]

    def load(self, version: int) -> SlotMap:
        """Load a stored version."""
        num_shards, *arrays = self.spark.read.parquet(self._at(version)).first()
        return SlotMap(version, num_shards, *map(tuple, arrays))

    def rebalance(
        self,
        doc_stats: DataFrame,
        num_shards: int,
        num_slots: int = DEFAULT_SLOTS,
        tolerance: float = 0.001,
    ) -> SlotMap:
        """Compute slot sizes, rebalance the latest map over `num_shards`, and store a new version.

        Rebalancing stops once shard sizes differ by at most `tolerance` times their mean.
        `num_slots` applies only to the first version. Empty input still produces a valid map.
        """
        previous = self.load(versions[-1]) if (versions := self.versions()) else None
        num_slots = len(previous.slot_shards) if previous else num_slots
        if not 0 < num_shards <= num_slots:
            raise ValueError(f"{num_slots} slots cannot fill {num_shards} shards")
        hot_hashes = _find_oversized_texts(doc_stats, num_shards)
        size_by_slot = dict(
            doc_stats.groupBy(_virtual_slot(num_slots, hot_hashes))
            .agg(F.sum("size"))
            .collect()
        )
        sizes = [size_by_slot.get(slot, 0) for slot in range(num_slots)]
        assignments = _rebalance_slots(
            sizes, previous.slot_shards if previous else (), num_shards, tolerance
        )
        version = max(self._begun(), default=0) + 1
        self.spark.range(0, 1, 1, 1).select(
            lit(num_shards).alias("shards"),
            constant(assignments, "array<int>").alias("slot_shards"),
            constant(sizes, "array<long>").alias("slot_bytes"),
            constant(list(hot_hashes), "array<long>").alias("spread_texts"),
        ).write.parquet(self._at(version), mode="error")
        return SlotMap(
            version, num_shards, tuple(assignments), tuple(sizes), hot_hashes
        )

    def _begun(self) -> list[int]:
        names = list_folder(self.spark, self.folder)
        return sorted(int(name.removeprefix("version=")) for name in names)

    def _at(self, version: int) -> str:
        return posixpath.join(self.folder, f"version={version}")


def with_shards(doc_stats: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or replace the `virtual_slot` and `shard` columns. No shuffle is required."""
    slot = _virtual_slot(len(slot_map.slot_shards), slot_map.spread_texts)
    shard = constant(list(slot_map.slot_shards), "array<int>")[slot]
    return doc_stats.withColumns({"virtual_slot": slot, "shard": shard})


def with_positions(sharded_df: DataFrame) -> DataFrame:
    """Add or replace `position`, a contiguous zero-based row number within each shard.

    The order is pseudorandom but deterministic, based on `doc_id`. Rows with null or duplicate ids
    also get distinct positions.
    """
    lane = pmod(F.hash("doc_id"), lit(LANES_PER_SHARD))
    bucketed_df = sharded_df.select("shard", lane.alias("lane"), wrap_row())
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    lane_offsets = bucketed_df.groupBy("shard", "lane").count()
    lane_offsets = lane_offsets.select(
        "shard", "lane", (running_count - col("count")).alias("start")
    )
    lane_window = Window.partitionBy("shard", "lane").orderBy(
        "row.doc_id", "row.text_hash"
    )
    position = col("start") + row_number().over(lane_window) - 1
    joined_df = lookup_join(bucketed_df, lane_offsets, ["shard", "lane"])
    return unwrap_row(joined_df.withColumn("position", position), "position")


def _virtual_slot(num_slots: int, hot_hashes: tuple[int, ...]) -> Column:
    is_hot = col("text_hash").isin(list(hot_hashes))
    key = when(is_hot, xxhash64("doc_id")).otherwise(col("text_hash"))
    return pmod(key, lit(num_slots)).cast("int")


def _find_oversized_texts(doc_stats: DataFrame, num_shards: int) -> tuple[int, ...]:
    size_by_hash = doc_stats.rollup("text_hash").agg(F.sum("size").alias("size"))
    largest = dict(size_by_hash.orderBy(desc("size")).take(num_shards + 1))
    total = largest.pop(None, 0)
    return tuple(
        sorted(
            text_hash
            for text_hash, size in largest.items()
            if size * num_shards > total
        )
    )


def _rebalance_slots(
    sizes: list[int], previous: tuple[int, ...], num_shards: int, tolerance: float
) -> list[int]:
    """Place unassigned slots, largest first, then move slots from larger shards to the smallest."""
    shard_slots: list[list[tuple[int, int]]] = [[] for _ in range(num_shards)]
    loads = [0] * num_shards

    def assign_slot(shard: int, size: int, slot: int) -> None:
        insort(shard_slots[shard], (size, slot))
        loads[shard] += size

    def shards_by_load() -> list[int]:
        return sorted(
            range(num_shards), key=lambda shard: (loads[shard], len(shard_slots[shard]))
        )

    def try_move_slot() -> bool:
        target, *sources = shards_by_load()
        for source in reversed(sources):
            gap = loads[source] - loads[target]
            split_idx = bisect_left(shard_slots[source], (gap / 2,))
            candidates = [
                entry
                for entry in shard_slots[source][max(split_idx - 1, 0) :][:2]
                if 0 < entry[0] < gap
            ]
            if candidates and gap > tolerance * sum(loads) / num_shards:
                shard_slots[source].remove(candidates[0])
                loads[source] -= candidates[0][0]
                assign_slot(target, *candidates[0])
                return True
        return False

    retained = {
        slot: shard for slot, shard in enumerate(previous) if shard < num_shards
    }
    for slot in sorted(
        range(len(sizes)), key=lambda slot: (slot not in retained, -sizes[slot])
    ):
        assign_slot(
            retained[slot] if slot in retained else shards_by_load()[0],
            sizes[slot],
            slot,
        )
    while try_move_slot():
        pass
    assignments = {
        slot: shard for shard in range(num_shards) for _, slot in shard_slots[shard]
    }
    return [assignments[slot] for slot in range(len(sizes))]

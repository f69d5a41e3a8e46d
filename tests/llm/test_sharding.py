from collections import Counter, defaultdict

import pytest

from shelfwash.llm import queries
from shelfwash.llm.sharding import (
    SlotMapStore,
    with_size_and_hash,
    with_positions,
    with_shards,
)
from tests.llm.texts import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_matches_sql, connect_duckdb, get_physical_plan


@pytest.fixture
def store(spark, tmp_path) -> SlotMapStore:
    return SlotMapStore(spark, str(tmp_path / "maps"))


def make_varied_documents(count: int) -> list[tuple]:
    return [(n, generate_text(1 + n % 40, seed=n)) for n in range(count)]


def get_shard_loads(slot_map) -> list[int]:
    loads = Counter()
    for shard, size in zip(slot_map.slot_shards, slot_map.slot_bytes):
        loads[shard] += size
    return [loads[shard] for shard in range(slot_map.shards)]


def assert_contiguous_positions(shard_positions: list[tuple[int, int]]) -> None:
    by_shard = defaultdict(list)
    for shard, position in shard_positions:
        by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in by_shard.values()
    )


def test_rebalance_minimizes_data_movement_and_versions_slot_maps(spark, store):
    hashed_df = with_size_and_hash(documents(spark, make_varied_documents(3_000)))
    initial, unchanged, scaled_up, scaled_down = (
        store.rebalance(hashed_df, num_shards) for num_shards in (8, 8, 9, 5)
    )

    for slot_map in (initial, scaled_up, scaled_down):
        assert max(get_shard_loads(slot_map)) < 1.01 * min(get_shard_loads(slot_map))
    assert unchanged.moved_slots(initial) == []
    moved_bytes = sum(
        scaled_up.slot_bytes[slot] for slot in scaled_up.moved_slots(unchanged)
    )
    assert moved_bytes < 1.1 * sum(scaled_up.slot_bytes) / 9
    assert store.versions() == [1, 2, 3, 4]
    assert (store.load(1), store.load(4)) == (initial, scaled_down)


def test_colocates_duplicates_unless_they_would_skew_a_shard(spark, store):
    duplicates = [
        (n, generate_text(20, seed=-1 - (n >= 1_020))) for n in range(1_000, 1_500)
    ]
    hashed_df = with_size_and_hash(
        documents(spark, make_varied_documents(1_000) + duplicates)
    )
    slot_map = store.rebalance(hashed_df, 8)
    sharded_df = with_shards(hashed_df, slot_map)

    assert max(get_shard_loads(slot_map)) < 1.02 * min(get_shard_loads(slot_map))
    assert (
        len({row.shard for row in sharded_df.collect() if 1_000 <= row.doc_id < 1_020})
        == 1
    )
    assert "Exchange" not in get_physical_plan(sharded_df)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []])
def test_assigns_shard_and_position_to_edge_case_documents(spark, store, rows):
    hashed_df = with_size_and_hash(documents(spark, rows))
    actual = with_positions(
        with_shards(hashed_df, store.rebalance(hashed_df, 3))
    ).collect()
    expected = [
        (doc_id, len((text or "").encode()) + 1, "mine") for doc_id, text in rows
    ]
    assert Counter((row.doc_id, row.size, row.lane) for row in actual) == Counter(
        expected
    )
    assert_contiguous_positions([(row.shard, row.position) for row in actual])


def test_query_produces_balanced_shards(spark, given_data):
    result = queries.slot_shards(spark, given_data).toArrow()
    sizes_sql = "SELECT doc_id, strlen(coalesce(text, '')) + 1 AS size FROM documents"
    assert_matches_sql(
        result.select(["doc_id", "size"]), connect_duckdb(given_data), sizes_sql
    )
    assert_contiguous_positions(
        list(zip(result["shard"].to_pylist(), result["slot"].to_pylist()))
    )
    loads = (
        result.group_by("shard").aggregate([("size", "sum")])["size_sum"].to_pylist()
    )
    assert len(loads) == 16 and max(loads) < 1.02 * min(loads)

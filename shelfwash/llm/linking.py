"""Compute exact connectivity within groups without materializing all pairs of members.

Each task searches a bounded tile of members in memory and emits only a spanning forest of the edges
it finds. A small group is a single tile. A large group is split into blocks, and each block is
compared with the same small set of high-centrality pivots (the `panel` column). Members connected
to the largest pivot component are also connected to each other, so a large cluster of
near-duplicates takes linear work. Only the remaining unmatched members (`is_stray`) are then
compared with every block of their group.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from shelfwash.llm.tasks import Batches, group_batches, map_batches
from shelfwash.operators.joins import lookup_join, salted_join
from shelfwash.operators.skew import HotKeys
from shelfwash.session import choose_partition_count
from shelfwash.workspace import materialize, release, replace_materialized

MEMBERS_PER_BLOCK = 2048
BYTES_PER_BLOCK = 3 * 1024 * 1024
NUM_PIVOTS = 16
PAIRS_PER_COMPARISON = 32_768

# This many edges take 32 MB.
LINKS_PER_TASK = 2_000_000

# Takes two arrays of member indices within a tile and returns their boolean adjacency matrix.
Comparison = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Builds the comparison from a tile's payloads.
ComparisonFactory = Callable[[pa.Array], Comparison]


def build_spanning_edges(
    members: DataFrame, payloads: DataFrame, judge: ComparisonFactory
) -> DataFrame:
    """Return (`id`, `root`) edges that connect exactly the members that match transitively.

    `members` has the integer columns `group`, `id`, `centrality` and `bytes` (the payload size),
    and is read several times. `payloads` has `id` and `payload`. The comparison built by `judge`
    must be symmetric. Centrality only selects the pivots, so it affects cost but not the result.
    """
    large_groups = (
        members.groupBy("group")
        .agg(_required_block_count().alias("blocks"))
        .filter("blocks > 1")
    )
    if (large_groups := materialize(large_groups)).isEmpty():
        return _find_tile_roots(
            _assign_to_tiles(members, lit(0)), payloads, judge
        ).select("id", "root")

    with_block_counts = lookup_join(members, large_groups, "group", "left")
    num_blocks = col("blocks")
    pivots = materialize(
        lookup_join(members, large_groups, "group", "semi")
        .groupBy("group", _hash_bucket(lit(NUM_PIVOTS)).alias("chair"))
        .agg(F.max(struct("centrality", "id", "bytes")).alias("member"))
        .select("group", "member.*")
    )
    assignments = _assign_to_tiles(
        with_block_counts, _hash_bucket(coalesce(num_blocks, lit(1)))
    ).union(
        _assign_to_tiles(
            lookup_join(pivots, large_groups, "group"),
            explode(_all_buckets(num_blocks)),
            on_panel=True,
        )
    )
    first_pass = _find_tile_roots(assignments, payloads, judge)
    edges = first_pass.select("id", "root")
    unmatched = first_pass.filter("is_stray")
    if unmatched.isEmpty():
        return edges

    grids = unmatched.groupBy("group").agg(_required_block_count().alias("rows"))
    grids = materialize(lookup_join(grids, large_groups, "group"))
    num_rows = col("rows")
    row_tiles = transform(
        _all_buckets(num_blocks),
        lambda block: _hash_bucket(num_rows) * num_blocks + block,
    )
    column_tiles = transform(
        _all_buckets(num_rows), lambda row: row * num_blocks + _hash_bucket(num_blocks)
    )
    assignments = _assign_to_tiles(
        lookup_join(unmatched, grids, "group"), explode(row_tiles)
    ).union(
        _assign_to_tiles(lookup_join(members, grids, "group"), explode(column_tiles))
    )
    return edges.union(
        _find_tile_roots(assignments, payloads, judge).select("id", "root")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each vertex `id` with its `component`, the smallest id reachable from it.

    Each task computes the local components of its partition. Local components that share an id form
    a smaller, contracted graph, which is solved recursively until it fits in a single partition.
    """
    num_edges = edges.count()
    if num_edges <= LINKS_PER_TASK:
        return _parts(edges.repartition(1))

    # Partition each edge by one of its endpoints. Reseeding that choice at each recursion level
    # shrinks a path by a constant factor, regardless of the order of its ids.
    endpoints = (
        struct(xxhash64(column, lit(num_edges)), col(column).alias("id"))
        for column in edges.columns
    )
    keyed_edges = edges.withColumn("hub", least(*endpoints)["id"])
    hot_keys = HotKeys.find(keyed_edges, "hub")
    num_partitions = math.ceil(num_edges / LINKS_PER_TASK)
    local_components = _parts(
        hot_keys.salt(keyed_edges).repartition(num_partitions, *hot_keys.join_columns)
    )

    # An id has at most one local component per partition, so the partition count bounds each set.
    memberships = replace_materialized(
        local_components,
        local_components.groupBy("id").agg(collect_set("component").alias("parts")),
    )
    root = array_min("parts").alias("root")
    contracted_edges = memberships.filter(size("parts") > 1).select(
        explode("parts").alias("id"), root
    )
    contracted_edges = materialize(contracted_edges.filter("id != root").distinct())
    merged_components = connected_components(contracted_edges)

    labelled = lookup_join(
        memberships.select("id", root),
        merged_components.toDF("root", "component"),
        "root",
        "left",
    )
    components = materialize(
        labelled.select("id", coalesce("component", "root").alias("component"))
    )
    release(memberships, contracted_edges, merged_components)
    return components


def _parts(edges: DataFrame) -> DataFrame:
    return materialize(
        map_batches(edges.select("id", "root"), _union_find, "id long, component long")
    )


def _required_block_count() -> Column:
    effective_bytes = greatest("bytes", lit(BYTES_PER_BLOCK // MEMBERS_PER_BLOCK))
    return least(ceil(F.sum(effective_bytes) / BYTES_PER_BLOCK), count("*"))


def _hash_bucket(num_buckets: Column) -> Column:
    return pmod(xxhash64("id"), num_buckets)


def _all_buckets(num_buckets: Column) -> Column:
    return sequence(lit(0), num_buckets - 1)


def _assign_to_tiles(
    members: DataFrame, tile: Column, on_panel: bool = False
) -> DataFrame:
    tile_columns = tile.alias("tile"), lit(on_panel).alias("panel")
    return members.select("group", "id", "bytes", *tile_columns)


def _find_tile_roots(
    assignments: DataFrame, payloads: DataFrame, judge: ComparisonFactory
) -> DataFrame:
    tiles = (
        salted_join(assignments, payloads, "id")
        .repartition(choose_partition_count(payloads), "group", "tile")
        .sortWithinPartitions("group", "tile", desc("panel"), "id")
    )
    schema = "group long, id long, bytes int, root long, is_stray boolean"
    return materialize(map_batches(tiles, partial(_search_tiles, judge=judge), schema))


def _search_tiles(batches: Batches, judge: ComparisonFactory) -> Batches:
    def iter_tile_results() -> Iterator[list[np.ndarray]]:
        for tile in group_batches(batches, "group", "tile"):
            group, ids, sizes = (
                tile[name].to_numpy() for name in ("group", "id", "bytes")
            )
            compare, is_unmatched = judge(tile["payload"]), np.zeros(len(ids), bool)
            roots = _find_roots(ids, compare)
            if num_pivots := tile["panel"].true_count:
                # The largest pivot component depends only on the pivots, so it is the same in
                # every block of the group.
                pivot_roots, counts = np.unique(
                    _find_roots(ids[:num_pivots], compare), return_counts=True
                )
                is_unmatched[num_pivots:] = (
                    roots[num_pivots:]
                    != roots[np.argmax(ids == pivot_roots[counts.argmax()])]
                )
            output_mask = (roots != ids) | is_unmatched
            yield [
                column[output_mask]
                for column in (group, ids, sizes, roots, is_unmatched)
            ]

    tile_results = iter_tile_results()
    while chunk := list(islice(tile_results, 500)):
        columns = [np.concatenate(arrays) for arrays in zip(*chunk)]
        yield pa.record_batch(columns, ["group", "id", "bytes", "root", "is_stray"])


def _find_roots(ids: np.ndarray, compare: Comparison) -> np.ndarray:
    """Return the smallest id reachable from each member, using breadth-first search.

    Members that are already connected are not compared again.
    """
    roots, unvisited = ids.copy(), np.arange(len(ids))
    while len(unvisited) > 1:
        visited = unvisited[:1]
        unvisited = unvisited[1:]
        num_expanded = 0
        while num_expanded < len(visited) and len(unvisited):
            frontier = visited[num_expanded:][
                : PAIRS_PER_COMPARISON // len(unvisited) + 1
            ]
            is_adjacent = compare(frontier, unvisited).any(axis=0)
            visited = np.append(visited, unvisited[is_adjacent])
            unvisited = unvisited[~is_adjacent]
            num_expanded += len(frontier)
        roots[visited] = ids[visited].min()
    return roots


def _union_find(batches: Batches) -> Batches:
    """Run vectorized union-find: hook each root to its smallest neighbour, then compress paths."""
    endpoints = [
        np.stack([batch["id"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    ids, edges = np.unique(
        np.hstack([np.zeros((2, 0), np.int64), *endpoints]), return_inverse=True
    )
    parents = np.arange(len(ids))
    edges = edges.reshape(2, edges.size // 2)
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"id": ids, "component": ids[parents]})

"""Iterative message passing between the two sides of a bipartite graph.

Edges are partitioned into blocks of bounded size, and each node is assigned to an owner partition.
Owners send node values to the blocks containing those nodes' edges, and blocks send partial sums to
the owners of the opposite endpoints. Routing never changes, so it is precomputed as array indices
and each iteration shuffles only numeric values, ordered by node key.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    dense_rank,
    flatten,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfwash.operators.skew import HotKeys
from shelfwash.session import choose_partition_count
from shelfwash.workspace import materialize, replace_materialized

ITERATIONS_PER_CHECKPOINT = 2
EDGES_PER_BLOCK = 500_000


@dataclass(frozen=True)
class UpdateRule:
    """Parameters for updating a node's value.

    The new value is `(base + sum(term) + weight * sum(neighbour values)) / (degree + prior)`,
    where `term` is evaluated on each of the node's edges.
    """

    weight: float
    base: float = 0.0
    term: Column | float = 0.0
    prior: float = 0.0


def propagate(
    edges: DataFrame,
    src_col: str,
    dst_col: str,
    rule: UpdateRule,
    *,
    start: float,
    trips: int,
) -> DataFrame:
    """Return each `src_col` node's `value` after `trips` round trips through the `dst_col` nodes.

    Each source node is initialized as if its neighbours' values summed to `start`. Keys must not be
    null. Materialize `edges` first, so that partitions lost with an executor are recomputed from
    the materialized data.
    """
    num_partitions = max(
        math.ceil(edges.count() / EDGES_PER_BLOCK), choose_partition_count(edges)
    )
    # Colocate each destination node's edges in one block, but salt hot nodes that would overfill it.
    salt = when(_find_hot_nodes(edges, dst_col).is_hot(), col(src_col))
    edges = edges.select(
        src_col,
        dst_col,
        lit(rule.term).alias("term"),
        _hash_partition_id(num_partitions, dst_col, salt).alias("block"),
    )
    with (
        _Side(edges, src_col, dst_col, rule, num_partitions) as src_side,
        _Side(edges, dst_col, src_col, rule, num_partitions) as dst_side,
    ):
        owners, checkpoint = src_side.starting_values(start), None
        for iteration in range(1, trips + 1):
            messages = dst_side.send(dst_side.gather(src_side.send(owners)))
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 and iteration < trips:
                messages = checkpoint = (
                    replace_materialized(checkpoint, messages)
                    if checkpoint
                    else materialize(messages)
                )
            owners = src_side.gather(messages)
        node_values = inline(arrays_zip(col("nodes")["key"], "values"))
        result = owners.select(node_values).toDF(src_col, "value")
        return (
            replace_materialized(checkpoint, result)
            if checkpoint
            else materialize(result)
        )


class _Side:
    """Routing tables for one side of the bipartite graph, cached for the duration of a `with` block.

    Each `owner` partition is one row, with its `nodes`, their `values` and its `routes` to blocks.
    """

    def __init__(
        self,
        edges: DataFrame,
        key: str,
        other_key: str,
        rule: UpdateRule,
        num_partitions: int,
    ) -> None:
        self._weight = rule.weight
        self._parts = num_partitions
        edges = edges.withColumn("owner", _hash_partition_id(num_partitions, key))
        self._blocks = (
            self._by(edges.drop("term"), "block")
            .withColumn(
                "place",
                _index_in_partition(
                    "block", _hash_partition_id(num_partitions, other_key), other_key
                ),
            )
            .groupBy("block", "owner", key)
            .agg(_collect_sorted("place").alias("places"))
            .groupBy("block", "owner")
            .agg(_collect_sorted(struct(key, "places"))["places"].alias("sources"))
            .groupBy("block")
            .agg(collect_list(struct("owner", "sources")).alias("routes"))
            .sortWithinPartitions("block")
        )
        # Each (node, block) pair needs two indices: the node reads one element of its owner's
        # inbox, and the block reads one element of that owner's values.
        null = lit(None)
        node = struct("key", "places", "constant", "divisor")
        index_entries = array(
            struct("key", null.alias("block"), col("in_inbox").alias("place")),
            struct(null.alias("key"), "block", col("in_values").alias("place")),
        )
        is_node = col("block").isNull()
        route = struct("block", "places")
        self._owners = (
            self._by(edges.drop(other_key), "owner")
            .groupBy("owner", "block", col(key).alias("key"))
            .agg(count("*").alias("edges"), F.sum("term").alias("term"))
            .withColumn("in_inbox", _index_in_partition("owner", "block", "key"))
            .withColumn("in_values", _index_in_partition("owner", "key"))
            .select("owner", "edges", "term", inline(index_entries))
            .groupBy("owner", "key", "block")
            .agg(
                _collect_sorted("place").alias("places"),
                (F.sum("term") + rule.base).alias("constant"),
                (F.sum("edges") + rule.prior).alias("divisor"),
            )
            .groupBy("owner")
            .agg(
                _collect_sorted(when(is_node, node)).alias("nodes"),
                collect_list(when(~is_node, route)).alias("routes"),
            )
            .sortWithinPartitions("owner")
        )
        # Build these expressions once, since every subexpression costs a call into the JVM.
        self._to_blocks = inline(transform("routes", _build_block_message))
        self._to_owners = inline(transform("routes", _build_owner_message))
        self._new_values = transform(
            "nodes", lambda node: self._value(node, _sum_received_at(node["places"]))
        )

    def __enter__(self) -> "_Side":
        self._blocks.persist()
        self._owners.persist()
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()
        self._owners.unpersist()

    def starting_values(self, initial_sum: float) -> DataFrame:
        """Return the owner rows with `values` computed as if every node had received `initial_sum`."""
        values = transform("nodes", lambda node: self._value(node, lit(initial_sum)))
        return self._owners.withColumn("values", values)

    def send(self, owners: DataFrame) -> DataFrame:
        """Build the messages from each `owner` to each `block`, with node values in `numbers`."""
        return owners.select("owner", self._to_blocks)

    def gather(self, messages: DataFrame) -> DataFrame:
        """Aggregate messages from the other side and return the owner rows with updated `values`."""
        partial_sums = self._deliver(messages, "owner", self._blocks, "block").select(
            "block", self._to_owners
        )
        owners = self._deliver(partial_sums, "block", self._owners, "owner")
        return owners.withColumn("values", self._new_values)

    def _value(self, node: Column, neighbour_sum: Column) -> Column:
        return (node["constant"] + self._weight * neighbour_sum) / node["divisor"]

    def _deliver(
        self,
        messages: DataFrame,
        sender_col: str,
        routing_table: DataFrame,
        receiver_col: str,
    ) -> DataFrame:
        """Join each receiver's routing row to its `received` values, concatenated in sender order."""
        received = flatten(
            _collect_sorted(struct(sender_col, "numbers"))["numbers"]
        ).alias("received")
        inboxes = self._by(messages, receiver_col).groupBy(receiver_col).agg(received)
        return routing_table.join(inboxes.hint("merge"), receiver_col)

    def _by(self, df: DataFrame, partition_col: str) -> DataFrame:
        return df.repartitionById(self._parts, partition_col)


def _build_block_message(route: Column) -> Column:
    node_values = transform(route["places"], lambda index: col("values")[index])
    return struct(route["block"].alias("block"), node_values.alias("numbers"))


def _build_owner_message(route: Column) -> Column:
    partial_sums = transform(route["sources"], _sum_received_at)
    return struct(route["owner"].alias("owner"), partial_sums.alias("numbers"))


def _find_hot_nodes(edges: DataFrame, key: str) -> HotKeys:
    """Find nodes whose edges would fill over half a block. There are at most two per block."""
    hot_nodes = edges.groupBy(key).count().filter(col("count") > EDGES_PER_BLOCK / 2)
    return HotKeys(
        (key,),
        {key_hash: 1 for [key_hash] in hot_nodes.select(xxhash64(key)).collect()},
    )


def _hash_partition_id(num_partitions: int, *keys: Column | str) -> Column:
    return pmod(xxhash64(*keys), lit(num_partitions)).cast("int")


def _index_in_partition(partition_col: str, *order_by: Column | str) -> Column:
    return dense_rank().over(Window.partitionBy(partition_col).orderBy(*order_by)) - 1


def _collect_sorted(value: Column | str) -> Column:
    return sort_array(collect_list(value))


def _sum_received_at(places: Column) -> Column:
    return aggregate(places, lit(0.0), lambda acc, index: acc + col("received")[index])

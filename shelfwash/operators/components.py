"""Connected components of members linked by shared group membership."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, xxhash64

from shelfwash.operators.joins import salted_join
from shelfwash.workspace import materialize, replace_materialized


def with_components(
    members: DataFrame, edges: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    """Add each member's `component` ID and materialize. An isolated member uses its own ID."""
    labeled = members.join(
        connected_components(edges, member_col, group_col), member_col, "left"
    )
    return materialize(
        labeled.withColumn("component", coalesce("component", member_col))
    )


def connected_components(
    edges: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    """Label each member that shares a group with a `component` ID, the ID of one of its members.

    Isolated members are omitted. `edges` is read more than once, so materialize it first.

    Each iteration contracts the graph by merging every member into a representative up to two
    groups away. Representatives are chosen by hash, so a chain shrinks by a steady factor
    regardless of ID order, and the number of iterations is logarithmic in its length. A group of
    any size produces one row per member, never one per pair.
    """
    graph = edges.select(col(member_col).alias("member"), col(group_col).alias("group"))
    star_edges = materialize(_build_star_edges(graph))
    parent_maps = []
    while not star_edges.isEmpty():
        parents = materialize(
            star_edges.groupBy("member").agg(_min_by_hash("hub").alias("parent"))
        )
        parent_maps.append(parents)
        contracted = (
            salted_join(star_edges, parents, "member")
            .select("parent", "hub")
            .distinct()
        )
        graph = replace_materialized(star_edges, contracted.toDF("member", "group"))
        star_edges = replace_materialized(graph, _build_star_edges(graph))

    components = parent_maps.pop() if parent_maps else star_edges
    for parents in reversed(parent_maps):
        components = salted_join(
            parents, components.toDF("parent", "root"), "parent", "left"
        )
        components = components.select("member", coalesce("root", "parent"))
    return components.toDF(member_col, "component")


def _build_star_edges(graph: DataFrame) -> DataFrame:
    """Convert each multi-member group to edges from its members to one representative `hub`."""
    hubs = (
        graph.groupBy("group")
        .agg(
            _min_by_hash("member").alias("hub"),
            (F.min("member") < F.max("member")).alias("shared"),
        )
        .filter("shared")
    )
    return salted_join(graph, hubs, "group").select("member", "hub").distinct()


def _min_by_hash(column: str) -> Column:
    return min_by(column, xxhash64(column))

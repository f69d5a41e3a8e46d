"""The k-core of a bipartite graph, computed by iterative peeling.

Only node degrees are kept between iterations, in rows where one of the two key columns is set.
Each iteration removes nodes below the minimum degree and decrements their neighbours' degrees. The
removed nodes soon become few enough to broadcast, after which edges are scanned but not shuffled.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, lit, struct, when

from shelfwash.operators.components import with_components
from shelfwash.operators.joins import fits_broadcast, salted_join, with_group_totals
from shelfwash.operators.skew import HotKeys
from shelfwash.workspace import materialize, replace_materialized

SIDES = ("left", "right")
PASSES_PER_SHORTCUT = 12


def compute_k_core(
    edges: DataFrame, left_col: str, right_col: str, min_degree: int
) -> DataFrame:
    """Return the edges of the k-core for k = `min_degree`, with the degrees of both endpoints.

    `edges` must be distinct and contain no nulls. It is read many times, so materialize it first.
    """
    peeler = _CorePeeler(edges.select(left_col, right_col).toDF(*SIDES), min_degree)
    degrees = materialize(peeler.degrees())
    for iteration in count(1):
        if degrees.filter(col("degree") < min_degree).isEmpty():
            break
        if iteration % PASSES_PER_SHORTCUT == 0:
            degrees = replace_materialized(degrees, peeler.weaken_chains(degrees))
        degrees = replace_materialized(degrees, peeler.remove_weak(degrees))
    return peeler.links_among(degrees).toDF(
        left_col, right_col, "left_links", "right_links"
    )


class _CorePeeler:
    def __init__(self, edges: DataFrame, min_degree: int) -> None:
        self._links, self._min_links = edges, min_degree
        self._hot = {side: HotKeys.find(edges, side) for side in SIDES}

    def degrees(self) -> DataFrame:
        by_node = self._links.groupingSets([[side] for side in SIDES], *SIDES)
        return by_node.agg(F.count("*").alias("degree"))

    def links_among(self, degrees: DataFrame) -> DataFrame:
        """Return the subgraph induced by the nodes in `degrees`, with both endpoints' degrees."""
        edges = self._links
        for side in SIDES:
            endpoints = degrees.select(
                side, col("degree").alias(f"{side}_links")
            ).dropna()
            edges = salted_join(edges, endpoints, self._hot[side])
        return edges.select(*SIDES, "left_links", "right_links")

    def remove_weak(self, degrees: DataFrame) -> DataFrame:
        """Remove nodes below the minimum degree and decrement their neighbours' degrees.

        Previously removed nodes sum to a negative degree and are filtered out.
        """
        is_below_min = col("degree") < self._min_links
        removed_nodes = degrees.filter(is_below_min)
        deltas = degrees.filter(~is_below_min)
        can_broadcast = fits_broadcast(removed_nodes)
        for side, other_side in (SIDES, SIDES[::-1]):
            endpoints = removed_nodes.select(side).dropna()
            if can_broadcast:
                removed_edges = self._links.join(broadcast(endpoints), side, "semi")
            else:
                removed_edges = salted_join(
                    self._links, endpoints, self._hot[side], "semi"
                )
            decrements = removed_edges.select(other_side, lit(-1).alias("degree"))
            deltas = deltas.unionByName(decrements, allowMissingColumns=True)
        new_degrees = deltas.groupBy(*SIDES).agg(F.sum("degree").alias("degree"))
        return new_degrees.filter(col("degree") > 0)

    def weaken_chains(self, degrees: DataFrame) -> DataFrame:
        """Mark whole chains for removal that would otherwise be peeled one node per iteration.

        A node at or below the minimum degree cannot stay in the core if any neighbour is removed.
        Each connected component of such nodes, however long, is therefore assigned its lowest degree.
        """
        is_above_min = col("degree") > self._min_links
        at_risk_nodes = degrees.filter(~is_above_min).withColumn("node", struct(*SIDES))
        endpoints = (
            struct(
                *(when(lit(side == node_side), col(side)).alias(side) for side in SIDES)
            )
            for node_side in SIDES
        )
        incidence = self.links_among(at_risk_nodes).select(
            struct(*SIDES).alias("link"), explode(array(*endpoints)).alias("node")
        )
        components = with_components(
            at_risk_nodes, materialize(incidence), "node", "link"
        )
        min_degrees = with_group_totals(
            components, "component", weakest=F.min("degree")
        )
        return degrees.filter(is_above_min).union(min_degrees.select(*SIDES, "weakest"))

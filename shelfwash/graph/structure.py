"""Structural analysis of the reader-book graph. Materialize `edges`, as it is read repeatedly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfwash.graph.links import book_audiences
from shelfwash.operators.components import with_components
from shelfwash.operators.dense_core import compute_k_core
from shelfwash.operators.joins import with_group_totals
from shelfwash.operators.propagation import UpdateRule, propagate


def reader_components(edges: DataFrame) -> DataFrame:
    """Return each reader's connected component, labelled by its minimum user id, and its size."""
    # Assign each book to one of its readers so that it is counted once, in the correct component.
    book_assignments = edges.groupBy("isbn").agg(F.min("user_id").alias("user_id"))
    readers = (
        book_assignments.unionByName(edges.select("user_id"), allowMissingColumns=True)
        .groupBy("user_id")
        .agg(count("isbn").alias("credited_books"))
    )
    return with_group_totals(
        with_components(readers, edges, "user_id", "isbn"),
        "component",
        component_id=F.min("user_id"),
        component_readers=count("*"),
        component_books=F.sum("credited_books"),
    ).drop("component", "credited_books")


def rating_k_core(edges: DataFrame, min_degree: int = 5) -> DataFrame:
    """Return the edges of the k-core, in which every reader and book has degree >= `min_degree`."""
    core_edges = compute_k_core(edges, "user_id", "isbn", min_degree)
    return core_edges.toDF("user_id", "isbn", "reader_links", "book_links")


def book_pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each book's PageRank over an even number of iterations, with an initial rank of 1.

    The graph is bipartite, so book ranks depend only on the previous iteration's reader ranks,
    and vice versa. Each iteration therefore updates only one side, which halves the work. The
    propagated value is a node's rank divided by its degree.
    """
    if iterations % 2:
        raise ValueError("The number of iterations must be even")
    update_rule = UpdateRule(weight=damping, base=1 - damping)
    book_degrees = book_audiences(edges)
    contributions = propagate(
        edges, "isbn", "user_id", update_rule, start=1.0, trips=iterations // 2
    )
    centrality = (col("value") * col("readers")).alias("centrality")
    return book_degrees.join(contributions, "isbn").select(
        "isbn", "readers", centrality
    )

"""Test the graph algorithms against brute-force implementations in plain Python."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from shelfwash.graph import structure
from shelfwash.operators import propagation, set_similarity
from shelfwash.operators.components import connected_components
from shelfwash.operators.set_similarity import find_similar_sets
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    settings,
    sum_shuffle_metric,
)

EDGE_SCHEMA = "reader long, book long"


def generate_random_edges(seed: int) -> list[tuple]:
    """Generate degree-skewed edges, with one very popular book and one reader of every book."""
    rng = Random(seed)
    sizes = {reader: rng.choice([1, 2, 5, 6, 9, 14, 25]) for reader in range(1, 60)}
    edges = {
        (reader, int(40 ** rng.random()))
        for reader in sizes
        for _ in range(sizes[reader])
    }
    return sorted(edges | {(0, book) for book in range(1, 45)})


def group_books_by_reader(edges) -> dict:
    grouped = defaultdict(set)
    for reader, book in edges:
        grouped[reader].add(book)
    return dict(sorted(grouped.items()))


def group_readers_by_book(edges) -> dict:
    return group_books_by_reader((book, reader) for reader, book in edges)


def brute_force_itemsets(edges, min_support: int) -> list[tuple]:
    readers_by_book = group_readers_by_book(edges)
    itemsets = []
    level = [([book], readers) for book, readers in readers_by_book.items()]
    while level:
        level = [
            ([*books, book], shared)
            for books, readers in level
            for book in readers_by_book
            if book > books[-1]
            and len(shared := readers & readers_by_book[book]) >= min_support
        ]
        itemsets += [(books, len(readers)) for books, readers in level]
    return itemsets


def brute_force_k_core(edges, min_degree: int) -> list[tuple]:
    while True:
        reader_degrees, book_degrees = Counter(edge[0] for edge in edges), Counter(
            edge[1] for edge in edges
        )
        remaining_edges = [
            (r, b)
            for r, b in edges
            if min(reader_degrees[r], book_degrees[b]) >= min_degree
        ]
        if len(remaining_edges) == len(edges):
            return [
                (reader, book, reader_degrees[reader], book_degrees[book])
                for reader, book in edges
            ]
        edges = remaining_edges


def brute_force_pairs(edges, min_shared: int) -> list[tuple]:
    return [
        (a, b, len(readers_a & readers_b), len(readers_a), len(readers_b))
        for (a, readers_a), (b, readers_b) in combinations(
            group_readers_by_book(edges).items(), 2
        )
        if len(readers_a & readers_b) >= min_shared
    ]


def test_similar_sets_avoids_pair_explosion_on_hot_book(spark):
    """A book shared by all readers implies over a billion pairs, but only identical sets match."""
    num_readers = 50_000
    edges = [
        (reader, reader // 2 * 4 + offset)
        for reader in range(num_readers)
        for offset in range(4)
    ]
    edges += [(reader, -1) for reader in range(num_readers)]
    pairs_df = find_similar_sets(
        create_df(spark, edges, EDGE_SCHEMA), "reader", "book", Fraction(1, 3), 5
    )
    assert_same_rows(
        pairs_df, [(reader, reader + 1, 5, 1.0) for reader in range(0, num_readers, 2)]
    )


def test_similar_sets_shuffles_book_key_once_per_edge(spark, monkeypatch):
    shuffle_bytes = []
    original_materialize = set_similarity.materialize

    def materialize_spy(df):
        shuffle_bytes.append(sum_shuffle_metric(df, "dataSize"))
        return original_materialize(df)

    monkeypatch.setattr(set_similarity, "materialize", materialize_spy)
    book_keys = [f"{book:01000}" for book in range(100)]
    edges = [
        (reader, book_keys[reader // 10 * 5 + offset])
        for reader in range(200)
        for offset in range(5)
    ]
    edges_df = create_df(spark, edges, "reader long, book string")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs_df = materialize_spy(
            find_similar_sets(edges_df, "reader", "book", Fraction(1, 3), 5)
        )
    assert pairs_df.count() == 20 * 45
    assert sum(shuffle_bytes) < 2 * sum(len(book_key) for _, book_key in edges)


def test_connected_components_handles_long_chains(spark):
    chains = [range(0, 2_000), range(3_000, 3_050)]
    edges = [
        (reader, reader + offset)
        for chain in chains
        for reader in chain
        for offset in (0, 1)
    ]
    labels_df = connected_components(
        create_df(spark, [*edges, (-1, -1)], EDGE_SCHEMA), "reader", "book"
    )
    assert sorted(group_readers_by_book(collect_rows(labels_df)).values(), key=min) == [
        set(c) for c in chains
    ]


def test_pagerank_avoids_per_edge_shuffle_and_splits_high_degree_reader(
    spark, monkeypatch
):
    shuffle_records = []
    original_materialize = propagation.materialize

    def materialize_spy(df):
        shuffle_records.append(sum_shuffle_metric(df))
        return original_materialize(df)

    monkeypatch.setattr(propagation, "materialize", materialize_spy)
    monkeypatch.setattr(propagation, "EDGES_PER_BLOCK", 1_000)
    edges = [
        (-1 - (book + offset) % 700, book)
        for book in range(1_000)
        for offset in (0, 7, 90)
    ]
    edges += [(-1_000, book) for book in range(1_000)]
    adjacency = group_readers_by_book(edges) | group_books_by_reader(edges)
    ranks = dict.fromkeys(adjacency, 1.0)
    for _ in range(2):
        ranks = {
            node: 0.15
            + 0.85
            * sum(ranks[neighbor] / len(adjacency[neighbor]) for neighbor in neighbors)
            for node, neighbors in adjacency.items()
        }

    result_df = structure.book_pagerank(
        create_df(spark, edges, "user_id long, isbn long"), iterations=2
    )
    assert_same_rows(result_df, [(book, 4, ranks[book]) for book in range(1_000)])
    assert 0 < sum(shuffle_records) < 100

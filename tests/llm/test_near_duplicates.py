import random
from itertools import combinations

import numpy as np
import pytest

from shelfwash.llm import queries
from shelfwash.llm.minhash import MinHashScheme
from shelfwash.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from shelfwash.statements import load_statement
from tests.llm.texts import EDGE_CASE_DOCUMENTS, documents
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_dataset_dir,
    connect_duckdb,
)


def brute_force_clusters(texts: list[str], width: int) -> list[tuple]:
    def get_shingles(text: str) -> set:
        tokens = text.encode().lower().split()
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        return {tuple(tokens[start : start + width]) for start in starts}

    shingle_sets, component = list(map(get_shingles, texts)), list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            low, high = sorted([component[i], component[j]])
            component = [low if label == high else label for label in component]
    return [
        (n, len(shingle_sets[n]), label, n == label)
        for n, label in enumerate(component)
    ]


def apply_edits(original: list[str], num_edits: int, seed: int) -> str:
    words_by_position = dict(enumerate(original))
    positions = random.Random(seed).sample(range(len(original)), num_edits)
    return " ".join(
        (words_by_position | {pos: f"new{seed}x{pos}" for pos in positions}).values()
    )


def test_signatures_within_hamming_radius_share_a_masked_chunk():
    scheme = MinHashScheme()
    rng = np.random.default_rng(0)
    shifts = scheme.bits * np.arange(scheme.symbols)
    for distance in (scheme.radius, scheme.radius + 1):
        symbols = rng.integers(0, 1 << scheme.bits, (scheme.chunks, scheme.symbols))
        perturbed = symbols.copy()
        for error in range(distance):
            perturbed[error % scheme.chunks, error // scheme.chunks] ^= (
                1 << error % scheme.bits
            )
        pair = np.stack(
            [(symbols << shifts).sum(axis=1), (perturbed << shifts).sum(axis=1)]
        )
        shares_chunk = any(
            (pair[0] & mask == pair[1] & mask).any() for mask in scheme.error_masks
        )
        assert (
            shares_chunk
            == scheme.are_close(pair, pair)[0, 1]
            == (distance == scheme.radius)
        )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        [*EDGE_CASE_DOCUMENTS, (2**62 + 1, EDGE_CASE_DOCUMENTS[-1][1] + " and more")],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(doc_id, "mine") for doc_id in (1, 2, 3, 4, 5, 6, -8, None, 2**62)]
    assert_same_rows(deduplicated_df.select("doc_id", "kept"), expected)


def test_empty_input_produces_no_clusters(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0


def test_rejects_chunk_width_that_overflows_an_integer():
    with pytest.raises(ValueError):
        MinHashScheme(symbols=8, bits=8)


def test_query_matches_reference_sql(spark):
    data_dir = get_dataset_dir("sf0.01")
    result_df = queries.near_duplicates(spark, data_dir)
    assert_matches_sql(
        result_df, connect_duckdb(data_dir), load_statement("near_duplicate_classes")
    )

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, xxhash64

from shelfwash.llm.imatch import (
    SUBSET_FRACTIONS,
    IdfRange,
    build_lexicon,
    compute_fingerprints,
    fingerprint_similarity,
)
from tests.llm.texts import EDGE_CASE_DOCUMENTS, documents, words
from tests.support import create_df, collect_rows

TEXTS = [["the", *words(120, seed, vocabulary=3_000)] for seed in range(200)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, [(0, " ".join(text)) for text in TEXTS]))


def test_lexicon_matches_idf_range_and_subset_fractions(spark, lexicon):
    doc_freqs = Counter(term for text in TEXTS for term in set(text))
    expected = [
        (t,)
        for t, n in doc_freqs.items()
        if n > 1 and math.log(200 / n) >= IdfRange().lowest
    ]
    hashes_df = create_df(spark, expected, "term string").select(xxhash64("term"))
    terms, subset_masks = zip(*collect_rows(lexicon))
    assert sorted(terms) == sorted(row[0] for row in collect_rows(hashes_df))
    for subset, fraction in enumerate(SUBSET_FRACTIONS):
        subset_size = sum(mask >> subset & 1 for mask in subset_masks)
        assert subset_size / len(subset_masks) == pytest.approx(fraction, abs=0.03)


def expected_similarity(num_shared: int, num_differing: int) -> float:
    """Return the expected fingerprint similarity of two documents.

    A lexicon subset matches if it contains at least one shared term and no differing terms.
    """
    miss_probs = [1 - fraction for fraction in SUBSET_FRACTIONS]
    expected_matches = sum(p**num_differing * (1 - p**num_shared) for p in miss_probs)
    return expected_matches / sum(
        1 - p ** (num_shared + num_differing) for p in miss_probs
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []])
def test_fingerprints_edge_case_documents(spark, rows):
    docs_df = documents(spark, rows)
    fingerprints_df = compute_fingerprints(docs_df, build_lexicon(docs_df), ["doc_id"])
    actual = collect_rows(
        fingerprints_df.withColumn(
            "own", fingerprint_similarity(col("fingerprint"), col("fingerprint"))
        )
    )
    assert Counter(row[0] for row in actual) == Counter(dict(rows).keys())
    assert all(self_similarity == 1 for _, _, self_similarity in actual)
    fingerprint_groups = {
        frozenset(row[0] for row in actual if row[1] == other[1]) for other in actual
    }
    assert not rows or {ids for ids in fingerprint_groups if len(ids) > 1} == {
        frozenset({1, 2, 3}),
        frozenset({6, 7}),
    }

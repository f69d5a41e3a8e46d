import random
import re

import numpy as np
import pytest

from shelfwash.llm import queries
from shelfwash.llm.decontamination import drop_contaminated, with_contamination
from shelfwash.llm.tiling import greedy_string_tiling
from tests.llm.texts import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_same_rows, connect_duckdb, create_df

ITEM_SCHEMA = "item_id long, text string"


def reference_tiles(pattern: list, text: list, shortest: int) -> list[tuple]:
    def match_length(pattern_start: int, text_start: int) -> int:
        pairs = [*zip(pattern[pattern_start:], text[text_start:]), (0, 1)]
        return next(
            length for length, (left, right) in enumerate(pairs) if left != right
        )

    start_pairs = [(i, j) for i in range(len(pattern)) for j in range(len(text))]
    pattern_start, text_start = max(
        start_pairs, key=lambda pair: match_length(*pair), default=(0, 0)
    )
    if (length := match_length(pattern_start, text_start)) < shortest:
        return []
    pattern = [
        *pattern[:pattern_start],
        *["laid"] * length,
        *pattern[pattern_start + length :],
    ]
    text = [*text[:text_start], *["used"] * length, *text[text_start + length :]]
    return [
        (pattern_start, text_start, length),
        *reference_tiles(pattern, text, shortest),
    ]


def test_running_karp_rabin_matches_naive_greedy_tiling():
    rng = random.Random(0)
    for _ in range(150):
        alphabet = range(1, rng.randint(2, 4))
        min_length = rng.randint(1, 5)
        pattern = rng.choices(alphabet, k=rng.randrange(30))
        text = pattern[rng.randrange(30) :] + rng.choices(alphabet, k=rng.randrange(20))
        actual = greedy_string_tiling(
            np.array(pattern, np.uint64), np.array(text, np.uint64), min_length
        )
        assert actual == reference_tiles(pattern, text, min_length)


def test_detects_contamination_for_short_questions_and_unspaced_scripts(spark):
    """The questions and documents are synthetic."""
    items = [
        (1, "Who is the president of the United States?"),
        (2, "小明有三个苹果，吃了一个还剩几个？"),
    ]
    cases = [
        ("A short history of the United States.", None),
        ("Who is the president of the chess club?", None),
        ("Quiz: who is the president of the united states", 1),
        ("今天的作业是小明有三个苹果吃了一个还剩几个请回答", 2),
        ("吃了一个还剩几个？原来小明有三个苹果。", 2),
        ("桌上有三个苹果。", None),
    ]
    docs_df = documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    assert_same_rows(
        with_contamination(docs_df, create_df(spark, items, ITEM_SCHEMA)).select(
            "text", "item_id"
        ),
        cases,
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [(EDGE_CASE_DOCUMENTS[:-1], []), ([], [(1, generate_text(9, 1))])],
)
def test_drops_no_rows_when_either_input_is_empty(spark, rows, items):
    docs_df = documents(spark, rows)
    assert_same_rows(
        drop_contaminated(docs_df, create_df(spark, items, ITEM_SCHEMA)),
        docs_df.collect(),
    )


def test_query_flags_only_documents_containing_a_benchmark_item(spark, given_data):
    def read_normalized_texts(table_name: str) -> dict[int, str]:
        rows = (
            connect_duckdb(given_data)
            .sql(f"SELECT #1, text FROM {table_name}")
            .fetchall()
        )
        return {key: " ".join(re.findall(r"\w+", text.lower())) for key, text in rows}

    items = read_normalized_texts("benchmark").values()
    expected = [
        (n, any(item in text for item in items))
        for n, text in read_normalized_texts("documents").items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    actual_df = queries.benchmark_leaks(spark, given_data).select(
        "doc_id", "contaminated"
    )
    assert_same_rows(actual_df, expected)

"""License detection tests on synthetic license notices."""

import random
import re

import pytest

from shelfwash.llm import queries
from shelfwash.llm.licenses import (
    BASE_PHRASES,
    BASE_PRIORITY,
    Rule,
    standard_rules,
    with_licenses,
)
from shelfwash.statements import load_statement
from tests.llm.texts import EDGE_CASE_DOCUMENTS, documents
from tests.support import (
    assert_matches_sql,
    get_dataset_dir,
    connect_duckdb,
    get_physical_plan,
)

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "GNU Lesser General\nPublic License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "the GNU General Public License, version 3": ["gpl-3.0"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Copyright (c) 2019 Acme. All rights reserved.": ["copyright", "reserved"],
    "Tous droits réservés.": ["reserved"],
    "Unauthorized copying of this file, via any medium, is prohibited": ["proprietary"],
    "either the ISC license or GPLv2": ["isc", "gpl-2.0"],
    "Er kam mit dem Apache. General public licenses, écc by, Kick the beer.": [],
}


def reference_detections(text: str) -> list[tuple]:
    """Apply every rule without the keyword prefilter and resolve overlapping matches pairwise."""
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
    normalized = b" ".join(words).decode()
    rules = [
        Rule(label, BASE_PRIORITY, "", phrase) for phrase, label in BASE_PHRASES.items()
    ]
    matches = []
    for rank, rule in enumerate([*rules, *standard_rules()]):
        for regex_match in re.finditer(
            rf"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized
        ):
            start = normalized.count(" ", 0, regex_match.start())
            matches.append(
                (set(range(start, start + regex_match[0].count(" ") + 1)), rank, rule)
            )

    def is_unsuppressed(span: set, rank: int, rule: Rule) -> bool:
        return not any(
            (other_span & span and other_rule.priority > rule.priority)
            or (
                other_rule.priority == rule.priority
                and (other_span > span or other_span == span and other_rank < rank)
            )
            for other_span, other_rank, other_rule in matches
        )

    unsuppressed = (match for match in matches if is_unsuppressed(*match))
    return sorted(
        (min(span), max(span) + 1, rule.label, rule.priority)
        for span, _, rule in unsuppressed
    )


def test_rule_keyword_is_a_required_whole_word_in_its_pattern():
    assert len(standard_rules()) > 200
    for rule in standard_rules():
        required_part = re.sub(r"\(\?: [^()]*\)\??(?= |$)", "", rule.pattern)
        required_part = re.sub(r"\(\?:[^()]* \)(\?|\{.*?\}\??)?", "", required_part)
        while "(" in required_part:
            required_part = re.sub(r"\([^()]*\)", "#", required_part)
        assert rule.keyword in required_part.split() and "|" not in required_part, rule


def test_most_specific_detection_takes_precedence(spark):
    scanned = with_licenses(documents(spark, [(0, text) for text in NOTICES])).collect()
    assert {
        row.text: [detection.label for detection in row.detections] for row in scanned
    } == NOTICES
    [affero] = (row for row in scanned if "Affero" in row.text)
    assert (affero.labels, affero.score) == (["agpl", "gpl"], 0.7)


def test_keyword_prefilter_and_local_suppression_match_brute_force(spark):
    rng = random.Random(0)
    license_terms = "gnu lesser under the mit license cc by nc version 2 0 3 bsd clause"
    fragments = [*NOTICES, *license_terms.split()]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(150)]
    for row in with_licenses(documents(spark, [(0, text) for text in texts])).collect():
        assert sorted(map(tuple, row.detections)) == reference_detections(row.text)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []])
def test_detects_no_licenses_in_edge_case_documents(spark, rows):
    scanned_df = with_licenses(documents(spark, rows)).select(
        "doc_id", "labels", "score", "row"
    )
    assert scanned_df.collect() == [(doc_id, [], 0, "mine") for doc_id, _ in rows]


def test_detects_every_notice_in_a_long_document(spark):
    row = with_licenses(documents(spark, [(1, "CC BY-SA " * 30_000)])).first()
    assert (row.n_words, len(row.base_matches), len(row.detections)) == (
        90_000,
        30_000,
        30_000,
    )


def test_query_matches_reference_sql_without_shuffles_or_python_udfs(spark):
    data_dir = get_dataset_dir("sf0.01")
    result_df = queries.license_scan(spark, data_dir)
    base_df = result_df.drop("labels", "score")
    assert_matches_sql(
        base_df, connect_duckdb(data_dir), load_statement("base_phrase_places")
    )
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))

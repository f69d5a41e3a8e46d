"""Detect licence statements with ordered signature rules.

Texts are tokenized into words, so matching ignores punctuation, line breaks and ASCII case. A rule
runs only if the text contains its keyword, so most texts skip every rule. When detections overlap,
the more specific one takes precedence: "lesser general public license" is not also detected as GPL.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_union,
    col,
    concat,
    exists,
    flatten,
    greatest,
    inline,
    lit,
    lower,
    map_keys,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    trim,
    when,
    zeroifnull,
)

from shelfwash.llm.corpus import text_or_empty
from shelfwash.llm.expressions import constant, let, unwrap_row, wrap_row

# Labels for the phrases that are always reported, even when another match suppresses them.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
BASE_PRIORITY = 50

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_RULES_TYPE = "array<struct<rank: int, label: string, priority: int, is_base: boolean, regex: string>>"


@dataclass(frozen=True)
class Rule:
    """A regex over lower-case words and single spaces, with a keyword that every match contains."""

    label: str
    priority: int
    keyword: str
    pattern: str

    @classmethod
    def parse(cls, line: str) -> "Rule":
        """Parse a `label priority pattern` line. The upper-case word in the pattern is the keyword."""
        label, priority, pattern = line.split(maxsplit=2)
        [keyword] = re.findall(r"(?<!\\)[A-Z][A-Z0-9]+", pattern)
        return cls(
            label,
            int(priority),
            keyword.lower(),
            pattern.replace(keyword, keyword.lower()),
        )


@cache
def standard_rules() -> tuple[Rule, ...]:
    """Load the rules from `license_rules.txt`, in file order."""
    lines = (
        files(__package__).joinpath("license_rules.txt").read_text("utf-8").splitlines()
    )
    return tuple(
        Rule.parse(line) for line in lines if line and not line.startswith("#")
    )


def with_licenses(
    documents: DataFrame,
    rules: Sequence[Rule] | None = None,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Add or replace the `n_words`, `base_matches`, `detections`, `labels` and `score` columns.

    Matches and detections have a `label`, a `priority` and a zero-based word range from `start` to
    `end` (exclusive). `base_matches` lists every occurrence of a base phrase. `detections` lists
    the matches left after overlap resolution. A match is suppressed by an overlapping match of
    higher priority, or by one of equal priority that either strictly contains it or has the same
    span and an earlier rule. `labels` is the union of the labels in both columns, and `score` is
    the highest priority divided by 100.

    Texts are scanned in full. A null or empty text has no words, no labels and a score of 0. Rows
    are scanned independently, so ids are ignored, duplicates are preserved and there is no shuffle.
    """
    base_rules = [
        Rule(label, BASE_PRIORITY, max(phrase.split(), key=len), phrase)
        for phrase, label in base_phrases.items()
    ]
    rules_by_keyword = defaultdict(list)
    for rank, rule in enumerate(
        [*base_rules, *(standard_rules() if rules is None else rules)]
    ):
        # Java's case-insensitive matching is ASCII-only. Each word is prefixed with its index.
        regex = "(?i)" + f" (?:{rule.pattern})".replace(" ", r" \d+:") + r"(?!\S)"
        metadata = {
            "label": rule.label,
            "priority": rule.priority,
            "is_base": rank < len(base_rules),
        }
        rules_by_keyword[rule.keyword].append(
            {"rank": rank, **metadata, "regex": regex}
        )
    rule_map = constant(rules_by_keyword, f"map<string, {_RULES_TYPE}>")

    def scan(words: Column) -> Column:
        keywords = array_intersect(words, map_keys(rule_map))
        candidate_rules = flatten(
            transform(keywords, lambda keyword: rule_map[keyword])
        )
        return let(
            let(candidate_rules, _find_matches),
            lambda matches: struct(
                size(words).cast("long").alias("n_words"),
                _drop_internal_fields(
                    F.filter(matches, lambda match: match["is_base"])
                ).alias("base_matches"),
                _drop_internal_fields(_resolve_overlaps(matches)).alias("detections"),
            ),
        )

    scan_results = transform(array(_extract_words(lower(text_or_empty()))), scan)
    labels = array_union(col("base_matches")["label"], col("detections")["label"])
    score = zeroifnull(array_max(col("detections")["priority"])) / 100
    scanned = documents.select(wrap_row(), inline(scan_results))
    scanned = scanned.withColumns({"labels": sort_array(labels), "score": score})
    return unwrap_row(
        scanned, "n_words", "base_matches", "detections", "labels", "score"
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _find_matches(rules: Column) -> Column:
    """Return all rule matches, sorted by start position.

    Each word is prefixed with its index so that the position can be parsed from the matched text.
    """

    def build_match(rule: Column, matched_text: Column) -> Column:
        start = trim(substring_index(matched_text, ":", 1)).cast("int")
        end = start + regexp_count(matched_text, lit(" "))
        rule_fields = (
            rule[name].alias(name) for name in ("label", "priority", "rank", "is_base")
        )
        return struct(start.alias("start"), end.alias("end"), *rule_fields)

    def search(text: Column) -> Column:
        def apply_rule(rule: Column) -> Column:
            matched_texts = regexp_extract_all(text, rule["regex"], 0)
            return transform(
                matched_texts, lambda matched_text: build_match(rule, matched_text)
            )

        return sort_array(flatten(transform(rules, apply_rule)))

    indexed_words = transform(
        _extract_words(text_or_empty()),
        lambda word, index: concat(lit(" "), index.cast("string"), lit(":"), word),
    )
    return let(when(size(rules) > 0, array_join(indexed_words, "")), search)


def _resolve_overlaps(matches: Column) -> Column:
    # A rule matches at most once per start word, so overlapping matches are at most `radius` apart
    # in the sorted array. Checking only that window keeps the cost linear in the number of matches.
    max_length = array_max(
        transform(matches, lambda match: match["end"] - match["start"])
    )
    radius = max_length * size(array_distinct(matches["rank"]))

    def is_unsuppressed(match: Column, index: Column, radius: Column) -> Column:
        neighbours = F.slice(
            matches, greatest(index - radius, lit(0)) + 1, 2 * radius + 1
        )
        return ~exists(neighbours, lambda other: _suppresses(other, match))

    return let(
        radius,
        lambda r: F.filter(matches, lambda match, i: is_unsuppressed(match, i, r)),
    )


def _suppresses(other: Column, match: Column) -> Column:
    overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
    contains = (other["start"] <= match["start"]) & (match["end"] <= other["end"])
    is_longer = other["end"] - other["start"] > match["end"] - match["start"]
    wins_tie = contains & (is_longer | (other["rank"] < match["rank"]))
    is_tie = other["priority"] == match["priority"]
    return overlaps & ((other["priority"] > match["priority"]) | is_tie & wins_tie)


def _drop_internal_fields(matches: Column) -> Column:
    return transform(matches, lambda match: match.dropFields("rank", "is_base"))

"""Repair mojibake caused by decoding UTF-8 text as Latin-1."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    encode,
    length,
    octet_length,
    try_validate_utf8,
    when,
)

from shelfwash.functions.text import replace_text


class Rule(NamedTuple):
    """A literal, case-sensitive replacement."""

    find: str
    replacement: str


# Mojibake sequences found in titles and their accented replacements, in legacy order.
# In this order `Ã?Â` shadows the next eight rules, and the final catch-all can create new
# matches for earlier ones. It remains the default because existing tables depend on its output.
TITLE_RULES = (
    Rule("í²", "ò"),
    Rule("í¨", "è"),
    Rule("í¡", "à"),
    Rule("Ã?Â©", "é"),
    Rule("Ã?Â", "à"),
    Rule("Ã?Â¨", "è"),
    Rule("Ã?Âª", "ê"),
    Rule("Ã?Â«", "ë"),
    Rule("Ã?Â´", "ô"),
    Rule("Ã?Â®", "î"),
    Rule("Ã?Â¯", "ï"),
    Rule("Ã?Â¹", "ù"),
    Rule("Ã?Â§", "ç"),
    Rule("Ã³", "ó"),
    Rule("Ã±", "ñ"),
    Rule("Ã¡", "á"),
    Rule("Ã©", "é"),
    Rule("Ã", "í"),
)


def sort_rules_by_precedence(rules: Sequence[Rule]) -> tuple[Rule, ...]:
    """Sort rules so that all can match: longest first, with those matching a rule's output last."""

    def sort_key(rule: Rule) -> tuple[bool, int]:
        return any(other.replacement in rule.find for other in rules), -len(rule.find)

    return tuple(sorted(rules, key=sort_key))


CORRECTED_TITLE_RULES = sort_rules_by_precedence(TITLE_RULES)


def fix_mojibake(text: Column, rules: Sequence[Rule] = TITLE_RULES) -> Column:
    """Apply the replacement rules in order, each to the output of the previous one."""
    for rule in rules:
        text = replace_text(text, rule.find, rule.replacement)
    return text


def is_ascii(text: Column) -> Column:
    """Check if the text contains only ASCII (single-byte) characters."""
    return octet_length(text) == length(text)


def redecode(text: Column) -> Column:
    """Encode the text as Latin-1 and decode it as UTF-8. Return null if it is not such mojibake.

    Double encoding turns `Ã` into `Ã?Â` and loses one byte, so that is reversed first.
    """
    single_encoded = replace_text(text, "Ã?Â", "Ã")
    latin_1 = when(~is_ascii(text) & ~text.rlike(r"[^\x00-\xFF]"), single_encoded)
    return try_validate_utf8(encode(latin_1, "ISO-8859-1").cast("string"))


def redecode_if_misread(text: Column) -> Column:
    """Repair the text with `redecode`, falling back to the original value."""
    return coalesce(redecode(text), text)

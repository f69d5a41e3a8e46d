"""String cleaning helpers and predicates. Whitespace and digit matching is ASCII-only."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    octet_length,
    regexp_replace,
    replace,
    trim,
    try_element_at,
    when,
)


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, matching CSV reader behaviour."""
    return when(text != "", text)


def replace_text(text: Column, search: str, replacement: str) -> Column:
    """Replace every occurrence of a literal substring in a single pass."""
    return replace(text, lit(search), lit(replacement))


def count_occurrences(text: Column, search: str) -> Column:
    """Count the non-overlapping occurrences of a literal, as matched by `replace_text`."""
    removed_bytes = octet_length(text) - octet_length(replace_text(text, search, ""))
    return (removed_bytes / len(search.encode())).cast("int")


def delete_characters(text: Column, characters: str) -> Column:
    """Remove all occurrences of the given characters."""
    for character in characters:
        text = replace_text(text, character, "")
    return text


def strip_quotes(text: Column) -> Column:
    """Remove the backslashes and double quotes left by bad CSV escaping."""
    return delete_characters(text, '\\"')


def decode_ampersand(text: Column) -> Column:
    """Decode `&amp;` to `&` in a single pass. Other HTML entities are unchanged."""
    return replace_text(text, "&amp;", "&")


def slash_to_comma(text: Column) -> Column:
    """Replace slashes with commas, so that `a/b` becomes `a, b`."""
    return replace_text(text, "/", ", ")


def collapse_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim the result."""
    return trim(regexp_replace(text, r"\s+", " "))


def element_at_or_null(array: Column, index: int) -> Column:
    """Return the element at a 1-based index (negative from the end), or null if out of bounds."""
    return try_element_at(array, lit(index))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check if the regex matches the whole text, including a final newline. Never returns null."""
    return text.isNotNull() & text.rlike(rf"\A(?:{pattern})\z")


def is_four_digits(text: Column) -> Column:
    """Check if the text is exactly four digits, such as a year. Never returns null."""
    return is_full_match(text, "[0-9]{4}")


def has_digit(text: Column) -> Column:
    """Check if the text contains a digit. Never returns null."""
    return text.isNotNull() & text.rlike("[0-9]")

"""ISBN normalisation, conversion and check digit validation (ISO 2108)."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    least,
    length,
    lit,
    lpad,
    pmod,
    substring,
    when,
)

from shelfwash.functions.text import delete_characters, is_full_match, replace_text

ISBN10_PATTERN = "[0-9]{9}[0-9X]"
ISBN13_PATTERN = "97[89][0-9]{10}"
ISBN10_WEIGHTS = range(10, 0, -1)
ISBN13_WEIGHTS = (1, 3) * 6 + (1,)

# Prefix added when converting an ISBN-10 to ISBN-13.
ISBN13_PREFIX = "978"
ISBN13_PREFIX_SUM = sum(
    int(digit) * weight for digit, weight in zip(ISBN13_PREFIX, ISBN13_WEIGHTS)
)


def normalize_isbn(isbn: Column) -> Column:
    """Remove spaces and hyphens, uppercase the X and restore up to three leading zeros."""
    cleaned = replace_text(delete_characters(isbn, " -"), "x", "X")
    return when(length(cleaned).between(7, 9), lpad(cleaned, 10, "0")).otherwise(
        cleaned
    )


def is_well_formed(isbn: Column) -> Column:
    """Check if a normalised ISBN has ISBN-10 or ISBN-13 format, without verifying the checksum."""
    return is_full_match(isbn, f"{ISBN10_PATTERN}|{ISBN13_PATTERN}")


def to_isbn13(isbn: Column) -> Column:
    """Convert a normalised ISBN to ISBN-13, or return null if it is invalid."""
    is_valid_isbn13 = is_full_match(isbn, ISBN13_PATTERN) & (
        _weighted_sum(isbn, ISBN13_WEIGHTS) % 10 == 0
    )
    is_valid_isbn10 = is_full_match(isbn, ISBN10_PATTERN) & (
        _weighted_sum(isbn, ISBN10_WEIGHTS) % 11 == 0
    )
    check_digit = pmod(
        -ISBN13_PREFIX_SUM - _weighted_sum(isbn, ISBN13_WEIGHTS[3:12]), lit(10)
    )
    converted = concat(
        lit(ISBN13_PREFIX), substring(isbn, 1, 9), check_digit.cast("string")
    )
    return when(is_valid_isbn13, isbn).when(is_valid_isbn10, converted)


def _weighted_sum(isbn: Column, weights: Sequence[int]) -> Column:
    """Return the weighted sum of the ISBN's leading digits, treating X as 10."""
    digits = (
        least(F.ascii(substring(isbn, index + 1, 1)) - ord("0"), lit(10))
        for index in range(len(weights))
    )
    return sum(digit * weight for digit, weight in zip(digits, weights))

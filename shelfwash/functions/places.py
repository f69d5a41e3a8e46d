"""Parse free-text locations of the form `city, region, country`."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    initcap,
    lit,
    lower,
    split,
    trim,
    upper,
    when,
)

from shelfwash.functions.text import delete_characters, has_digit, element_at_or_null

UNKNOWN = "Unknown"

# User-entered values that indicate a missing location.
PLACEHOLDER_TOKENS = ("", "n/a", "none", "null", "unknown")

# Place names that are displayed in uppercase.
ABBREVIATIONS = ("dc", "eu", "la", "ny", "nyc", "sf", "uae", "uk", "usa")


def location_parts(location: Column) -> Column:
    """Split a location on commas and any whitespace after them. Empty parts are kept."""
    return split(location, r",\s*")


def normalize_token(text: Column) -> Column:
    """Normalise a token for matching: remove commas, quotes and backslashes, lowercase and trim."""
    return trim(lower(delete_characters(text, ',"\\')))


def city_token(parts: Column) -> Column:
    """Extract the city: the first part, or the second if the first of 3+ is a street address."""
    first_part = element_at_or_null(parts, 1)
    is_address = (array_size(parts) >= 3) & has_digit(first_part)
    return normalize_token(
        when(is_address, element_at_or_null(parts, 2)).otherwise(first_part)
    )


def region_token(parts: Column) -> Column:
    """Extract the region from the second-to-last part. For `city, country` this is the city."""
    return normalize_token(element_at_or_null(parts, -2))


def country_token(parts: Column) -> Column:
    """Extract the country from the last part."""
    return normalize_token(element_at_or_null(parts, -1))


def is_placeholder(token: Column, noise: Sequence[str] = PLACEHOLDER_TOKENS) -> Column:
    """Check if a normalised token is null or a placeholder. Never returns null."""
    return token.isNull() | token.isin(list(noise))


def display_name(
    token: Column,
    noise: Sequence[str] = PLACEHOLDER_TOKENS,
    abbreviations: Sequence[str] = ABBREVIATIONS,
) -> Column:
    """Title-case a normalised token. Abbreviations are uppercased; placeholders become `Unknown`."""
    formatted = when(token.isin(list(abbreviations)), upper(token)).otherwise(
        initcap(token)
    )
    return coalesce_unknown(when(~is_placeholder(token, noise), formatted))


def coalesce_unknown(label: Column) -> Column:
    """Cast the label to a string and replace null with `Unknown`."""
    return coalesce(label.cast("string"), lit(UNKNOWN))

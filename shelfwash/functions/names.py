"""Normalise personal names for matching regardless of case, punctuation, word order and accents."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    concat_ws,
    greatest,
    left,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    transform,
    translate,
    trim,
    when,
)

from shelfwash.functions.text import (
    collapse_whitespace,
    element_at_or_null,
    strip_quotes,
)

# Translation table from accented Latin letters to their base letters.
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x180))
    if unicodedata.normalize("NFD", letter)[1:]
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)
_COMBINING_ACCENT = r"\p{InCombiningDiacriticalMarks}"


def strip_accents(text: Column) -> Column:
    """Remove Latin accents, both precomposed and combining."""
    return regexp_replace(
        translate(text, _ACCENTED, _UNACCENTED), _COMBINING_ACCENT, ""
    )


def natural_order(name: Column) -> Column:
    """Reorder `Surname, Forenames` as `Forenames Surname`, removing quotes and extra whitespace."""
    reordered = regexp_replace(
        strip_quotes(name), r"(?i)\A([^,]+),(?!\s*[js]r\b)([^,]+)\z", "$2 $1"
    )
    return collapse_whitespace(reordered)


def name_key(name: Column) -> Column:
    """Build a lowercase, unaccented, space-separated match key from a name in natural order."""
    return trim(regexp_replace(strip_accents(lower(name)), r"[\s.,\xA0]+", " "))


def abbreviated_name_variants(key: Column) -> Column:
    """Return alternative match keys that use initials or omit middle names.

    There are at most five variants. Single-word names return null.
    """
    words = split(key, " ")
    first_name = element_at_or_null(words, 1)
    surname = element_at_or_null(words, -1)
    middle_names = F.slice(words, 2, greatest(size(words) - 2, lit(0)))
    middle_initials = transform(middle_names, lambda word: left(word, lit(1)))
    variants = [
        concat_ws(" ", forename, *middle_parts, surname)
        for forename in (first_name, left(first_name, lit(1)))
        for middle_parts in ([middle_names], [middle_initials], [])
    ]
    return when(size(words) > 1, array_except(array(*variants), array(key)))


def surname_first(key: Column) -> Column:
    """Move the surname to the front of a match key, without adding a comma."""
    return regexp_replace(key, r"\A(.*) (\S+)\z", "$2 $1")

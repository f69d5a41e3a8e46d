"""Book catalogue cleaning. All steps are row-level transformations and need no shuffle."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, split, when

from shelfwash.functions import text
from shelfwash.functions.encoding import TITLE_RULES, Rule, fix_mojibake
from shelfwash.functions.numbers import parse_int
from shelfwash.operators.columns import empty_text_to_null

# The delimiter left in the title when bad CSV escaping merges the title and author fields.
SHIFTED_ROW_MARKER = '";'

# Maps each target column to the column that holds its value in a shifted row.
_SHIFTED_COLUMN_MAP = {
    "year": "author",
    "publisher": "year",
    "image_url_large": "image_url_medium",
}
_SHIFTED_URL_COLUMN_MAP = {
    "image_url_small": "publisher",
    "image_url_medium": "image_url_small",
}


def has_shift_marker() -> Column:
    """Check if the title contains the marker. For reporting only, as some valid titles match."""
    return col("title").isNotNull() & col("title").contains(SHIFTED_ROW_MARKER)


def is_shifted() -> Column:
    """Check if the author column contains a year, which triggers the shifted-row repair."""
    return text.is_four_digits(col("author"))


def repair_shifted_rows(books: DataFrame, *, realign_urls: bool = False) -> DataFrame:
    """Split the author out of the title and move shifted values back to their correct columns.

    The small and medium cover URLs are realigned only if `realign_urls` is set.
    """
    title_parts = split("title", SHIFTED_ROW_MARKER)
    column_map = _SHIFTED_COLUMN_MAP | (_SHIFTED_URL_COLUMN_MAP if realign_urls else {})
    restored = {
        "title": text.element_at_or_null(title_parts, 1),
        "author": text.element_at_or_null(title_parts, 2),
    }
    restored |= {
        column: col(source_column) for column, source_column in column_map.items()
    }
    repair_exprs = {
        column: when(col("_shifted"), value).otherwise(col(column))
        for column, value in restored.items()
    }
    return (
        books.withColumn("_shifted", is_shifted())
        .withColumns(repair_exprs)
        .drop("_shifted")
    )


def build_title_cleaning_steps(
    rules: Sequence[Rule] = TITLE_RULES,
) -> dict[str, Callable[[Column], Column]]:
    """Return the title cleaning functions, keyed by name and in execution order."""
    return {
        "encoding": partial(fix_mojibake, rules=rules),
        "quotes": text.strip_quotes,
        "ampersand": text.decode_ampersand,
        "slash": text.slash_to_comma,
        "white_space": text.collapse_whitespace,
    }


def clean_title(title: Column, rules: Sequence[Rule] = TITLE_RULES) -> Column:
    """Apply every step from `build_title_cleaning_steps` to the title."""
    for step in build_title_cleaning_steps(rules).values():
        title = step(title)
    return title


def clean_books(
    raw_books: DataFrame,
    *,
    rules: Sequence[Rule] = TITLE_RULES,
    realign_urls: bool = False
) -> DataFrame:
    """Repair shifted rows, clean titles and parse the year. No rows or columns are dropped."""
    repaired_df = repair_shifted_rows(
        empty_text_to_null(raw_books), realign_urls=realign_urls
    )
    return repaired_df.withColumns(
        {"title": clean_title(col("title"), rules), "year": parse_int(col("year"))}
    )

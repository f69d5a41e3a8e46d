"""Audits of what catalogue cleaning detects, changes and misses. Each runs in a single scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from shelfwash.cleaning.books import (
    SHIFTED_ROW_MARKER,
    has_shift_marker,
    is_shifted,
    repair_shifted_rows,
    build_title_cleaning_steps,
)
from shelfwash.functions.encoding import (
    TITLE_RULES,
    Rule,
    fix_mojibake,
    is_ascii,
    redecode,
)
from shelfwash.functions.numbers import parse_int
from shelfwash.functions.text import count_occurrences, empty_to_null
from shelfwash.operators.columns import empty_text_to_null, union_all
from shelfwash.operators.profile import aggregate_report_rows


def shifted_row_audit(raw_books: DataFrame) -> DataFrame:
    """Return the rows that contain the shift marker, qualify for repair, or both."""
    title_pieces = (
        count_occurrences(empty_to_null(col("title")), SHIFTED_ROW_MARKER) + 1
    )
    return raw_books.filter(has_shift_marker() | is_shifted()).select(
        "isbn",
        "title",
        "author",
        has_shift_marker().alias("marked"),
        is_shifted().alias("repaired"),
        title_pieces.alias("title_pieces"),
    )


def encoding_rule_hits(
    raw_books: DataFrame, rules: Sequence[Rule] = TITLE_RULES
) -> DataFrame:
    """Count the titles that match each rule, both initially and after earlier rules have run."""
    any_rule_pattern = "|".join(rf"\Q{rule.find}\E" for rule in rules)
    titles = repair_shifted_rows(
        raw_books.filter(col("title").rlike(any_rule_pattern))
    ).select("title")
    report_rows, current_title = [], col("title")
    for rule_no, rule in enumerate(rules, start=1):
        titles = titles.withColumn(f"before_{rule_no}", current_title)
        before = col(f"before_{rule_no}")
        report_rows.append(
            {
                "rule_no": lit(rule_no),
                "find_text": lit(rule.find),
                "replacement": lit(rule.replacement),
                "titles_containing": count_if(col("title").contains(rule.find)),
                "titles_changed": count_if(before.contains(rule.find)),
                "occurrences": zeroifnull(F.sum(count_occurrences(before, rule.find))),
            }
        )
        current_title = fix_mojibake(before, [rule])
    return aggregate_report_rows(titles, report_rows)


def cleaning_change_audit(raw_books: DataFrame) -> DataFrame:
    """Count the rows changed and the values lost by each cleaning step, in order."""
    books = repair_shifted_rows(
        empty_text_to_null(raw_books).withColumn("repaired", is_shifted())
    )
    step_conditions: dict[str, tuple[Column, Column]] = {
        "repair": (col("repaired"), col("repaired") & col("author").isNull())
    }
    before = col("title")
    for name, step in build_title_cleaning_steps().items():
        books = books.withColumn(f"after_{name}", step(before))
        after = col(f"after_{name}")
        step_conditions[name] = (after != before, (before != "") & (after == ""))
        before = after

    raw_year = col("year")
    typed_year = col("typed_year")
    books = books.withColumn("typed_year", parse_int(raw_year).cast("string"))
    is_year_lost = raw_year.isNotNull() & typed_year.isNull()
    step_conditions["year"] = (is_year_lost | (raw_year != typed_year), is_year_lost)

    return aggregate_report_rows(
        books,
        (
            {
                "step_no": lit(step_no),
                "step_name": lit(name),
                "rows_changed": count_if(is_changed),
                "values_lost": count_if(is_lost),
            }
            for step_no, (name, (is_changed, is_lost)) in enumerate(
                step_conditions.items(), start=1
            )
        ),
    )


def find_mojibake(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct values that re-decoding repairs, with their row counts.

    `tables` maps each column name to the DataFrame that contains it.
    """
    values = union_all(
        df.select(lit(column).alias("column_name"), col(column).alias("raw_value"))
        for column, df in tables.items()
    )
    return (
        values.filter(~is_ascii(col("raw_value")))
        .withColumn("repaired_value", redecode(col("raw_value")))
        .filter(col("repaired_value").isNotNull())
        .groupBy("column_name", "raw_value", "repaired_value")
        .agg(count("*").alias("row_count"))
    )

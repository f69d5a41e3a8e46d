"""Data profiling: row counts, null counts and key cardinality."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    zeroifnull,
)

from shelfwash.operators.columns import alias_columns, union_all

log = logging.getLogger(__name__)


def null_count(column: str) -> Column:
    """Return an aggregate that counts the nulls in a column."""
    return count_if(col(column).isNull())


def null_cells(columns: Sequence[str]) -> Column:
    """Return an aggregate that counts the nulls across all of the given columns."""
    return sum(null_count(column) for column in columns)


def count_distinct_with_null(column: str) -> Column:
    """Return an aggregate that counts a column's distinct values, including null."""
    return count_distinct(column) + (null_count(column) > 0).cast("long")


def aggregate_report_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Compute one row per mapping of aggregates in a single scan. All must use the same names."""
    report_rows = array(*(struct(*alias_columns(spec)) for spec in row_specs))
    return df.agg(report_rows.alias("lines")).select(inline("lines"))


def null_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count and a warning flag if it has any nulls."""
    return aggregate_report_rows(
        df,
        (
            {
                "column_name": lit(name),
                "row_count": F.count("*"),
                "null_count": null_count(name),
                "warn": null_count(name) > 0,
            }
            for name in df.columns
        ),
    )


def key_profile(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a one-row summary of a key's uniqueness and skew. Null counts as a key value."""
    key_counts = df.groupBy(*key_cols).agg(F.count("*").alias("_rows"))
    return key_counts.agg(
        lit("+".join(key_cols)).alias("key_name"),
        zeroifnull(F.sum("_rows")).alias("row_count"),
        F.count("*").alias("distinct_keys"),
        count_if(col("_rows") > 1).alias("repeated_keys"),
        zeroifnull(F.max("_rows")).alias("max_rows_per_key"),
    )


def reconcile_row_counts(
    label: str, input_df: DataFrame, accepted_df: DataFrame, rejected_df: DataFrame
) -> None:
    """Log the accepted and rejected row counts, and raise unless they sum to the input count."""
    tables = (input_df, accepted_df, rejected_df)
    tagged = union_all(df.select(lit(i).alias("table")) for i, df in enumerate(tables))
    counts = (count_if(col("table") == i) for i in range(len(tables)))
    total, accepted, rejected = tagged.agg(*counts).first()
    log.info("%s: %d accepted and %d rejected of %d", label, accepted, rejected, total)
    if accepted + rejected != total:
        raise RuntimeError(
            f"{label}: {accepted} accepted and {rejected} rejected of {total}"
        )


def preview(df: DataFrame, label: str, count: int = 5) -> list[Row]:
    """Log and return up to `count` rows, in no particular order."""
    rows = df.take(count)
    for row in rows:
        log.info("%s: %s", label, row.asDict())
    return rows


@dataclass(frozen=True)
class TableProfile:
    """Row count, null counts and custom metrics collected for a table during a job."""

    table_name: str
    row_count: int
    nulls: dict[str, int]
    measures: dict[str, int] = field(default_factory=dict)


class Profiler:
    """Profiles a DataFrame during a write using an `Observation`, with no extra scan.

    Write the `rows` attribute, or a DataFrame derived from all of its rows, then call `report`.
    """

    def __init__(self, table_name: str, df: DataFrame, **measures: Column) -> None:
        self._table_name = table_name
        self._observation = Observation()
        null_counts = struct(*(null_count(name).alias(name) for name in df.columns))
        aggregates = {"row_count": F.count("*"), "nulls": null_counts, **measures}
        self.rows = df.observe(self._observation, *alias_columns(aggregates))

    def report(self, **extra_measures: int) -> TableProfile:
        """Log and return the profile, with a warning if any column has nulls."""
        measures = {**self._observation.get, **extra_measures}
        profile = TableProfile(
            self._table_name,
            measures.pop("row_count"),
            measures.pop("nulls").asDict(),
            measures,
        )
        log.info("%s", profile)
        columns_with_nulls = {
            name: count for name, count in profile.nulls.items() if count
        }
        if columns_with_nulls:
            log.warning("%s has nulls: %s", profile.table_name, columns_with_nulls)
        return profile

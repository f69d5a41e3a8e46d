"""Helpers for renaming, casting and normalising DataFrame columns."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import StructType

from shelfwash.functions.text import empty_to_null


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def empty_text_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column, so all sources behave like CSV."""
    string_columns = (name for name, dtype in df.dtypes if dtype == "string")
    return df.withColumns({name: empty_to_null(col(name)) for name in string_columns})


def with_ingested_at(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add `ingested_at`, set to `run_time` or, by default, the start time of the write."""
    return df.withColumn(
        "ingested_at", lit(run_time) if run_time else current_timestamp()
    )


def rename_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in `column_mapping`, in mapping order.

    Matching is case-insensitive. A missing column raises `ValueError` rather than being filled
    with nulls.
    """
    column_lookup = {name.lower(): name for name in df.columns}
    missing = [name for name in column_mapping if name.lower() not in column_lookup]
    if missing:
        raise ValueError(f"Columns {missing} are missing; the input has {df.columns}")
    return df.select(
        *(
            col(f"`{column_lookup[old.lower()]}`").alias(new)
            for old, new in column_mapping.items()
        )
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`, resolving them by name."""
    selected = rename_columns(df, {name: name for name in schema.names})
    return selected.select(*(col(field.name).cast(field.dataType) for field in schema))

"""Column expression helpers for row-level operators that work on arrays."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, from_json, lit, struct, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Spark re-evaluates an expression inside a lambda for every element, and does not eliminate
    common subexpressions across lambdas.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def constant(value: list | dict, ddl: str) -> Column:
    """Return a list or dictionary as a single literal of the given type, regardless of its size."""
    return from_json(lit(json.dumps(value)), ddl)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a helper column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def wrap_row() -> Column:
    """Pack all columns into a `row` struct, so that helper columns cannot collide with them."""
    return struct("*").alias("row")


def unwrap_row(df: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the columns packed by `wrap_row`, adding or replacing the given result columns."""
    row = col("row")
    for column in result_columns:
        row = row.withField(column.rpartition(".")[2], col(column))
    return df.select(row.alias("row")).select("row.*")

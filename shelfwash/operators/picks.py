"""Deduplication and top-N selection. Every operator reduces its groups before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    max_by,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from shelfwash.operators.columns import alias_columns


def nulls_last(*columns: str) -> list[Column]:
    """Return sort keys that order each column ascending with nulls last."""
    return [
        sort_key for name in columns for sort_key in (col(name).isNull(), col(name))
    ]


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column
) -> DataFrame:
    """Return each key's first row by `order_by`, with optional aggregates over all of its rows.

    Nulls sort first; see `nulls_last`.
    """
    first_row = min_by(_non_key_struct(df, keys), struct(*order_by)).alias("_row")
    return (
        df.groupBy(*keys)
        .agg(first_row, *alias_columns(aggregates))
        .select(*keys, "_row.*", *aggregates)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return each key's latest row by `version_cols`, treating null as earliest."""
    latest_row = max_by(_non_key_struct(df, keys), struct(*version_cols)).alias("_row")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "_row.*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based `position`.

    Spark applies rank limits of up to 1,000 within each input partition before the shuffle, so even
    the largest group shuffles at most `limit` rows per partition.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def top_overall(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the `limit` rows with the smallest `order_by` values, with a 1-based `position`."""
    entry = struct(struct(*order_by).alias("order"), struct(*df.columns).alias("row"))
    top_rows = (
        df.orderBy(*order_by).limit(limit).agg(collect_list(entry).alias("entries"))
    )
    ranked = top_rows.select(posexplode(sort_array("entries")).alias("index", "entry"))
    return ranked.select((col("index") + 1).alias("position"), "entry.row.*")


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in keys))

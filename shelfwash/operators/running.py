"""Skew-resistant running aggregates over ordered groups of any size.

A window function sorts each group in a single task. To avoid that, hot groups are range-partitioned
into consecutive slices. Each slice evaluates its own window and combines it with the subtotal of
the preceding slices. Row numbers, lag/lead and as-of lookups can all be expressed as running
aggregates, so they scale the same way.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from shelfwash.operators.columns import alias_columns
from shelfwash.operators.skew import HotKeys, Key, salt_hash
from shelfwash.session import choose_partition_count
from shelfwash.workspace import materialize

# The window hash-partitions the slices, so using more slices than tasks balances the load better.
SLICES_PER_PARTITION = 2

SortOrder = Sequence[Column | str]


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of `value`. `combine` merges two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    include_current: bool = True

    def over(self, keys: Sequence[str], order_by: SortOrder) -> Column:
        """Return the aggregate as a standard window expression."""
        frame_end = Window.currentRow if self.include_current else -1
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum, including the current row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_count() -> RunningAggregate:
    """Return the 1-based row number."""
    return running_sum(lit(1))


def running_max(value: Column, *, include_current: bool = True) -> RunningAggregate:
    """Return the cumulative maximum, ignoring nulls."""
    return RunningAggregate(value, F.max, greatest, include_current)


def running_min(value: Column, *, include_current: bool = True) -> RunningAggregate:
    """Return the cumulative minimum, ignoring nulls."""
    return RunningAggregate(value, F.min, least, include_current)


def with_running_aggregates(
    df: DataFrame, key: Key, order_by: SortOrder, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates within each key. Only hot keys incur the cost of slicing."""
    hot_keys = HotKeys.of(df, key)
    window_exprs = {
        name: agg.over(hot_keys.columns, order_by) for name, agg in aggregates.items()
    }
    if not hot_keys.pieces:
        return df.withColumns(window_exprs)
    hot_df = _compute_running_by_slice(
        df.filter(hot_keys.is_hot()), struct(*hot_keys.columns), order_by, aggregates
    )
    return df.filter(~hot_keys.is_hot()).withColumns(window_exprs).unionByName(hot_df)


def with_global_running_aggregates(
    df: DataFrame, order_by: SortOrder, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over the whole DataFrame without moving it to a single partition."""
    return _compute_running_by_slice(df, lit(0), order_by, aggregates)


def _compute_running_by_slice(
    df: DataFrame,
    group_key: Column,
    order_by: SortOrder,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    slice_key = ["_group", "_slice"]
    # Range boundaries are nondeterministic. Materialize so both uses below see the same slices.
    sliced = materialize(
        df.withColumns({"_group": group_key, "_tie": salt_hash(df)})
        .repartitionByRange(
            SLICES_PER_PARTITION * choose_partition_count(df),
            "_group",
            *order_by,
            "_tie"
        )
        .select(*df.columns, "_group", spark_partition_id().alias("_slice"))
    )
    subtotals = sliced.groupBy(*slice_key).agg(
        *alias_columns(
            {name: agg.aggregate(agg.value) for name, agg in aggregates.items()}
        )
    )
    preceding_slices = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_exprs = {
        name: agg.aggregate(col(name)).over(preceding_slices)
        for name, agg in aggregates.items()
    }
    # Safe to broadcast: slices are contiguous ranges, giving at most one row per slice plus one
    # per hot key.
    offsets = broadcast(
        subtotals.select(
            *slice_key, struct(*alias_columns(offset_exprs)).alias("_start")
        )
    )
    result_exprs = {
        name: agg.combine(col("_start")[name], agg.over(slice_key, order_by))
        for name, agg in aggregates.items()
    }
    return sliced.join(offsets, slice_key).select(
        *df.columns, *alias_columns(result_exprs)
    )

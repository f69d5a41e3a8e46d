"""Slowly changing dimension (SCD Type 2) versioning and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from shelfwash.operators.running import (
    running_count,
    running_max,
    running_min,
    with_running_aggregates,
)
from shelfwash.operators.skew import HotKeys, Key


def build_scd2_versions(
    snapshots: DataFrame, key: Key, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's snapshots into numbered SCD2 versions with `valid_from` and `valid_to`.

    A snapshot starts a new version if it is the key's first or changes a tracked column. Timestamps
    must be unique within a key. A null timestamp or validity bound means unbounded.
    """
    hot_keys = HotKeys.of(snapshots, key)
    valid_from = col("valid_from")
    values = struct(*tracked_cols)
    previous = running_max(
        struct(valid_from, values.alias("values")), include_current=False
    )
    timeline = snapshots.select(
        *hot_keys.columns, *tracked_cols, col(time_col).alias("valid_from")
    )
    changes = (
        with_running_aggregates(timeline, hot_keys, [valid_from], _before=previous)
        .filter(~col("_before.values").eqNullSafe(values))
        .drop("_before")
    )
    numbered = with_running_aggregates(
        changes, hot_keys, [valid_from], version_no=running_count()
    )
    versions = with_running_aggregates(
        numbered,
        hot_keys,
        [valid_from.desc()],
        valid_to=running_min(valid_from, include_current=False),
    )
    version_no = col("version_no").cast("int")
    return versions.select(
        *hot_keys.columns, version_no, *tracked_cols, "valid_from", "valid_to"
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    hot_keys: HotKeys,
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add to each event the `value_cols` of its key's latest version with `valid_from` <= `time_col`.

    Events and versions are unioned and sorted per key, so the cost scales with the sum of their row
    counts rather than the product. Events with a null key, a null timestamp or no matching version
    get nulls.
    """
    version_starts = versions.dropna(subset=list(hot_keys.columns)).select(
        *hot_keys.columns,
        col("valid_from").alias(time_col),
        struct("valid_from", *value_cols).alias("_version"),
    )
    is_event = col("_version").isNull()
    timeline = with_running_aggregates(
        events.unionByName(version_starts, allowMissingColumns=True),
        hot_keys,
        [col(time_col), is_event],
        _in_force=running_max(col("_version")),
    )
    effective_version = when(col(time_col).isNotNull(), col("_in_force"))
    return timeline.filter(is_event).select(
        *events.columns, *(effective_version[name].alias(name) for name in value_cols)
    )

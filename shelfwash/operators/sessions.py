"""Sessionization of each key's events by inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from shelfwash.functions.times import add_elapsed_time
from shelfwash.operators.running import running_max, with_running_aggregates
from shelfwash.operators.skew import HotKeys, Key


def with_session_start(
    events: DataFrame,
    key: Key,
    time_col: str,
    gap: timedelta,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add each event's `session_start`. Inactivity longer than `gap` starts a new session.

    The combination of `time_col` and the `tie_break` columns must be unique within a key.
    """
    hot_keys = HotKeys.of(events, key)
    order_by = [time_col, *tie_break]
    previous_time = running_max(col(time_col), include_current=False)
    is_within_gap = col(time_col) <= add_elapsed_time(col("_previous"), gap)
    start_time = when(col("_previous").isNull() | ~is_within_gap, col(time_col))
    lagged = with_running_aggregates(
        events, hot_keys, order_by, _previous=previous_time
    )
    return with_running_aggregates(
        lagged, hot_keys, order_by, session_start=running_max(start_time)
    ).drop("_previous")

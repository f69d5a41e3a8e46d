"""Incremental sessionization that stays exact when a late rating extends or merges sessions.

Spark's session windows require a watermark, which would drop late rows, and they send all of a
user's rows to one task. This job maintains two logs instead: the rating events, and a changelog of
the sessions each batch inserted and retracted. A session is written to every daily partition it
spans. Each batch therefore scans only the partitions covering its own rows and the affected
sessions, and recomputes only those sessions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from shelfwash.functions.times import SECONDS_PER_DAY, add_elapsed_time, utc_date
from shelfwash.operators.joins import prefilter_by_keys, salted_join
from shelfwash.operators.sessions import with_session_start
from shelfwash.schemas import INT, LONG, TEXT, TIME, schema_of
from shelfwash.streaming.logs import BATCH_ID_COLUMN, DailyLog
from shelfwash.streaming.runner import StreamRunner
from shelfwash.warehouse.catalog import Warehouse
from shelfwash.workspace import materialize

SESSION_GAP = timedelta(minutes=30)

_SESSION_FIELDS = {
    "user_id": LONG,
    "session_start": TIME,
    "session_end": TIME,
    "feed_rows": LONG,
    "books": LONG,
}
_CHANGE_SCHEMA = schema_of(**_SESSION_FIELDS, change=INT, filed_at=TIME)
_EVENT_SCHEMA = schema_of(user_id=LONG, rated_at=TIME, isbn=TEXT, copies=LONG)
_USER_DAY_KEY = ["user_id", "day"]


def track_sessions(
    runner: StreamRunner,
    ratings: DataFrame,
    *,
    warehouse: Warehouse,
    gap: timedelta = SESSION_GAP
) -> list[StreamingQuery]:
    """Maintain the session changelog. Use `read_sessions` to get the current sessions."""
    event_log = DailyLog(warehouse, "session_events", _EVENT_SCHEMA, "rated_at")
    change_log = _change_log(warehouse)
    event_time = col("rated_at")
    start = col("session_start")
    end = col("session_end")

    def update_sessions(batch: DataFrame, batch_id: int) -> None:
        new_events = materialize(
            batch.groupBy(*batch.columns).agg(count("*").alias("copies"))
        )
        event_log.append(new_events, batch_id)

        lower_bound = add_elapsed_time(event_time, -gap)
        upper_bound = add_elapsed_time(event_time, gap)
        search_ranges = materialize(
            _explode_days(new_events, lower_bound, upper_bound)
            .groupBy(*_USER_DAY_KEY)
            .agg(F.min(lower_bound).alias("since"), F.max(upper_bound).alias("until"))
        )
        affected_sessions = materialize(
            _get_current_sessions(
                _read_overlapping_rows(
                    change_log, search_ranges, start, end, batch_id - 1
                )
            )
        )
        session_ranges = _explode_days(affected_sessions, start, end).select(
            *_USER_DAY_KEY, start, end
        )
        prior_events = _read_overlapping_rows(
            event_log,
            session_ranges.toDF(*search_ranges.columns),
            event_time,
            event_time,
            batch_id - 1,
        )

        recomputed_sessions = _sessionize(
            prior_events.distinct().drop(BATCH_ID_COLUMN).unionByName(new_events), gap
        )
        changes = recomputed_sessions.withColumn("change", lit(1)).unionByName(
            affected_sessions.withColumn("change", lit(-1))
        )
        day_start = timestamp_seconds(unix_date("day").cast("long") * SECONDS_PER_DAY)
        daily_changes = _explode_days(changes, start, end).withColumn(
            "filed_at", day_start
        )
        change_log.append(daily_changes, batch_id)

    valid_ratings = ratings.select("user_id", "rated_at", "isbn").dropna(
        subset=["user_id", "rated_at"]
    )
    return [runner.for_each_batch("sessions", valid_ratings, update_sessions)]


def read_sessions(warehouse: Warehouse) -> DataFrame:
    """Return all sessions so far, including those still open."""
    return _get_current_sessions(_change_log(warehouse).read())


def _change_log(warehouse: Warehouse) -> DailyLog:
    return DailyLog(warehouse, "session_changes", _CHANGE_SCHEMA, "filed_at")


def _sessionize(events: DataFrame, gap: timedelta) -> DataFrame:
    event_counts = events.groupBy("user_id", "rated_at", "isbn").agg(
        F.sum("copies").alias("copies")
    )
    return (
        with_session_start(
            materialize(event_counts), "user_id", "rated_at", gap, tie_break=["isbn"]
        )
        .groupBy("user_id", "session_start")
        .agg(
            F.max("rated_at").alias("session_end"),
            F.sum("copies").alias("feed_rows"),
            count_distinct("isbn").alias("books"),
        )
    )


def _get_current_sessions(changes: DataFrame) -> DataFrame:
    """Return the sessions whose latest change is an insert."""
    latest_change = F.max(struct(BATCH_ID_COLUMN, "change"))["change"].alias("change")
    return (
        changes.groupBy(*_SESSION_FIELDS)
        .agg(latest_change)
        .filter("change > 0")
        .drop("change")
    )


def _explode_days(df: DataFrame, start: Column, end: Column) -> DataFrame:
    days = sequence(unix_date(utc_date(start)), unix_date(utc_date(end)))
    return df.withColumn("day", explode(days)).withColumn(
        "day", date_from_unix_date("day")
    )


def _read_overlapping_rows(
    log: DailyLog, ranges: DataFrame, start: Column, end: Column, max_batch_id: int
) -> DataFrame:
    """Read the log rows that overlap a [`since`, `until`] range for the same user and day."""
    log_df = log.read(ranges.agg(collect_set("day")).first()[0], max_batch_id)
    candidates = prefilter_by_keys(
        log_df.withColumn("day", utc_date(col(log.time))), ranges, _USER_DAY_KEY
    )
    overlaps = (start <= col("until")) & (end >= col("since"))
    return (
        salted_join(candidates, ranges, _USER_DAY_KEY)
        .filter(overlaps)
        .select(*log_df.columns)
    )

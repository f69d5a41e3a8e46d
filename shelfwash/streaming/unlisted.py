"""Buffer ratings of books missing from the catalogue until the book record arrives."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shelfwash.functions.times import add_elapsed_time, seconds_between
from shelfwash.operators.joins import prefilter_by_keys, salted_join
from shelfwash.operators.picks import latest_per_key
from shelfwash.schemas import LONG, TEXT, TIME, schema_of
from shelfwash.streaming.logs import BATCH_ID_COLUMN, DailyLog
from shelfwash.streaming.runner import StreamRunner
from shelfwash.warehouse.catalog import Warehouse
from shelfwash.workspace import materialize

MATCH_TIMEOUT = timedelta(hours=72)

_ARRIVAL_SCHEMA = schema_of(feed_id=LONG, isbn=TEXT, landed_at=TIME)
_MATCH_RESULT_SCHEMA = schema_of(
    feed_id=LONG,
    isbn=TEXT,
    status=TEXT,
    book_feed_id=LONG,
    wait_seconds=LONG,
    landed_at=TIME,
)
_KINDS = _RATING, _BOOK, _FIRST_BOOK = "rating", "book", "first_book"


class WaitingRoom:
    """Matches ratings of books missing from the catalogue to the book's earliest arrival.

    A rating is `known` if the book arrived no later than the rating, and `resolved` if the book
    followed within `MATCH_TIMEOUT`. Otherwise it is quarantined as an `orphan` once either feed
    passes that deadline. Deliveries may be processed out of order: if an earlier arrival of a book
    is found, the match results for its ratings are updated.

    Each book's earliest arrival is kept in Spark's state store. A batch scans only the daily
    partitions of pending ratings that could match its new books or that have just timed out.
    """

    def __init__(self, catalogue: DataFrame, warehouse: Warehouse) -> None:
        self._catalogue = catalogue.select("isbn")
        self._clock = DailyLog(
            warehouse, "latest_landings", schema_of(landed_at=TIME), "landed_at"
        )
        self._held = DailyLog(
            warehouse, "unlisted_ratings", _ARRIVAL_SCHEMA, "landed_at"
        )
        self._released = DailyLog(
            warehouse, "released_ratings", _MATCH_RESULT_SCHEMA, "landed_at"
        )
        self._quarantine = DailyLog(
            warehouse, "quarantined_ratings", _MATCH_RESULT_SCHEMA, "landed_at"
        )

    def start(
        self, runner: StreamRunner, ratings: DataFrame, books: DataFrame
    ) -> list[StreamingQuery]:
        """Process both streams in a single query so that they share a checkpoint."""
        arrivals = ratings.select(
            *_ARRIVAL_SCHEMA.names, lit(_RATING).alias("kind")
        ).union(books.select(*_ARRIVAL_SCHEMA.names, lit(_BOOK)))
        # Ratings also update their book's state, so its earliest arrival is emitted in their batch.
        book_arrival = when(col("kind") == _BOOK, struct("landed_at", "feed_id"))
        first_arrivals = arrivals.groupBy("isbn").agg(
            F.min(book_arrival).alias("first")
        )
        first_arrivals = first_arrivals.select(
            "isbn", "first.*", lit(_FIRST_BOOK).alias("kind")
        )
        return [
            runner.for_each_batch(
                "waiting_room", arrivals.unionByName(first_arrivals), self._admit
            )
        ]

    def settle(self) -> None:
        """Quarantine the ratings that are still pending when the feeds end.

        These results use batch ID -1, so later results supersede them if the feeds resume.
        """
        pending = (
            self._held.read()
            .drop(BATCH_ID_COLUMN)
            .join(self.verdicts(), "feed_id", "anti")
            .distinct()
        )
        orphan_columns = _match_result_columns(
            lit(None).cast(LONG), lit(None).cast(TIME)
        )
        self._quarantine.append(materialize(pending.withColumns(orphan_columns)), -1)

    def verdicts(self) -> DataFrame:
        """Return the latest match result for each released or quarantined rating."""
        results = self._released.read().unionByName(self._quarantine.read())
        return latest_per_key(results, ["feed_id"], [BATCH_ID_COLUMN]).drop(
            "landed_at", BATCH_ID_COLUMN
        )

    def _admit(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        landed_at = col("landed_at")
        prev_batch_id = batch_id - 1
        known_isbns = prefilter_by_keys(self._catalogue, batch, ["isbn"]).distinct()
        unmatched = materialize(
            salted_join(batch.dropna(subset="isbn"), known_isbns, "isbn", "anti")
        )
        ratings, books, first_arrivals = (
            unmatched.filter(col("kind") == kind).drop("kind") for kind in _KINDS
        )
        self._held.append(ratings, batch_id)
        self._clock.append(
            batch.agg(F.max(landed_at).alias("landed_at")).dropna(), batch_id
        )

        prior_landed_at = when(col(BATCH_ID_COLUMN) <= prev_batch_id, landed_at)
        prev_max_time, max_time = _collect_timestamp_literals(
            self._clock.read(last=batch_id), F.max(prior_landed_at), F.max(landed_at)
        )
        prev_cutoff, cutoff = (
            add_elapsed_time(time, -MATCH_TIMEOUT) for time in (prev_max_time, max_time)
        )
        expired = self._held.read_span(prev_cutoff, cutoff, prev_batch_id).join(
            self._released.read_span(prev_cutoff, cutoff, prev_batch_id),
            "feed_id",
            "anti",
        )
        new_books = first_arrivals.join(books, _ARRIVAL_SCHEMA.names, "semi")
        (lookback_start,) = _collect_timestamp_literals(
            new_books, add_elapsed_time(F.min(landed_at), -MATCH_TIMEOUT)
        )
        to_rematch = prefilter_by_keys(
            self._held.read_span(lookback_start, max_time, prev_batch_id),
            new_books,
            ["isbn"],
        )

        # An earlier book arrival can only release a rating, so only new or expired ratings can
        # become orphans.
        candidates = (
            ratings.unionByName(expired.drop(BATCH_ID_COLUMN))
            .withColumn("is_open", lit(True))
            .unionByName(to_rematch.drop(BATCH_ID_COLUMN), allowMissingColumns=True)
            .groupBy(*_ARRIVAL_SCHEMA.names)
            .agg(bool_or("is_open").alias("is_open"))
        )
        results = _match_ratings_to_books(materialize(candidates), first_arrivals)
        is_orphan = col("status") == "orphan"
        self._released.append(results.filter(~is_orphan), batch_id)
        is_expired = col("is_open") & (landed_at < cutoff)
        self._quarantine.append(results.filter(is_orphan & is_expired), batch_id)


def _collect_timestamp_literals(df: DataFrame, *aggregates: Column) -> list[Column]:
    """Collect timestamp aggregates as literals so that Spark can use them for partition pruning."""
    values = df.agg(*map(unix_micros, aggregates)).first()
    return [timestamp_micros(lit(value).cast(LONG)) for value in values]


def _match_ratings_to_books(ratings: DataFrame, books: DataFrame) -> DataFrame:
    books = books.select("isbn", struct("feed_id", "landed_at").alias("book"))
    result_columns = _match_result_columns(col("book.feed_id"), col("book.landed_at"))
    return materialize(
        salted_join(ratings, books, "isbn", "left").withColumns(result_columns)
    )


def _match_result_columns(
    book_feed_id: Column, book_landed_at: Column
) -> dict[str, Column]:
    landed_at = col("landed_at")
    within_timeout = book_landed_at <= add_elapsed_time(landed_at, MATCH_TIMEOUT)
    status = when(book_landed_at <= landed_at, "known").when(within_timeout, "resolved")
    return {
        "status": status.otherwise("orphan"),
        "book_feed_id": when(within_timeout, book_feed_id),
        "wait_seconds": when(
            within_timeout,
            seconds_between(landed_at, greatest(landed_at, book_landed_at)),
        ),
    }

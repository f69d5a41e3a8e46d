"""The streams give the same result however they are batched and wherever they fail."""

from functools import partial
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from shelfwash import schemas
from shelfwash.sources.dataset import Dataset
from shelfwash.sources.feeds import read_feed_stream
from shelfwash.statements import load_statement
from shelfwash.streaming import logs, queries, staging, visits
from shelfwash.streaming.replay import replay
from shelfwash.streaming.runner import StreamRunner, await_all
from shelfwash.streaming.unlisted import WaitingRoom
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    connect_duckdb,
    create_df,
)


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_dedupe_ratings,
        queries.stream_upsert_users,
        queries.stream_delivery_profile,
        queries.stream_daily_country_ratings,
        queries.stream_trending_books,
        queries.stream_rating_sessions,
        queries.stream_ratings_awaiting_books,
    ],
)
def test_a_batch_that_fails_after_writing_is_not_counted_twice(
    spark, awkward_data, tmp_path, monkeypatch, query
):
    """The feeds also arrive in no order of time, with their deliveries torn across batches."""
    for_each_batch = StreamRunner.for_each_batch
    failures = {0, 1}

    def failing_once(runner, name, rows, handle):
        def handle_then_fail(batch, batch_id):
            handle(batch, batch_id)
            if batch_id in failures:
                failures.remove(batch_id)
                raise RuntimeError("lost before the commit")

        return for_each_batch(runner, name, rows, handle_then_fail)

    def disorderly_replay(job, *feeds):
        inboxes = [str(tmp_path / f"inbox_{index}") for index in range(len(feeds))]
        for part, (inbox, feed) in product(range(3), zip(inboxes, feeds)):
            feed.filter(f"feed_id % 3 = {part}").write.parquet(inbox, mode="append")
        streams = [
            read_feed_stream(spark, inbox, feed.schema, files_per_batch=1)
            for inbox, feed in zip(inboxes, feeds)
        ]
        runner = StreamRunner(spark, str(tmp_path / "state"))
        while failures:
            with pytest.raises(StreamingQueryException, match="lost before the commit"):
                await_all(job(runner, *streams))
        await_all(job(runner, *streams))

    monkeypatch.setattr(StreamRunner, "for_each_batch", failing_once)
    monkeypatch.setattr(queries, "replay", disorderly_replay)
    result = query(spark, awkward_data)
    assert_matches_sql(
        result, connect_duckdb(awkward_data), load_statement(query.__name__)
    )


def test_undated_ratings_are_set_aside(spark, awkward_data, tmp_path):
    feed = Dataset(spark, awkward_data).rating_feed
    aside = str(tmp_path / "aside")
    job = partial(
        staging.dedupe_ratings, target=str(tmp_path / "out"), undated_target=aside
    )
    replay(job, feed)
    undated = "FROM rating_feed WHERE rated_at IS NULL"
    assert_matches_sql(spark.read.parquet(aside), connect_duckdb(awkward_data), undated)


@pytest.fixture
def deliver(spark, tmp_path):
    """Land rows in an inbox, and return the stream over that inbox."""

    def land(name: str, schema, rows: list[tuple]):
        create_df(spark, rows, schema).write.parquet(
            str(tmp_path / name), mode="append"
        )
        return read_feed_stream(spark, str(tmp_path / name), schema)

    return land


def test_a_late_rating_joins_two_sessions_across_midnight(
    spark, deliver, warehouse, tmp_path
):
    runner = StreamRunner(spark, str(tmp_path / "state"))

    def rate(*ratings: tuple):
        rows = [
            (0, 1, isbn, 0, at(minutes=minute), at(days=9)) for isbn, minute in ratings
        ]
        stream = deliver("ratings", schemas.RATING_FEED, rows)
        await_all(visits.track_sessions(runner, stream, warehouse=warehouse))
        return visits.read_sessions(warehouse)

    def session(first: float, last: float, feed_rows: int, books: int) -> tuple:
        return (1, at(minutes=first), at(minutes=last), feed_rows, books)

    apart = rate(("a", -50), ("b", -30), ("a", 30), (None, 60.5))
    later = session(60.5, 60.5, 1, 0)
    assert_same_rows(apart, [session(-50, -30, 2, 2), session(30, 30, 1, 1), later])
    assert_same_rows(rate(("c", 0)), [session(-50, 30, 4, 3), later])


def test_old_batches_of_a_log_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr(logs, "BATCHES_PER_COMPACTION", 3)
    monkeypatch.setattr(logs, "SPARE_FILES", 1)
    log = logs.DailyLog(warehouse, "events", staging.RATING_DEDUP_SCHEMA, "rated_at")
    for batch_id in range(3):
        log.append(create_df(spark, [(batch_id, "a", 0, at())], log.schema), batch_id)
    assert len(list(Path(urlparse(warehouse.folder).path).rglob("*.parquet"))) == 1
    assert_same_rows(log.read(last=1).select("user_id"), [(0,), (1,)])


@pytest.fixture
def room(spark, warehouse) -> WaitingRoom:
    return WaitingRoom(create_df(spark, [("listed",)], "isbn string"), warehouse)


@pytest.fixture
def land(spark, room, deliver, tmp_path):
    """Pass ratings and books, each an id, an ISBN and an hour, through the waiting room."""
    runner = StreamRunner(spark, str(tmp_path / "state"))

    def run_batch(ratings: list[tuple], books: list[tuple]):
        rated = [
            (feed_id, 1, isbn, 0, None, at(hours=hour))
            for feed_id, isbn, hour in ratings
        ]
        listed = [
            (feed_id, isbn, *[None] * 8, at(hours=hour))
            for feed_id, isbn, hour in books
        ]
        rating_stream = deliver("ratings", schemas.RATING_FEED, rated)
        await_all(
            room.start(
                runner, rating_stream, deliver("books", schemas.BOOK_FEED, listed)
            )
        )
        return room.verdicts()

    return run_batch


def test_ratings_wait_for_their_book_until_either_feed_passes_the_deadline(room, land):
    ratings = [
        (1, "listed", 1),
        (2, "early", 1),
        (3, "just", 1),
        (4, "late", 1),
        (5, "last", 80),
    ]
    known = (2, "early", "known", 10, 0)
    late = (4, "late", "orphan", None, None)
    while_books_are_silent = land(ratings, [(10, "early", 0)])
    assert_same_rows(
        while_books_are_silent, [known, (3, "just", "orphan", None, None), late]
    )

    decided = [known, (3, "just", "resolved", 11, 72 * 3600), late]
    land([], [(12, "just", 73)])
    assert_same_rows(land([], [(11, "just", 73), (13, "late", 74)]), decided)

    decided.append((5, "last", "orphan", None, None))
    assert_same_rows(land([(6, "new", 900)], []), decided)

    room.settle()
    assert_same_rows(room.verdicts(), [*decided, (6, "new", "orphan", None, None)])
    assert_same_rows(
        land([], [(14, "new", 901)]), [*decided, (6, "new", "resolved", 14, 3600)]
    )


def test_the_waiting_room_opens_no_old_days_and_releases_a_rating_once(
    spark, warehouse, land
):
    land([(1, "old", 1), (2, "never", 1)], [(10, "old", 0)])
    land([(3, "soon", 240), (4, "old", 240)], [])
    folder = Path(urlparse(warehouse.folder).path)
    old_files = list(folder.glob(f"*_ratings/log_day={at().date()}/*.parquet"))
    assert len(old_files) >= 3
    for file in old_files:
        file.write_text(
            "unreadable"
        )  # Damage made up for the test, so that any read fails.

    land([(5, "old", 400)], [(11, "soon", 241)])
    released = spark.read.parquet(
        *map(str, folder.glob("released_ratings/log_day=2024-03-[12]*"))
    )
    expected = [(3, "resolved", 11), (4, "known", 10), (5, "known", 10)]
    assert_same_rows(released.select("feed_id", "status", "book_feed_id"), expected)

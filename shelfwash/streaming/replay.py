"""Replay recorded feeds through a streaming job, for backfills and test runs."""

import posixpath
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfwash.operators.columns import union_all
from shelfwash.sources.feeds import (
    compute_landing_boundaries,
    read_feed_stream,
    split_by_landing_time,
)
from shelfwash.streaming.runner import StreamRunner, await_all
from shelfwash.workspace import new_run_folder

REPLAY_ROUNDS = 3


def replay(
    job: Callable[..., Iterable[StreamingQuery]],
    *feeds: DataFrame,
    rounds: int = REPLAY_ROUNDS,
) -> None:
    """Write the feeds to input directories in rounds, in their original arrival order.

    After each round, `job` is started with a runner and one stream per feed, and processes all
    available data. Every round after the first therefore restarts the job from its checkpoints.
    """
    spark = feeds[0].sparkSession
    folder = new_run_folder(spark, "replay")
    runner = StreamRunner(spark, posixpath.join(folder, "state"))
    feeds_by_path = {
        posixpath.join(folder, f"inbox_{index}"): feed
        for index, feed in enumerate(feeds)
    }
    boundaries = compute_landing_boundaries(
        union_all(feed.select("landed_at") for feed in feeds), rounds
    )
    for splits in zip(*(split_by_landing_time(feed, boundaries) for feed in feeds)):
        for path, df in zip(feeds_by_path, splits):
            df.write.parquet(path, mode="append")
        streams = (
            read_feed_stream(spark, path, feed.schema)
            for path, feed in feeds_by_path.items()
        )
        await_all(job(runner, *streams))

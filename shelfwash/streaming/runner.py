"""Start streaming queries with a checkpoint location and trigger."""

import posixpath
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfwash.workspace import scratch_scope


@dataclass(frozen=True)
class StreamRunner:
    """Runs a job's streaming queries, storing their checkpoints and state in `folder`.

    With an `interval` such as `5 minutes`, queries run until stopped. Without one, they process
    all available data and terminate. Restart them with the same folder to pick up new data.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def path(self, name: str) -> str:
        """Return the path for a named checkpoint or other state persisted between batches."""
        return posixpath.join(self.folder, name)

    def append(
        self, name: str, df: DataFrame, target: str, *partition_by: str
    ) -> StreamingQuery:
        """Append to a Parquet sink, whose commit log gives Spark readers exactly-once results."""
        writer = df.hint("rebalance", *partition_by).writeStream.option("path", target)
        writer = writer.format("parquet")
        return self._start(name, writer.partitionBy(*partition_by))

    def for_each_batch(
        self, name: str, df: DataFrame, handler: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Pass each micro-batch and its ID to `handler`, which must be idempotent per batch ID.

        For aggregations, a batch contains the updated groups and `handler` must consume it fully.
        Data that `handler` materializes is deleted after each batch, so it does not accumulate.
        """
        writer = df.writeStream.outputMode("update")
        return self._start(name, writer.foreachBatch(scratch_scope()(handler)))

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", self.path(name))
            .start()
        )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    queries = list(queries)
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()

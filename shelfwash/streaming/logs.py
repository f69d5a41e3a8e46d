"""Append-only history tables that streams query when processing arbitrarily late data."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructField, StructType

from shelfwash.functions.times import utc_date
from shelfwash.schemas import LONG
from shelfwash.warehouse.catalog import Warehouse
from shelfwash.warehouse.compaction import compact_partitions
from shelfwash.warehouse.layout import Days, TableSpec

BATCH_ID_COLUMN = "batch_id"
BATCHES_PER_COMPACTION = 24
SPARE_FILES = 16

_DAY_COLUMN = "log_day"


@dataclass(frozen=True)
class DailyLog:
    """An append-only table partitioned by the UTC date of a non-null `time` column.

    Rows are tagged with their batch ID. A retried batch must append the same rows, and a batch
    must not contain duplicates. Callers can then use `distinct` to remove rows duplicated by
    retries, and a batch can read the log as of an earlier batch.
    """

    warehouse: Warehouse
    name: str
    schema: StructType
    time: str

    @property
    def table(self) -> TableSpec:
        """The spec of the underlying table."""
        table_schema = StructType([*self.schema, StructField(BATCH_ID_COLUMN, LONG)])
        return TableSpec(self.name, table_schema, Days(self.time, _DAY_COLUMN))

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch and periodically compact partitions that have many small files."""
        self.warehouse.append(self.table, df.withColumn(BATCH_ID_COLUMN, lit(batch_id)))
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            compact_partitions(
                self.warehouse, self.table, lit(True), spare_files=SPARE_FILES
            )

    def read(
        self, days: Collection[date] | None = None, last: int | None = None
    ) -> DataFrame:
        """Read rows and their batch IDs, optionally limited to `days` and to batches <= `last`."""
        return self._read(
            lit(True) if days is None else col(_DAY_COLUMN).isin(list(days)), last
        )

    def read_span(
        self, start: Column, end: Column, last: int | None = None
    ) -> DataFrame:
        """Like `read`, for rows between two constant timestamps. Other partitions are pruned."""
        partition_filter = col(_DAY_COLUMN).between(utc_date(start), utc_date(end))
        return self._read(partition_filter & col(self.time).between(start, end), last)

    def _read(self, predicate: Column, last: int | None) -> DataFrame:
        table, schema = self.table, self.table.columns
        if not self.warehouse.has(table):
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.warehouse.spark.range(0).select(*null_columns)
        df = self.warehouse.read(table).filter(predicate)
        return (df if last is None else df.filter(col(BATCH_ID_COLUMN) <= last)).select(
            *schema.names
        )


def collect_distinct_days(df: DataFrame, timestamp: Column) -> list[date]:
    """Collect the distinct UTC dates of `timestamp` to the driver."""
    return df.agg(collect_set(utc_date(timestamp))).first()[0]

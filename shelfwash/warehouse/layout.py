"""Table specifications: schema, partitioning and clustering."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from shelfwash.functions.numbers import integer_divide
from shelfwash.functions.times import utc_date
from shelfwash.operators.columns import conform_to_schema
from shelfwash.operators.skew import salt_hash


@dataclass(frozen=True)
class RangeBuckets:
    """Range partitioning of an integer column into buckets of width `step` over [`start`, `end`).

    Buckets are numbered from 1. Values below the range go to bucket 0, values at or above `end` to
    a final overflow bucket, and nulls to the null bucket, so every row has a partition.
    """

    column: str
    start: int
    end: int
    step: int

    def __post_init__(self) -> None:
        if (
            self.step <= 0
            or self.end <= self.start
            or (self.end - self.start) % self.step
        ):
            raise ValueError(f"{self} does not divide into whole ranges")

    @property
    def name(self) -> str:
        """The name of the partition column."""
        return f"{self.column}_bucket"

    @property
    def columns(self) -> tuple[str, ...]:
        """The source columns from which the partition value is derived."""
        return (self.column,)

    def assign(self, value: Column) -> Column:
        """Return the bucket number for a value. The mapping is monotonically non-decreasing."""
        offset = value.cast("long") - self.start
        return (
            when(value < self.start, 0)
            .when(value >= self.end, (self.end - self.start) // self.step + 1)
            .otherwise(integer_divide(offset, self.step) + 1)
        )


@dataclass(frozen=True)
class Days:
    """Daily partitioning by the UTC date of a timestamp column."""

    column: str
    name: str

    @property
    def columns(self) -> tuple[str, ...]:
        """The source columns from which the partition value is derived."""
        return (self.column,)

    def assign(self, value: Column) -> Column:
        """Return the UTC date of a timestamp."""
        return utc_date(value)


@dataclass(frozen=True)
class TableSpec:
    """A table's name and layout. If `columns` is not set, the schema comes from the data."""

    name: str
    columns: StructType | None = None
    partition: RangeBuckets | Days | None = None
    cluster_by: str | None = None

    @property
    def partition_columns(self) -> list[str]:
        """The partition column name as a list, empty if the table is unpartitioned."""
        return [self.partition.name] if self.partition else []

    def shape(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the table schema, with the partition column last."""
        if self.columns:
            df = conform_to_schema(df, self.columns)
        if not self.partition:
            return df
        partition_value = self.partition.assign(*map(col, self.partition.columns))
        return df.drop(self.partition.name).withColumn(
            self.partition.name, partition_value
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the table schema and repartition it to avoid small files and task skew.

        With a cluster key, rows are range-partitioned by partition value and key, so the files' key
        ranges do not overlap. A large partition or hot key is split across adjacent files.
        """
        df = self.shape(df)
        partition_columns = self.partition_columns
        if not self.cluster_by:
            return df.hint("rebalance", *partition_columns) if partition_columns else df
        salted_df = df.withColumn("_tie", salt_hash(df))
        return self.sort(
            salted_df.repartitionByRange(
                *partition_columns, self.cluster_by, "_tie"
            ).drop("_tie")
        )

    def sort(self, df: DataFrame) -> DataFrame:
        """Sort the output of `shape` within each task by partition column and cluster key."""
        cluster_columns = [self.cluster_by] if self.cluster_by else []
        return df.sortWithinPartitions(*self.partition_columns, *cluster_columns)

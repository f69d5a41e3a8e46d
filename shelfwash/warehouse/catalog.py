"""Read and write the tables of a single database."""

import posixpath
from collections.abc import Callable, Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfwash.sources.folders import absolute_uri, list_folder
from shelfwash.sources.parquet_files import count_parquet_rows
from shelfwash.warehouse.layout import RangeBuckets, TableSpec
from shelfwash.warehouse.standby import OverwriteScope, StandbyFolder
from shelfwash.workspace import PARQUET_CODEC, new_run_folder

LayoutTransform = Callable[[DataFrame], DataFrame]


class Warehouse:
    """A database of Parquet tables, each stored in a subfolder named after the table.

    All state is persisted in the folders, so a later application can resume where an earlier one
    stopped, with or without a metastore. Each table supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, database: str, folder: str) -> None:
        """Open the database, creating it in `folder` if it is not in the catalog."""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {{folder}}",
            folder=absolute_uri(spark, folder),
        )
        self.spark = spark
        self.database = database
        self.folder = unquote(spark.catalog.getDatabase(database).locationUri)

    @classmethod
    def for_one_run(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared folder, isolated from other runs."""
        folder = new_run_folder(spark, "warehouse")
        return cls(spark, posixpath.basename(folder), folder)

    def location(self, name: str) -> str:
        """Return the path of a table's folder."""
        return posixpath.join(self.folder, name)

    def has(self, table: TableSpec) -> bool:
        """Return whether the table exists, even if an earlier application wrote it."""
        is_stored = self._in_catalog(table) or list_folder(
            self.spark, self.location(table.name)
        )
        return bool(is_stored or self._standby(table).scope())

    def read(self, table: TableSpec) -> DataFrame:
        """Read the current rows and partition column, even after an interrupted write."""
        standby = self._standby(table)
        if not (scope := standby.scope()):
            return self._stored(table)
        staged_df = standby.read()
        if scope is OverwriteScope.TABLE:
            return staged_df
        staged_partitions = [
            row[0]
            for row in staged_df.select(table.partition.name).distinct().collect()
        ]
        stored_df = self.spark.read.schema(staged_df.schema).parquet(
            self.location(table.name)
        )
        return staged_df.unionByName(
            stored_df.filter(~_partition_filter(table, staged_partitions))
        )

    def count(self, table: TableSpec) -> int:
        """Count the rows that `read` returns, scanning them only after an interrupted write."""
        df = self.read(table)
        if self._standby(table).scope():
            return df.count()
        return count_parquet_rows(self.spark, self.location(table.name), df.schema)

    def read_partitions(self, table: TableSpec, values: Collection) -> DataFrame:
        """Read the given partitions. A value of `None` selects the null partition."""
        return self.read(table).filter(_partition_filter(table, values))

    def read_range(self, table: TableSpec, low: int, high: int) -> DataFrame:
        """Read the rows whose bucketed column is between `low` and `high`, with partition pruning.

        Spark cannot infer the bucket from the value, so both columns are filtered.
        """
        buckets = table.partition
        if not isinstance(buckets, RangeBuckets):
            raise ValueError(f"{table.name} is not partitioned by range")
        min_bucket = buckets.assign(lit(low))
        max_bucket = buckets.assign(lit(high))
        pruned_df = self.read(table).filter(
            col(buckets.name).between(min_bucket, max_bucket)
        )
        return pruned_df.filter(col(buckets.column).between(low, high)).drop(
            buckets.name
        )

    def replace(
        self,
        table: TableSpec,
        df: DataFrame,
        apply_layout: LayoutTransform | None = None,
    ) -> DataFrame:
        """Atomically overwrite the table with `df` and return the stored result.

        If the write is interrupted, `read` returns either all the old rows or all the new ones.
        `apply_layout` overrides how the rows are distributed across files after `table.shape`.
        """
        self.recover(table)
        standby = self._standby(table)
        apply_layout = apply_layout or table.arrange
        if standby.has_table():
            self._by_way_of_standby(table, df, OverwriteScope.TABLE, apply_layout)
        else:
            self._write(
                table,
                apply_layout(table.shape(df)),
                standby.folder,
                OverwriteScope.TABLE,
            )
            standby.become_table()
            self._register(table, like=df)
        return self._stored(table)

    def replace_partitions(
        self,
        table: TableSpec,
        df: DataFrame,
        apply_layout: LayoutTransform | None = None,
    ) -> None:
        """Like `replace`, but atomically overwrite only the partitions present in `df`."""
        self.recover(table)
        self._by_way_of_standby(
            table, df, OverwriteScope.PARTITIONS, apply_layout or table.arrange
        )

    def append(self, table: TableSpec, df: DataFrame) -> None:
        """Append `df`, creating the table if needed. A failure may leave a partial write."""
        if not self.has(table):
            self.replace(table, df)
            return
        self.recover(table)
        output_df = table.arrange(df).select(*self._stored(table).columns)
        output_df.write.insertInto(self._qualified(table))

    def recover(self, table: TableSpec) -> None:
        """Complete an overwrite that was interrupted after its rows were fully staged.

        Every write calls this first. Call it explicitly before reading rows to write them back.
        """
        if scope := self._standby(table).scope():
            self._take_over(table, scope, table.arrange)

    def _by_way_of_standby(
        self,
        table: TableSpec,
        df: DataFrame,
        scope: OverwriteScope,
        apply_layout: LayoutTransform,
    ) -> None:
        with self._standby(table).holding(table.shape(df), scope):
            self._take_over(table, scope, apply_layout)

    def _take_over(
        self, table: TableSpec, scope: OverwriteScope, apply_layout: LayoutTransform
    ) -> None:
        standby = self._standby(table)
        staged_df = standby.read()
        self._write(table, apply_layout(staged_df), self.location(table.name), scope)
        self._register(table, like=staged_df)
        standby.stand_down(scope)

    def _write(
        self, table: TableSpec, df: DataFrame, folder: str, scope: OverwriteScope
    ) -> None:
        writer = df.write.options(
            partitionOverwriteMode=scope.value, compression=PARQUET_CODEC
        )
        writer.parquet(folder, mode="overwrite", partitionBy=table.partition_columns)

    def _stored(self, table: TableSpec) -> DataFrame:
        if not self._in_catalog(table):
            self._register(
                table, like=self.spark.read.parquet(self.location(table.name))
            )
        self.spark.catalog.refreshTable(self._qualified(table))
        return self.spark.table(self._qualified(table))

    def _register(self, table: TableSpec, like: DataFrame) -> None:
        """Register the folder as an external table, so that dropping it never deletes the files."""
        name = self._qualified(table)
        if (
            self._in_catalog(table)
            and self.spark.catalog.getTable(name).tableType == "EXTERNAL"
        ):
            self.spark.sql(f"DROP TABLE {name}")
        partition_clause = (
            f"PARTITIONED BY (`{table.partition.name}`)" if table.partition else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table.shape(like).schema.toDDL()}) "
            f"USING parquet OPTIONS (compression '{PARQUET_CODEC}') {partition_clause} LOCATION {{folder}}",
            folder=self.location(table.name),
        )
        if table.partition:
            self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")

    def _standby(self, table: TableSpec) -> StandbyFolder:
        return StandbyFolder(self.spark, self.location(table.name))

    def _in_catalog(self, table: TableSpec) -> bool:
        return self.spark.catalog.tableExists(self._qualified(table))

    def _qualified(self, table: TableSpec) -> str:
        return f"`{self.database}`.`{table.name}`"


def _partition_filter(table: TableSpec, values: Collection) -> Column:
    partition = col(table.partition.name)
    is_selected = partition.isNotNull() & partition.isin(
        [v for v in values if v is not None]
    )
    return is_selected | partition.isNull() if None in values else is_selected

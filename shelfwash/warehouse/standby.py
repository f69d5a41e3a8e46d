"""Crash-safe overwrites using a staged copy of the new rows, which serves reads in the meantime.

Spark's overwrite deletes the old files first, so a job that fails midway would lose the table. The
new rows are therefore staged in a standby folder. A marker file then redirects reads to that folder
and is cleared once the table contains the same rows. Only the marker needs to change atomically.
"""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from enum import Enum

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from shelfwash.sources.folders import hadoop_path
from shelfwash.sources.parquet_files import write_parquet


class OverwriteScope(Enum):
    """The scope of an overwrite, mapped to Spark's `partitionOverwriteMode`."""

    TABLE = "static"
    PARTITIONS = "dynamic"


class StandbyFolder:
    """A staging folder located next to a table's folder."""

    def __init__(self, spark: SparkSession, table_folder: str) -> None:
        self._spark = spark
        self.folder = f"{table_folder}.standby"
        self._file_system, self._table = hadoop_path(spark, table_folder)
        self._path = self._table.suffix(".standby")

    def scope(self) -> OverwriteScope | None:
        """Return the scope of the pending overwrite, or `None` if the standby is inactive."""
        return next(
            (
                scope
                for scope in OverwriteScope
                if self._file_system.exists(self._mark(scope.name))
            ),
            None,
        )

    def read(self) -> DataFrame:
        """Read the staged rows."""
        return self._spark.read.parquet(self.folder)

    @contextmanager
    def holding(self, df: DataFrame, scope: OverwriteScope) -> Iterator[None]:
        """Stage `df` and activate the standby. Delete the staged copy if the block succeeds."""
        write_parquet(df, self.folder)
        self._file_system.create(self._mark(scope.name), False).close()
        yield
        self._file_system.delete(self._path, True)

    def stand_down(self, scope: OverwriteScope) -> None:
        """Deactivate the standby so that reads use the table's folder again."""
        self._rename(self._mark(scope.name), self._mark("NOTHING"))

    def has_table(self) -> bool:
        """Return whether the table's folder exists."""
        return self._file_system.exists(self._table)

    def become_table(self) -> None:
        """Rename the standby folder to the table's folder, which must not exist yet."""
        self._rename(self._path, self._table)

    def _mark(self, scope_name: str) -> JavaObject:
        return self._path.suffix(posixpath.join("/", f"_REPLACES_{scope_name}"))

    def _rename(self, src: JavaObject, dst: JavaObject) -> None:
        if not self._file_system.rename(src, dst):
            raise OSError(f"Could not rename {src} to {dst}")

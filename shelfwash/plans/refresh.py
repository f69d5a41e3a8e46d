"""Full refresh: stage each source, then replace its warehouse table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from shelfwash.operators.columns import union_all
from shelfwash.operators.profile import (
    TableProfile,
    count_distinct_with_null,
    null_cells,
)
from shelfwash.plans.staging import SourceResult, Staging, run_for_each_source
from shelfwash.warehouse.catalog import Warehouse
from shelfwash.warehouse.layout import TableSpec
from shelfwash.warehouse.tables import DECLARED_TABLES


def refresh(
    staging: Staging,
    warehouse: Warehouse,
    tables: Mapping[str, TableSpec] = DECLARED_TABLES,
    *,
    raise_on_error: bool = True,
) -> list[SourceResult]:
    """Stage and load all three sources.

    Tables are loaded only from data staged by this run, so a failed source keeps its existing
    table. Failures are raised after the other sources finish. To recover, rerun the refresh.
    """

    def stage_and_load(source: str) -> TableProfile:
        profile = staging.stage(source)
        warehouse.replace(tables[source], staging.read(source))
        return profile

    results = run_for_each_source(staging.spark, stage_and_load)
    if raise_on_error:
        raise_failures(results)
    return results


def raise_failures(results: list[SourceResult]) -> None:
    """Raise an `ExceptionGroup` with the errors of all failed sources, if there are any."""
    errors = {result.source: result.error for result in results if result.error}
    if errors:
        raise ExceptionGroup(
            f"Failed sources: {', '.join(errors)}", list(errors.values())
        )


def summarize_refresh(
    warehouse: Warehouse,
    results: list[SourceResult],
    tables: Mapping[str, TableSpec] = DECLARED_TABLES,
) -> DataFrame:
    """Return each source's status and table statistics. Statistics are null if the table is missing."""

    def build_summary_row(result: SourceResult) -> DataFrame:
        table = tables[result.source]
        labels = lit(table.name), lit(result.status)
        if not warehouse.has(table):
            return warehouse.spark.range(1).select(
                *labels, *[lit(None).cast("long")] * 4
            )
        table_df = warehouse.read(table)
        partition_column = table.partition and table.partition.name
        return table_df.agg(
            *labels,
            count("*"),
            _distinct_count_or_zero(partition_column),
            _distinct_count_or_zero(table.cluster_by),
            null_cells([name for name in table_df.columns if name != partition_column]),
        )

    column_names = (
        "table_name",
        "status",
        "row_count",
        "partition_count",
        "cluster_keys",
        "null_cells",
    )
    return union_all(
        build_summary_row(result).toDF(*column_names) for result in results
    )


def summarize_partitions(warehouse: Warehouse, table: TableSpec) -> DataFrame:
    """Count rows and distinct cluster keys per partition. An unpartitioned table has one null bucket."""
    bucket = col(table.partition.name) if table.partition else lit(None).cast("long")
    return (
        warehouse.read(table)
        .groupBy(lit(table.name).alias("table_name"), bucket.alias("bucket"))
        .agg(
            count("*").alias("row_count"),
            _distinct_count_or_zero(table.cluster_by).alias("cluster_keys"),
        )
    )


def value_counts(
    warehouse: Warehouse, table: TableSpec, columns: list[str]
) -> DataFrame:
    """Count rows per value of each given column. Values are cast to strings, and nulls are included."""
    string_df = warehouse.read(table).select(
        *(col(name).cast("string") for name in columns)
    )
    return (
        string_df.unpivot([], columns, "column_name", "value")
        .groupBy(lit(table.name).alias("table_name"), "column_name", "value")
        .agg(count("*").alias("row_count"))
    )


def _distinct_count_or_zero(column: str | None) -> Column:
    return count_distinct_with_null(column) if column else lit(0).cast("long")

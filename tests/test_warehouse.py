from dataclasses import replace
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import char, col, lit, raise_error, spark_partition_id, when

from shelfwash.warehouse import merge
from shelfwash.warehouse.catalog import Warehouse
from shelfwash.warehouse.compaction import compact_partitions
from shelfwash.warehouse.layout import RangeBuckets, TableSpec
from shelfwash.warehouse.standby import OverwriteScope, StandbyFolder
from shelfwash.warehouse.tables import DECADES, SINGLE_YEARS
from shelfwash.workspace import unique_name
from tests.support import create_df, get_physical_plan, collect_rows, settings

BOOKS_TABLE = TableSpec("books", partition=DECADES, cluster_by="author")
KEYED_BOOKS_TABLE = merge.KeyedTable(BOOKS_TABLE, ("isbn",), ("version",))
BOOK_SCHEMA = "isbn string, author string, year int, version int"
EXISTING_ROWS = [
    ("a", "Ito", 1985, None),
    ("b", "Roy", 1994, 1),
    ("c", None, None, 1),
    ("d", "Orr", 0, 1),
]


@pytest.fixture
def loaded(spark, warehouse) -> Warehouse:
    warehouse.replace(BOOKS_TABLE, create_df(spark, EXISTING_ROWS, BOOK_SCHEMA))
    return warehouse


def get_table_dir(warehouse: Warehouse) -> Path:
    return Path(urlparse(warehouse.location(BOOKS_TABLE.name)).path)


def list_data_files(warehouse: Warehouse) -> set[Path]:
    return set(get_table_dir(warehouse).rglob("*.parquet"))


def reopened(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse folder under a new database to simulate a later Spark application."""
    return Warehouse(warehouse.spark, unique_name("reopened"), warehouse.folder)


def content(warehouse: Warehouse) -> list[tuple]:
    return sorted(
        collect_rows(KEYED_BOOKS_TABLE.read(warehouse).drop("year_bucket")), key=str
    )


def merge_rows(warehouse: Warehouse, rows: list[tuple]) -> None:
    KEYED_BOOKS_TABLE.merge(warehouse, create_df(warehouse.spark, rows, BOOK_SCHEMA))


def with_write_failure(df):
    """Return a DataFrame that raises an error in any task that writes its rows."""
    failing_col = when(spark_partition_id() >= 0, raise_error("lost")).otherwise(
        col("isbn")
    )
    return df.withColumn("isbn", failing_col)


def fail_while_writing(monkeypatch) -> None:
    """Inject a failure into tasks that write to a table's own directory."""
    original_arrange = TableSpec.arrange
    monkeypatch.setattr(
        TableSpec, "arrange", lambda *args: with_write_failure(original_arrange(*args))
    )


def inject_failure_before(target_class: type, method_name: str, call: int = 1):
    """Return a function that patches a method to raise instead of running on the given call."""

    def apply_patch(monkeypatch) -> None:
        original_method = getattr(target_class, method_name)
        call_counter = iter(range(1, 100))

        def failing_method(*args, **kwargs):
            if next(call_counter) == call:
                raise PySparkException("lost")
            return original_method(*args, **kwargs)

        monkeypatch.setattr(target_class, method_name, failing_method)

    return apply_patch


def test_range_buckets_handle_null_boundary_and_out_of_range_values(spark):
    expected = {
        None: None,
        -(2**31): 0,
        1799: 0,
        1800: 1,
        1809: 1,
        1810: 2,
        2029: 23,
        2030: 24,
    }
    years_df = create_df(spark, [(year,) for year in expected], "year int")
    assert (
        dict(collect_rows(years_df.select("year", DECADES.assign(col("year")))))
        == expected
    )
    with pytest.raises(ValueError):
        RangeBuckets("year", 0, 10, 3)


def test_files_are_sorted_and_skewed_cluster_key_spans_multiple_files(spark, warehouse):
    author_col = when(col("id") % 3 > 0, "m").otherwise(char(col("id") % 26 + ord("a")))
    books_df = spark.range(3_000).select(
        "id", author_col.alias("author"), lit(1999).alias("year")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        warehouse.replace(BOOKS_TABLE, books_df)

    files = sorted(list_data_files(warehouse))
    authors_per_file = [
        pyarrow.parquet.read_table(file)["author"].to_pylist() for file in files
    ]
    assert all(names == sorted(names) for names in authors_per_file)
    assert all(earlier[-1] <= later[0] for earlier, later in pairwise(authors_per_file))
    assert max(map(len, authors_per_file)) < 1_500


def test_range_read_prunes_partitions(loaded):
    for file in list_data_files(loaded):
        if file.parent.name not in ("year_bucket=19", "year_bucket=20"):
            file.write_text("overwritten by the test, so that opening this file fails")
    assert collect_rows(loaded.read_range(BOOKS_TABLE, 1986, 1994)) == [
        EXISTING_ROWS[1]
    ]


def test_count_uses_parquet_aggregate_pushdown(loaded, monkeypatch):
    plans = []
    df_class = type(loaded.read(BOOKS_TABLE))
    original_count = df_class.count

    def spy_count(df):
        plans.append(get_physical_plan(df.groupBy().count()))
        return original_count(df)

    monkeypatch.setattr(df_class, "count", spy_count)
    assert loaded.count(BOOKS_TABLE) == len(EXISTING_ROWS)
    assert len(plans) == 1 and "PushedAggregation: [COUNT(*)]" in plans[0]
    assert loaded.spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


@pytest.mark.parametrize("table", [BOOKS_TABLE, TableSpec("plain")])
def test_count_handles_null_rows_duplicates_and_empty_tables(spark, tmp_path, table):
    warehouse = Warehouse(
        spark, unique_name("counted"), str(tmp_path / "reader's 100% tables")
    )
    for rows in ([*EXISTING_ROWS, (None,) * 4] * 2, []):
        warehouse.replace(table, create_df(spark, rows, BOOK_SCHEMA))
        assert warehouse.count(table) == len(rows)


@pytest.mark.parametrize(("load", "size"), [("replace", 2), ("replace_partitions", 5)])
def test_count_uses_standby_copy_after_interrupted_load(spark, loaded, load, size):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        PySparkException, match="lost"
    ):
        fail_while_writing(patch)
        getattr(loaded, load)(
            BOOKS_TABLE, create_df(spark, EXISTING_ROWS[:1] * 2, BOOK_SCHEMA)
        )
    assert reopened(loaded).count(BOOKS_TABLE) == size


def test_changing_partitioning_removes_old_layout(spark, warehouse):
    books_df = create_df(spark, EXISTING_ROWS, BOOK_SCHEMA)
    warehouse.replace(replace(BOOKS_TABLE, partition=SINGLE_YEARS), books_df)
    old_files = list_data_files(warehouse)
    warehouse.replace(BOOKS_TABLE, books_df)

    assert content(warehouse) == EXISTING_ROWS
    assert not old_files & list_data_files(warehouse)
    buckets = {
        path.name.partition("=")[2]
        for path in get_table_dir(warehouse).glob("year_bucket=*")
    }
    assert buckets == {"0", "19", "20", "__HIVE_DEFAULT_PARTITION__"}
    assert [path.name for path in get_table_dir(warehouse).parent.iterdir()] == [
        BOOKS_TABLE.name
    ]
    assert [table.name for table in spark.catalog.listTables(warehouse.database)] == [
        BOOKS_TABLE.name
    ]


def test_failed_reload_after_restart_leaves_table_unchanged(spark, loaded):
    original_files = list_data_files(loaded)
    new_df = create_df(spark, EXISTING_ROWS[:1], BOOK_SCHEMA)
    with pytest.raises(PySparkException, match="lost"):
        reopened(loaded).replace(BOOKS_TABLE, with_write_failure(new_df))
    assert (
        list_data_files(loaded) == original_files
        and content(reopened(loaded)) == EXISTING_ROWS
    )

    reopened(loaded).replace(BOOKS_TABLE, new_df)
    assert content(reopened(loaded)) == EXISTING_ROWS[:1]
    assert len(list(get_table_dir(loaded).parent.rglob("*.parquet"))) == 1


@pytest.mark.parametrize(
    "break_off",
    [fail_while_writing, inject_failure_before(StandbyFolder, "stand_down")],
)
def test_reload_interrupted_during_file_replacement_is_committed(
    spark, loaded, break_off
):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        PySparkException, match="lost"
    ):
        break_off(patch)
        reopened(loaded).replace(
            BOOKS_TABLE, create_df(spark, EXISTING_ROWS[:2], BOOK_SCHEMA)
        )
    assert content(reopened(loaded)) == EXISTING_ROWS[:2]

    with pytest.raises(PySparkException, match="lost"):
        reopened(loaded).replace(
            BOOKS_TABLE,
            with_write_failure(create_df(spark, EXISTING_ROWS, BOOK_SCHEMA)),
        )
    assert content(reopened(loaded)) == EXISTING_ROWS[:2]

    reopened(loaded).replace(
        BOOKS_TABLE, create_df(spark, EXISTING_ROWS[3:], BOOK_SCHEMA)
    )
    assert content(reopened(loaded)) == EXISTING_ROWS[3:]
    assert len(list(get_table_dir(loaded).parent.rglob("*.parquet"))) == 1


def test_standby_is_not_overwritten_while_it_is_the_only_copy(spark, warehouse):
    books_df = create_df(spark, EXISTING_ROWS, BOOK_SCHEMA)
    standby = StandbyFolder(spark, warehouse.location(BOOKS_TABLE.name))
    with pytest.raises(PySparkException), standby.holding(
        BOOKS_TABLE.shape(books_df), OverwriteScope.TABLE
    ):
        raise PySparkException("lost after the old folder was removed")

    with pytest.raises(PySparkException, match="lost"):
        warehouse.replace(BOOKS_TABLE, with_write_failure(books_df))
    assert content(reopened(warehouse)) == EXISTING_ROWS


def test_failed_initial_load_creates_no_table(spark, warehouse):
    with pytest.raises(PySparkException, match="lost"):
        warehouse.replace(
            BOOKS_TABLE,
            with_write_failure(create_df(spark, EXISTING_ROWS, BOOK_SCHEMA)),
        )
    assert not reopened(warehouse).has(BOOKS_TABLE)


def test_tables_persist_across_catalogs(loaded):
    assert reopened(loaded).read(BOOKS_TABLE).dtypes == loaded.read(BOOKS_TABLE).dtypes
    merge_rows(reopened(loaded), [("a", "Ito", 1998, 1)])
    merge_rows(reopened(loaded), [("a", "Ito", 1999, 2)])
    assert content(reopened(loaded)) == [("a", "Ito", 1999, 2), *EXISTING_ROWS[1:]]


def test_warehouse_path_supports_special_characters(spark, tmp_path):
    warehouse_dir = str(tmp_path / "reader's 100% tables")
    for rows in (EXISTING_ROWS, EXISTING_ROWS[:1]):
        warehouse = Warehouse(spark, unique_name("escaped"), warehouse_dir)
        warehouse.replace(BOOKS_TABLE, create_df(spark, rows, BOOK_SCHEMA))
        assert content(warehouse) == rows


def test_merge_compacts_when_changes_exceed_size_threshold(loaded, monkeypatch):
    monkeypatch.setattr(merge, "COMPACT_AT_BYTES", 0)
    merge_rows(loaded, [("a", "Ito", None, 1)])
    assert loaded.read(KEYED_BOOKS_TABLE.changes).isEmpty()
    assert content(loaded) == [("a", "Ito", None, 1), *EXISTING_ROWS[1:]]


def test_failed_merge_leaves_table_unchanged_and_retry_is_idempotent(loaded):
    updated_row = ("b", "Roy", 1995, 2)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        PySparkException, match="lost"
    ):
        fail_while_writing(patch)
        merge_rows(loaded, [updated_row])
    assert content(loaded) == EXISTING_ROWS

    for _ in range(2):
        merge_rows(loaded, [updated_row])
    assert content(loaded) == [EXISTING_ROWS[0], updated_row, *EXISTING_ROWS[2:]]


@pytest.mark.parametrize(
    "break_off",
    [
        fail_while_writing,
        inject_failure_before(StandbyFolder, "stand_down"),
        inject_failure_before(StandbyFolder, "holding", call=2),
        inject_failure_before(StandbyFolder, "stand_down", call=2),
    ],
)
def test_merge_after_interrupted_compaction_keeps_one_row_per_key(loaded, break_off):
    merge_rows(loaded, [("a", "Ito", 2015, 1)])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        PySparkException, match="lost"
    ):
        break_off(patch)
        KEYED_BOOKS_TABLE.compact(loaded)
    reopened_warehouse = reopened(loaded)
    assert content(reopened_warehouse) == [("a", "Ito", 2015, 1), *EXISTING_ROWS[1:]]

    merge_rows(reopened_warehouse, [("a", "Ito", 2016, 2)])
    KEYED_BOOKS_TABLE.compact(reopened_warehouse)
    assert content(reopened_warehouse) == [("a", "Ito", 2016, 2), *EXISTING_ROWS[1:]]


def test_file_compaction_recovers_from_failure_and_preserves_other_partitions(
    spark, loaded
):
    for _ in range(2):
        loaded.append(BOOKS_TABLE, create_df(spark, EXISTING_ROWS[:3], BOOK_SCHEMA))
    expected = content(loaded)
    partition_filter = col("year_bucket") == 19
    other_files = {
        file for file in list_data_files(loaded) if file.parent.name != "year_bucket=19"
    }
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        PySparkException, match="lost"
    ):
        inject_failure_before(StandbyFolder, "stand_down")(patch)
        compact_partitions(loaded, BOOKS_TABLE, partition_filter)
    for file in list_data_files(loaded) - other_files:
        file.write_text("overwritten by the test, as if the commit had got halfway")
    assert content(reopened(loaded)) == expected

    compact_partitions(reopened(loaded), BOOKS_TABLE, partition_filter)
    assert content(reopened(loaded)) == expected
    assert (
        other_files < list_data_files(loaded)
        and len(list_data_files(loaded) - other_files) == 1
    )

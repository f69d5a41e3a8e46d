"""Test the batch jobs and the CLI on synthetic CSV files."""

import csv
import logging
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.errors import AnalysisException

from shelfwash import cli
from shelfwash.cleaning.books import clean_books
from shelfwash.marts.dimensions import book_dimension
from shelfwash.plans import exports, queries
from shelfwash.plans.refresh import refresh, summarize_refresh
from shelfwash.plans.settings import Settings
from shelfwash.plans.staging import Staging, write_raw_sources
from shelfwash.sources.dataset import Dataset
from shelfwash.statements import load_statement
from shelfwash.warehouse.tables import DECLARED_TABLES
from shelfwash.workspace import unique_name
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    connect_duckdb,
    collect_rows,
    settings,
)

BOOKS_HEADER = "ISBN,Book-Title,Book-Author,Year-Of-Publication,Publisher,Image-URL-S,Image-URL-M,Image-URL-L"
RAW_CSV_FILES = {
    "Books.csv": [
        BOOKS_HEADER,
        '001,"Two\nLines",Kim Ito,1999,Acme,s,m,l',
        '001,"A"";Roy",2005,B',
    ],
    "Users.csv": ["User-ID,Location,Age", '1,"leeds, yorkshire, england",34.0', "2,,"],
    "Ratings.csv": ["User-ID,ISBN,Book-Rating", "1,001,0", "1,001,0"],
}


def write_raw_files(folder: Path, *, copies: int = 1, without: str = "") -> str:
    folder.mkdir()
    for filename, (header, *records) in RAW_CSV_FILES.items():
        if filename != without:
            (folder / filename).write_text("\n".join([header, *records * copies]))
    return str(folder)


def test_staging_profiles_sources_and_warns_on_nulls(spark, tmp_path, caplog):
    raw_dir = write_raw_files(tmp_path / "raw")
    staging_dir = str(tmp_path / "staging")
    staging = Staging(
        spark, Settings.for_folders(raw_dir, staging_dir), run_time=at(hours=1)
    )
    staging.stage_all()
    caplog.clear()
    with caplog.at_level(logging.INFO, "shelfwash"):
        books_profile, users_profile, ratings_profile = (
            result.profile for result in staging.stage_all()
        )

    assert books_profile.measures == {"marked_titles": 1, "distinct_isbns": 1}
    assert (books_profile.row_count, books_profile.nulls["publisher"]) == (2, 1)
    assert (users_profile.nulls["age"], users_profile.nulls["country"]) == (1, 0)
    assert not any(ratings_profile.nulls.values())
    warned_sources = [
        record.args[0] for record in caplog.records if record.levelno == logging.WARNING
    ]
    assert sorted(warned_sources) == ["books", "users"]
    assert collect_rows(staging.read("ratings")) == [(1, "001", 0, at(hours=1))] * 2


def test_staging_continues_after_missing_source(spark, tmp_path):
    raw_dir = write_raw_files(tmp_path / "raw", without="Books.csv")
    staging = Staging(spark, Settings.for_folders(raw_dir, str(tmp_path / "staging")))
    assert_same_rows(
        staging.summary(staging.stage_all()),
        [
            ("books", "failed", None, None, None),
            ("users", "ok", 2, 2, 2),
            ("ratings", "ok", 2, 2, 0),
        ],
    )


def test_failed_refresh_preserves_existing_table_until_rerun(
    spark, warehouse, tmp_path
):
    def run_refresh(dir_name: str, **file_options) -> None:
        raw_dir = write_raw_files(tmp_path / dir_name, **file_options)
        refresh(
            Staging(spark, Settings.for_folders(raw_dir, str(tmp_path / "staging"))),
            warehouse,
        )

    def get_row_counts() -> list[int]:
        return [warehouse.read(table).count() for table in DECLARED_TABLES.values()]

    run_refresh("first")
    user_files = warehouse.read(DECLARED_TABLES["users"]).inputFiles()
    with pytest.raises(ExceptionGroup, match="users"):
        run_refresh("incomplete", copies=2, without="Users.csv")
    assert get_row_counts() == [4, 2, 4]
    assert warehouse.read(DECLARED_TABLES["users"]).inputFiles() == user_files

    run_refresh("complete", copies=2)
    assert get_row_counts() == [4, 4, 4]


def test_initial_refresh_can_report_failure_without_raising(spark, warehouse, tmp_path):
    raw_dir = write_raw_files(tmp_path / "raw", without="Users.csv")
    staging = Staging(spark, Settings.for_folders(raw_dir, str(tmp_path / "staging")))
    assert_same_rows(
        summarize_refresh(warehouse, refresh(staging, warehouse, raise_on_error=False)),
        [
            ("books_stg", "ok", 2, 2, 2, 3),
            ("users_stg", "failed", None, None, None, None),
            ("ratings_stg", "ok", 2, 0, 0, 0),
        ],
    )


def test_books_export_maps_columns_by_header_and_ignores_inferred_numeric_types(
    spark, tmp_path
):
    header = ",".join(reversed(BOOKS_HEADER.split(",")))
    records = ["l,m,s,07,1999.0,Ito,Tides,001", "l,m,s,8,2001,,1,002"]
    (tmp_path / "in.csv").write_text("\n".join([header, *records]))
    assert_same_rows(
        exports.export_books_csv(
            spark, str(tmp_path / "in.csv"), str(tmp_path / "out")
        ),
        [
            ("001", "Tides", "Ito", None, "07", "s", "m", "l"),
            ("002", "1", None, 2001, "8", "s", "m", "l"),
        ],
    )


def test_books_export_parses_source_once_after_schema_inference(
    spark, tmp_path, monkeypatch
):
    source_path = tmp_path / "in.csv"
    original_materialize = exports.materialize
    source_path.write_text("\n".join(RAW_CSV_FILES["Books.csv"]))

    def materialize_and_truncate_source(df):
        materialized_df = original_materialize(df)
        source_path.write_text("")
        return materialized_df

    monkeypatch.setattr(exports, "materialize", materialize_and_truncate_source)
    assert (
        exports.export_books_csv(spark, str(source_path), str(tmp_path / "out")).count()
        == 2
    )


def test_recent_books_export_matches_sql(spark, given_data, tmp_path):
    books_df = clean_books(Dataset(spark, given_data).raw_books)
    exports.export_recent_books(books_df, str(tmp_path))
    files = [file.open(newline="", encoding="utf-8") for file in tmp_path.glob("*.csv")]
    exported = [
        (r["title"], r["author"], int(r["year"]))
        for f in files
        for r in csv.DictReader(f)
    ]
    expected = (
        connect_duckdb(given_data).sql(load_statement("recent_books_export")).fetchall()
    )
    assert_same_rows(
        exported,
        [(title or "", author or "", year) for title, author, year in expected],
    )


def test_compaction_writes_one_file_per_closed_day(spark, awkward_data):
    report = queries.compact_rating_deliveries(spark, awkward_data).toArrow()
    daily_stats = report.drop_columns(["bytes_before", "files_before", "files_after"])
    assert_matches_sql(
        daily_stats, connect_duckdb(awkward_data), load_statement("deliveries_per_day")
    )
    for day in report.to_pylist():
        assert day["files_before"] == day["deliveries"] and day["bytes_before"] > 0
        assert day["files_after"] == (1 if day["closed"] else day["files_before"])


def test_author_counts_export_is_sorted_across_files(spark, given_data, tmp_path):
    books_df = clean_books(Dataset(spark, given_data).raw_books)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = exports.export_author_counts(books_df, str(tmp_path))

    files = sorted(tmp_path.glob("*.csv"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(files) > 1
    assert [int(row["position"]) for row in rows] == list(
        range(1, ranked_df.count() + 1)
    )


OUT_OF_ORDER_BATCH_FILTERS = ["feed_id % 2 = 1", "feed_id % 2 = 0", "feed_id % 3 = 0"]


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_refresh_command(spark, command, tmp_path):
    database = unique_name("library")
    dir_args = [
        "--raw",
        write_raw_files(tmp_path / "raw"),
        "--staging",
        tmp_path / "staging",
    ]
    command(
        "refresh",
        *dir_args,
        "--warehouse",
        tmp_path / "our tables",
        "--database",
        database,
    )
    assert_same_rows(
        spark.table(f"{database}.users_stg").select(
            "city", "region", "country", "age_bucket"
        ),
        [("Leeds", "Yorkshire", "UK", 4), ("Unknown", "Unknown", "Unknown", None)],
    )


def test_refresh_command_loads_corrected_books_table(spark, command, tmp_path):
    # Synthetic row with shifted columns and a mis-decoded accent.
    (tmp_path / "catalogue.txt").write_text(
        """7,'PÃ?Â¨re";Roy',2005,Acme,s,m,l""", "utf-8"
    )
    (tmp_path / "load.toml").write_text(f"""
        books = {{path = "{tmp_path}/catalogue.txt", header = false, quote = "'", escape = "'"}}
        cleaning = {{title_rules = "corrected", realign_urls = true, abbreviations = ["leeds"]}}
        """)
    database = unique_name("library")
    dir_args = [
        "--raw",
        write_raw_files(tmp_path / "raw"),
        "--staging",
        tmp_path / "staging",
    ]
    target_args = ["--warehouse", tmp_path / "tables", "--database", database]
    command("refresh", *dir_args, *target_args, "--settings", tmp_path / "load.toml")

    book = spark.table(f"{database}.books_stg").first()
    assert book[:8] == ("7", "Père", "Roy", 2005, "Acme", "s", "m", "l")
    assert spark.table(f"{database}.users_stg").filter("city = 'LEEDS'").count() == 1


@pytest.mark.parametrize("text", ["[book]", "books.path = 'in.csv'"])
def test_incomplete_or_misspelled_settings_are_rejected(text):
    with pytest.raises(ValueError):
        Settings.from_toml(text)


def test_stage_command_fails_if_any_source_fails(command, tmp_path):
    raw_dir = write_raw_files(tmp_path / "raw", without="Ratings.csv")
    with pytest.raises(ExceptionGroup, match="ratings"):
        command("stage", "--raw", raw_dir, "--staging", tmp_path / "staging")
    assert sorted(path.name for path in (tmp_path / "staging").iterdir()) == [
        "books",
        "users",
    ]


def test_query_and_list_commands(spark, command, given_data, tmp_path, capsys):
    args = (
        "query",
        "key_profile",
        "--data",
        given_data,
        "--output",
        tmp_path / "result",
    )
    command(*args)
    with pytest.raises(AnalysisException, match="already exists"):
        command(*args)
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5

    command("list")
    assert "\nkey_profile: " in capsys.readouterr().out


def test_raw_staging_and_warehouse_files_are_compressed(
    spark, warehouse, given_data, tmp_path
):
    dataset = Dataset(spark, given_data)
    job_settings = Settings.for_folders(
        str(tmp_path / "raw"), str(tmp_path / "staging")
    )
    write_raw_sources(spark, {"ratings": dataset.raw_ratings}, job_settings)
    staging = Staging(spark, job_settings)
    staging.stage("ratings")
    loaded_df = warehouse.replace(DECLARED_TABLES["ratings"], staging.read("ratings"))

    assert loaded_df.count() == dataset.raw_ratings.count()
    assert {file.suffix for file in (tmp_path / "raw").rglob("part-*")} == {".gz"}
    for file in [*staging.read("ratings").inputFiles(), *loaded_df.inputFiles()]:
        assert (
            pyarrow.parquet.read_metadata(file).row_group(0).column(0).compression
            == "ZSTD"
        )

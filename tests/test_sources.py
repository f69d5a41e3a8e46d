import csv
from itertools import product
from pathlib import Path

import pytest

from shelfwash import schemas
from shelfwash.sources import csv_files, large_csv, parquet_files
from shelfwash.sources.feeds import compute_landing_boundaries, split_by_landing_time
from shelfwash.sources.folders import folder_bytes
from tests.support import assert_same_rows, at, create_df, collect_rows, settings

# Synthetic values that tend to break CSV writers and readers.
EDGE_CASE_VALUES = [
    " x ",
    '"',
    '""',
    '\\"',
    "a\\",
    "#x",
    "\n",
    "a\r\nb",
    "\r",
    ",",
    ' "a" ',
    "null",
    "📘",
]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [(value, value) for value in [*EDGE_CASE_VALUES, None]]
    df = create_df(spark, rows, "first string, last string")
    csv_files.write_csv(df, str(tmp_path))
    assert_same_rows(csv_files.read_csv(spark, str(tmp_path), df.schema), rows)


def test_fully_quoted_csv_escapes_quotes_and_trims_whitespace(spark, tmp_path):
    df = create_df(
        spark, [(' a "b" ', 7, None)], "title string, year int, author string"
    )
    csv_files.write_csv(df, str(tmp_path), quote_all=True, trim=True)
    [file] = tmp_path.glob("*.csv")
    assert file.read_text() == '"title","year","author"\n"a ""b""","7",""\n'


def test_malformed_records_are_parsed_permissively_across_files(spark, tmp_path):
    # Synthetic records, deliberately malformed.
    expected = {
        "1,000000010X,0": (1, "000000010X", 0),
        "bad,0000000011,4.5": (None, "0000000011", None),
        "3,0000000022": (3, "0000000022", None),
        "4,0000000033,99" + ",extra" * 30_000: (4, "0000000033", 99),
        '5,"",7': (5, None, 7),
        '"+6","a\n""b""", 7': (6, 'a\n"b"', None),
        ",,": (None, None, None),
    }
    records_df = create_df(
        spark, enumerate([*expected, "", "  "]), schemas.CSV_RECORDS
    ).repartition(3)
    csv_files.write_csv_records(records_df, str(tmp_path), schemas.RAW_RATINGS)

    assert len(list(tmp_path.glob("part-*"))) > 1
    assert any("\n  \n" in file.read_text() for file in tmp_path.glob("part-*"))
    parsed_df = csv_files.read_csv(spark, str(tmp_path), schemas.RAW_RATINGS)
    assert_same_rows(parsed_df, expected.values())
    assert parsed_df.count() == len(expected)


@pytest.mark.parametrize(
    "content",
    [
        b"a,b,c\n1,x,5\r\n2,y,7\r\n",
        b"a,b,c\r\n1,x,5\n2,y,7\n",
        b'a,b,c\r\n1,x,5\r\n2,"p\r\nq"',
    ],
)
def test_csv_parsing_is_independent_of_file_size(spark, tmp_path, content):
    def read_rows() -> list[tuple]:
        return collect_rows(
            csv_files.read_csv(spark, str(tmp_path), schemas.RAW_RATINGS)
        )

    (tmp_path / "in.csv").write_bytes(content)
    small_file_rows = read_rows()
    large_file_conf = {
        "spark.sql.files.maxPartitionBytes": "4",
        "spark.sql.shuffle.partitions": "2000",
    }
    with settings(spark, large_file_conf):
        assert read_rows() == small_file_rows != []


def test_csv_without_multiline_fields_is_read_in_parallel(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "".join(f"{n},'it''s \"x\"',5\n \n" for n in range(50))
    )
    dialect = csv_files.CsvDialect(
        header=False, quote="'", escape="'", multi_line=False
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        df = csv_files.read_csv(spark, str(tmp_path), schemas.RAW_RATINGS, dialect)
        assert df.rdd.getNumPartitions() > 1
        assert_same_rows(df, [(n, 'it\'s "x"', 5) for n in range(50)])


@pytest.mark.parametrize("share_bytes", [101, 10**6])
def test_large_csv_split_read_matches_standard_read(spark, tmp_path, share_bytes):
    record_like_value = "1,a,b\nn,a,b\n" * 40
    pairs = [
        *product([*EDGE_CASE_VALUES, "a\n\nb"], repeat=2),
        (record_like_value, "end"),
    ]
    records = [(number, *pair) for number, pair in enumerate(pairs)] + [
        (),
        ("x",),
        ("", "", ""),
    ]
    path = str(tmp_path / "large.csv")
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [("n", "a", "b"), *records, (" ",)]
        )

    schema = schemas.schema_of(
        number=schemas.LONG, first=schemas.TEXT, last=schemas.TEXT
    )
    split_read_df = large_csv.read_large_csv(spark, path, schema, share_bytes)
    assert_same_rows(
        split_read_df, collect_rows(csv_files.read_csv(spark, path, schema))
    )


def test_schema_inference_preserves_leading_zeros_in_text_columns(spark, tmp_path):
    (tmp_path / "in.csv").write_text("code,amount,price\n007,3,1.5\n")
    df = csv_files.read_csv_inferred(spark, str(tmp_path), keep_as_text=["code"])
    assert df.dtypes == [("code", "string"), ("amount", "int"), ("price", "double")]
    assert collect_rows(df) == [("007", 3, 1.5)]


def test_repeated_single_file_writes_leave_one_file(spark, tmp_path):
    for _ in range(2):
        parquet_files.write_single_parquet_file(
            spark.range(0, 100, 1, 5), str(tmp_path)
        )
        assert len(list(tmp_path.glob("*.parquet"))) == 1
    assert parquet_files.read_parquet(spark, str(tmp_path)).count() == 100


def test_single_file_write_reads_compressed_part_files(spark, tmp_path, monkeypatch):
    part_sizes = []
    original_materialize = parquet_files.materialize

    def spy_materialize(df):
        materialized_df = original_materialize(df)
        part_sizes.extend(
            folder_bytes(spark, path) for path in materialized_df.inputFiles()
        )
        return materialized_df

    monkeypatch.setattr(parquet_files, "materialize", spy_materialize)
    df = spark.range(0, 30_000, 1, 3).selectExpr(
        "id", "repeat('place', 10) AS location"
    )
    parquet_files.write_single_parquet_file(df, str(tmp_path))
    assert len(part_sizes) == 3 and sum(part_sizes) < 3 * 30_000
    assert parquet_files.read_parquet(spark, str(tmp_path)).count() == 30_000


def test_parquet_scan_ignores_non_parquet_files(spark, tmp_path):
    parquet_files.write_parquet(spark.range(3), str(tmp_path))
    Path(tmp_path, "notes.txt").write_text("not data")
    assert parquet_files.read_parquet(spark, str(tmp_path)).count() == 3


def test_feed_splits_into_consecutive_landing_time_ranges(spark):
    rows = [(hour, at(hours=hour)) for hour in range(10)]
    feed_df = create_df(spark, rows, "n int, landed_at timestamp")
    batches = split_by_landing_time(feed_df, compute_landing_boundaries(feed_df, 3))
    hours = [sorted(row[0] for row in collect_rows(batch_df)) for batch_df in batches]
    assert hours == [[0, 1, 2, 3], [4, 5, 6], [7, 8, 9]]

"""Test the rows that pass validation. Rejected rows are checked against SQL elsewhere."""

import pytest

from shelfwash import schemas
from shelfwash.operators.profile import reconcile_row_counts
from shelfwash.quality import csv_checks, keys
from tests.support import assert_same_rows, create_df


def test_valid_records_are_staged_with_typed_schema(spark, tmp_path):
    # Synthetic records, two of them deliberately malformed.
    csv_lines = ['"007","a,b",+7', ",,", "1,a", "1,a,7.5"]
    records_df = create_df(spark, enumerate(csv_lines), schemas.CSV_RECORDS)
    output_dirs = str(tmp_path / "staging"), str(tmp_path / "quarantine")
    rejected_df = csv_checks.quarantine_records(records_df, "ratings", *output_dirs)

    staged_df = spark.read.parquet(str(tmp_path / "staging" / "ratings"))
    assert staged_df.schema == schemas.RAW_RATINGS
    assert_same_rows(staged_df, [(7, "a,b", 7), (None, None, None)])
    assert_same_rows(
        rejected_df.select("reason"), [("too_few_fields",), ("bad_rating",)]
    )


def test_valid_ratings_are_loaded_without_deduplication(spark, warehouse, tmp_path):
    valid_rows = [(1, "a", 0), (1, "a", 0)]
    ratings_df = create_df(
        spark, [*valid_rows, (1, "", 5), (2, "b", 5)], schemas.RAW_RATINGS
    )
    books_df = create_df(spark, [("a",), ("a",), ("",), (None,)], "isbn string")
    users_df = create_df(spark, [(1,), (1,), (None,)], "user_id long")
    rejected_df = keys.quarantine_ratings(
        ratings_df, books_df, users_df, warehouse, str(tmp_path)
    )

    assert_same_rows(warehouse.read(keys.ACCEPTED_RATINGS), valid_rows)
    assert_same_rows(
        rejected_df.select("reason"), [("missing_key",), ("unknown_user",)]
    )


def test_reconciliation_fails_on_missing_rows(spark):
    with pytest.raises(RuntimeError, match="of 5"):
        reconcile_row_counts("rows", spark.range(5), spark.range(3), spark.range(1))


def test_quarantine_fails_when_check_duplicates_ratings(
    spark, warehouse, tmp_path, monkeypatch
):
    ratings_df = create_df(spark, [(1, "a", 0)], schemas.RAW_RATINGS)
    checked_df = keys.check_ratings(ratings_df, ratings_df, ratings_df)
    monkeypatch.setattr(keys, "check_ratings", lambda *_: checked_df.union(checked_df))
    with pytest.raises(RuntimeError, match="of 1"):
        keys.quarantine_ratings(
            ratings_df, ratings_df, ratings_df, warehouse, str(tmp_path)
        )

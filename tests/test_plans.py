"""Test the physical plans of the highest-volume queries."""

import re

from shelfwash import session
from shelfwash.marts import dimensions, queries
from shelfwash.quality.csv_checks import validate_records
from shelfwash.schemas import RAW_RATINGS
from shelfwash.sources.dataset import Dataset
from tests.support import get_physical_plan, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_ratings_enriched_joins_book_dimension_last(spark, given_data):
    dataset = Dataset(spark, given_data)
    books_df = dimensions.book_dimension(dataset.raw_books)
    users_df = dimensions.user_dimension(dataset.raw_users, dataset.country_spellings)
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(
            dimensions.ratings_enriched(dataset.raw_ratings, books_df, users_df)
        )
    assert re.findall(r"SortMergeJoin.*?(isbn|user_id)#", plan) == ["isbn", "user_id"]


def test_rating_aggregates_are_shuffled_by_book_not_by_user(spark, given_data):
    plan = get_physical_plan(queries.book_rating_stats(spark, given_data))
    user_keyed_nodes = [
        node
        for node in plan.splitlines()
        if "user_id" in node.partition("functions=")[0]
    ]
    aggregates = [node for node in user_keyed_nodes if "HashAggregate" in node]
    assert aggregates and all("functions=[]" in node for node in aggregates)


def test_validate_records_parses_csv_once_without_shuffle(spark, given_data):
    validated_df = validate_records(
        Dataset(spark, given_data).csv_records("ratings"), RAW_RATINGS
    )
    plan = get_physical_plan(validated_df.filter("reason IS NULL"))
    assert plan.count("from_csv") == 1 and "Exchange" not in plan


def test_audience_cube_scales_partition_count_with_ratings_size(
    spark, given_data, monkeypatch
):
    size_bytes = session.estimate_size_bytes(Dataset(spark, given_data).raw_ratings)
    for num_partitions in (10, 20):
        monkeypatch.setattr(
            session, "PLANNED_BYTES_PER_PARTITION", size_bytes // num_partitions
        )
        with settings(spark, NO_BROADCAST_CONF):
            plan = get_physical_plan(queries.ratings_audience_cube(spark, given_data))
        partition_keys = re.findall(
            rf"hashpartitioning\((isbn|user_id)#[^)]*, {num_partitions}\)", plan
        )
        assert set(partition_keys) == {"isbn", "user_id"}

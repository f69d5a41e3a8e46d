"""Test author, country and place resolution. Names are synthetic, some deliberately corrupted."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import coalesce, col, substring_index, when

from shelfwash import schemas
from shelfwash.cleaning.users import clean_users
from shelfwash.functions.places import PLACEHOLDER_TOKENS
from shelfwash.resolution.authors import author_identities, resolve_credit_identities
from shelfwash.resolution.places import resolve_places
from shelfwash.sources.dataset import Dataset
from tests.support import get_dataset_dir, create_df, collect_rows

BOOK_SCHEMA = "author string, title string, publisher string"


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_credit_resolution_meets_precision_and_recall_on_synthetic_authors(spark):
    rng, people, credits = Random(3), [], []

    def generate_name() -> str:
        return "".join(rng.choices("ka lo mi ne ru sa te vo".split(), k=4)).title()

    for index in range(150):
        first, last = generate_name(), generate_name()
        similar_names = [
            (f"{first} Q.", last),
            (first[0] + generate_name().lower(), last),
            (last, first),
        ]
        people += [(first, last), *similar_names[index % 6 :][:1]]
    for person_id, (first, last) in enumerate(people):
        name_variants = [f"{first} {last}"] * 3 + [
            f"{first[0]}. {last}",
            f"{last}, {first}",
        ]
        for author in [*rng.choices(name_variants, k=7), f"{last} {first}".upper()]:
            title = f"Book {person_id}, part {rng.randrange(2)}"
            credits.append(
                (person_id, len(credits), author, title, f"House {person_id % 7}")
            )

    credits_df = create_df(
        spark, [credit[1:] for credit in credits], schemas.AUTHOR_CREDITS
    )
    identity_by_credit = dict(
        collect_rows(
            resolve_credit_identities(credits_df).select("credit_id", "identity")
        )
    )
    confusion = Counter(
        (
            left[0] == right[0],
            identity_by_credit[left[1]] == identity_by_credit[right[1]],
        )
        for left, right in combinations(credits, 2)
    )
    assert (
        confusion[True, True] / (confusion[True, True] + confusion[True, False]) >= 0.9
    )
    assert (
        confusion[True, True] / (confusion[True, True] + confusion[False, True]) >= 0.9
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_resolve_places_recovers_held_out_countries(spark, scale):
    dataset = Dataset(spark, get_dataset_dir(scale))
    users_df = clean_users(dataset.raw_users, dataset.country_spellings)
    is_held_out = (col("user_id") % 5 == 0) & col("location").rlike(
        "^[^,]+,[^,]+,[^,]+$"
    )
    masked_location = when(is_held_out, substring_index("location", ",", 2))
    users_df = users_df.withColumn(
        "held_out", is_held_out & (col("country") != "Unknown")
    )
    users_df = users_df.withColumn("location", coalesce(masked_location, "location"))

    ground_truth = {
        (r.user_id, r.location): r.country
        for r in users_df.filter("held_out").collect()
    }
    resolved_df = resolve_places(users_df, dataset.country_spellings).filter(
        "confidence IS NOT NULL"
    )
    predictions = {(r.user_id, r.location): r.country for r in resolved_df.collect()}
    is_correct = [
        predictions[key] == country
        for key, country in ground_truth.items()
        if key in predictions
    ]
    assert len(is_correct) >= 0.6 * len(ground_truth)
    assert sum(is_correct) >= 0.85 * len(is_correct)

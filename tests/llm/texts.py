"""Synthetic text generators and sample documents for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """key id group count row size shard lane start pool term entry label features
    score vote probability kept rows labels n_words coverage contaminated origin payload""".split()


def words(count: int, seed: int, vocabulary: int = 50_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_text(count: int, seed: int, vocabulary: int = 50_000) -> str:
    return " ".join(words(count, seed, vocabulary))


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, "Ünïcödé, 漢字 and 📘.  No-break  spaces,  two spaces\n\nand lines. "),
    (6, generate_text(30, seed=1)),
    (6, generate_text(30, seed=1)),
    (7, generate_text(30, seed=1)),
    (-8, "x" * 5_000),
    (None, generate_text(20, seed=2)),
    (2**62, generate_text(250_000, seed=3, vocabulary=2_000)),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame with extra columns that expose column name collisions."""
    extra_columns = {
        name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
    }
    return create_df(spark, rows, DOCUMENT_SCHEMA).withColumns(extra_columns)

"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove near-duplicates and drop documents contaminated with
benchmark data, in that order. The remaining documents are tokenized and packed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwash.llm.corpus import Corpus
from shelfwash.llm.decontamination import drop_contaminated
from shelfwash.llm.near_duplicates import drop_near_duplicates
from shelfwash.llm.packing import pack_examples
from shelfwash.llm.queries import END_ID, PACKING_TOKENIZER
from shelfwash.llm.tokens import read_tokenizer
from shelfwash.llm.toxicity import fit_toxicity_model, is_held_out
from shelfwash.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the corpus labels and drop the documents it flags."""
    train_labels = Corpus(spark, sf_dir).labels.filter(~is_held_out(col("doc_id")))
    return fit_toxicity_model(docs, train_labels).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster with at least 80% five-word shingle similarity."""
    return drop_near_duplicates(docs, width=5, percent=80)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, with one row per document segment."""
    return pack_examples(docs, read_tokenizer(PACKING_TOKENIZER), END_ID)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus directory, materializing each stage's output as Parquet."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

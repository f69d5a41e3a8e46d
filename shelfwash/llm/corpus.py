"""Read a text corpus stored as a directory of Parquet tables."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit


@dataclass(frozen=True)
class Corpus:
    """Provides the corpus tables, each stored as a file or directory named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Training documents: `doc_id`, `text` and any metadata columns."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Toxicity labels for a subset of documents: `doc_id` and `toxic` (0 or 1)."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items that must be excluded from training: `item_id` and `text`."""
        return self._read("benchmark")

    @property
    def pages(self) -> DataFrame:
        """Crawled web pages: `page_id`, `url` and `html`."""
        return self._read("pages")

    @property
    def conversations(self) -> DataFrame:
        """Conversations, with one row per turn: `conv_id`, `turn`, `role` and `text`."""
        return self._read("conversations")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(posixpath.join(self.folder, f"{table}.parquet"))


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and null-filled `text` to avoid name collisions with helper columns."""
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))

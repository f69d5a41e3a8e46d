"""Clean and profile raw CSV files, and stage them as Parquet.

Each input is parsed once, with profile metrics collected during the write.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

from shelfwash import schemas
from shelfwash.cleaning.books import clean_books, has_shift_marker
from shelfwash.cleaning.users import clean_users
from shelfwash.functions.places import display_name
from shelfwash.operators.columns import with_ingested_at, union_all
from shelfwash.operators.profile import Profiler, TableProfile, null_cells, preview
from shelfwash.plans.settings import RAW_FILES, CleaningConfig, Settings, SourceConfig
from shelfwash.session import run_concurrently
from shelfwash.sources.countries import default_country_spellings
from shelfwash.sources.csv_files import read_csv, write_csv
from shelfwash.sources.parquet_files import read_parquet, write_parquet

log = logging.getLogger(__name__)


def write_raw_sources(
    spark: SparkSession, tables: Mapping[str, DataFrame], settings: Settings
) -> None:
    """Write tables, keyed by source name, as CSV using the configured paths and dialects.

    Multi-line files are gzipped. Spark cannot split them anyway, so no parallelism is lost.
    """

    def write_source(name: str) -> None:
        source = settings.sources[name]
        compression = "gzip" if source.dialect.multi_line else None
        write_csv(tables[name], source.path, source.dialect, compression=compression)

    run_concurrently(spark, write_source, tables)


def stage_books(
    spark: SparkSession,
    source: SourceConfig,
    cleaning: CleaningConfig,
    run_time: datetime | None = None,
) -> TableProfile:
    """Clean and stage the books, and return the profile of the raw rows."""
    raw_df = read_csv(spark, source.path, schemas.RAW_BOOKS, source.dialect)
    preview(raw_df, "raw books")
    profiler = Profiler("books", raw_df, marked_titles=count_if(has_shift_marker()))
    cleaned_df = clean_books(
        profiler.rows, rules=cleaning.title_rules, realign_urls=cleaning.realign_urls
    )
    write_parquet(with_ingested_at(cleaned_df, run_time), source.staging)
    # Cleaning does not modify the ISBN, so read the staged column to avoid a second CSV scan.
    distinct_isbns = (
        read_parquet(spark, source.staging).select("isbn").distinct().count()
    )
    return profiler.report(distinct_isbns=distinct_isbns)


def stage_users(
    spark: SparkSession,
    source: SourceConfig,
    cleaning: CleaningConfig,
    spellings: DataFrame,
    run_time: datetime | None = None,
) -> TableProfile:
    """Clean and stage the users, and return the profile of the cleaned rows."""
    raw_df = read_csv(spark, source.path, schemas.RAW_USERS, source.dialect)
    format_name = partial(
        display_name, noise=cleaning.noise_words, abbreviations=cleaning.abbreviations
    )
    profiler = Profiler(
        "users", with_ingested_at(clean_users(raw_df, spellings, format_name), run_time)
    )
    write_parquet(profiler.rows, source.staging)
    preview(read_parquet(spark, source.staging), "clean users", count=10)
    return profiler.report()


def stage_ratings(
    spark: SparkSession, source: SourceConfig, run_time: datetime | None = None
) -> TableProfile:
    """Stage the ratings with typed columns and an ingestion timestamp, and return their profile."""
    raw_df = read_csv(spark, source.path, schemas.RAW_RATINGS, source.dialect)
    preview(raw_df, "raw ratings")
    profiler = Profiler("ratings", raw_df)
    write_parquet(with_ingested_at(profiler.rows, run_time), source.staging)
    return profiler.report()


@dataclass(frozen=True)
class SourceResult:
    """The result of processing one source: its profile on success, or the error on failure."""

    source: str
    profile: TableProfile | None = None
    error: Exception | None = None

    @property
    def status(self) -> str:
        """`ok` or `failed`."""
        return "failed" if self.error else "ok"


def run_for_each_source(
    spark: SparkSession, job: Callable[[str], TableProfile]
) -> list[SourceResult]:
    """Run the job concurrently for books, users and ratings, isolating failures per source."""

    def try_run_job(source: str) -> SourceResult:
        try:
            return SourceResult(source, profile=job(source))
        except Exception as error:
            log.exception("%s failed; the other sources go on", source)
            return SourceResult(source, error=error)

    return run_concurrently(spark, try_run_job, RAW_FILES)


@dataclass(frozen=True)
class Staging:
    """A single run that stages CSV sources, using `run_time` as every row's ingestion timestamp.

    Without `spellings`, countries are matched against the built-in country spellings.
    """

    spark: SparkSession
    settings: Settings
    spellings: DataFrame | None = None
    run_time: datetime = field(default_factory=lambda: datetime.now(UTC))

    def stage(self, source: str) -> TableProfile:
        """Stage `books`, `users` or `ratings`."""
        source_config = self.settings.sources[source]
        cleaning = self.settings.cleaning
        if source == "books":
            return stage_books(self.spark, source_config, cleaning, self.run_time)
        if source == "users":
            spellings = self.spellings or default_country_spellings(self.spark)
            return stage_users(
                self.spark, source_config, cleaning, spellings, self.run_time
            )
        return stage_ratings(self.spark, source_config, self.run_time)

    def stage_all(self) -> list[SourceResult]:
        """Stage all three sources. A failure in one does not stop the others."""
        return run_for_each_source(self.spark, self.stage)

    def read(self, source: str) -> DataFrame:
        """Read the staged rows of a source."""
        return read_parquet(self.spark, self.settings.sources[source].staging)

    def summary(self, results: list[SourceResult]) -> DataFrame:
        """Return one row per source with its status and counts of rows read, rows staged and nulls."""
        return union_all(self._summary_row(result) for result in results)

    def _summary_row(self, result: SourceResult) -> DataFrame:
        if result.error:
            df, counts = self.spark.range(1), [lit(None)] * 3
        else:
            df = self.read(result.source)
            counts = [
                lit(result.profile.row_count),
                F.count("*"),
                null_cells(df.columns),
            ]
        return df.select(
            lit(result.source),
            lit(result.status),
            *(count.cast("long") for count in counts)
        ).toDF("table_name", "status", "rows_read", "rows_staged", "null_cells")

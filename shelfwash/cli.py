"""Command-line interface."""

import argparse
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import shelfwash
from shelfwash import schemas
from shelfwash.plans import exports
from shelfwash.plans.refresh import raise_failures, refresh
from shelfwash.plans.settings import RAW_FILES, Settings
from shelfwash.plans.staging import Staging
from shelfwash.registry import discover_queries
from shelfwash.session import start_session
from shelfwash.sources.countries import default_country_spellings
from shelfwash.sources.feeds import read_feed_stream
from shelfwash.streaming import staging as streams
from shelfwash.streaming.runner import StreamRunner, await_all
from shelfwash.warehouse.catalog import Warehouse
from shelfwash.warehouse.tables import DECLARED_TABLES, FILE_SCHEMA_TABLES

Arguments = argparse.Namespace

STAGING_STREAMS = {
    "books": (streams.stage_books, schemas.BOOK_FEED),
    "ratings": (streams.stage_ratings, schemas.RATING_FEED),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. The process exits with a non-zero status on failure."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(shelfwash.__name__).setLevel(logging.INFO)
    arguments.run(arguments)


def _stage(arguments: Arguments) -> None:
    """Clean the three CSV sources into Parquet staging folders."""
    raise_failures(_build_staging(start_session(), arguments).stage_all())


def _refresh(arguments: Arguments) -> None:
    """Stage the three CSV sources and replace their warehouse tables."""
    spark = start_session()
    warehouse = Warehouse(spark, arguments.database, arguments.warehouse)
    tables = FILE_SCHEMA_TABLES if arguments.file_schema else DECLARED_TABLES
    refresh(_build_staging(spark, arguments), warehouse, tables)


def _export_books(arguments: Arguments) -> None:
    """Clean a catalogue CSV into fully quoted CSV."""
    exports.export_books_csv(start_session(), arguments.source, arguments.target)


def _export_users(arguments: Arguments) -> None:
    """Clean a readers CSV into one Parquet file."""
    spark = start_session()
    spellings = _load_country_spellings(spark, arguments)
    exports.export_users_single_file(
        spark, arguments.source, arguments.target, spellings
    )


def _stream(arguments: Arguments) -> None:
    """Stage the deliveries of a feed as they land in an inbox folder."""
    spark = start_session()
    job, schema = STAGING_STREAMS[arguments.feed]
    stream_df = read_feed_stream(
        spark, arguments.source, schema, arguments.files_per_batch
    )
    runner = StreamRunner(spark, arguments.state, arguments.interval)
    await_all(job(runner, stream_df, target=arguments.target))


def _list(_: Arguments) -> None:
    """List the queries and what each is for."""
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _query(arguments: Arguments) -> None:
    """Run a query on a dataset folder, and show or save its result."""
    result_df = discover_queries()[arguments.name](start_session(), arguments.data)
    if arguments.output:
        result_df.write.parquet(arguments.output, mode="error")
    else:
        result_df.show(truncate=60)


def _build_staging(spark: SparkSession, arguments: Arguments) -> Staging:
    settings_toml = (
        arguments.settings.read_text(encoding="utf-8") if arguments.settings else ""
    )
    settings = Settings.from_toml(settings_toml, arguments.raw, arguments.staging)
    return Staging(spark, settings, _load_country_spellings(spark, arguments))


def _load_country_spellings(spark: SparkSession, arguments: Arguments) -> DataFrame:
    if arguments.countries:
        return spark.read.parquet(arguments.countries)
    return default_country_spellings(spark)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfwash", description=shelfwash.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Arguments], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    stage_cmd = add_command("stage", _stage)
    refresh_cmd = add_command("refresh", _refresh)
    books_cmd = add_command("export-books", _export_books)
    users_cmd = add_command("export-users", _export_users)
    stream_cmd = add_command("stream", _stream)
    query_cmd = add_command("query", _query)
    add_command("list", _list)

    for cmd in (stage_cmd, refresh_cmd):
        cmd.add_argument("--raw", help=f"holds {', '.join(RAW_FILES.values())}")
        cmd.add_argument("--staging", help="gets one Parquet folder per source")
        cmd.add_argument(
            "--settings", type=Path, help="TOML with paths, dialects and rules"
        )
    refresh_cmd.add_argument(
        "--warehouse", required=True, help="the folder of a new database"
    )
    refresh_cmd.add_argument(
        "--database", default="shelfwash", help="its name in the catalog"
    )
    refresh_cmd.add_argument(
        "--file-schema",
        action="store_true",
        help="keep the staged schemas, with yearly books",
    )

    stream_cmd.add_argument("feed", choices=STAGING_STREAMS)
    for cmd in (books_cmd, users_cmd, stream_cmd):
        cmd.add_argument("source")
        cmd.add_argument("target")
    for cmd in (stage_cmd, refresh_cmd, users_cmd):
        cmd.add_argument("--countries", help="Parquet rows of spelling and country")
    stream_cmd.add_argument(
        "--state", required=True, help="keeps the stream's progress"
    )
    stream_cmd.add_argument(
        "--interval", help="keep running, with a batch every so often"
    )
    stream_cmd.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in steps"
    )

    query_cmd.add_argument("name", choices=discover_queries(), metavar="name")
    query_cmd.add_argument("--data", required=True, help="the dataset folder")
    query_cmd.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser

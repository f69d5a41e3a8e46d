"""CSV readers and writers that support commas, newlines and doubled quotes in quoted fields."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_csv,
    inline,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructField, StructType

from shelfwash.schemas import TEXT

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33

_CORRUPT_RECORD_COLUMN = "_unparsed_record"


@dataclass(frozen=True)
class CsvDialect:
    """CSV format options for a source.

    With `multi_line`, files are not splittable, so Spark reads each in a single task. Disable it
    for large files without embedded newlines to read them in parallel.
    """

    header: bool = True
    quote: str = '"'
    escape: str = '"'
    multi_line: bool = True

    @property
    def field_options(self) -> dict[str, str]:
        """Spark CSV options for field quoting, escaping and the column limit."""
        # The parser fails on records with more than `maxColumns` fields, even in permissive mode.
        return {"quote": self.quote, "escape": self.escape, "maxColumns": "1000000"}


DEFAULT_DIALECT = CsvDialect()


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Read CSV by column position, nulling malformed or missing values and dropping extra fields.

    Whitespace-only records are skipped, unless the whitespace is the value of the only column.
    """
    df = spark.read.options(**dialect.field_options).csv(
        path,
        StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, TEXT)]),
        header=dialect.header,
        multiLine=dialect.multi_line,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    # Spark disallows reading only the corrupt record column, so also reference the last field.
    has_content = df[len(schema) - 1].isNotNull() | col(_CORRUPT_RECORD_COLUMN).rlike(
        r"\S"
    )
    return df.filter(col(_CORRUPT_RECORD_COLUMN).isNull() | has_content).drop(
        _CORRUPT_RECORD_COLUMN
    )


def parse_record(record: Column, schema: StructType) -> Column:
    """Parse a raw CSV record into the schema's columns, as permissively as `read_csv`."""
    # Wrap in a generator so each record is parsed once, however many filters use its fields.
    return inline(
        array(from_csv(record, schema.toDDL(), DEFAULT_DIALECT.field_options))
    )


def infer_csv_schema(
    spark: SparkSession, path: str, dialect: CsvDialect = DEFAULT_DIALECT
) -> StructType:
    """Infer column names from the header and types from a full scan of the data."""
    reader = spark.read.options(**dialect.field_options, inferSchema=True)
    return reader.csv(path, header=dialect.header, multiLine=dialect.multi_line).schema


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    dialect: CsvDialect = DEFAULT_DIALECT,
    *,
    keep_as_text: Collection[str] = (),
) -> DataFrame:
    """Read CSV with an inferred schema.

    Columns in `keep_as_text`, such as codes with leading zeros, are read as strings.
    """
    fields = [
        StructField(field.name, TEXT) if field.name in keep_as_text else field
        for field in infer_csv_schema(spark, path, dialect)
    ]
    return read_csv(spark, path, StructType(fields), dialect)


def write_csv(
    df: DataFrame,
    path: str,
    dialect: CsvDialect = DEFAULT_DIALECT,
    *,
    quote_all: bool = False,
    trim: bool = False,
    compression: str | None = None,
) -> None:
    """Overwrite `path` with CSV files, preserving surrounding whitespace unless `trim` is set."""
    df.write.options(**dialect.field_options).csv(
        path,
        mode="overwrite",
        header=dialect.header,
        compression=compression,
        quoteAll=quote_all,
        ignoreLeadingWhiteSpace=trim,
        ignoreTrailingWhiteSpace=trim,
    )


def write_csv_records(records: DataFrame, path: str, schema: StructType) -> None:
    """Write raw `csv_text` records verbatim, with a header in every file."""
    header = ",".join(schema.names) + "\n"
    is_first_row = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    lines = records.select(concat(when(is_first_row, header).otherwise(""), "csv_text"))
    lines.write.option("maxRecordsPerFile", 0).mode("overwrite").text(path)

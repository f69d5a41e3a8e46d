"""Validation of raw CSV records, to catch malformed data that a permissive read would hide."""

import posixpath
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    lit,
    regexp_replace,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from shelfwash.functions.numbers import DECIMAL_PATTERN, parse_strict_integer
from shelfwash.functions.text import count_occurrences, is_full_match
from shelfwash.operators.profile import reconcile_row_counts, aggregate_report_rows
from shelfwash.schemas import RAW_SCHEMAS, to_string_schema
from shelfwash.sources.csv_files import parse_record
from shelfwash.sources.parquet_files import read_parquet, write_parquet
from shelfwash.workspace import materialize

# Reject reason for each numeric column, used when a value cannot be parsed as the column's type.
NUMERIC_REJECT_REASONS = {"user_id": "bad_user_id", "book_rating": "bad_rating"}


class FieldType(IntEnum):
    """Inferred type of a CSV field, ordered from narrowest to widest."""

    EMPTY = 0
    INT = 1
    BIGINT = 2
    DOUBLE = 3
    STRING = 4


def field_count(record: Column) -> Column:
    """Count the fields in a record as the number of unquoted commas plus one."""
    return count_occurrences(regexp_replace(record, '"[^"]*"', ""), ",") + 1


def with_parsed_fields(records: DataFrame, schema: StructType) -> DataFrame:
    """Add each record's leading fields as string columns named after the schema's fields."""
    return records.select("*", parse_record(col("csv_text"), to_string_schema(schema)))


def validate_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Add the parsed fields, the field count and the first reject `reason` (null if valid)."""
    reject_conditions = {
        "too_few_fields": col("field_count") < len(schema),
        "too_many_fields": col("field_count") > len(schema),
    }
    for field in schema:
        if field.name in NUMERIC_REJECT_REASONS:
            raw_value = col(field.name)
            is_invalid = (
                raw_value.isNotNull()
                & parse_strict_integer(raw_value, field.dataType).isNull()
            )
            reject_conditions[NUMERIC_REJECT_REASONS[field.name]] = is_invalid
    reason = coalesce(
        *(when(condition, name) for name, condition in reject_conditions.items())
    )
    with_field_count = records.withColumn("field_count", field_count(col("csv_text")))
    return with_parsed_fields(with_field_count, schema).withColumn("reason", reason)


def quarantine_records(
    records: DataFrame, source: str, staging_dir: str, quarantine_dir: str
) -> DataFrame:
    """Stage valid records as typed rows, quarantine the rest, and return the quarantined rows."""
    spark = records.sparkSession
    schema = RAW_SCHEMAS[source]
    staging_path, quarantine_path = (
        posixpath.join(root, source) for root in (staging_dir, quarantine_dir)
    )
    is_valid = col("reason").isNull()
    typed_columns = (col(field.name).try_cast(field.dataType) for field in schema)
    rejected_text = when(~is_valid, col("csv_text")).alias("csv_text")
    audit_columns = "record_id", "reason", "field_count", rejected_text
    validated = materialize(
        validate_records(records, schema).select(*typed_columns, *audit_columns)
    )

    write_parquet(validated.filter(is_valid).select(*schema.names), staging_path)
    rejected = validated.filter(~is_valid).select(
        lit(source).alias("source"), "record_id", "reason", "field_count", "csv_text"
    )
    write_parquet(rejected, quarantine_path)

    rejected = read_parquet(spark, quarantine_path)
    reconcile_row_counts(
        f"{source} records", records, read_parquet(spark, staging_path), rejected
    )
    return rejected


def infer_field_types(records: DataFrame, schema: StructType) -> DataFrame:
    """For each field position, count values by type and infer the narrowest type that fits all."""
    field_types = with_parsed_fields(records, schema).select(
        *(_infer_field_type(col(name)).alias(name) for name in schema.names)
    )
    type_names = lit(
        [
            ("string" if member is FieldType.EMPTY else member.name.lower())
            for member in FieldType
        ]
    )

    def build_report_row(field_no: int, field_type: Column) -> dict[str, Column]:
        return {
            "field_no": lit(field_no),
            "empty_values": count_if(field_type == FieldType.EMPTY),
            "whole_values": count_if(
                field_type.between(FieldType.INT, FieldType.BIGINT)
            ),
            "decimal_values": count_if(field_type == FieldType.DOUBLE),
            "text_values": count_if(field_type == FieldType.STRING),
            "inferred_type": get(type_names, zeroifnull(F.max(field_type))),
        }

    fields = enumerate(schema.names, start=1)
    return aggregate_report_rows(
        field_types,
        (build_report_row(field_no, col(name)) for field_no, name in fields),
    )


def _infer_field_type(field: Column) -> Column:
    return (
        when(field.isNull(), FieldType.EMPTY)
        .when(~is_full_match(field, DECIMAL_PATTERN), FieldType.STRING)
        .when(field.try_cast("int").isNotNull(), FieldType.INT)
        .when(field.try_cast("bigint").isNotNull(), FieldType.BIGINT)
        .otherwise(FieldType.DOUBLE)
    )

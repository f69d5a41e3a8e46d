"""Numeric parsing and helpers. Invalid input parses to null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, pmod, when
from pyspark.sql.types import DataType

from shelfwash.functions.text import is_full_match

INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = rf"{INTEGER_PATTERN}(?:\.[0-9]+)?(?:[eE]{INTEGER_PATTERN})?"

VALID_AGE_RANGE = (5, 100)
VALID_YEAR_RANGE = (1800, 2029)


def parse_strict_integer(text: Column, data_type: DataType | str) -> Column:
    """Parse an optionally signed integer. Surrounding whitespace or overflow returns null."""
    return when(is_full_match(text, INTEGER_PATTERN), text.try_cast(data_type))


def parse_int(text: Column) -> Column:
    """Parse an optionally signed integer, ignoring outer whitespace. `1999.0` returns null."""
    return when(is_full_match(text, rf"\s*{INTEGER_PATTERN}\s*"), text.try_cast("int"))


def parse_age(text: Column) -> Column:
    """Parse a decimal string such as `34.0` as a 32-bit float and truncate it toward zero."""
    return text.try_cast("float").try_cast("int")


def age_anomaly(age: Column, bounds: tuple[int, int] = VALID_AGE_RANGE) -> Column:
    """Return 1 if the age is out of bounds, otherwise 0. Null ages are not flagged."""
    return coalesce((~age.between(*bounds)).cast("int"), lit(0))


def null_if_out_of_range(value: Column, bounds: tuple[int, int]) -> Column:
    """Return the value if it is within the inclusive bounds, otherwise null."""
    return when(value.between(*bounds), value)


def floor_to_ten(value: Column) -> Column:
    """Round down to a multiple of ten."""
    return value - pmod(value, lit(10))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division without converting to floating point."""
    return call_function("div", dividend, lit(divisor))

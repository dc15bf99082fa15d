"""Strict parsers for numbers and dates in agency files. Malformed values become null.

Spark's casts are more lenient than the file formats (they accept ``+5`` or ``1e3``), so each value is validated
against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A *-?[0-9]{1,9} *\z"
_DECIMAL = r"\A *-?[0-9]+(\.[0-9]+)? *\z"
_MONTH_YEAR = r"\A([0-9]{1,2})/([1-9][0-9]{3})\z"
_MONTH_DAY_YEAR = r"\A([0-9]{1,2})/([0-9]{1,2})/([1-9][0-9]{3})\z"
_YEAR_MONTH = r"\A([1-9][0-9]{3})([0-9]{2})\z"


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an integer of up to nine digits with an optional minus sign, ignoring surrounding spaces."""
    return F.when(_matches(text, _INTEGER), text.try_cast(data_type))


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse a plain decimal number, rounding half away from zero. Return null if it overflows ``data_type``."""
    return F.when(_matches(text, _DECIMAL), text.try_cast(data_type))


def parse_month_year(text: Column) -> Column:
    """Parse ``M/YYYY`` as the first day of that month."""
    return _parse_date(text, _MONTH_YEAR, "$2-$1-01")


def parse_month_day_year(text: Column) -> Column:
    """Parse ``M/D/YYYY`` as a date."""
    return _parse_date(text, _MONTH_DAY_YEAR, "$3-$1-$2")


def parse_year_month(value: Column) -> Column:
    """Parse a ``YYYYMM`` string or integer as the first day of that month."""
    return _parse_date(value.cast("string"), _YEAR_MONTH, "$1-$2-01")


def _parse_date(text: Column, pattern: str, iso_replacement: str) -> Column:
    return F.when(
        _matches(text, pattern),
        F.regexp_replace(text, pattern, iso_replacement).try_cast("date"),
    )


def _matches(text: Column, pattern: str) -> Column:
    return F.rlike(text, F.lit(pattern))

"""Numeric validation, parsing and formatting."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwatch.functions.columns import ColumnOrName, as_column, matches_fully

_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"


def is_finite(value: ColumnOrName) -> Column:
    """Return true unless the value is null, NaN or infinite. Allows Parquet predicate pushdown."""
    number = as_column(value)
    return number.isNotNull() & (number > -math.inf) & (number < math.inf)


def is_positive(value: ColumnOrName) -> Column:
    """Return true for finite numbers greater than zero, and false otherwise."""
    number = as_column(value)
    return number.isNotNull() & (number > 0) & (number < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(value)
    return F.when(F.abs(number) < math.inf, number)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, or return null. Unlike a cast, this does not trim whitespace."""
    return F.when(matches_fully(text, _INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a finite double, or return null. Unlike a cast, this rejects 'NaN', '1f' and ' 1'."""
    return F.when(
        matches_fully(text, _DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
    )


def number_text(value: ColumnOrName) -> Column:
    """Format a double as its shortest round-trip string, e.g. 12.0, 0.25, 1.5E-5, 3.0E7.

    Java versions before 19 print extra digits for some numbers in scientific notation. These are
    removed so that event IDs do not depend on the cluster's Java version.
    """
    number = as_column(value)
    text = number.cast("string")
    candidates = [
        F.format_string(f"%.{precision}E", number) for precision in (14, 15, 16)
    ]
    shortest = F.coalesce(*(F.when(c.cast("double") == number, c) for c in candidates))
    normalized = F.regexp_replace(shortest, r"(\.\d+?)0*E\+?(-?)0*(\d+)", "$1E$2$3")
    return F.when(text.rlike(r"\.\d{15,}E"), normalized).otherwise(text)

"""Format and parse history lists: `[a, b, c]` strings holding an alert's baseline data."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwatch.functions.columns import ColumnOrName, as_column, matches_fully
from tickwatch.functions.numbers import parse_number
from tickwatch.functions.times import parse_time_text

_SEPARATOR = ", "
_WHITE_SPACE = " \t\n\r\f\v"


def join_items(items: ColumnOrName) -> Column:
    """Join an array of number or timestamp strings into an unbracketed history list segment."""
    return F.array_join(items, _SEPARATOR)


def slice_items(segment: ColumnOrName, start: Column, end: Column) -> Column:
    """Slice a segment by zero-based item index, from `start` (inclusive) to `end` (exclusive)."""
    prefix = F.call_function(
        "substring_index", segment, F.lit(_SEPARATOR), end.cast("int")
    )
    return F.call_function(
        "substring_index", prefix, F.lit(_SEPARATOR), (start - end).cast("int")
    )


def format_list(items: ColumnOrName) -> Column:
    """Format an array of item strings or non-empty segments as a history list."""
    return F.concat(F.lit("["), join_items(items), F.lit("]"))


def list_length(text: ColumnOrName) -> Column:
    """Count the items in a history list produced by `format_list`."""
    text = as_column(text)
    comma_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(",")))
    return F.when(text == "[]", 0).otherwise(comma_count + 1).cast("bigint")


def _trim(text: Column) -> Column:
    return F.btrim(text, F.lit(_WHITE_SPACE))


def _parse(text: ColumnOrName, parse_item: Callable[[Column], Column]) -> Column:
    trimmed = _trim(as_column(text))
    items = F.when(
        matches_fully(trimmed, r"\[\s*\]"), F.array().cast("array<string>")
    ).when(
        trimmed.like("[%]"),
        F.split(trimmed.substr(F.lit(2), F.length(trimmed) - 2), ","),
    )
    return F.transform(F.transform(items, _trim), parse_item)


def parse_numbers(text: ColumnOrName) -> Column:
    """Parse a history list into doubles. Truncated lists and invalid items become null."""
    return _parse(text, parse_number)


def parse_times(text: ColumnOrName) -> Column:
    """Parse a history list into timestamps. Truncated lists and invalid items become null."""
    return _parse(text, parse_time_text)


def is_fully_parsed(parsed: ColumnOrName) -> Column:
    """Return true where a parsed history list and all of its items are non-null."""
    return as_column(parsed).isNotNull() & F.forall(parsed, F.isnotnull)

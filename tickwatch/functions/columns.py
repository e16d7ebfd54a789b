"""Small helpers for functions that accept a column or its name."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def all_not_null(*cols: ColumnOrName) -> Column:
    """Return true where all columns are non-null."""
    return all_of(as_column(col).isNotNull() for col in cols)


def matches_fully(text: Column, pattern: str) -> Column:
    """Return true where the regular expression matches the entire string."""
    return text.rlike(rf"\A(?:{pattern})\z")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression for `withColumn` so that it is evaluated only once per row.

    The optimizer inlines a column's expression into every downstream filter that references it,
    which repeats expensive work such as parsing. It does not inline through a generator.
    """
    return F.explode_outer(F.array(expr))

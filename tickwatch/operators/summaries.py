"""Mergeable aggregates for `ordered.with_running_aggregates`."""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tickwatch.functions.columns import ColumnOrName
from tickwatch.functions.moments import (
    merge_moments_array,
    merge_moments,
    aggregate_moments,
    running_moments,
)


@dataclass(frozen=True)
class Summary:
    """An aggregate over a group, a window of rows, a window of partial results, or two partials."""

    of_group: Column
    of_rows: Callable[[WindowSpec], Column]
    of_summaries: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def total(value: ColumnOrName) -> Summary:
    """Build a sum aggregate that yields 0 for a window frame with no values."""

    def sum_over(column: ColumnOrName, frame: WindowSpec) -> Column:
        return F.zeroifnull(F.sum(column).over(frame))

    return Summary(F.sum(value), lambda frame: sum_over(value, frame), sum_over, add)


def highest(value: ColumnOrName) -> Summary:
    """Build a max aggregate that ignores nulls; structs compare field by field."""
    maximum = F.max(value)
    return Summary(
        maximum,
        maximum.over,
        lambda partials, frame: F.max(partials).over(frame),
        F.greatest,
    )


def lowest(value: ColumnOrName) -> Summary:
    """Build a min aggregate that ignores nulls; structs compare field by field."""
    minimum = F.min(value)
    return Summary(
        minimum,
        minimum.over,
        lambda partials, frame: F.min(partials).over(frame),
        F.least,
    )


def moments(value: ColumnOrName) -> Summary:
    """Build an aggregate for the count, mean and dispersion of the non-null values."""
    return Summary(
        aggregate_moments(value),
        lambda frame: running_moments(value, frame),
        lambda partials, frame: merge_moments_array(
            F.collect_list(partials).over(frame)
        ),
        merge_moments,
    )

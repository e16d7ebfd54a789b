"""Mergeable summary statistics for count, mean and variance.

A set of values is summarized as (n, mean, m2), where m2 is the sum of squared deviations from the
mean; all three are 0 for an empty set. Summaries are merged with the pairwise formula of Chan,
Golub and LeVeque (1979). Sums of squares are never subtracted, so very small and near-constant
prices keep their precision, and identical values have a variance of exactly zero.
"""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tickwatch.functions.columns import ColumnOrName, as_column

Moments = tuple[int, float, float]
EMPTY_MOMENTS: Moments = (0, 0.0, 0.0)

# Score differences below this tolerance are treated as floating-point rounding error.
ROUNDING_TOLERANCE = 1e-12


def _as_struct(n: Column, mean: Column, m2: Column) -> Column:
    return F.struct(n.alias("n"), mean.alias("mean"), m2.alias("m2"))


def aggregate_moments(value: ColumnOrName) -> Column:
    """Compute the moments of a group's non-null values."""
    n, min_value = F.count(value), F.min(value)
    has_variance = min_value < F.max(value)
    mean = F.when(has_variance, F.avg(value)).otherwise(F.zeroifnull(min_value))
    return _as_struct(
        n, mean, F.when(has_variance, F.var_pop(value) * n).otherwise(0.0)
    )


def running_moments(value: ColumnOrName, window: WindowSpec) -> Column:
    """Compute running moments of non-null values over a frame starting at UNBOUNDED PRECEDING.

    Values are shifted by the partition's first non-null value, which all such frames share.
    """
    first_value = F.first(value, ignorenulls=True).over(window)
    shifted = as_column(value) - F.coalesce(first_value, value)
    n = F.count(value).over(window)
    mean = first_value + F.avg(shifted).over(window)
    return _as_struct(
        n, F.zeroifnull(mean), F.zeroifnull(F.var_pop(shifted).over(window) * n)
    )


def merge_moments(left: Column, right: Column) -> Column:
    """Merge the moments of two sets of values."""
    n = left["n"] + right["n"]
    delta = right["mean"] - left["mean"]
    mean_shift = delta * (right["n"] / F.greatest(n, F.lit(1)))
    return _as_struct(
        n,
        left["mean"] + mean_shift,
        left["m2"] + right["m2"] + left["n"] * mean_shift * delta,
    )


def merge_moments_array(partial_moments: Column) -> Column:
    """Merge a small array of moments structs into one."""
    empty_moments = F.expr(
        "CAST((0, 0, 0) AS struct<n: bigint, mean: double, m2: double>)"
    )
    return F.aggregate(partial_moments, empty_moments, merge_moments)


def summarize_moments(moments: Column, count_col: str) -> Column:
    """Expand moments into `count_col`, `mean` and population `std` columns for `select`.

    `mean` and `std` are null for an empty set. Using a generator keeps downstream filters from
    re-evaluating the whole expression.
    """
    n = moments["n"]
    mean = F.when(n > 0, moments["mean"])
    std = F.sqrt(F.try_divide(moments["m2"], n))
    return F.inline_outer(
        F.array(F.struct(n.alias(count_col), mean.alias("mean"), std.alias("std")))
    )


def z_score(value: ColumnOrName, mean: ColumnOrName, std: ColumnOrName) -> Column:
    """Compute the absolute z-score, or 0 if the standard deviation is zero or null.

    An overflowed standard deviation also yields 0, as Spark would rank NaN above every threshold.
    """
    value = as_column(value)
    mean = as_column(mean)
    std = as_column(std)
    return F.when((std > 0) & (std < math.inf), F.abs(value - mean) / std).otherwise(
        0.0
    )


def snap_to_half_step(score: Column) -> Column:
    """Round a score to the nearest multiple of 0.5 if it is within `ROUNDING_TOLERANCE`.

    Repeated values can put a score exactly on a threshold, where floating-point error must not
    determine whether an alert fires.
    """
    rounded = F.rint(score * 2) / 2
    return F.when(F.abs(score - rounded) < ROUNDING_TOLERANCE, rounded).otherwise(score)


def merge_moments_local(left: Moments, right: Moments) -> Moments:
    """Merge two moments tuples. Pure-Python version of `merge_moments` for use inside tasks."""
    if not left[0] or not right[0]:
        return left if left[0] else right
    n = left[0] + right[0]
    delta = right[1] - left[1]
    mean_shift = delta * (right[0] / n)
    return n, left[1] + mean_shift, left[2] + right[2] + delta * mean_shift * left[0]


def summarize_moments_local(moments: Moments) -> tuple[int, float, float]:
    """Return the count, mean and population standard deviation, all 0 for an empty set."""
    n, mean, m2 = moments
    return n, mean, math.sqrt(m2 / n) if n else 0.0

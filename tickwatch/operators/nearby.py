"""As-of and range lookups in a time series, without a range join.

Probe rows are unioned with the points and sorted within each time period. Running aggregates then
compute the result for each probe.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.times import micros
from tickwatch.operators.groups import Groups
from tickwatch.operators.ordered import with_running_aggregates
from tickwatch.operators.series import Series
from tickwatch.operators.summaries import Summary, highest, lowest

# Points near a period boundary are replicated to the adjacent period; this keeps the overhead low.
_TOLERANCES_PER_PERIOD = 100


def _scan_periods(
    probes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    before: Mapping[str, Summary],
    after: Mapping[str, Summary],
) -> DataFrame:
    """For each probe, aggregate its period's points at or before its `_place`, and those after."""
    combined_df = probes.withColumn("_probe", F.lit(True)).unionByName(
        points.withColumn("_probe", F.lit(False)), allowMissingColumns=True
    )
    groups = Groups.measure(combined_df, *keys, "_period")
    return with_running_aggregates(
        combined_df, groups, ["_place", "_probe"], before, after
    ).filter("_probe")


def _period_start(timestamp: Column, width: int) -> Column:
    return timestamp - F.pmod(timestamp, width)


def with_nearest_value(
    probes: DataFrame,
    time: Column,
    points: DataFrame,
    series: Series,
    tolerance: timedelta,
) -> DataFrame:
    """Add `nearest_value`: the value of the series point nearest to `time`, if within `tolerance`.

    Ties go to the earlier point, then to the lower value.
    """
    max_distance = micros(tolerance)
    timestamp = F.col("_place")
    value = F.col("_value")
    width = max(max_distance, 1) * _TOLERANCES_PER_PERIOD
    periods = F.array_distinct(
        F.array(
            *(
                _period_start(timestamp + offset, width)
                for offset in (-max_distance, max_distance)
            )
        )
    )
    values_df = points.select(
        *series.keys,
        series.micros(points).alias("_place"),
        F.col(series.value).alias("_value"),
    )

    def build_nearest_summary(sign: int) -> Summary:
        return lowest(
            F.when(~F.col("_probe"), F.struct((sign * timestamp).alias("at"), value))
        )

    scanned_df = _scan_periods(
        probes.withColumn("_place", F.unix_micros(time)).withColumn(
            "_period", _period_start(timestamp, width)
        ),
        values_df.withColumn("_period", F.explode(periods)),
        series.keys,
        before={"_earlier": build_nearest_summary(-1)},
        after={"_later": build_nearest_summary(1)},
    )
    gap_before = timestamp + F.col("_earlier.at")
    gap_after = F.col("_later.at") - timestamp
    nearest = F.when(
        gap_before <= F.least(gap_after, F.lit(max_distance)), F.col("_earlier._value")
    ).when(gap_after <= max_distance, F.col("_later._value"))
    return scanned_df.select(*probes.columns, nearest.alias("nearest_value"))


def summarise_spans(
    probes: DataFrame,
    points: DataFrame,
    series: Series,
    start: Column,
    duration: timedelta,
) -> DataFrame:
    """Add the `low`, `high` and `latest` value in the interval (`start`, `start` + `duration`].

    Ties for `latest` go to the highest value. Identical probes are deduplicated. Periods are as
    long as the interval, so each interval covers the end of one period and the start of the next.
    """
    width = micros(duration)
    keys = list(series.keys)
    value = F.col("_value")

    def assign_periods(df: DataFrame, timestamp: Column) -> DataFrame:
        return df.withColumns(
            {
                "_period": _period_start(timestamp, width),
                "_place": F.pmod(timestamp, width),
            }
        )

    split_probes = probes.withColumn("_half", F.expr("explode(array(0L, 1L))"))
    split_probes = assign_periods(
        split_probes, F.unix_micros(start) + F.col("_half") * width
    )
    candidate_points = (
        assign_periods(points, series.micros(points))
        .select(*keys, "_period", "_place", F.col(series.value).alias("_value"))
        .join(
            split_probes.select(*keys, "_period").distinct(),
            [*keys, "_period"],
            "left_semi",
        )
    )
    timestamped_value = F.when(~F.col("_probe"), F.struct("_period", "_place", value))
    summaries = {
        "low": lowest(value),
        "high": highest(value),
        "latest": highest(timestamped_value),
    }
    scanned_df = _scan_periods(
        split_probes,
        candidate_points,
        keys,
        before={f"_{name}_before": summary for name, summary in summaries.items()},
        after={f"_{name}_after": summary for name, summary in summaries.items()},
    )
    partial_aggs = {
        name: F.expr(f"if(_half = 0, _{name}_after, _{name}_before)")
        for name in summaries
    }
    return scanned_df.groupBy(*probes.columns).agg(
        F.min(partial_aggs["low"]).alias("low"),
        F.max(partial_aggs["high"]).alias("high"),
        F.max(partial_aggs["latest"])["_value"].alias("latest"),
    )

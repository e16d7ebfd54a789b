"""Detector tuning: row-based rolling statistics and the distribution of their z-scores.

This z-score intentionally differs from the detector's: it is signed, uses a row-based rather than
time-based window, includes the current row and uses the sample standard deviation.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwatch.functions.columns import all_not_null
from tickwatch.functions.numbers import finite_or_null
from tickwatch.operators.groups import WHOLE_TABLE, Groups
from tickwatch.operators.lagged import sum_lagged_products
from tickwatch.operators.ordered import nulls_last, with_rolling_columns, with_sequence
from tickwatch.plans.detection import TICKS, ticks
from tickwatch.schemas import create_combinations_df
from tickwatch.session import checkpoint
from tickwatch.settings import CANDIDATE_THRESHOLDS, DEFAULT_METRIC

# Window sizes in rows: 30 minutes to 6 hours at a five-minute poll interval.
VOLATILITY_WINDOWS = (6, 12, 18, 36, 72)
SCORE_WINDOW = 12
MAX_LAG = 72

HISTORY_ORDER = ("id", "event_ts", "event_id", "price", "percent_change_1h")

_NORMAL_QUANTILE_975 = 1.959964


def build_ordered_history(events: DataFrame) -> DataFrame:
    """Sort rows by `HISTORY_ORDER` across partitions and add a zero-based `position`."""
    numbered = with_sequence(events, WHOLE_TABLE, nulls_last(*HISTORY_ORDER))
    return numbered.select((F.col("seq") - 1).alias("position"), *events.columns)


def _pooled_mean(window_size: int, block_size: int) -> Column:
    """Compute the mean of the last `window_size` rows from the `_stretch_<k>` block statistics."""
    num_blocks = window_size // block_size
    return F.expr(
        f"({' + '.join(f'_stretch_{k}.mean' for k in range(num_blocks))}) / {num_blocks}"
    )


def _pooled_std(window_size: int, block_size: int) -> Column:
    """Compute the window's sample standard deviation from within- and between-block variance."""
    num_blocks = window_size // block_size
    within = " + ".join(f"_stretch_{k}.variance" for k in range(num_blocks))
    offsets = [f"(_stretch_{k}.mean - _stretch_0.mean)" for k in range(num_blocks)]
    sum_of_squares = " + ".join(f"{offset} * {offset}" for offset in offsets)
    between = f"{sum_of_squares} - pow({' + '.join(offsets)}, 2) / {num_blocks}"
    return F.expr(f"sqrt(({within} + {between}) * {block_size} / {window_size - 1})")


def rolling_statistics(
    events: DataFrame,
    metric: str = DEFAULT_METRIC,
    volatility_windows: Sequence[int] = VOLATILITY_WINDOWS,
    score_window: int = SCORE_WINDOW,
) -> DataFrame:
    """Compute `vol_<window>`, `rolling_mean`, `rolling_std` and `zscore` for each row.

    Rows with a null `id` or `event_ts` are dropped. A statistic is null if its window is incomplete
    or contains a missing value.

    Spark re-aggregates a sliding frame for every row. To limit that cost, only one short frame (a
    block whose size divides every window) is aggregated, and each window is pooled from lagged blocks.
    """
    window_sizes = [score_window, *volatility_windows]
    if min(window_sizes) < 2:
        raise ValueError("a window needs at least two rows")
    value = finite_or_null(metric)
    block_size = math.gcd(*window_sizes)

    def aggregate_current_block(window_spec: WindowSpec) -> dict[str, Column]:
        frame = window_spec.rowsBetween(1 - block_size, 0)
        mean = F.avg(value).over(frame)
        variance = F.var_pop(value).over(frame)
        block_stats = F.struct(mean.alias("mean"), variance.alias("variance"))
        return {
            "_stretch_0": F.when(F.count(value).over(frame) == block_size, block_stats)
        }

    def get_lagged_blocks(window_spec: WindowSpec) -> dict[str, Column]:
        block_indices = range(1, max(window_sizes) // block_size)
        return {
            f"_stretch_{k}": F.lag("_stretch_0", k * block_size).over(window_spec)
            for k in block_indices
        }

    valid_events = events.select("id", "event_id", "event_ts", metric).filter(
        all_not_null("id", "event_ts")
    )
    order_cols = ["event_ts", "event_id", metric]
    windowed = with_rolling_columns(
        valid_events,
        Groups.measure(valid_events, "id"),
        order_cols,
        max(window_sizes) - 1,
        aggregate_current_block,
        get_lagged_blocks,
    )
    return windowed.select(
        *valid_events.columns,
        "seq",
        *(
            _pooled_std(size, block_size).alias(f"vol_{size}")
            for size in volatility_windows
        ),
        _pooled_mean(score_window, block_size).alias("rolling_mean"),
        _pooled_std(score_window, block_size).alias("rolling_std"),
    ).withColumn("zscore", F.try_divide(value - F.col("rolling_mean"), "rolling_std"))


def excess_kurtosis() -> Column:
    """Return an aggregate for the excess kurtosis of `zscore`, null if the scores are constant."""
    return F.when(F.min("zscore") < F.max("zscore"), F.kurtosis("zscore")).alias(
        "excess_kurtosis"
    )


def sweep_thresholds(
    scores: DataFrame, *keys: str, thresholds: Sequence[float] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Compute the flagged fraction of all rows, including unscored ones, by `keys` and threshold."""
    flagged_counts = F.array(
        *(F.count_if(F.abs("zscore") > threshold) for threshold in thresholds)
    )
    return (
        scores.groupBy(*keys)
        .agg(
            F.map_from_arrays(F.lit(list(thresholds)), flagged_counts).alias(
                "by_threshold"
            ),
            F.count("*").alias("total_rows"),
            F.count("zscore").alias("scored_rows"),
            excess_kurtosis(),
        )
        .select("*", F.explode("by_threshold").alias("threshold", "flagged"))
        .select(
            *keys,
            "threshold",
            "flagged",
            "total_rows",
            "scored_rows",
            F.try_divide("flagged", "total_rows").alias("flagged_share"),
            "excess_kurtosis",
        )
    )


def compute_score_tails(scores: DataFrame) -> DataFrame:
    """Compute the score range and excess kurtosis per coin, plus an overall row with a null `id`."""
    rollup_scores = scores.filter(all_not_null("zscore")).selectExpr(
        "explode(array(id, NULL)) AS id", "zscore"
    )
    overall_placeholder = create_combinations_df(scores.sparkSession).selectExpr(
        "NULL AS id", "NULL AS zscore"
    )
    return (
        rollup_scores.unionByName(overall_placeholder)
        .groupBy("id")
        .agg(
            F.count("zscore").alias("scored_rows"),
            F.min("zscore").alias("min_z"),
            F.max("zscore").alias("max_z"),
            excess_kurtosis(),
        )
    )


def score_histogram(scores: DataFrame, num_bins: int = 100) -> DataFrame:
    """Count the scores in `num_bins` equal-width bins; the last bin includes its upper edge."""
    values = checkpoint(scores.select("zscore").filter(all_not_null("zscore")))
    low, high = values.agg(F.min("zscore"), F.max("zscore")).first()
    if low is None:
        low, high, num_output_bins = 0.0, 1.0, 0
    else:
        low, high, num_output_bins = (
            (low, high, num_bins) if low < high else (low - 0.5, high + 0.5, num_bins)
        )
    bin_width = (high - low) / num_bins
    bin_index = F.least(
        F.floor((F.col("zscore") - low) / bin_width), F.lit(num_bins - 1)
    )
    return (
        scores.sparkSession.range(0, num_output_bins, 1, 1)
        .join(values.groupBy(bin_index.alias("id")).count(), "id", "left")
        .select(
            F.col("id").cast("int").alias("bin"),
            (low + (F.col("id") + 0.5) * bin_width).alias("bin_center"),
            F.zeroifnull("count").alias("ticks"),
        )
    )


def compute_autocorrelation(
    events: DataFrame, metric: str = DEFAULT_METRIC, max_lag: int = MAX_LAG
) -> DataFrame:
    """Compute `acf` and Bartlett's 95% confidence `band` around 0 per coin and lag (in ticks)."""
    lag_window = Window.partitionBy("id").orderBy("lag")
    preceding_lags = lag_window.rowsBetween(Window.unboundedPreceding, -1)
    # The sum includes lag 0, whose acf is 1.
    variance = (2 * F.sum(F.col("acf") ** 2).over(preceding_lags) - 1) / F.col("ticks")
    return (
        sum_lagged_products(ticks(events, metric), TICKS, max_lag)
        .withColumn("squares", F.first("products").over(lag_window))
        .filter("lag < size AND squares > 0")
        .selectExpr(
            "id", "int(lag) AS lag", "size AS ticks", "products / squares AS acf"
        )
        .withColumn("band", F.zeroifnull(_NORMAL_QUANTILE_975 * F.sqrt(variance)))
    )


def compute_memory_lengths(correlations: DataFrame) -> DataFrame:
    """Estimate each coin's correlation length in ticks from `compute_autocorrelation` output.

    `memory_ticks` counts the lags before `acf` first drops to or below its confidence band, and is
    null if it never does. A detector's window should be at least that long.
    """
    decorrelated_lag = F.when(F.col("acf") <= F.col("band"), F.col("lag"))
    return correlations.groupBy("id", "ticks").agg(
        F.max(F.when(F.col("lag") == 1, F.col("acf"))).alias("next_tick_acf"),
        (F.min(decorrelated_lag) - 1).alias("memory_ticks"),
    )

"""Queries for tuning the detector's window and threshold."""

from pyspark.sql import DataFrame, SparkSession

from tickwatch.jobs import reports
from tickwatch.plans import tuning
from tickwatch.queries.workspace import create_empty_warehouse
from tickwatch.session import new_scratch_path
from tickwatch.sources.output_root import ArchivedOutput
from tickwatch.sources.snapshot import Snapshot

_ROW_COLUMNS = ("id", "seq", "event_id", "event_ts")


def _compute_rolling_scores(spark: SparkSession, folder: str) -> DataFrame:
    return tuning.rolling_statistics(
        Snapshot(spark, folder).events, volatility_windows=()
    )


def threshold_study(spark: SparkSession, folder: str) -> DataFrame:
    """Save the full threshold study of the tick files and return what each threshold would flag."""
    archived_output = ArchivedOutput(Snapshot(spark, folder).files)
    return reports.study_thresholds(archived_output, create_empty_warehouse(spark))


def ordered_history_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export all ticks ordered by coin and time, with a sequential row number."""
    export_path = new_scratch_path(spark, "export")
    history_df = reports.export_history(Snapshot(spark, folder).events, export_path)
    return history_df.select("position", *tuning.HISTORY_ORDER)


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each coin's rolling standard deviation for five window sizes."""
    stats_df = tuning.rolling_statistics(Snapshot(spark, folder).events)
    return stats_df.select(
        *_ROW_COLUMNS, *(f"vol_{size}" for size in tuning.VOLATILITY_WINDOWS)
    )


def rolling_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each row's signed z-score over its coin's last 12 rows, including the current row."""
    return _compute_rolling_scores(spark, folder).select(
        *_ROW_COLUMNS, "rolling_mean", "rolling_std", "zscore"
    )


def threshold_sweep_by_coin(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of each coin's rows that each candidate threshold would flag."""
    sweep_df = tuning.sweep_thresholds(_compute_rolling_scores(spark, folder), "id")
    return sweep_df.select("id", "threshold", "total_rows", "flagged", "flagged_share")


def zscore_kurtosis_by_coin(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the range and excess kurtosis of the rolling z-score, per coin and overall."""
    return tuning.compute_score_tails(_compute_rolling_scores(spark, folder))


def zscore_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of the rolling z-score with 100 equal-width bins."""
    return tuning.score_histogram(_compute_rolling_scores(spark, folder))


def coin_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the autocorrelation of each coin's hourly change, with a significance band."""
    return tuning.compute_autocorrelation(Snapshot(spark, folder).events)


def coin_memory_length(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lag, in ticks, at which each coin's hourly change is no longer autocorrelated."""
    return tuning.compute_memory_lengths(coin_autocorrelation(spark, folder))


def symbol_lead_lag(
    spark: SparkSession, folder: str, symbol: str | None = None
) -> DataFrame:
    """Correlate a symbol's hourly change with itself and all other coins over six hours of lags."""
    return reports.study_symbol(
        Snapshot(spark, folder).events, create_empty_warehouse(spark), symbol
    )

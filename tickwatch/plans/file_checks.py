"""Pre-load validation and post-load reconciliation of the output files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.columns import all_not_null
from tickwatch.functions.csv_fields import is_null_token, parse_field
from tickwatch.operators.joins import lookup_join
from tickwatch.schemas import ALERT_SCHEMA, EVENT_SCHEMA, STRING, TICK_CSV_SCHEMA
from tickwatch.session import materialize_scratch_table
from tickwatch.sources.data_files import (
    ALERT_FILE_KIND,
    TICK_FILE_KIND,
    data_line_count,
    parse_data_lines,
    folder_date,
    header_line,
    is_data_file,
    target_table,
    top_folder,
    typed_rows,
)


def _join_manifest(files: DataFrame, manifest: DataFrame, how: str) -> DataFrame:
    entries = manifest.select("file_path", F.lit(True).alias("listed"))
    return files.join(entries, "file_path", how).fillna(False, ["listed"])


def build_load_plan(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Determine how the next load will handle each path in the output root or the manifest."""
    details = F.struct(
        target_table().alias("table_name"),
        folder_date().alias("event_dt"),
        data_line_count().alias("data_lines"),
    )
    existing_files = files.select(
        "file_path",
        F.lit(True).alias("found"),
        F.when(is_data_file(), details).alias("details"),
    )
    status = (
        F.when(~all_not_null("found"), "vanished")
        .when(~all_not_null("details"), "ignored")
        .when(F.col("listed"), "loaded")
        .when(F.col("details.data_lines") == 0, "empty")
        .otherwise("new")
    )
    paths = _join_manifest(existing_files, manifest, "full")
    return paths.select("file_path", status.alias("status"), "details.*")


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report missing and unknown columns per folder and header, relative to the table schema."""

    def format_difference(names: Column, exclude: Column) -> Column:
        return F.array_join(F.sort_array(F.array_except(names, exclude)), ",")

    tick_cols, alert_cols = (
        F.lit([name for name in schema.names if name != "event_dt"])
        for schema in (EVENT_SCHEMA, ALERT_SCHEMA)
    )
    expected = F.when(F.col("folder") == TICK_FILE_KIND.folder, tick_cols).otherwise(
        alert_cols
    )
    actual = F.split("header", ",")
    return (
        files.filter(is_data_file() & (header_line() != ""))
        .groupBy(top_folder().alias("folder"), header_line().alias("header"))
        .agg(
            F.count("*").alias("files"),
            F.sum(data_line_count()).alias("data_lines"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
        .select(
            "folder",
            "header",
            "files",
            "data_lines",
            format_difference(expected, exclude=actual).alias("missing_columns"),
            format_difference(actual, exclude=expected).alias("unknown_columns"),
            "first_seen",
            "last_seen",
        )
    )


def find_value_errors(files: DataFrame) -> DataFrame:
    """Find tick file lines with the wrong field count and values that don't parse as their type."""

    def build_error(column_name: str, problem: str, raw_value: Column) -> Column:
        name_col = F.lit(column_name).alias("column_name")
        return F.struct(
            name_col, F.lit(problem).alias("problem"), raw_value.alias("raw_value")
        )

    value_errors = []
    for field in TICK_CSV_SCHEMA:
        if field.dataType != STRING:
            raw_value = F.col(f"fields.{field.name}")
            is_invalid = (
                ~is_null_token(raw_value)
                & parse_field(raw_value, field.dataType).isNull()
            )
            value_errors.append(
                F.when(is_invalid, build_error(field.name, "bad_value", raw_value))
            )
    field_count_error = build_error("", "field_count", F.lit(None).cast("string"))
    errors = F.when(F.col("fits_header"), F.array(*value_errors)).otherwise(
        F.array(field_count_error)
    )
    return (
        parse_data_lines(files, TICK_FILE_KIND)
        .select("file_path", "line_number", F.inline(errors))
        .filter(all_not_null("problem"))
    )


def reconcile_files(
    files: DataFrame, manifest: DataFrame, events: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Check each data file against the manifest and count its events found in the target table."""
    join_keys = ["event_id", "table_name"]
    tick_lines, alert_lines = (
        typed_rows(files, kind).select(
            "file_path", target_table().alias("table_name"), "event_id"
        )
        for kind in (TICK_FILE_KIND, ALERT_FILE_KIND)
    )
    stored_ticks, stored_alerts = (
        table.select(F.lit(kind.table).alias("table_name"), "event_id")
        for kind, table in ((TICK_FILE_KIND, events), (ALERT_FILE_KIND, alerts))
    )
    file_events = materialize_scratch_table(
        tick_lines.union(alert_lines).dropna().distinct()
    )
    # The tables hold far more history than the files, so semi-join first to drop most rows.
    source_keys = file_events.select(*join_keys).distinct()
    matched_keys = lookup_join(
        stored_ticks.union(stored_alerts), source_keys, join_keys, "left_semi"
    ).distinct()
    counts_per_file = (
        lookup_join(
            file_events, matched_keys.withColumn("found", F.lit(True)), join_keys
        )
        .groupBy("file_path")
        .agg(F.count("*").alias("events"), F.count("found").alias("events_found"))
    )
    in_manifest = F.col("listed")
    is_complete = F.col("events_found") == F.col("events")
    status = (
        F.when(F.col("events") == 0, "no_events")
        .when(in_manifest & is_complete, "ok")
        .when(in_manifest, "rows_missing")
        .when(is_complete, "already_loaded")
        .otherwise("pending")
    )
    return (
        _join_manifest(
            files.filter(is_data_file()).select("file_path"), manifest, "left"
        )
        .join(counts_per_file, "file_path", "left")
        .fillna(0)
        .withColumn("verdict", status)
    )


def compute_table_growth(
    table_name: str, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Compute a table's daily row counts before and after a load, and distinct events after it."""
    before_rows = before.selectExpr("event_dt", "NULL AS event_id", "false AS is_after")
    return (
        after.selectExpr("event_dt", "event_id", "true AS is_after")
        .union(before_rows)
        .groupBy(F.lit(table_name).alias("table_name"), "event_dt")
        .agg(
            F.expr("count_if(NOT is_after) AS rows_before"),
            F.expr("count_if(is_after) - count_if(NOT is_after) AS rows_added"),
            F.expr("count_if(is_after) AS rows_after"),
            F.count_distinct("event_id").alias("distinct_events"),
        )
    )


def compute_removal_counts(
    store: str, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Count a store's original, removed and remaining rows or paths per day.

    Paths that are not data files have a null date.
    """
    event_date = (
        F.col("event_dt")
        if "event_dt" in before.columns
        else F.when(is_data_file(), folder_date())
    )
    before_dates, after_dates = (
        df.select(event_date.alias("event_dt")) for df in (before, after)
    )
    return (
        before_dates.withColumn("kept", F.lit(False))
        .union(after_dates.withColumn("kept", F.lit(True)))
        .groupBy(F.lit(store).alias("store"), "event_dt")
        .agg(
            F.expr("count_if(NOT kept) AS entries_before"),
            F.expr("count_if(NOT kept) - count_if(kept) AS entries_removed"),
            F.expr("count_if(kept) AS entries_after"),
        )
    )

"""Load the detector's output files into the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.operators.joins import lookup_join
from tickwatch.schemas import EVENT_SCHEMA, LOADED_FILE_SCHEMA
from tickwatch.session import scratch_scope, materialize_scratch_table
from tickwatch.sources.data_files import (
    FILE_KINDS,
    TICK_FILE_KIND,
    FileKind,
    data_line_count,
    folder_date,
    is_data_file,
    typed_rows,
)
from tickwatch.sources.output_root import OutputRoot
from tickwatch.sources.warehouse import MANIFEST_TABLE, Transaction, Warehouse

COMPACTED_TABLE = "compacted_ticks"


def _append_files(tables: Transaction, files: DataFrame, kind: FileKind) -> None:
    tables.append(
        kind.table, typed_rows(files, kind).select(*kind.schema.names), by="event_dt"
    )


def load_all(
    root: OutputRoot, warehouse: Warehouse, kinds: Sequence[FileKind] = FILE_KINDS
) -> None:
    """Append every data file to its table in a single transaction, ignoring the manifest."""
    with warehouse.transaction() as tables:
        for kind in kinds:
            _append_files(tables, root.files(kind.folder), kind)


def load_new(root: OutputRoot, warehouse: Warehouse) -> int:
    """Incrementally load data files that are not in the manifest and return the number loaded.

    Both tables and the manifest are updated in one transaction, so retries are idempotent. A
    backlog larger than `root.max_named_files` is loaded in batches, one transaction per batch.
    """
    total_loaded, limit = 0, root.max_named_files
    all_paths = root.paths().filter(is_data_file())
    while True:
        with scratch_scope(warehouse.spark), warehouse.transaction() as tables:
            new_paths = all_paths.join(
                tables.read(MANIFEST_TABLE, LOADED_FILE_SCHEMA),
                "file_path",
                "left_anti",
            )
            # Snapshot the paths first so a file arriving mid-batch is neither loaded nor recorded.
            batch_paths = materialize_scratch_table(
                new_paths if limit is None else new_paths.limit(limit)
            )
            file_count = batch_paths.count()
            if file_count:
                for kind in FILE_KINDS:
                    _append_files(
                        tables, root.named(batch_paths.filter(is_data_file(kind))), kind
                    )
                tables.append(MANIFEST_TABLE, batch_paths)
        total_loaded += file_count
        if file_count != limit:
            return total_loaded


def compact_ticks(root: OutputRoot, warehouse: Warehouse) -> DataFrame:
    """Compact all tick files into a few Parquet files per day and return daily summary statistics.

    The previous dataset is replaced only if each day's row count matches its source line count.
    """
    files = root.files(TICK_FILE_KIND.folder).filter(is_data_file())
    source_counts = materialize_scratch_table(
        files.groupBy("file_path")
        .agg(F.sum(data_line_count()).alias("lines"))
        .groupBy(folder_date().alias("event_dt"))
        .agg(
            F.count_if(F.col("lines") > 0).alias("source_files"),
            F.sum("lines").alias("lines"),
        )
    )
    with warehouse.transaction() as tables:
        ticks = typed_rows(files, TICK_FILE_KIND).select(*EVENT_SCHEMA.names)
        tables.replace(COMPACTED_TABLE, ticks, by="event_dt")
        compacted = tables.read(COMPACTED_TABLE)
        count_deltas = source_counts.select("event_dt", "lines").union(
            compacted.select("event_dt", F.lit(-1))
        )
        mismatches = (
            count_deltas.groupBy("event_dt")
            .agg(F.sum("lines").alias("lost"))
            .filter("lost != 0")
        )
        if mismatch := mismatches.first():
            raise RuntimeError(
                f"compaction would lose {mismatch.lost} rows of {mismatch.event_dt}"
            )
    daily_stats = (
        compacted.withColumn("file", F.input_file_name())
        .groupBy("event_dt")
        .agg(
            F.count_distinct("file").alias("compacted_files"),
            F.count("*").alias("ticks"),
            F.count_distinct("event_id").alias("distinct_events"),
            F.count_distinct("id").alias("coins"),
            F.count_if(F.col("price").isNull()).alias("null_prices"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )
    return lookup_join(source_counts.drop("lines"), daily_stats, ["event_dt"], "inner")

"""The detector's output root: tick files under `raw_output` and alert files under `alerts`.

Loaders read the root as a DataFrame with `schemas.OUTPUT_FILE_SCHEMA`, whether it is backed by a
live directory or by an archive table.
"""

from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.schemas import (
    ALERT_CSV_SCHEMA,
    DATE,
    OUTPUT_FILE_SCHEMA,
    TICK_CSV_SCHEMA,
    LONG,
    create_empty_df,
    build_schema,
)
from tickwatch.sources.csv_folders import MAX_FILE_BYTES, CsvFolder
from tickwatch.sources.data_files import ALERT_FILE_KIND, TICK_FILE_KIND, is_data_file
from tickwatch.sources.file_pieces import read_in_chunks
from tickwatch.sources.filesystem import Folder, escape_glob


class OutputRoot(Protocol):
    """Access to output files by root-relative path. File content is only read when used."""

    max_named_files: int | None

    def paths(self) -> DataFrame:
        """Return the `file_path` of every file."""

    def files(self, folder: str = "") -> DataFrame:
        """Return the files under `folder`, or all files by default."""

    def named(self, paths_df: DataFrame) -> DataFrame:
        """Return the files with the given `file_path` values (at most `max_named_files`)."""


class ArchivedOutput:
    """An output root backed by an archive table."""

    max_named_files = None

    def __init__(self, table: DataFrame) -> None:
        self._table = table

    def paths(self) -> DataFrame:
        """Return the `file_path` of every file."""
        return self._table.select("file_path")

    def files(self, folder: str = "") -> DataFrame:
        """Return the files under `folder`, or all files by default."""
        return self._table.filter(
            F.col("file_path").startswith(folder and f"{folder}/")
        )

    def named(self, paths_df: DataFrame) -> DataFrame:
        """Return the files with the given `file_path` values."""
        return self._table.join(paths_df, "file_path", "left_semi")


class OutputFolder:
    """An output root backed by a file system. Empty files contain no rows and may be omitted.

    Spark's file source skips names that start with an underscore, and loads each file as a single
    value. Underscore-prefixed data files and those over `max_file_bytes` are therefore read with
    `read_in_chunks` instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_named_files: int = 50_000,
        max_file_bytes: int = MAX_FILE_BYTES,
    ) -> None:
        self._spark = spark
        self._root = Folder(spark, path)
        self.max_named_files = max_named_files
        self._max_file_bytes = max_file_bytes
        self._ticks, self._alerts = (
            CsvFolder(
                spark,
                f"{path}/{kind.folder}",
                build_schema(csv_schema, event_dt=DATE),
                max_file_bytes,
            )
            for kind, csv_schema in (
                (TICK_FILE_KIND, TICK_CSV_SCHEMA),
                (ALERT_FILE_KIND, ALERT_CSV_SCHEMA),
            )
        )

    def add_ticks(self, events_df: DataFrame, batch_key: str | None = None) -> None:
        """Write decoded messages to tick files with `processing_time`, once per `batch_key`."""
        ticks_df = events_df.withColumn("processing_time", F.current_timestamp())
        self._ticks.append_by_date(ticks_df, batch=batch_key)

    def add_alerts(self, alerts_df: DataFrame, batch_key: str | None = None) -> None:
        """Write alert files sorted by coin and descending z-score, once per `batch_key`."""
        self._alerts.append_by_date(alerts_df, ["id", F.desc("z_score")], batch_key)

    def written_ticks(self) -> DataFrame:
        """Read the rows written by `add_ticks`."""
        return self._ticks.read()

    def written_alerts(self) -> DataFrame:
        """Read the rows written by `add_alerts`."""
        return self._alerts.read()

    def paths(self) -> DataFrame:
        """Return the `file_path` of every file."""
        visible_df = self._visible([""] if self._root.has() else [])
        return visible_df.select("file_path").union(self.underscored_paths())

    def underscored_paths(self) -> DataFrame:
        """Return the `file_path` of each underscore-prefixed file in the date partitions."""
        return self._described(self._underscored("")).select("file_path")

    def landing_paths(self) -> DataFrame:
        """Stream the `file_path` of each new file, excluding `underscored_paths`."""
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        new_files_df = self._spark.readStream.load(
            f"{escape_glob(self._root.path)}/*/event_dt=*/[^_]*.csv",
            "binaryFile",
            schema,
            maxFilesPerTrigger=self.max_named_files,
        )
        return new_files_df.select(self._relative_path())

    def files(self, folder: str = "") -> DataFrame:
        """Return the files under `folder` (none if it is missing), or all files by default."""
        return self._read(
            [folder] if self._root.has(folder) else [], self._underscored(folder)
        )

    def named(self, paths_df: DataFrame) -> DataFrame:
        """Return the files with the given `file_path` values, without opening any others."""
        file_paths = {row.file_path for row in paths_df.take(self.max_named_files + 1)}
        if len(file_paths) > self.max_named_files:
            raise ValueError(
                f"at most {self.max_named_files} files can be read by name"
            )
        hidden_paths = {path for path in file_paths if "/_" in path}
        return self._read(sorted(file_paths - hidden_paths), sorted(hidden_paths))

    def _underscored(self, folder: str) -> list[str]:
        segments = escape_glob(folder).split("/") if folder else []
        return self._root.matching(
            "/".join([*segments, *["*", "event_dt=*"][len(segments) :], "_*.csv"])
        )

    def _described(self, file_paths: list[str]) -> DataFrame:
        if not file_paths:
            return create_empty_df(self._spark, OUTPUT_FILE_SCHEMA).drop("content")
        rows = [(path, self._root.modified_millis(path)) for path in file_paths]
        metadata_df = self._spark.createDataFrame(rows, "file_path string, millis long")
        return metadata_df.select(
            "file_path", F.timestamp_millis("millis").alias("modified_at")
        )

    def _relative_path(self) -> Column:
        return F.substr("path", F.lit(len(self._root.path) + 2)).alias("file_path")

    def _visible(self, relative_paths: list[str]) -> DataFrame:
        if not relative_paths:
            return create_empty_df(
                self._spark, build_schema(OUTPUT_FILE_SCHEMA, length=LONG)
            )
        paths = [escape_glob(f"{self._root.path}/{path}") for path in relative_paths]
        options = {"recursiveFileLookup": True, "pathGlobFilter": "[^_]*"}
        return self._spark.read.load(paths, "binaryFile", **options).select(
            self._relative_path(),
            F.col("modificationTime").alias("modified_at"),
            F.col("content").cast("string"),
            "length",
        )

    def _read(self, visible_paths: list[str], hidden_paths: list[str]) -> DataFrame:
        files_df = self._visible(visible_paths)
        is_large = F.col("length") > self._max_file_bytes
        small_files_df = files_df.filter(~is_large).drop("length")
        large_files_df = files_df.filter(is_large & is_data_file()).select(
            "file_path", "modified_at"
        )
        files_to_chunk_df = large_files_df.union(self._described(hidden_paths))
        if not (num_files := files_to_chunk_df.count()):
            return small_files_df
        num_partitions = min(num_files, self._spark.sparkContext.defaultParallelism)
        chunks_df = read_in_chunks(
            files_to_chunk_df.repartition(num_partitions),
            self._root.path,
            self._max_file_bytes // 4,
        )
        return small_files_df.unionByName(chunks_df, allowMissingColumns=True)

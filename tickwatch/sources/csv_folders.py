"""Read and write the folders of CSV files with headers used by the detector and listing archive."""

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwatch.functions.columns import ColumnOrName
from tickwatch.schemas import STRING, create_empty_df
from tickwatch.sources.filesystem import Folder

# These options ensure that numbers, timestamps and strings round-trip exactly.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Cap the file size because the loader reads whole files where possible.
MAX_FILE_BYTES = 1 << 27
_MAX_ROWS_PER_FILE = 250_000
_MAX_FIELD_BYTES = 40
_PARALLEL_MOVES = 16

_LABEL_COLUMNS = ("name", "symbol", "event_id", "alert_id")


def _replace_newlines(column: str) -> Column:
    return F.expr(rf"replace(replace({column}, '\r', ' '), '\n', ' ')")


def _build_csv_writer(rows: DataFrame) -> DataFrameWriter:
    # All readers assume one row per line, so replace line breaks in label columns with spaces.
    sanitized = {
        name: _replace_newlines(name) for name in _LABEL_COLUMNS if name in rows.columns
    }
    return rows.withColumns(sanitized).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_MAX_ROWS_PER_FILE
    )


def _assign_output_file(schema: StructType, max_bytes: int) -> Column:
    """Return a file key that splits each task's rows into files of at most `max_bytes`.

    Rows are bucketed by their maximum serialized size. Each file holds as many rows as fit at its
    bucket's upper bound.
    """
    string_sizes = (
        F.zeroifnull(F.octet_length(f.name)) for f in schema if f.dataType == STRING
    )
    max_row_bytes = sum(
        (2 * size.cast("long") for size in string_sizes),
        F.lit(_MAX_FIELD_BYTES * len(schema)),
    )
    size_bucket = F.pow(8, F.ceil(F.log2(max_row_bytes) / 3)).cast("long")
    rows_per_file = F.greatest(F.floor(max_bytes / size_bucket) - 1, F.lit(1))
    return F.concat_ws(
        "-",
        size_bucket,
        F.call_function("div", F.monotonically_increasing_id(), rows_per_file),
    )


class CsvFolder:
    """An append-only folder of CSV files."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        max_bytes: int = MAX_FILE_BYTES,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._max_bytes = max_bytes
        self._last_seal = ""

    def read(self) -> DataFrame:
        """Read all rows with the declared schema. The result is empty before the first write."""
        if not self._folder.has():
            return create_empty_df(self._spark, self._schema)
        return (
            self._spark.read.schema(self._schema)
            .options(**_CSV_OPTIONS)
            .csv(self._folder.path)
        )

    def append(self, rows: DataFrame) -> None:
        """Append `rows` as new, unpartitioned files in the folder."""
        _build_csv_writer(rows.select(*self._schema.names)).mode("append").csv(
            self._folder.path
        )

    def append_by_date(
        self,
        rows: DataFrame,
        sort_columns: Sequence[ColumnOrName] = (),
        batch: str | None = None,
    ) -> None:
        """Append `rows` as new files under `event_dt=DATE`, each sorted by `sort_columns`.

        Files are staged, committed under the `batch` name with a single rename, and then moved
        into their partitions. Retrying a batch only completes the remaining moves, so readers that
        list the folder never see partial files or duplicate rows. Only the latest batch can be
        retried, so the previous batch's commit folder is deleted.

        No file exceeds `max_bytes` unless a single line does.
        """
        commit_dir = f"_batches/{batch or uuid.uuid4().hex}"
        if not self._folder.has(commit_dir):
            staging_dir = self._folder.fresh_name("_attempts/")
            rebalanced_df = rows.select(*self._schema.names).hint(
                "rebalance", "event_dt"
            )
            keyed_df = rebalanced_df.withColumn(
                "file", _assign_output_file(self._schema, self._max_bytes)
            )
            writer = _build_csv_writer(
                keyed_df.sortWithinPartitions("event_dt", "file", *sort_columns)
            )
            writer.partitionBy("event_dt", "file").csv(
                f"{self._folder.path}/{staging_dir}"
            )
            self._folder.move(staging_dir, commit_dir)
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            for date_dir in self._folder.entries(commit_dir):
                list(
                    pool.map(
                        self._move_into_place,
                        self._folder.matching(f"{commit_dir}/{date_dir}/*/*.csv"),
                    )
                )
        if batch is None:
            self._folder.discard(commit_dir)
        elif commit_dir != self._last_seal:
            self._folder.discard(self._last_seal)
            self._last_seal = commit_dir

    def _move_into_place(self, committed_path: str) -> None:
        *_, date_dir, file_dir, name = committed_path.split("/")
        self._folder.move(
            committed_path,
            f"{date_dir}/{name.removesuffix('.csv')}-{file_dir.partition('=')[2]}.csv",
        )

"""Parquet tables with atomic multi-table transactions.

A plain Parquet append exposes partial writes, and an overwrite deletes the old rows before the new
ones are durable. Every write therefore goes to a new folder, and is committed by a small version
file that lists the folders of each table:

    _versions/7.json
    raw_events/write=5f0c.../event_dt=2025-03-01/part-00000...parquet

A failed job writes no version file, so no table changes. Concurrency is optimistic: if two jobs
start from the same version, the second to commit fails and can be retried.

Small appends are compacted, so the folder list stays short regardless of the number of appends. A
job also deletes the folders and version files that it wrote, once later versions supersede them.
"""

import json
import logging
from collections import defaultdict, deque
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwatch.schemas import conform_to_schema, create_empty_df
from tickwatch.sources.filesystem import Folder

EVENTS_TABLE = "raw_events"
ALERTS_TABLE = "raw_alerts"
MANIFEST_TABLE = "loaded_files"

MAX_FOLDERS_PER_PARTITION = 16

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VERSIONS_FOLDER = "_versions"

# An `event_dt` value, as a date or a date string.
Day = date | str | None

_log = logging.getLogger(__name__)


def collect_event_dates(rows: DataFrame) -> set[Day]:
    """Collect distinct `event_dt` values as strings, since not all dates round-trip via Python."""
    return {
        event_date
        for (event_date,) in rows.selectExpr("string(event_dt)").distinct().collect()
    }


def event_date_in(event_dates: Collection[Day]) -> Column:
    """Build a null-safe predicate for `event_dt` in `event_dates` that allows partition pruning."""
    partition_values = [
        str(event_date or _NULL_PARTITION) for event_date in event_dates
    ]
    return F.coalesce(F.col("event_dt").cast("string"), F.lit(_NULL_PARTITION)).isin(
        partition_values
    )


class Transaction:
    """A snapshot of all tables at one version, plus any uncommitted changes."""

    def __init__(self, spark: SparkSession, root: Folder, metadata: dict) -> None:
        self._spark = spark
        self._root = root
        self._tables: dict[str, dict] = metadata.get("tables", {})
        self._notes: dict[str, dict] = metadata.get("notes", {})
        self.stream_positions: dict[str, int] = metadata.get("stream_positions", {})
        self.written: list[str] = []

    def as_text(self) -> str:
        """Serialize the current state to JSON for the version file."""
        table_properties = {
            table: properties for table, properties in self._notes.items() if properties
        }
        positions = self.stream_positions
        return json.dumps(
            {
                "tables": self._tables,
                "notes": table_properties,
                "stream_positions": positions,
            }
        )

    def folders(self) -> set[str]:
        """Return the data folders of all tables, relative to the warehouse root."""
        return {
            f"{table}/{folder}"
            for table, entry in self._tables.items()
            for folder in entry["folders"]
        }

    def notes(self, table: str) -> dict:
        """Return the table's writer-defined JSON properties. Changes commit with the data."""
        return self._notes.setdefault(table, {})

    def read(self, table: str, fallback_schema: StructType | None = None) -> DataFrame:
        """Read a table. A missing table is empty if `fallback_schema` is given, else an error."""
        if table in self._tables:
            return self._read(table, self._tables[table]["folders"])
        if fallback_schema is None:
            raise LookupError(f"there is no table {table} in {self._root.path}")
        return create_empty_df(self._spark, fallback_schema)

    def create_views(self) -> None:
        """Register every table as a temporary view of the same name."""
        for table in self._tables:
            self.read(table).createOrReplaceTempView(table)

    def replace(self, table: str, rows: DataFrame, by: str | None = None) -> None:
        """Overwrite the table with `rows`, partitioned on column `by`."""
        self._tables.pop(table, None)
        self.append(table, rows, by)

    def append(self, table: str, rows: DataFrame, by: str | None = None) -> None:
        """Append rows, matching columns by name.

        A missing table is created with the schema of `rows` and partitioned on column `by`.
        """
        self._tables.setdefault(
            table, {"schema": rows.schema.jsonValue(), "by": by, "folders": []}
        )
        self._write(table, conform_to_schema(rows, self._schema(table)))
        fragmented_partitions = (
            p for p in self._partitions(table) if len(p) > MAX_FOLDERS_PER_PARTITION
        )
        self._rewrite(
            table,
            [
                name
                for folders in fragmented_partitions
                for name in self._smallest(table, folders)
            ],
        )

    def fold(self, table: str) -> None:
        """Compact each partition that spans multiple folders into a single folder."""
        fragmented_partitions = (
            folders for folders in self._partitions(table) if len(folders) > 1
        )
        self._rewrite(
            table, [name for folders in fragmented_partitions for name in folders]
        )

    def drop_partitions(self, table: str, predicate: Callable[[str], bool]) -> None:
        """Drop partitions whose string value matches `predicate`, without reading any data."""
        if entry := self._tables.get(table):
            folders = entry["folders"]
            entry["folders"] = [
                name for name in folders if not predicate(name.rpartition("=")[2])
            ]

    def replace_days(
        self, table: str, rows: DataFrame, event_dates: Collection[Day]
    ) -> None:
        """Overwrite only the given `event_dt` partitions with `rows`."""
        if table in self._tables and self._tables[table]["by"] != "event_dt":
            raise ValueError(f"{table} is not stored by event_dt")
        partition_values = {
            str(event_date or _NULL_PARTITION) for event_date in event_dates
        }
        self.drop_partitions(table, lambda value: value in partition_values)
        self.append(table, rows, by="event_dt")

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self._tables[table]["schema"])

    def _read(self, table: str, folders: list[str]) -> DataFrame:
        schema = self._schema(table)
        base_path = f"{self._root.path}/{table}"
        if not folders:
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            *schema.names
        )

    def _write(self, table: str, rows: DataFrame) -> None:
        entry = self._tables[table]
        write_root = self._root.fresh_name(f"{table}/write=")
        if (partition_col := entry["by"]) is None:
            rows.write.parquet(f"{self._root.path}/{write_root}")
            folders = [write_root]
        else:
            # Unlike a repartition, a rebalance splits a skewed partition across multiple tasks.
            rows.hint("rebalance", partition_col).write.partitionBy(
                partition_col
            ).parquet(f"{self._root.path}/{write_root}")
            folders = [
                f"{write_root}/{partition}"
                for partition in self._root.entries(write_root)
            ]
        if not folders:
            self._root.discard(write_root)
        entry["folders"] += [folder.removeprefix(f"{table}/") for folder in folders]
        self.written.extend(folders)

    def _partitions(self, table: str) -> list[list[str]]:
        folders_by_partition = defaultdict(list)
        for folder in self._tables[table]["folders"]:
            folders_by_partition[folder.partition("/")[2]].append(folder)
        return list(folders_by_partition.values())

    def _smallest(self, table: str, folders: list[str]) -> list[str]:
        """Select the smallest folders for compaction.

        After the first two, stop at a folder larger than all smaller ones combined. This limits
        write amplification.
        """
        selected_folders, total_size = [], 0
        for size, folder in sorted(
            (self._root.size(f"{table}/{name}"), name) for name in folders
        ):
            if len(selected_folders) < 2 or size <= total_size:
                selected_folders.append(folder)
                total_size += size
        return selected_folders

    def _rewrite(self, table: str, folders: list[str]) -> None:
        if folders:
            self._write(table, self._read(table, folders).hint("rebalance"))
            entry = self._tables[table]
            entry["folders"] = sorted(set(entry["folders"]) - set(folders))


class Warehouse:
    """A directory of versioned tables.

    Data that this instance wrote and then superseded stays readable for `kept_versions` more of its
    commits.
    """

    def __init__(self, spark: SparkSession, path: str, kept_versions: int = 60) -> None:
        self.spark = spark
        self._root = Folder(spark, path)
        self._kept_versions = kept_versions
        self._replaced: deque[tuple[int, set[str]]] = deque()

    @property
    def version(self) -> int:
        """The number of committed transactions."""
        file_names = (
            self._root.entries(_VERSIONS_FOLDER)
            if self._root.has(_VERSIONS_FOLDER)
            else []
        )
        return max((int(name.removesuffix(".json")) for name in file_names), default=0)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction, and commit it atomically unless the block raises."""
        base_version = self.version
        txn = self._open(base_version)
        base_json = txn.as_text()
        base_folders = txn.folders()
        yield txn
        if (updated_json := txn.as_text()) != base_json:
            if self.version != base_version:
                raise FileExistsError(
                    f"another job has changed {self._root.path} meanwhile"
                )
            self._root.create_text(_version_file(base_version + 1), updated_json)
            _log.info("committed version %d of %s", base_version + 1, self._root.path)
            self._replaced.append(
                (base_version, base_folders.union(txn.written) - txn.folders())
            )
            self.reclaim(self._kept_versions)

    def read(self, table: str, fallback_schema: StructType | None = None) -> DataFrame:
        """Read the table at the current version. Later transactions do not change the result."""
        return self._open(self.version).read(table, fallback_schema)

    def store(self, table: str, rows: DataFrame, by: str | None = None) -> DataFrame:
        """Overwrite one table and return its stored rows."""
        with self.transaction() as txn:
            txn.replace(table, rows, by)
            return txn.read(table)

    def reclaim(self, kept_versions: int = 0) -> None:
        """Delete files superseded by this instance, except in its last `kept_versions` commits."""
        while len(self._replaced) > kept_versions:
            version, folders = self._replaced.popleft()
            for path in (_version_file(version), *folders):
                self._root.discard(path)
            for write_root in set(map(_get_write_root, folders)):
                if self._root.has(write_root) and not self._root.entries(write_root):
                    self._root.discard(write_root)

    def leftovers(self) -> list[str]:
        """List orphaned paths that the latest version does not reference, for manual cleanup.

        They come from other runs, and include the uncommitted folders of any job still writing.
        """
        version = self.version
        active_folders = self._open(version).folders()
        write_roots = set(map(_get_write_root, active_folders))
        referenced_paths = active_folders | write_roots | {_version_file(version)}
        partition_paths = (
            path
            for path in self._root.matching("*/write=*/*=*")
            if _get_write_root(path) in write_roots
        )
        candidate_paths = [
            *self._root.matching(_version_file("*")),
            *self._root.matching("*/write=*"),
            *partition_paths,
        ]
        return [
            f"{self._root.path}/{path}"
            for path in candidate_paths
            if path not in referenced_paths
        ]

    def _open(self, version: int) -> Transaction:
        metadata = (
            json.loads(self._root.read_text(_version_file(version))) if version else {}
        )
        return Transaction(self.spark, self._root, metadata)


def _version_file(version: int | str) -> str:
    return f"{_VERSIONS_FOLDER}/{version}.json"


def _get_write_root(folder: str) -> str:
    return "/".join(folder.split("/")[:2])

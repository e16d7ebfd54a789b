"""Start streaming queries with idempotent batch writes and await their termination."""

import json
import logging
import uuid
from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickwatch.functions.times import format_interval
from tickwatch.session import SHUFFLE_PARTITIONS, temporary_conf, temporary_table
from tickwatch.settings import DEFAULT_TRIGGER
from tickwatch.sources.filesystem import Folder
from tickwatch.sources.warehouse import Transaction, Warehouse

_IDENTITY_FILE = "stream.json"
_POLL_SECONDS = 10

# Default to the RocksDB state store, which spills to disk, unless the session sets a provider.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Checkpoint:
    """A stream's checkpoint location and trigger interval.

    If `trigger` is None, the stream processes all available input and stops. `state_partitions`
    overrides the session's shuffle partition count, which is fixed when the stream first starts.
    """

    path: str
    trigger: timedelta | None = DEFAULT_TRIGGER
    state_partitions: int | None = None

    def claim(self, spark: SparkSession, state_layout: Mapping[str, str]) -> str:
        """Get or create the stream id, which is stable for the lifetime of the checkpoint.

        `state_layout` holds the settings that the state depends on; they cannot change on restart.
        """
        folder = Folder(spark, self.path)
        if not folder.has(_IDENTITY_FILE):
            metadata = {"id": uuid.uuid4().hex, "state_layout": state_layout}
            folder.create_text(_IDENTITY_FILE, json.dumps(metadata))
        metadata = json.loads(folder.read_text(_IDENTITY_FILE))
        if metadata["state_layout"] != state_layout:
            raise ValueError(
                f"{self.path} can only be resumed with {metadata['state_layout']}"
            )
        return metadata["id"]


def start(
    stream: DataFrame,
    checkpoint: Checkpoint,
    write_batch: Callable[[DataFrame, str, int], None],
    *,
    staged: bool = True,
    state_layout: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that calls `write_batch(df, stream_id, batch_id)` for each micro-batch.

    After a crash, Spark replays the last batch with the same rows and batch id.

    If `staged`, each batch is materialized exactly once into a temporary table, whether
    `write_batch` skips it or reads it many times. Scratch tables created by `write_batch` are
    cleaned up along with that table.
    """
    spark = stream.sparkSession
    stream_id = checkpoint.claim(spark, state_layout or {})

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_table(batch, spark) if staged else nullcontext(batch) as df:
            write_batch(df, stream_id, batch_id)
        _log.info("finished batch %d of %s", batch_id, checkpoint.path)

    writer = stream.writeStream.foreachBatch(process_batch)
    if checkpoint.trigger is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_interval(checkpoint.trigger))
    conf = {
        _STATE_STORE_PROVIDER_KEY: spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        or _ROCKSDB_PROVIDER
    }
    if checkpoint.state_partitions:
        conf[SHUFFLE_PARTITIONS] = str(checkpoint.state_partitions)
    with temporary_conf(spark, conf):
        return writer.option("checkpointLocation", checkpoint.path).start()


def apply_batch_once(
    warehouse: Warehouse,
    stream_id: str,
    batch_id: int,
    apply_batch: Callable[[Transaction], None],
) -> None:
    """Apply a batch and record its id in one transaction, skipping already committed batches."""
    with warehouse.transaction() as txn:
        if batch_id > txn.stream_positions.get(stream_id, -1):
            apply_batch(txn)
            txn.stream_positions[stream_id] = batch_id


def start_warehouse_sink(
    stream: DataFrame,
    checkpoint: Checkpoint,
    warehouse: Warehouse,
    apply_batch: Callable[[DataFrame, Transaction], None],
    *,
    staged: bool = True,
) -> StreamingQuery:
    """Apply each batch to the warehouse exactly once."""

    def write_batch(batch: DataFrame, stream_id: str, batch_id: int) -> None:
        # The first batch creates the tables, even if it has no rows.
        if staged and batch_id > 0 and batch.isEmpty():
            return
        apply_batch_once(warehouse, stream_id, batch_id, partial(apply_batch, batch))

    return start(stream, checkpoint, write_batch, staged=staged)


def _warn_of_dropped_rows(query: StreamingQuery, last_batch_id: int) -> int:
    """Warn of late rows dropped after `last_batch_id`; return the latest non-empty batch's id."""
    batches = [progress for progress in query.recentProgress if progress.numInputRows]
    for progress in batches:
        num_dropped = sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        )
        if num_dropped and progress.batchId > last_batch_id:
            _log.warning(
                "batch %d of %s dropped input as too old", progress.batchId, query.id
            )
    return max((progress.batchId for progress in batches), default=last_batch_id)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    Late rows dropped by a query's watermark are lost, which is logged as a warning.
    """
    last_batch_ids = dict.fromkeys(queries, -1)
    try:
        while last_batch_ids:
            for query, batch_id in list(last_batch_ids.items()):
                terminated = query.awaitTermination(_POLL_SECONDS)
                last_batch_ids[query] = _warn_of_dropped_rows(query, batch_id)
                if terminated:
                    del last_batch_ids[query]
    finally:
        for query in queries:
            query.stop()

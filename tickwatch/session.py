"""Spark session setup and shared scratch storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tickwatch.sources.filesystem import Folder

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch generates more classes than the codegen cache holds by default.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Long-running streams would otherwise accumulate checkpoints from their micro-batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by `conf`.

    In local mode, the default is one shuffle partition per core.
    """
    builder = SparkSession.builder.appName("tickwatch")
    if master is not None:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


@contextmanager
def temporary_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a `with` block."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps in parallel threads to make use of otherwise idle cores.

    If a step fails, its exception is raised after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        targets = map(inheritable_thread_target(spark), steps)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    for future in futures:
        future.result()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not _is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tickwatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{_scratch_scope.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders and tables created in a `with` block when it exits."""
    with Folder(spark, get_shared_folder(spark)).temporary_subfolder() as path:
        token = _scratch_scope.set(path)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the partitions of `df` to shared storage to survive executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_scratch_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as a Parquet table in the shared folder and read it back.

    Unlike a checkpoint, a table has size statistics. In a join with a large input, it is broadcast
    if it is under Spark's broadcast threshold, which avoids shuffling the large input.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_table(df: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Write `df` to a table in its own `scratch_scope` and yield it, read through `spark`."""
    with scratch_scope(spark):
        path = new_scratch_path(spark, "table")
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)

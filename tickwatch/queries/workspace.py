"""Factories for the scratch warehouses, folders, topics and checkpoints that queries write to."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tickwatch.schemas import LOADED_ALERT_SCHEMA, MESSAGE_SCHEMA, conform_to_schema
from tickwatch.session import run_concurrently, new_scratch_path
from tickwatch.settings import DEFAULT_RULE, DetectorSettings, AnomalyRule
from tickwatch.sources.output_root import OutputFolder
from tickwatch.sources.snapshot import Snapshot
from tickwatch.sources.topics import FolderTopic
from tickwatch.sources.warehouse import (
    ALERTS_TABLE,
    EVENTS_TABLE,
    MANIFEST_TABLE,
    Warehouse,
)
from tickwatch.streaming.runner import Checkpoint


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create a scratch warehouse with no tables."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_warehouse_from_snapshot(snapshot: Snapshot) -> Warehouse:
    """Create a scratch warehouse with copies of the snapshot's events, alerts and manifest."""
    warehouse = create_empty_warehouse(snapshot.spark)
    with warehouse.transaction() as txn:
        run_concurrently(
            snapshot.spark,
            partial(txn.append, EVENTS_TABLE, snapshot.events, "event_dt"),
            partial(
                txn.append,
                ALERTS_TABLE,
                conform_to_schema(snapshot.alerts, LOADED_ALERT_SCHEMA),
                "event_dt",
            ),
            partial(txn.append, MANIFEST_TABLE, snapshot.manifest),
        )
    return warehouse


def create_output_folder(spark: SparkSession) -> OutputFolder:
    """Create an empty scratch output folder."""
    return OutputFolder(spark, new_scratch_path(spark, "output"))


def create_topic(
    spark: SparkSession, schema: StructType = MESSAGE_SCHEMA
) -> FolderTopic:
    """Create an empty topic backed by a scratch folder."""
    return FolderTopic(spark, new_scratch_path(spark, "topic"), schema)


def create_replay_checkpoint(spark: SparkSession) -> Checkpoint:
    """Create a checkpoint for a replay, which stops after processing all available data.

    A replay sizes its batches by the number of cores, so it needs one state partition per core.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return Checkpoint(
        new_scratch_path(spark, "checkpoint"), trigger=None, state_partitions=num_cores
    )


def create_detector_settings(
    spark: SparkSession, rule: AnomalyRule = DEFAULT_RULE
) -> DetectorSettings:
    """Create detector settings for a replay, with a dedicated output root and checkpoint."""
    checkpoint = create_replay_checkpoint(spark)
    return DetectorSettings(
        new_scratch_path(spark, "output"),
        checkpoint.path,
        rule,
        timeout=rule.window,
        trigger=checkpoint.trigger,
    )

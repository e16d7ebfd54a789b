"""The streaming detector: writes a tick line per message and an alert line per anomaly.

By default a tick is scored once all of its history has arrived. Until then it is buffered in a
table, and each period goes to the batch detector when the watermark passes it. As a result:

* Alerts match those of a batch run, regardless of batch boundaries, restarts or partition lag. Only
  a partition that was unknown, or excluded as idle, can deliver ticks older than one already
  scored. Those ticks are scored too, but earlier results are not revised.
* An inactive coin leaves no state behind, and a high-volume coin creates no large state entry.
* The metric, threshold and window can change on restart without losing any history.

With `prompt`, a tick is instead scored in the batch it arrives in, against the history so far.
"""

from dataclasses import asdict
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwatch.functions.identity import event_id
from tickwatch.functions.times import micros
from tickwatch.plans.detection import build_alert_lines
from tickwatch.plans.prompt_detection import build_arrival_alert_lines
from tickwatch.settings import DetectorSettings, AnomalyRule
from tickwatch.sources.data_files import ALERT_FILE_KIND, TICK_FILE_KIND, FileKind
from tickwatch.sources.messages import decode_events
from tickwatch.sources.output_root import OutputFolder
from tickwatch.sources.topics import without_end_marker
from tickwatch.sources.warehouse import Transaction, Warehouse
from tickwatch.streaming.clock import (
    advance_watermark,
    decode_arrivals,
    drop_expired_periods,
)
from tickwatch.streaming.memory import TICK_STATE_SCHEMA, TickHistory
from tickwatch.streaming.on_arrival import ingest_batch
from tickwatch.streaming.runner import Checkpoint, apply_batch_once, await_all, start

PENDING_TICKS_TABLE = "waiting_ticks"


def _get_checkpoint(settings: DetectorSettings, kind: FileKind) -> Checkpoint:
    return Checkpoint(f"{settings.checkpoint_path}/{kind.folder}", settings.trigger)


def get_state_warehouse(spark: SparkSession, settings: DetectorSettings) -> Warehouse:
    """Return the warehouse of pending ticks and tick history, stored with the alert checkpoint."""
    return Warehouse(
        spark,
        f"{_get_checkpoint(settings, ALERT_FILE_KIND).path}/held",
        kept_versions=0,
    )


def start_tick_output(
    messages_df: DataFrame, settings: DetectorSettings
) -> StreamingQuery:
    """Write every message to the tick files, including late and malformed ones."""
    output = OutputFolder(messages_df.sparkSession, settings.output_path)
    return start(
        decode_events(without_end_marker(messages_df)),
        _get_checkpoint(settings, TICK_FILE_KIND),
        lambda batch_df, stream_id, batch_id: output.add_ticks(
            batch_df, f"{stream_id}-{batch_id}"
        ),
        staged=False,
    )


def _resolve_previous_rule(
    properties: dict, settings: DetectorSettings, scored_until: int
) -> AnomalyRule:
    """Return the rule for ticks before `rule_since`, keeping it stored until all are scored."""
    stored_rule = properties.get("rule")
    rule_since = settings.rule_since
    if (
        stored_rule is None
        or rule_since is None
        or scored_until >= rule_since.timestamp() * 1e6
    ):
        properties["rule"] = asdict(settings.rule) | {
            "window": micros(settings.rule.window)
        }
    if stored_rule is None or rule_since is None:
        return settings.rule
    return AnomalyRule(
        **stored_rule | {"window": timedelta(microseconds=stored_rule["window"])}
    )


def _process_alert_batch(
    batch_df: DataFrame, txn: Transaction, settings: DetectorSettings
) -> DataFrame | None:
    """Buffer a batch of arrivals and return alert lines for the due ticks, or None if none are."""
    properties = txn.notes(PENDING_TICKS_TABLE)
    period = settings.release_period
    watermark = advance_watermark(batch_df, properties, settings.admission)
    open_period_start = watermark.horizon - watermark.horizon % micros(period)
    previous_rule = _resolve_previous_rule(properties, settings, open_period_start)
    tick_history = TickHistory(max(settings.timeout, previous_rule.window), period)

    new_ticks_df = tick_history.ticks_of(batch_df)
    history_df = tick_history.read(txn)
    is_due = F.col("period_end") <= watermark.due
    due_ticks_df = new_ticks_df.union(
        txn.read(PENDING_TICKS_TABLE, TICK_STATE_SCHEMA)
    ).filter(is_due)
    drop_expired_periods(txn, PENDING_TICKS_TABLE, watermark.due)
    txn.append(PENDING_TICKS_TABLE, new_ticks_df.filter(~is_due), by="period_end")
    tick_history.update(txn, due_ticks_df, open_period_start)
    if due_ticks_df.isEmpty():
        return None

    events_df = (
        due_ticks_df.withColumn("is_due", F.lit(True))
        .union(history_df.withColumn("is_due", F.lit(False)))
        .withColumn("event_id", event_id())
    )
    if previous_rule == settings.rule:
        return build_alert_lines(events_df, settings.rule, F.col("is_due"))
    is_before_cutover = F.col("event_ts") < settings.rule_since
    previous_rule_alerts_df = build_alert_lines(
        events_df, previous_rule, F.col("is_due") & is_before_cutover
    )
    return previous_rule_alerts_df.unionByName(
        build_alert_lines(
            events_df, settings.rule, F.col("is_due") & ~is_before_cutover
        )
    )


def start_alert_output(
    messages_df: DataFrame,
    settings: DetectorSettings,
    retained_df: DataFrame | None = None,
) -> StreamingQuery:
    """Write anomalies to the alert files once the watermark passes, or on arrival with `prompt`.

    `retained_df` is a batch DataFrame of the topic's retained messages. It is only read after a
    restart with a longer timeout, to backfill the tick history.
    """
    spark = messages_df.sparkSession
    lateness_policy = settings.admission
    output = OutputFolder(spark, settings.output_path)
    state_warehouse = get_state_warehouse(spark, settings)
    checkpoint = _get_checkpoint(settings, ALERT_FILE_KIND)
    state_layout = {
        name: str(getattr(settings, name)) for name in ("prompt", "release_period")
    }
    checkpoint.claim(spark, state_layout)
    tick_history = TickHistory(settings.timeout, settings.release_period)
    tick_history.refill(state_warehouse, retained_df, lateness_policy)

    def detect_alerts(batch_df: DataFrame, txn: Transaction) -> DataFrame | None:
        if settings.prompt:
            return build_arrival_alert_lines(
                *ingest_batch(batch_df, txn, tick_history, lateness_policy),
                settings.rule,
            )
        return _process_alert_batch(batch_df, txn, settings)

    def process_batch(batch_df: DataFrame, stream_id: str, batch_id: int) -> None:
        # Write the files before committing. If the commit fails, the retry finds them in place.
        def write_alerts(txn: Transaction) -> None:
            if (alerts_df := detect_alerts(batch_df, txn)) is not None:
                output.add_alerts(alerts_df, f"{stream_id}-{batch_id}")

        apply_batch_once(state_warehouse, stream_id, batch_id, write_alerts)

    return start(
        decode_arrivals(messages_df, lateness_policy),
        checkpoint,
        process_batch,
        state_layout=state_layout,
    )


def run_detector(
    messages_df: DataFrame,
    settings: DetectorSettings,
    retained_df: DataFrame | None = None,
) -> None:
    """Run both queries until they finish or are interrupted. If either fails, the job fails."""
    alert_query = start_alert_output(messages_df, settings, retained_df)
    try:
        await_all(alert_query, start_tick_output(messages_df, settings))
    finally:
        alert_query.stop()

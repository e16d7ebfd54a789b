"""Command-line interface with one subcommand per batch or streaming job."""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickwatch.jobs import backfill, cycle, housekeeping, ingest, load, merge, reports
from tickwatch.plans.dashboard import DEFAULT_MIN_Z, AlertFilter
from tickwatch.plans.evidence import DEFAULT_BAND_WIDTH
from tickwatch.queries.catalog import all_queries
from tickwatch.schemas import LISTING_RESPONSE_SCHEMA, QUOTE_METRICS
from tickwatch.session import build_session, scratch_scope
from tickwatch.settings import (
    DEFAULT_LATENESS_POLICY,
    DEFAULT_RULE,
    DEFAULT_TRIGGER,
    LatenessPolicy,
    DetectorSettings,
    AnomalyRule,
)
from tickwatch.sources.filesystem import Folder
from tickwatch.sources.listings import read_responses
from tickwatch.sources.output_root import OutputFolder
from tickwatch.sources.topics import FolderTopic, KafkaTopic, Topic
from tickwatch.sources.warehouse import EVENTS_TABLE, Warehouse
from tickwatch.streaming import on_arrival, quote_tables
from tickwatch.streaming.detector import run_detector
from tickwatch.streaming.file_load import start_folder_load
from tickwatch.streaming.publishing import start_publishing
from tickwatch.streaming.runner import Checkpoint, await_all

Command = Callable[[SparkSession, Namespace], None]

# Registers a subcommand given its name, its `Command` and the names of its path arguments.
AddCommand = Callable[..., ArgumentParser]

# Tables that can be maintained by streaming from the topic.
_STREAMING_TABLES = (
    on_arrival.IMMEDIATE_ALERTS_TABLE,
    quote_tables.DISTINCT_TICKS_TABLE,
    quote_tables.LATEST_QUOTES_TABLE,
    quote_tables.ACTIVITY_SESSIONS_TABLE,
)


def _build_topic(spark: SparkSession, args: Namespace) -> Topic:
    if args.kafka is None:
        return FolderTopic(spark, args.topic)
    username = os.getenv("KAFKA_USERNAME")
    password = os.getenv("KAFKA_PASSWORD", "")
    return KafkaTopic(spark, args.kafka, args.topic, username, password)


def _build_rule(args: Namespace) -> AnomalyRule:
    return AnomalyRule(args.metric, args.window_hours, args.min_points, args.threshold)


def _build_admission(args: Namespace) -> LatenessPolicy:
    return LatenessPolicy(args.lateness_hours, args.reorder_hours, args.silence_hours)


def _build_alert_filter(args: Namespace) -> AlertFilter:
    return AlertFilter(args.first_day, args.last_day, args.min_z)


def _get_trigger_interval(args: Namespace) -> timedelta | None:
    return None if args.once else timedelta(seconds=args.trigger_seconds)


def _read_responses(
    spark: SparkSession, args: Namespace, stream: bool = False
) -> DataFrame:
    reader = spark.readStream if stream else spark.read
    if args.responses.rstrip("/").endswith(".parquet"):
        return reader.schema(LISTING_RESPONSE_SCHEMA).parquet(args.responses)
    return read_responses(reader, args.responses)


def _cmd_publish(spark: SparkSession, args: Namespace) -> None:
    """Publish one message per quote in landed listing responses."""
    if args.checkpoint is None:
        ingest.publish_listings(_read_responses(spark, args), _build_topic(spark, args))
    else:
        responses = _read_responses(spark, args, stream=True)
        topic = _build_topic(spark, args)
        await_all(
            start_publishing(
                responses,
                Checkpoint(args.checkpoint, _get_trigger_interval(args)),
                topic,
            )
        )


def _cmd_finish(spark: SparkSession, args: Namespace) -> None:
    """Mark the end of the topic so that its streams stop waiting for late data."""
    _build_topic(spark, args).finish()


def _cmd_archive(spark: SparkSession, args: Namespace) -> None:
    """Append the quotes in landed listing responses to a CSV archive."""
    ingest.archive_listings(_read_responses(spark, args), args.target)


def _cmd_detect(spark: SparkSession, args: Namespace) -> None:
    """Stream from the topic and write tick and alert files."""
    settings = DetectorSettings(
        args.output,
        args.checkpoint,
        _build_rule(args),
        _build_admission(args),
        timeout=args.timeout_hours or args.window_hours,
        release_period=args.release_hours,
        trigger=_get_trigger_interval(args),
        prompt=args.prompt,
        rule_since=args.rule_since,
    )
    topic = _build_topic(spark, args)
    run_detector(topic.stream(), settings, topic.read())


def _cmd_follow(spark: SparkSession, args: Namespace) -> None:
    """Stream updates from the topic into one warehouse table."""
    topic = _build_topic(spark, args)
    lateness_policy = _build_admission(args)
    checkpoint = Checkpoint(args.checkpoint, _get_trigger_interval(args))
    common_args = (topic.stream(), checkpoint, Warehouse(spark, args.warehouse))
    match args.table:
        case on_arrival.IMMEDIATE_ALERTS_TABLE:
            query = on_arrival.start_immediate_alerts(
                *common_args, _build_rule(args), lateness_policy, topic.read()
            )
        case quote_tables.DISTINCT_TICKS_TABLE:
            query = quote_tables.start_distinct_ticks(*common_args, lateness_policy)
        case quote_tables.ACTIVITY_SESSIONS_TABLE:
            query = quote_tables.start_activity_sessions(
                *common_args, args.window_hours, lateness_policy
            )
        case _:
            query = quote_tables.start_latest_quotes(*common_args)
    await_all(query)


def _cmd_stream_load(spark: SparkSession, args: Namespace) -> None:
    """Load tick and alert files as they land, in place of a scheduled load."""
    output = OutputFolder(spark, args.output)
    warehouse = Warehouse(spark, args.warehouse)
    await_all(
        start_folder_load(
            output, Checkpoint(args.checkpoint, _get_trigger_interval(args)), warehouse
        )
    )


def _cmd_load(spark: SparkSession, args: Namespace) -> None:
    """Load tick and alert files into the warehouse."""
    output = OutputFolder(spark, args.output)
    warehouse = Warehouse(spark, args.warehouse)
    if args.mode == "new":
        print(f"loaded {load.load_new(output, warehouse)} files")
    elif args.mode == "all":
        load.load_all(output, warehouse)
    else:
        merge.merge_events(output, warehouse)
        merge.merge_alerts(output, warehouse)


def _cmd_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact all tick files into a few Parquet files per day."""
    load.compact_ticks(
        OutputFolder(spark, args.output), Warehouse(spark, args.warehouse)
    ).show()


def _cmd_housekeep(spark: SparkSession, args: Namespace) -> None:
    """Expire old partitions and print the paths of files and folders that can be deleted."""
    if not Folder(spark, args.output).has():
        raise FileNotFoundError(
            f"{args.output} is missing, so the whole manifest would be pruned"
        )
    output = OutputFolder(spark, args.output)
    warehouse = Warehouse(spark, args.warehouse)
    for row in housekeeping.run_housekeeping(
        output, warehouse, args.first_day
    ).toLocalIterator():
        print(f"{args.output}/{row.file_path}")
    for path in warehouse.leftovers():
        print(path)


def _cmd_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing alert files from the ticks in the warehouse."""
    events = Warehouse(spark, args.warehouse).read(EVENTS_TABLE)
    backfill.backfill_alert_files(
        events, OutputFolder(spark, args.output), _build_rule(args)
    )


def _cmd_rescore(spark: SparkSession, args: Namespace) -> None:
    """Recompute one day of the warehouse's alerts."""
    warehouse = Warehouse(spark, args.warehouse)
    backfill.rescore_day(
        warehouse.read(EVENTS_TABLE), warehouse, args.day, _build_rule(args)
    )


def _cmd_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard tables."""
    source = Warehouse(spark, args.warehouse)
    target = Warehouse(spark, args.target)
    events, alerts = cycle.read_loaded_tables(source)
    reports.refresh_dashboard(
        events, alerts, target, _build_alert_filter(args), args.symbol
    ).show()


def _cmd_audit(spark: SparkSession, args: Namespace) -> None:
    """Write audit tables of orphan alerts, inconsistent alert statistics and wrong event IDs."""
    finding_counts = cycle.audit(
        Warehouse(spark, args.warehouse), Warehouse(spark, args.target)
    )
    print("\n".join(f"{name}: {count}" for name, count in finding_counts.items()))


def _cmd_cycle(spark: SparkSession, args: Namespace) -> None:
    """Load new files, audit the tables and refresh the dashboard."""
    source = Warehouse(spark, args.warehouse)
    target = Warehouse(spark, args.target)
    output = OutputFolder(spark, args.output)
    cycle.run_cycle(
        output, source, target, _build_alert_filter(args), args.symbol
    ).show()


def _cmd_lead_lag(spark: SparkSession, args: Namespace) -> None:
    """Run a lead-lag analysis of one symbol against itself and all other coins."""
    events, _ = cycle.read_loaded_tables(Warehouse(spark, args.warehouse))
    reports.study_symbol(
        events, Warehouse(spark, args.target), args.symbol, args.metric
    ).show()


def _cmd_study(spark: SparkSession, args: Namespace) -> None:
    """Analyze the tick files to choose an alert threshold."""
    output = OutputFolder(spark, args.output)
    target = Warehouse(spark, args.target)
    reports.study_thresholds(output, target, args.metric).show()


def _cmd_report(spark: SparkSession, args: Namespace) -> None:
    """Build the chart panels for one day's strongest alerts."""
    output = OutputFolder(spark, args.output)
    target = Warehouse(spark, args.target)
    reports.report_day(output, target, args.day, args.band_width, args.panels).show()


def _cmd_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against the warehouse tables and show the result."""
    with Warehouse(spark, args.warehouse).transaction() as txn:
        txn.create_views()
    spark.sql(args.statement).show(args.rows)


def _cmd_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a snapshot folder."""
    result = all_queries()[args.name](spark, args.snapshot)
    if args.save is None:
        result.show()
    else:
        result.write.parquet(args.save)


def _cmd_list_queries() -> None:
    """List the predefined queries."""
    lines = (
        f"{name:28}{query.__doc__.splitlines()[0]}"
        for name, query in all_queries().items()
    )
    print("\n".join(sorted(lines)))


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


_PATH_ARG_HELP = {
    "responses": "a folder with one .json file per listing response, or a .parquet table of them",
    "output": "the detector's output root",
    "checkpoint": "folder for the progress of the streams",
    "warehouse": "folder of the warehouse tables",
    "target": "folder for the results",
}


def _add_topic_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--topic", required=True, help="a folder, or with --kafka a topic's name"
    )
    parser.add_argument(
        "--kafka", metavar="SERVERS", help="uses KAFKA_USERNAME and KAFKA_PASSWORD"
    )


def _add_trigger_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--trigger-seconds", type=float, default=DEFAULT_TRIGGER.total_seconds()
    )
    parser.add_argument("--once", action="store_true", help="stop after catching up")


def _add_metric_arg(parser: ArgumentParser) -> None:
    parser.add_argument("--metric", choices=QUOTE_METRICS, default=DEFAULT_RULE.metric)


def _add_rule_args(parser: ArgumentParser) -> None:
    _add_metric_arg(parser)
    parser.add_argument(
        "--window-hours", type=_parse_hours, default=DEFAULT_RULE.window
    )
    parser.add_argument("--min-points", type=int, default=DEFAULT_RULE.min_points)
    parser.add_argument("--threshold", type=float, default=DEFAULT_RULE.threshold)


def _add_admission_args(parser: ArgumentParser) -> None:
    help_texts = {
        "lateness": "how long after its own time a quote may reach the broker",
        "reorder": "how far the broker's times may go back within a partition",
        "silence": "how long a partition that brings nothing is waited for",
    }
    for name, help_text in help_texts.items():
        default = getattr(DEFAULT_LATENESS_POLICY, name)
        parser.add_argument(
            f"--{name}-hours", type=_parse_hours, default=default, help=help_text
        )


def _add_filter_args(parser: ArgumentParser) -> None:
    parser.add_argument("--first-day", type=date.fromisoformat)
    parser.add_argument("--last-day", type=date.fromisoformat)
    parser.add_argument("--min-z", type=float, default=DEFAULT_MIN_Z)
    parser.add_argument("--symbol")


def _add_feed_commands(add_command: AddCommand) -> None:
    publish_parser = add_command("publish", _cmd_publish, "responses")
    publish_parser.add_argument(
        "--checkpoint", help="keep running, and publish only new responses"
    )
    _add_topic_args(publish_parser)
    _add_trigger_args(publish_parser)
    _add_topic_args(add_command("finish", _cmd_finish))
    add_command("archive", _cmd_archive, "responses", "target")

    detect_parser = add_command("detect", _cmd_detect, "output", "checkpoint")
    _add_topic_args(detect_parser)
    _add_rule_args(detect_parser)
    detect_parser.add_argument(
        "--timeout-hours", type=_parse_hours, help="default: the window"
    )
    detect_parser.add_argument(
        "--prompt", action="store_true", help="judge each tick as it arrives"
    )
    detect_parser.add_argument(
        "--rule-since",
        type=_parse_utc_time,
        metavar="TIME",
        help="ticks before this time keep the rule of the previous run",
    )
    _add_admission_args(detect_parser)
    detect_parser.add_argument(
        "--release-hours",
        type=_parse_hours,
        default=DetectorSettings.release_period,
        help="the stretch of ticks that is judged together; a shorter one alerts sooner",
    )
    _add_trigger_args(detect_parser)

    follow_parser = add_command("follow", _cmd_follow, "warehouse", "checkpoint")
    follow_parser.add_argument("table", choices=_STREAMING_TABLES)
    _add_topic_args(follow_parser)
    _add_rule_args(follow_parser)
    _add_admission_args(follow_parser)
    _add_trigger_args(follow_parser)


def _add_warehouse_commands(add_command: AddCommand) -> None:
    load_parser = add_command("load", _cmd_load, "output", "warehouse")
    load_parser.add_argument("--mode", choices=["new", "all", "merge"], default="new")
    _add_trigger_args(
        add_command(
            "stream-load", _cmd_stream_load, "output", "warehouse", "checkpoint"
        )
    )
    add_command("compact", _cmd_compact, "output", "warehouse")
    housekeep_parser = add_command("housekeep", _cmd_housekeep, "output", "warehouse")
    housekeep_parser.add_argument(
        "--first-day", type=date.fromisoformat, required=True, help="to be kept"
    )
    _add_rule_args(add_command("backfill", _cmd_backfill, "warehouse", "output"))

    rescore_parser = add_command("rescore", _cmd_rescore, "warehouse")
    rescore_parser.add_argument("--day", type=date.fromisoformat, required=True)
    _add_rule_args(rescore_parser)


def _add_reporting_commands(add_command: AddCommand) -> None:
    _add_filter_args(add_command("dashboard", _cmd_dashboard, "warehouse", "target"))
    add_command("audit", _cmd_audit, "warehouse", "target")
    _add_filter_args(add_command("cycle", _cmd_cycle, "output", "warehouse", "target"))

    _add_metric_arg(add_command("study", _cmd_study, "output", "target"))
    lead_lag_parser = add_command("lead-lag", _cmd_lead_lag, "warehouse", "target")
    lead_lag_parser.add_argument("--symbol")
    _add_metric_arg(lead_lag_parser)

    report_parser = add_command("report", _cmd_report, "output", "target")
    report_parser.add_argument(
        "--day", type=date.fromisoformat, default=datetime.now(timezone.utc).date()
    )
    report_parser.add_argument("--band-width", type=float, default=DEFAULT_BAND_WIDTH)
    report_parser.add_argument("--panels", type=int, default=10)

    sql_parser = add_command("sql", _cmd_sql, "warehouse")
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    query_parser = add_command("query", _cmd_query)
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="see queries"
    )
    query_parser.add_argument(
        "snapshot", help="folder with one Parquet table per stage"
    )
    query_parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new folder"
    )


def _run_in_session(run: Command, args: Namespace) -> None:
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args)


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand sets `run` to a handler for the parsed arguments."""
    parser = ArgumentParser(prog="tickwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, run: Command, *path_args: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=partial(_run_in_session, run))
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        return subparser

    _add_feed_commands(add_command)
    _add_warehouse_commands(add_command)
    _add_reporting_commands(add_command)
    queries_parser = subparsers.add_parser("queries", help=_cmd_list_queries.__doc__)
    queries_parser.set_defaults(run=lambda _: _cmd_list_queries())
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(args)

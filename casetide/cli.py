"""Clean, report on and monitor the case reports of an epidemic."""

import argparse
import inspect
import logging
import signal
import sys
from collections.abc import Sequence
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from casetide import batch
from casetide.operators.events import cases_to_events, encode_events
from casetide.plans.catalog import all_jobs
from casetide.rules import DEFAULT_RULES, LENIENT_RULES
from casetide.session import build_session
from casetide.sources.case_files import read_cases_csv, watch_cases_csv
from casetide.sources.console import show
from casetide.sources.tables import write_table
from casetide.sources.topics import StartPosition, Topic, resolve_topic
from casetide.streaming import alerts, case_state, monitors, routing, traffic
from casetide.streaming.runtime import StreamJob
from casetide.workspace import new_folder

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "departments": monitors.DepartmentMonitor,
    "severities": monitors.SeverityMonitor,
    "report-times": monitors.ReportTimeWindows,
    "events": routing.EventLog,
    "clean": routing.EventCleaner,
    "drop-resends": routing.ReportDeduplicator,
    "forward-severe": routing.SevereCaseForwarder,
    "case-states": case_state.CaseStateTable,
    "active-load": case_state.ActiveCaseLoad,
    "totals": case_state.TotalsWithHistory,
    "escalations": alerts.SeverityEscalations,
    "deaths": alerts.SevereToDeathMatcher,
    "surges": alerts.SurgeDetector,
    "sessions": traffic.ReportingSessions,
    "frequent-places": traffic.FrequentPlaces,
    "distinct-cases": traffic.RollingDistinctCases,
}

_TOPIC_HELP = "kafka://host:port/topic, or a folder"


class UsageError(Exception):
    """Raised when arguments parse successfully but are invalid or incompatible."""


def _accepts_parameter(func, param_name: str) -> bool:
    return param_name in inspect.signature(func).parameters


def _resolve_topic(location: str, args: argparse.Namespace) -> Topic:
    try:
        return resolve_topic(location, dict(args.kafka_options))
    except ValueError as error:
        raise UsageError(error) from error


def _batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean CSV case files and store the clean table and five reports."""
    batch.run_batch(spark, args.input, args.output, args.rules)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store CSV case files, uncleaned, as the raw_cases table of a data folder."""
    batch.load_cases(spark, args.input, args.output)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a raw case list as JSON events."""
    is_parquet = args.input.rstrip("/").endswith(".parquet")
    raw_df = (
        spark.read.parquet(args.input)
        if is_parquet
        else read_cases_csv(spark, args.input)
    )
    _resolve_topic(args.topic, args).publish(encode_events(cases_to_events(raw_df)))


def _stream_options(args: argparse.Namespace) -> dict:
    return {"checkpoint": args.checkpoint, "interval_seconds": args.interval}


def _follow(job: StreamJob, args: argparse.Namespace) -> None:
    topic = _resolve_topic(args.topic, args)
    job.run(topic.subscribe(job.spark, job.checkpoint, args.start), args.once)


def _monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a running count of the incoming reports per department."""
    if args.wall_clock and not args.windowed:
        raise UsageError("--wall-clock needs --windowed")
    options = {"wall_clock": args.wall_clock} if args.windowed else {}
    if args.output or args.checkpoint:
        job_cls = (
            monitors.CombinedMonitor if args.windowed else monitors.DepartmentMonitor
        )
        output_dir = args.output or f"{args.checkpoint}/results"
    else:
        job_cls = monitors.ConsoleMonitor
        output_dir = new_folder(spark, "monitor")
        options["windowed"] = args.windowed
    _follow(job_cls(spark, output_dir, **options, **_stream_options(args)), args)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the streaming jobs on a topic."""
    job_cls, job_kwargs = STREAM_JOBS[args.job], {}
    if _accepts_parameter(job_cls, "history"):
        if not args.history:
            raise UsageError(f"{args.job} needs --history")
        job_kwargs["history"] = spark.read.parquet(args.history)
    if args.target:
        if not _accepts_parameter(job_cls, "target"):
            raise UsageError(f"{args.job} takes no --target")
        job_kwargs["target"] = _resolve_topic(args.target, args)
    if args.salts is not None:
        if not _accepts_parameter(job_cls, "salts") or args.salts < 1:
            raise UsageError("--salts takes a positive number, and only for deaths")
        job_kwargs["salts"] = args.salts
    _follow(job_cls(spark, args.output, **job_kwargs, **_stream_options(args)), args)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch a folder for CSV case files and append their clean rows to a table."""
    job = routing.CaseFileIngest(
        spark, args.output, args.rules, **_stream_options(args)
    )
    job.run(watch_cases_csv(spark, args.input), args.once)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job on a data folder and show its result."""
    job = all_jobs()[args.job]
    job_kwargs = (
        {"output_dir": args.output} if _accepts_parameter(job, "output_dir") else {}
    )
    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.output:
        result_df = write_table(result_df, f"{args.output}/results/{args.job}.parquet")
    show(args.job, result_df)


def _parse_start_position(text: str) -> StartPosition:
    if text in ("latest", "earliest"):
        return text
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _format_job_list(jobs: dict) -> str:
    summaries = (
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    )
    return "\n".join(["jobs:", *summaries])


def _add_file_args(parser: argparse.ArgumentParser, cleans: bool) -> None:
    parser.add_argument("input", help="a headered CSV file, or a folder of them")
    parser.add_argument("output", help="the folder to write to")
    if cleans:
        parser.add_argument(
            "--lenient",
            dest="rules",
            action="store_const",
            const=LENIENT_RULES,
            default=DEFAULT_RULES,
            help="accept padded labels, more spellings and more date layouts",
        )


def _add_topic_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("topic", help=_TOPIC_HELP)
    parser.add_argument(
        "--kafka-option",
        dest="kafka_options",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help="an option for Spark's Kafka connector; may be repeated",
    )


def _add_stream_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--checkpoint", help="where progress is saved")
    parser.add_argument(
        "--interval", type=float, default=0, help="seconds from batch to batch"
    )
    parser.add_argument(
        "--once", action="store_true", help="stop at the input's present end"
    )


def _add_subscription_args(parser: argparse.ArgumentParser) -> None:
    _add_topic_args(parser)
    parser.add_argument(
        "--start",
        default="latest",
        type=_parse_start_position,
        help="where a first run begins: latest (default), earliest, or an ISO time",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``action`` to a ``(spark, args)`` handler."""
    parser = argparse.ArgumentParser(prog="casetide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action, jobs: dict | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=action.__doc__,
            description=action.__doc__,
            epilog=jobs and _format_job_list(jobs),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(action=action)
        if jobs:
            subparser.add_argument(
                "job", choices=jobs, metavar="job", help="one of the jobs below"
            )
        return subparser

    _add_file_args(add_command("batch", _batch), cleans=True)
    _add_file_args(add_command("load", _load), cleans=False)

    publish = add_command("publish", _publish)
    publish.add_argument(
        "input", help="CSV case files, or a raw table whose name ends in .parquet"
    )
    _add_topic_args(publish)

    monitor = add_command("monitor", _monitor)
    _add_subscription_args(monitor)
    _add_stream_args(monitor)
    monitor.add_argument(
        "--output",
        help="where counts are stored; without it and --checkpoint they are only shown",
    )
    monitor.add_argument(
        "--windowed", action="store_true", help="also count severities"
    )
    monitor.add_argument(
        "--wall-clock",
        action="store_true",
        help="window by the time of processing, not of arrival",
    )

    stream = add_command("stream", _stream, STREAM_JOBS)
    _add_subscription_args(stream)
    _add_stream_args(stream)
    stream.add_argument("output", help="the folder to write to")
    stream.add_argument("--history", help="the clean table, for totals and surges")
    stream.add_argument(
        "--target", help=f"where forward-severe publishes: {_TOPIC_HELP}"
    )
    stream.add_argument(
        "--salts", type=int, help="the side of the grid of tasks for deaths"
    )

    ingest = add_command("ingest", _ingest)
    _add_file_args(ingest, cleans=True)
    _add_stream_args(ingest)

    run = add_command("run", _run, all_jobs())
    run.add_argument("data_dir", help="the folder with the input tables")
    run.add_argument(
        "--output", help="where the result and the job's other outputs are stored"
    )
    return parser


def execute(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command and return its exit code."""
    try:
        args.action(spark, args)
    except KeyboardInterrupt:
        return 130
    except (UsageError, PySparkException, Py4JJavaError) as error:
        print(f"casetide {args.command} failed: {error}", file=sys.stderr)
        return 2 if isinstance(error, UsageError) else 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a single command in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("casetide").setLevel(logging.INFO)
    with build_session(f"casetide {args.command}") as spark:
        spark.sparkContext.setLogLevel("WARN")
        # PySpark's SIGINT handler calls the JVM, which fails if another call is in progress.
        signal.signal(signal.SIGINT, signal.default_int_handler)
        return execute(spark, args)

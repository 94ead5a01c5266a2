"""Command-line interface. Options and defaults come from each job's keyword-only parameters."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs import (
    backtest,
    bar_store,
    bar_tables,
    screening,
    tables,
    text_files,
    tick_store,
)
from candlemill.operators.feed import FEED_FORMATS, FeedFormat
from candlemill.plans.registry import all_plans
from candlemill.schemas import FEED_LINE, PARTIAL_BAR
from candlemill.session import build_session
from candlemill.sources import live
from candlemill.sources.external import External
from candlemill.sources.inputs import stream_rows
from candlemill.sources.scratch import create_scratch_folder, scratch_scope
from candlemill.streaming import (
    bursts,
    intake,
    merging,
    metrics,
    publishing,
    quotes,
    revisions,
    service,
    snapshot,
    spool,
    stateful,
)
from candlemill.streaming.runtime import CATCH_UP, Interval, await_jobs

BATCH_JOBS = {
    "build-bars": bar_tables.build_bar_tables,
    "refresh-bars": bar_tables.refresh_bar_tables,
    "roll-up-bars": bar_tables.roll_up_stored_bars,
    "preview-load": tick_store.preview_load,
    "load-ticks": tick_store.load_ticks,
    "settle-feed": tick_store.settle_archive,
    "retire-ticks": tick_store.retire_ticks,
    "merge-bars": bar_store.merge_partial_bars,
    "compact-log": bar_store.compact_log,
    "backfill-bars": bar_store.backfill_bars,
    "repair-bars": bar_store.repair_late_ticks,
    "cut-snapshot": bar_store.cut_snapshot,
    "export-csv": text_files.export_table,
    "export-feed": text_files.export_feed_text,
    "restore-bars": text_files.restore_bars,
    "quarantine-lines": screening.quarantine_lines,
    "despike-ticks": screening.despike_ticks,
    "backtest": backtest.backtest_breakouts,
    "create-table": tables.create_table,
    "read-table": tables.read_table,
    "compact-table": tables.compact_table,
}
FEED_JOBS = {
    "stream-merge": merging.start_merge_job,
    "stream-snapshot": snapshot.start_snapshot_job,
    "stream-state": stateful.start_state_job,
    "stream-live": service.start_live_service,
    "stream-archive": intake.start_archive_job,
    "stream-late-ticks": intake.start_late_tick_job,
    "stream-closed-bars": stateful.start_closed_bars_job,
    "stream-counted-bars": merging.start_counted_bars_job,
    "stream-sliding-bars": merging.start_sliding_bars_job,
    "stream-revisions": revisions.start_revision_job,
    "stream-bursts": bursts.start_burst_job,
    "stream-quotes": quotes.start_quote_job,
    "stream-alerts": quotes.start_alert_job,
    "stream-throughput": metrics.start_throughput_job,
    "stream-delays": metrics.start_delay_job,
    "stream-silences": metrics.start_silence_job,
}
PARTIAL_BAR_JOBS = {
    "stream-roll-up": merging.start_roll_up_job,
    "stream-publish": publishing.start_publish_job,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session if ``spark`` is not provided."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or build_session(
        f"candlemill {arguments.command}", settings=dict(arguments.conf)
    )
    with scratch_scope():
        arguments.run(spark, arguments)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "candlemill", description="Market ticks to bars on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=_setting,
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, job: Callable, runner: Callable
    ) -> argparse.ArgumentParser:
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        command.set_defaults(job=job, run=runner)
        for parameter in _keyword_parameters(job):
            _add_option(command, parameter)
        return command

    for name, job in BATCH_JOBS.items():
        command = add_command(name, job, _run_batch_job)
        if inspect.signature(job).return_annotation is DataFrame:
            _add_output_option(command)
    for name, job in FEED_JOBS.items():
        _add_feed_options(add_command(name, job, _run_feed_job))
    for name, job in PARTIAL_BAR_JOBS.items():
        command = add_command(name, job, _run_partial_bar_job)
        command.add_argument(
            "--source", required=True, help="the partial bars to follow"
        )

    plan = subparsers.add_parser(
        "plan", help="Run a ready-made plan over a folder of input tables."
    )
    plan.add_argument(
        "name", choices=sorted(all_plans()), metavar="name", help="%(choices)s"
    )
    plan.add_argument("data_dir")
    plan.set_defaults(run=_run_plan)
    _add_output_option(plan)
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _interval(text: str) -> Interval:
    return CATCH_UP if text == "catch-up" else _seconds(text)


def _feed_format(text: str) -> FeedFormat:
    if text not in FEED_FORMATS:
        raise argparse.ArgumentTypeError(f"choose from {list(FEED_FORMATS)}")
    return FEED_FORMATS[text]


# Maps a parameter's type annotation to its argparse type converter and metavar.
_OPTION_TYPES = {
    int: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    date | None: (date.fromisoformat, "YYYY-MM-DD"),
    datetime | None: (datetime.fromisoformat, "ISO_TIME"),
    timedelta: (_seconds, "SECONDS"),
    timedelta | None: (_seconds, "SECONDS"),
    FeedFormat: (_feed_format, "|".join(FEED_FORMATS)),
}


def _keyword_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    converter, metavar = _OPTION_TYPES.get(parameter.annotation, (str, None))
    if parameter.name == "interval":
        converter, metavar = _interval, "SECONDS|catch-up"
    default = parameter.default
    help_default = (
        default.total_seconds() if isinstance(default, timedelta) else default
    )
    command.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=converter,
        nargs="+" if parameter.annotation in (list[str], list[str] | None) else None,
        metavar=metavar,
        default=default,
        required=default is parameter.empty,
        help=(
            f"default: {help_default}"
            if isinstance(help_default, str | int | float)
            else None
        ),
    )


def _add_output_option(command: argparse.ArgumentParser) -> None:
    target_help = "a new folder for all rows as Parquet, or a table: or format: target to append to"
    command.add_argument(
        "--output", help=f"{target_help}; by default the first rows are shown"
    )


def _add_feed_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--source", required=True, help="a folder, or a broker's topic"
    )
    group = command.add_mutually_exclusive_group()
    group.add_argument(
        "--text", action="store_true", help="the folder holds text, not Parquet"
    )
    group.add_argument(
        "--socket", metavar="HOST:PORT", help="spool this socket into the folder"
    )
    group.add_argument(
        "--brokers", metavar="HOST:PORT,...", help="read the topic from Kafka"
    )
    command.add_argument(
        "--option",
        action="append",
        type=_setting,
        default=[],
        help="for Kafka, as KEY=VALUE",
    )


def _get_job_options(arguments: argparse.Namespace) -> dict:
    return {
        p.name: getattr(arguments, p.name) for p in _keyword_parameters(arguments.job)
    }


def _run_batch_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _output_result(arguments.job(spark, **_get_job_options(arguments)), arguments)


def _run_plan(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _output_result(all_plans()[arguments.name](spark, arguments.data_dir), arguments)


def _run_feed_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    spool_jobs = []
    if arguments.socket or arguments.text:
        text_df, spool_dir, checkpoint_dir = _open_text_source(spark, arguments)
        if arguments.interval is CATCH_UP:
            await_jobs(spool.start_spool(text_df, spool_dir, checkpoint_dir, CATCH_UP))
        else:
            spool_jobs.append(spool.start_spool(text_df, spool_dir, checkpoint_dir))
        lines_df = spool.read_spool_stream(spark, spool_dir)
    elif arguments.brokers:
        options = dict(arguments.option)
        lines_df = live.stream_kafka_lines(
            spark, arguments.brokers, arguments.source, **options
        )
    else:
        lines_df = stream_rows(spark, FEED_LINE, arguments.source)
    await_jobs(*spool_jobs, arguments.job(lines_df, **_get_job_options(arguments)))


def _open_text_source(
    spark: SparkSession, arguments: argparse.Namespace
) -> tuple[DataFrame, str, str]:
    """Return the text stream, its spool directory and the spool's checkpoint directory."""
    if arguments.text:
        root = f"{arguments.checkpoint}/spool"
        return (
            live.stream_text_files(spark, arguments.source),
            f"{root}/lines",
            f"{root}/progress",
        )
    # A socket source is not replayable, so every run starts with a new checkpoint.
    host, _, port = arguments.socket.rpartition(":")
    checkpoint_dir = create_scratch_folder(spark, "spool").path
    return live.socket_text(spark, host, int(port)), arguments.source, checkpoint_dir


def _run_partial_bar_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    partials_df = stream_rows(spark, PARTIAL_BAR, arguments.source)
    await_jobs(arguments.job(partials_df, **_get_job_options(arguments)))


def _output_result(result: object, arguments: argparse.Namespace) -> None:
    if isinstance(result, DataFrame):
        if not arguments.output:
            result.show(truncate=30)
        elif external_target := External.parse(arguments.output):
            external_target.append(result)
        else:
            result.write.parquet(arguments.output)
    elif result is not None:
        print(json.dumps(asdict(result) if is_dataclass(result) else result))

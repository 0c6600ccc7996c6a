"""Run batch jobs, streaming jobs and predefined queries from the command line."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from barwatch.jobs.csv_deliveries import score_deliveries
from barwatch.jobs.daily import DailySettings, run_daily
from barwatch.jobs.delivery import ALERTS_TABLE, TRADES_TABLE, Targets
from barwatch.jobs.processing import process_bars
from barwatch.operators import ingest
from barwatch.operators.anomalies import Thresholds
from barwatch.operators.snapshots import MAX_AGE_HOURS
from barwatch.queries.catalogue import QUERIES
from barwatch.queries.inputs import init_snapshot_store
from barwatch.schemas import WATCHLISTS
from barwatch.sinks.database import Database
from barwatch.sinks.files import write_parquet
from barwatch.sinks.snapshot_store import SnapshotStore
from barwatch.sources.csv_lines import read_text_lines
from barwatch.sources.files import read_bars_parquet, read_parquet
from barwatch.sources.tables import read_table
from barwatch.streaming.bars import (
    LateBarsJob,
    RunningVwapJob,
    BarValidationJob,
    WeeklyBarsJob,
)
from barwatch.streaming.delivery import ScheduledDeliveryJob
from barwatch.streaming.fetches import (
    FailureBurstsJob,
    FetchHealthJob,
    FetchRecoveryJob,
)
from barwatch.streaming.job import StreamJob
from barwatch.streaming.live_alerts import LiveAlertsJob
from barwatch.streaming.restating import FeedFeaturesJob, QuoteRefreshJob

REFRESH_HOURS = 24.0

_BASIC_STREAM_JOBS = {
    "valid-bars": BarValidationJob,
    "vwap": RunningVwapJob,
    "weekly-bars": WeeklyBarsJob,
    "late-bars": LateBarsJob,
    "fetch-health": FetchHealthJob,
    "failure-bursts": FailureBurstsJob,
    "fetch-recovery": FetchRecoveryJob,
}
_SCORING_STREAM_JOBS = {"features": FeedFeaturesJob, "live-alerts": LiveAlertsJob}

Parser = argparse.ArgumentParser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Job exceptions propagate, so the process exits with a non-zero status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barwatch").setLevel(logging.INFO)
    options.run(options)


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("barwatch").getOrCreate()


def _thresholds(options: argparse.Namespace) -> Thresholds:
    return Thresholds(
        **{f.name: getattr(options, f.name) for f in dataclasses.fields(Thresholds)}
    )


def _run_daily(options: argparse.Namespace) -> None:
    """Run the daily pipeline: ingest, clean, build features, detect anomalies, load and report."""
    spark = _get_spark_session()
    settings = DailySettings(
        out_dir=options.out,
        as_of=options.as_of or datetime.now(),
        symbols=options.symbols,
        output_size=options.output_size,
        thresholds=_thresholds(options),
        use_cache=not options.no_cache,
        max_age_hours=options.max_age_hours,
        database=Database.configured(spark),
    )
    watchlists = (
        None if options.symbols else read_table(spark, options.data, "watchlists")
    )
    payloads = read_table(spark, options.data, "quote_payloads")
    run_daily(
        watchlists,
        payloads,
        init_snapshot_store(spark, options.data, options.out),
        settings,
    )


def _clear_cache(options: argparse.Namespace) -> None:
    """Delete the snapshots cached by daily runs, for the given symbols or for all symbols."""
    SnapshotStore(_get_spark_session(), f"{options.out}/snapshots").clear(
        options.symbols
    )


def _run_backfill(options: argparse.Namespace) -> None:
    """Rebuild the clean, feature and alert tables from a Parquet feed of raw bars."""
    raw_bars = read_bars_parquet(_get_spark_session(), options.input)
    process_bars(raw_bars, options.out, _thresholds(options)).summary().show(
        truncate=False
    )


def _run_csv(options: argparse.Namespace) -> None:
    """Clean and score CSV files of raw bars."""
    score_deliveries(
        read_text_lines(_get_spark_session(), options.input),
        options.out,
        _thresholds(options),
    )


def _run_until_terminated(job: StreamJob, options: argparse.Namespace) -> None:
    interval = None if options.once else timedelta(hours=options.every_hours)
    job.start(
        job.read_landed(options.input, options.files_per_batch), interval
    ).awaitTermination()


def _requests(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    watchlists = (
        None if options.symbols else read_parquet(spark, options.watchlists, WATCHLISTS)
    )
    return ingest.resolve_requests(
        spark, watchlists, options.symbols, options.output_size
    )


def _refresh(options: argparse.Namespace) -> None:
    """Keep the feature and alert tables up to date as quote payloads arrive."""
    spark = _get_spark_session()
    clock = options.as_of or datetime.now
    job = QuoteRefreshJob(
        spark, options.out, _requests(spark, options), clock, _thresholds(options)
    )
    _run_until_terminated(job, options)


def _run_scheduled_refresh(options: argparse.Namespace) -> None:
    """Refresh on a schedule, loading the SQL tables and rebuilding the dashboard on each run."""
    spark = _get_spark_session()
    job = ScheduledDeliveryJob(
        spark,
        options.out,
        options.input,
        _requests(spark, options),
        Targets(
            options.out, Database.configured(spark), options.trades, options.alerts
        ),
        _thresholds(options),
        options.files_per_batch,
    )
    if options.once or options.as_of:
        job.run(options.as_of or datetime.now())
    else:
        job.start(timedelta(hours=options.every_hours)).awaitTermination()


def _run_stream(options: argparse.Namespace) -> None:
    """Stream Parquet files of raw bars or quote payloads from a landing directory."""
    if options.job in _SCORING_STREAM_JOBS:
        job = _SCORING_STREAM_JOBS[options.job](
            _get_spark_session(), options.out, _thresholds(options)
        )
    else:
        job = _BASIC_STREAM_JOBS[options.job](_get_spark_session(), options.out)
    _run_until_terminated(job, options)


def _run_query(options: argparse.Namespace) -> None:
    """Run a predefined query and write its result or show the first rows."""
    query = QUERIES[options.name]
    accepts_out_dir = "out_dir" in inspect.signature(query).parameters
    result = query(
        _get_spark_session(),
        options.data,
        **({"out_dir": options.out} if accepts_out_dir else {}),
    )
    if options.out:
        write_parquet(result, f"{options.out}/results/{options.name}.parquet")
    else:
        result.show(truncate=False)


def _list_queries(_: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in QUERIES.items():
        print(f"{name:26}{query.__doc__.splitlines()[0]}")


def _add_input_arg(parser: Parser) -> None:
    parser.add_argument("--input", required=True, help="file or folder to read")


def _add_data_arg(parser: Parser) -> None:
    parser.add_argument("--data", required=True, help="folder of the landed tables")


def _add_out_arg(parser: Parser) -> None:
    parser.add_argument(
        "--out", required=True, help="shared folder of the job's tables"
    )


def _add_symbols_arg(parser: Parser) -> None:
    parser.add_argument("--symbols", nargs="+", help="work on these tickers only")


def _add_symbol_selection_args(parser: Parser) -> None:
    selection_group = parser.add_mutually_exclusive_group(required=True)
    selection_group.add_argument(
        "--watchlists", help="Parquet table of the watchlists to follow"
    )
    _add_symbols_arg(selection_group)


def _add_request_args(parser: Parser) -> None:
    sizes = ("compact", "full")
    parser.add_argument(
        "--output-size", choices=sizes, default=ingest.DEFAULT_OUTPUT_SIZE
    )
    parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="run time, by default now"
    )


def _add_threshold_args(parser: Parser) -> None:
    for field in dataclasses.fields(Thresholds):
        flag = f"--{field.name.replace('_', '-')}"
        parser.add_argument(
            flag, type=float, default=field.default, help="default: %(default)s"
        )


def _add_trigger_args(parser: Parser) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--once", action="store_true", help="process what has landed and stop"
    )
    group.add_argument(
        "--every-hours", type=float, default=REFRESH_HOURS, help="default: 24"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="default: all that have landed"
    )


def _build_parser() -> Parser:
    parser = Parser(prog="barwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Callable, *option_groups: Callable[[Parser], None]
    ) -> Parser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    scoring_args = (_add_out_arg, _add_threshold_args)
    daily = add_command(
        "daily",
        _run_daily,
        _add_data_arg,
        *scoring_args,
        _add_symbols_arg,
        _add_request_args,
    )
    daily.add_argument(
        "--no-cache", action="store_true", help="do not reuse stored snapshots"
    )
    daily.add_argument("--max-age-hours", type=float, default=MAX_AGE_HOURS)
    refresh_args = (
        _add_input_arg,
        *scoring_args,
        _add_symbol_selection_args,
        _add_request_args,
        _add_trigger_args,
    )
    add_command("refresh", _refresh, *refresh_args)
    deliver = add_command("deliver", _run_scheduled_refresh, *refresh_args)
    deliver.add_argument(
        "--trades", default=TRADES_TABLE, help="SQL table of the featured bars"
    )
    deliver.add_argument(
        "--alerts", default=ALERTS_TABLE, help="SQL table of the alerts"
    )
    add_command("clear-cache", _clear_cache, _add_out_arg, _add_symbols_arg)
    add_command("backfill", _run_backfill, _add_input_arg, *scoring_args)
    add_command("csv", _run_csv, _add_input_arg, *scoring_args)
    stream = add_command(
        "stream", _run_stream, _add_input_arg, *scoring_args, _add_trigger_args
    )
    stream.add_argument("job", choices=[*_BASIC_STREAM_JOBS, *_SCORING_STREAM_JOBS])
    query = add_command("query", _run_query, _add_data_arg)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument(
        "--out", help="folder for the result and whatever else the query stores"
    )
    add_command("list", _list_queries)
    return parser

"""Queries that backfill each streaming job by replaying its landed table in several batches.

To process live data instead, run the job directly on a landing directory; see ``barwatch stream``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by
from pyspark.sql.types import StructType

from barwatch import schemas
from barwatch.functions.columns import create_empty_df, named
from barwatch.functions.times import timestamp_literal
from barwatch.jobs.delivery import Targets
from barwatch.operators.ingest import union_bars
from barwatch.queries import inputs
from barwatch.sinks.database import Database
from barwatch.sinks.files import write_parquet
from barwatch.sources.files import exists, read_parquet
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
from barwatch.streaming.replay import replay
from barwatch.streaming.restating import FeedFeaturesJob, QuoteRefreshJob


def _replay_feed(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, read_table(job.spark, data_dir, "raw_bars"), "seq")


def _replay_payloads(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, read_table(job.spark, data_dir, "quote_payloads"), "payload_id")


def scheduled_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the alert table as quote payloads arrive for the requested symbols."""
    requests = inputs.requests(spark, data_dir)
    job = QuoteRefreshJob(spark, inputs.target(spark, out_dir), requests, inputs.AS_OF)
    return _replay_payloads(job, data_dir)


def scheduled_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run three daily deliveries, summarizing SQL tables and dashboard per ticker after each."""
    out_dir = inputs.target(spark, out_dir)
    landing_dir = f"{out_dir}/landing"
    targets = Targets(out_dir, Database.configured(spark))
    job = ScheduledDeliveryJob(
        spark, out_dir, landing_dir, inputs.requests(spark, data_dir), targets
    )
    pending_payloads = read_table(spark, data_dir, "quote_payloads")
    summaries = []
    for run_at in inputs.DELIVERY_RUNS:
        batch_filter = f"fetched_at <= {timestamp_literal(run_at)} OR {run_at == inputs.DELIVERY_RUNS[-1]}"
        pending_payloads.where(batch_filter).write.mode("append").parquet(landing_dir)
        pending_payloads = pending_payloads.where(f"NOT ({batch_filter})")
        job.run(run_at)
        path = f"{out_dir}/accounts/{run_at:%Y-%m-%d}.parquet"
        summaries.append(
            write_parquet(_summarize_delivery_targets(job, run_at), path, "ignore")
        )
    return union_bars(*summaries)


def _summarize_delivery_targets(
    job: ScheduledDeliveryJob, run_at: datetime
) -> DataFrame:
    """Summarize the current contents of the delivery targets per ticker."""
    spark, targets = job.spark, job.targets
    sink_by_table = dict(
        job.load_reports().groupBy("table").agg(max_by("sink", "run_at")).collect()
    )

    def read_target_table(table: str, schema: StructType) -> DataFrame:
        if table not in sink_by_table:
            return create_empty_df(spark, schema)
        return targets.read(spark, table, sink_by_table[table], schema)

    panel_path = f"{targets.out_dir}/dashboard/prices.parquet"
    rank_schema = schemas.schema(ticker=schemas.STRING, ticker_rank=schemas.INT)
    target_rows = union_bars(
        read_target_table(targets.trades_table, schemas.FEATURED_BARS).select(
            "ticker", "close"
        ),
        read_target_table(targets.alerts_table, schemas.ALERTS).select(
            "ticker", "severity"
        ),
        (
            read_parquet(spark, panel_path, rank_schema)
            if exists(spark, panel_path)
            else create_empty_df(spark, rank_schema)
        ),
    )
    return target_rows.groupBy(*named(run_at=timestamp_literal(run_at)), "ticker").agg(
        *named(
            trade_rows="count(close)",
            close_sum="sum(close)",
            alert_rows="count(severity)",
            severity_sum="sum(severity)",
            dashboard_rank="min(ticker_rank)",
        )
    )


def stream_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the feature table as new and late bars arrive."""
    return _replay_feed(FeedFeaturesJob(spark, inputs.target(spark, out_dir)), data_dir)


def stream_valid_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate bars as they arrive."""
    return _replay_feed(
        BarValidationJob(spark, inputs.target(spark, out_dir)), data_dir
    )


def stream_vwap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each ticker's running VWAP and latest VWAP premium."""
    return _replay_feed(RunningVwapJob(spark, inputs.target(spark, out_dir)), data_dir)


def stream_weekly_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate bars by week, updating past weeks when late bars arrive."""
    return _replay_feed(WeeklyBarsJob(spark, inputs.target(spark, out_dir)), data_dir)


def stream_live_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit alerts from the data available when each bar arrives; alerts are never retracted."""
    return _replay_feed(LiveAlertsJob(spark, inputs.target(spark, out_dir)), data_dir)


def stream_late_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return bars that arrived out of event-time order for their ticker."""
    return _replay_feed(LateBarsJob(spark, inputs.target(spark, out_dir)), data_dir)


def stream_fetch_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count accepted, throttled and failed quote service responses per hour."""
    return _replay_payloads(
        FetchHealthJob(spark, inputs.target(spark, out_dir)), data_dir
    )


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each symbol's failed fetches into incidents."""
    return _replay_payloads(
        FailureBurstsJob(spark, inputs.target(spark, out_dir)), data_dir
    )


def stream_fetch_recovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each failed fetch to its first successful retry, if any."""
    return _replay_payloads(
        FetchRecoveryJob(spark, inputs.target(spark, out_dir)), data_dir
    )

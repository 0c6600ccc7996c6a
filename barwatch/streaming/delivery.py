"""Scheduled job that keeps the SQL tables and the dashboard up to date."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from barwatch import schemas
from barwatch.functions.columns import create_empty_df
from barwatch.functions.times import timestamp_literal
from barwatch.jobs.delivery import Targets, deliver
from barwatch.operators.anomalies import DEFAULT_THRESHOLDS, Thresholds
from barwatch.plans.staging import scratch_space
from barwatch.schemas import LONG, STRING, TIMESTAMP_NTZ
from barwatch.sinks.files import write_parquet
from barwatch.sources.files import exists, read_parquet
from barwatch.streaming.restating import QuoteRefreshJob

DELIVERY_INTERVAL = timedelta(hours=24)
LOAD_REPORTS = schemas.schema(
    run_at=TIMESTAMP_NTZ,
    table=STRING,
    sink=STRING,
    reason=STRING,
    rows_offered=LONG,
    rows_stored=LONG,
)


class ScheduledDeliveryJob:
    """Ingests landed payloads, then delivers the featured bars and alerts on each run.

    Runs are identified by timestamp and are idempotent: a completed run is skipped, and an
    interrupted run resumes without appending duplicate alerts.

    Args:
        base_dir: shared directory for the job's tables and checkpoints.
        landing_dir: directory that receives Parquet files of quote payloads.
        requests: the (ticker, output size) pairs to track.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        landing_dir: str,
        requests: DataFrame,
        targets: Targets,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.folder = base_dir
        self.targets = targets
        self._refresh = QuoteRefreshJob(
            spark, base_dir, requests, thresholds=thresholds
        )
        self._landed = (landing_dir, files_per_batch)

    def run(self, run_at: datetime) -> None:
        """Ingest all available files, refresh the tables as of ``run_at``, and deliver them."""
        run_id = f"{run_at:%Y%m%dT%H%M%S%f}"
        report_path = f"{self.folder}/load_reports/run={run_id}"
        if exists(self.spark, f"{report_path}/_SUCCESS"):
            return
        refresh_job = self._refresh
        refresh_job.clock = lambda: run_at
        refresh_job.start(refresh_job.read_landed(*self._landed)).awaitTermination()
        with scratch_space(self.spark):
            refresh_job.catch_up()
            loads = deliver(
                refresh_job.featured.read(),
                refresh_job.alerts.read(),
                self.targets,
                run_id,
            )
        rows = (
            struct(expr(timestamp_literal(run_at)), *map(lit, astuple(load)))
            for load in loads
        )
        reports = inline(array(*(row.cast(LOAD_REPORTS) for row in rows)))
        write_parquet(self.spark.range(1, numPartitions=1).select(reports), report_path)

    def start(
        self,
        every: timedelta = DELIVERY_INTERVAL,
        clock: Callable[[], datetime] = datetime.now,
    ) -> StreamingQuery:
        """Run immediately and then once per interval, even if there is no new data.

        The run timestamp is the ``clock`` time rounded down to the interval (midnight by default),
        so a restart within an interval retries the same run instead of creating a new one.
        """

        def on_tick(batch: DataFrame, batch_id: int) -> None:
            now = clock()
            self.run(now - (now - datetime(1970, 1, 1)) % every)

        ticks = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return (
            ticks.writeStream.option("checkpointLocation", f"{self.folder}/timer")
            .trigger(processingTime=f"{every.total_seconds():.3f} seconds")
            .foreachBatch(on_tick)
            .start()
        )

    def load_reports(self) -> DataFrame:
        """Return the sink used and the resulting row count for each load of each completed run."""
        path = f"{self.folder}/load_reports"
        if not exists(self.spark, path):
            return create_empty_df(self.spark, LOAD_REPORTS)
        return read_parquet(self.spark, path, LOAD_REPORTS).drop("run")

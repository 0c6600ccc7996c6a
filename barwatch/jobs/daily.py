"""Daily pipeline that writes the raw, clean, feature and alert tables for requested symbols."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame

from barwatch.jobs.delivery import Targets, deliver
from barwatch.jobs.ingestion import serve_with_cache
from barwatch.jobs.processing import ProcessedTables, process_bars
from barwatch.operators import ingest
from barwatch.operators.anomalies import DEFAULT_THRESHOLDS, Thresholds
from barwatch.operators.snapshots import MAX_AGE_HOURS
from barwatch.plans.concurrency import side_by_side
from barwatch.sinks.database import Database
from barwatch.sinks.files import write_parquet
from barwatch.sinks.snapshot_store import SnapshotStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailySettings:
    """Input and output configuration for a daily run.

    Attributes:
        as_of: run timestamp, used to filter out future bars and compute snapshot ages.
        symbols: tickers to request with ``output_size``, overriding the watchlists.
        database: target for the SQL tables. Falls back to CSV if unset or if the load fails.
    """

    out_dir: str
    as_of: datetime = field(default_factory=datetime.now)
    symbols: Sequence[str] | None = None
    output_size: str = ingest.DEFAULT_OUTPUT_SIZE
    thresholds: Thresholds = DEFAULT_THRESHOLDS
    use_cache: bool = True
    max_age_hours: float = MAX_AGE_HOURS
    database: Database | None = None


def run_daily(
    watchlists: DataFrame | None,
    payloads: DataFrame,
    store: SnapshotStore,
    settings: DailySettings,
) -> ProcessedTables:
    """Ingest, clean, build features, detect anomalies, load and report.

    A symbol without valid data produces no rows and does not block the others. A failed database
    load falls back to CSV. Any other exception propagates and aborts the run. Loading starts only
    after all tables and snapshots have been written.
    """
    spark = payloads.sparkSession
    out_dir = settings.out_dir
    requests = ingest.resolve_requests(
        spark, watchlists, settings.symbols, settings.output_size
    )
    ingest_result = serve_with_cache(
        payloads,
        requests,
        store,
        settings.as_of,
        use_cache=settings.use_cache,
        max_age_hours=settings.max_age_hours,
    )
    dedup_order = ingest.latest_fetch_order()
    raw_bars, tables = side_by_side(
        spark,
        lambda: ingest_result.store(out_dir),
        lambda: process_bars(
            ingest_result.bars, out_dir, settings.thresholds, dedup_order
        ),
    )
    tables = replace(tables, raw=raw_bars.select(*tables.raw.columns))
    targets = Targets(out_dir, settings.database)
    side_by_side(
        spark,
        lambda: deliver(tables.featured, tables.alerts, targets),
        lambda: _report_stage_counts(tables, out_dir),
    )
    return tables


def _report_stage_counts(tables: ProcessedTables, out_dir: str) -> None:
    summary = write_parquet(tables.summary(), f"{out_dir}/run_summary.parquet")
    log.info("rows per stage: %s", dict(summary.select("stage", "row_count").collect()))

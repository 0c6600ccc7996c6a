"""Jobs that ingest raw bars from landed quote payloads and cached snapshots."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation

from barwatch.functions.columns import derive, named
from barwatch.operators import ingest, snapshots
from barwatch.plans.concurrency import side_by_side
from barwatch.plans.skew import join_lookup
from barwatch.plans.staging import row_count, stage, stage_and_measure
from barwatch.schemas import BAR_KEY, REQUEST_KEY
from barwatch.sinks.files import publish, write_parquet
from barwatch.sinks.snapshot_store import SnapshotStore
from barwatch.sources.payloads import classify_payloads

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FetchResult:
    """The latest accepted fetch for each request and its valid bars, including future-dated ones.

    ``outcomes`` holds the status of every payload matching a request, whether or not it was used.
    ``rejected`` holds the fetched entries that failed validation.
    """

    fetches: DataFrame
    bars: DataFrame
    outcomes: DataFrame
    rejected: DataFrame


def _write_quarantine(invalid_records: DataFrame, out_dir: str, name: str) -> None:
    observation = Observation()
    write_parquet(
        invalid_records.observe(observation, *named(rows="count(*)")),
        f"{out_dir}/{name}.parquet",
    )
    log.info("%s: %d, stored with their reasons", name, observation.get["rows"])


def fetch_requests(payloads: DataFrame, requests: DataFrame) -> FetchResult:
    """Extract bars from the payloads for requests that do not ``reuse`` a snapshot.

    Failed payloads and rejected entries do not affect other records.
    """
    requested = join_lookup(payloads, requests, REQUEST_KEY, columns=["reuse"])
    classified = stage(
        derive(classify_payloads(requested, "reuse"), series="IF(reuse, NULL, series)")
    )
    outcomes = classified.drop("series", "reuse").distinct()
    latest_payloads = ingest.get_latest_payloads(
        ingest.filter_accepted_payloads(classified.where("NOT reuse"))
    )
    entries = stage(ingest.parse_entries(latest_payloads))
    rejected = entries.where("reject_reason IS NOT NULL")
    return FetchResult(
        latest_payloads.drop("series"),
        ingest.extract_valid_bars(entries),
        outcomes,
        rejected,
    )


def _filter_bars_as_of(bars: DataFrame, as_of: datetime) -> DataFrame:
    """Drop bars after ``as_of``, stage the rest, and log their row count and time range."""
    time_range = {"first": "string(min(timestamp))", "last": "string(max(timestamp))"}
    staged_bars, time_range = stage_and_measure(
        ingest.drop_future_bars(bars, as_of), **time_range
    )
    log.info(
        "ingested %d bars from %s to %s",
        row_count(staged_bars),
        time_range["first"],
        time_range["last"],
    )
    return staged_bars


@dataclass(frozen=True)
class IngestResult:
    """The staged ``bars`` for a set of requests, available before any output is written."""

    requests: DataFrame
    fetched: FetchResult
    bars: DataFrame
    cache: SnapshotStore | None = None

    def store(self, out_dir: str) -> DataFrame:
        """Write the bars, ingest report, quarantine tables and new snapshots; return the bars."""
        fetched = self.fetched
        report = ingest.ingest_report(self.requests, fetched.outcomes, self.bars)
        failed_payloads = fetched.outcomes.where("status <> 'accepted'")
        write_tasks = [
            lambda: write_raw_bars(self.bars, out_dir),
            lambda: write_parquet(report, report_path(out_dir)),
            lambda: _write_quarantine(failed_payloads, out_dir, "failed_payloads"),
            lambda: _write_quarantine(fetched.rejected, out_dir, "rejected_entries"),
        ]
        if self.cache:
            write_tasks.append(
                lambda: self.cache.replace(fetched.fetches, fetched.bars)
            )
        return side_by_side(self.bars.sparkSession, *write_tasks)[0]


def report_path(out_dir: str) -> str:
    """Return the output path for :func:`barwatch.operators.ingest.ingest_report`."""
    return f"{out_dir}/ingest_report.parquet"


def write_raw_bars(bars: DataFrame, out_dir: str) -> DataFrame:
    """Write the bars as CSV and Parquet, ordered by ticker and timestamp."""
    return publish(bars, f"{out_dir}/raw_bars", BAR_KEY)


def ingest_payloads(
    payloads: DataFrame, requests: DataFrame, as_of: datetime, out_dir: str
) -> DataFrame:
    """Write and return the bars up to ``as_of`` from each request's latest accepted payload."""
    requests = stage(derive(requests, reuse="false"))
    fetched = fetch_requests(payloads, requests)
    return IngestResult(
        requests, fetched, _filter_bars_as_of(fetched.bars, as_of)
    ).store(out_dir)


def serve_with_cache(
    payloads: DataFrame,
    requests: DataFrame,
    store: SnapshotStore,
    as_of: datetime,
    *,
    use_cache: bool = True,
    max_age_hours: float = snapshots.MAX_AGE_HOURS,
) -> IngestResult:
    """Serve each request from a fresh snapshot, falling back to its latest accepted payload.

    Expired bars are never served, even if no payload replaces them. The ``source`` column records
    each bar's origin: 'cache' or 'fetch'.
    """
    manifest = store.manifest()
    stored_bars = store.bars()
    freshness = snapshots.check_snapshot_freshness(
        requests, manifest, stored_bars, as_of, max_age_hours
    )
    freshness = stage(
        derive(freshness, reuse="status = 'HIT'" if use_cache else "false")
    )
    cache_hits = join_lookup(
        manifest, freshness, ["snapshot_id"], columns=["reuse"]
    ).where("reuse")
    cached_bars, fetched = side_by_side(
        payloads.sparkSession,
        lambda: snapshots.join_manifest_bars(cache_hits, stored_bars),
        lambda: fetch_requests(payloads, freshness),
    )
    combined_bars = derive(cached_bars, source="'cache'").unionByName(
        derive(fetched.bars, source="'fetch'")
    )
    # Stage the result because the cached bars come from files the store is about to overwrite.
    return IngestResult(
        freshness, fetched, _filter_bars_as_of(combined_bars, as_of), store
    )


def ingest_with_cache(
    payloads: DataFrame,
    requests: DataFrame,
    store: SnapshotStore,
    as_of: datetime,
    out_dir: str,
    **cache_options: float,
) -> DataFrame:
    """Write and return the bars from :func:`serve_with_cache`, saving fetches as new snapshots."""
    return serve_with_cache(payloads, requests, store, as_of, **cache_options).store(
        out_dir
    )


def refresh_snapshots(payloads: DataFrame, store: SnapshotStore) -> None:
    """Replace each snapshot that has a strictly newer accepted payload."""
    latest_payloads = ingest.get_latest_payloads(
        ingest.filter_accepted_payloads(classify_payloads(payloads))
    )
    updates = stage(snapshots.filter_newer_fetches(latest_payloads, store.manifest()))
    bars = stage(ingest.extract_valid_bars(ingest.parse_entries(updates)))
    store.replace(updates.select(*REQUEST_KEY, "fetched_at"), bars)

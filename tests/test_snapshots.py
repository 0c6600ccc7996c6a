"""Tests for snapshot cache reuse, refresh and eviction."""

from __future__ import annotations

from datetime import timedelta

import pytest

from barwatch import schemas
from barwatch.jobs.ingestion import ingest_with_cache, refresh_snapshots
from barwatch.operators import snapshots
from barwatch.operators.ingest import resolve_requests
from barwatch.sinks.snapshot_store import SnapshotStore
from tests.support import (
    NOW,
    SimulatedCrash,
    bar,
    make_df,
    make_payload,
    make_series_body,
    stop_after_write,
    values,
)

SNAPSHOT_AGE_HOURS = {"AHEAD": -1, "FRESH": 23, "LOST": 1, "STALE": 24}


def hours_ago(hours: float):
    return NOW - timedelta(hours=hours)


@pytest.fixture
def store(spark, tmp_path):
    """Seed one snapshot per ``SNAPSHOT_AGE_HOURS`` entry, with a bar closing at 100 (none for LOST)."""
    entries = [
        {
            "snapshot_id": i,
            "ticker": ticker,
            "output_size": "compact",
            "fetched_at": hours_ago(age),
        }
        | {"row_count": 1, "column_names": list(schemas.BAR_COLUMNS)}
        for i, (ticker, age) in enumerate(SNAPSHOT_AGE_HOURS.items())
    ]
    bars = [bar(0) | entry for entry in entries if entry["ticker"] != "LOST"]
    store = SnapshotStore(spark, f"{tmp_path}/store")
    store.seed(
        make_df(spark, entries, schemas.SNAPSHOT_MANIFEST),
        make_df(spark, bars, schemas.SNAPSHOT_BARS),
    )
    return store


def make_quote_payloads(spark, **age_hours):
    """Build one payload per ticker with the given age in hours and a bar closing at 200."""
    body = make_series_body([bar(1, 200.0)])
    rows = [
        make_payload(i, body, hours_ago(age), ticker)
        for i, (ticker, age) in enumerate(age_hours.items())
    ]
    return make_df(spark, rows, schemas.QUOTE_PAYLOADS)


def get_stored_closes(store: SnapshotStore) -> list:
    cached_bars = snapshots.join_manifest_bars(store.manifest(), store.bars())
    return values(cached_bars, "ticker", "close", by="ticker")


def test_freshness(spark, store):
    requests = resolve_requests(spark, None, [*SNAPSHOT_AGE_HOURS, "fresh"])
    requests = requests.unionByName(resolve_requests(spark, None, ["FRESH"], "full"))
    freshness = snapshots.check_snapshot_freshness(
        requests, store.manifest(), store.bars(), NOW
    )
    assert values(freshness, "status", "age_hours", by=["output_size", "ticker"]) == [
        ("HIT", -1.0),
        ("HIT", 23.0),
        ("MISS", None),
        ("EXPIRED", 24.0),
        ("MISS", None),
        ("MISS", None),
    ]


@pytest.mark.parametrize(
    ("use_cache", "fresh"),
    [(True, ("FRESH", 100.0, "cache")), (False, ("FRESH", 200.0, "fetch"))],
)
def test_each_request_is_served_from_one_source(
    spark, store, tmp_path, use_cache, fresh
):
    requests = resolve_requests(spark, None, ["FRESH", "LOST", "STALE"])
    payloads = make_quote_payloads(spark, FRESH=0, LOST=500, AHEAD=0)
    raw_bars = ingest_with_cache(
        payloads, requests, store, NOW, str(tmp_path), use_cache=use_cache
    )
    actual = values(raw_bars, "ticker", "close", "source", by="ticker")
    assert actual == [fresh, ("LOST", 200.0, "fetch")]
    assert get_stored_closes(store) == [
        ("AHEAD", 100.0),
        fresh[:2],
        ("LOST", 200.0),
        ("STALE", 100.0),
    ]


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_refresh_recovers_from_crash_after_any_write(spark, store, writes):
    empty_series_payload = make_df(
        spark,
        [make_payload(9, make_series_body([]), NOW, "FRESH")],
        schemas.QUOTE_PAYLOADS,
    )
    payloads = make_quote_payloads(spark, AHEAD=-1, STALE=2, NEW=900).unionByName(
        empty_series_payload
    )
    with stop_after_write(writes), pytest.raises(SimulatedCrash):
        refresh_snapshots(payloads, store)
    refresh_snapshots(payloads, store)

    assert get_stored_closes(store) == [
        ("AHEAD", 100.0),
        ("NEW", 200.0),
        ("STALE", 200.0),
    ]
    audit = snapshots.audit_snapshots(store.manifest(), store.bars())
    assert values(audit, "ticker", "recorded_rows", "status", by="ticker") == [
        ("AHEAD", 1, "ok"),
        ("FRESH", 0, "ok"),
        ("LOST", 1, "missing"),
        ("NEW", 1, "ok"),
        ("STALE", 1, "ok"),
    ]


def test_evict_and_clear_delete_bars_from_disk(spark, store, tmp_path):
    ticker_ages = [("", 24), (None, 30), ("FRESH", 23), ("AHEAD", 0), ("lost", 0)]
    clear_requests = [
        {"ticker": ticker, "requested_at": hours_ago(age)}
        for ticker, age in ticker_ages
    ]
    store.evict(make_df(spark, clear_requests * 2, schemas.CACHE_CLEARS))
    assert values(store.manifest(), "ticker", by="ticker") == ["AHEAD", "LOST"]
    assert values(spark.read.parquet(f"{tmp_path}/store/bars"), "ticker") == ["AHEAD"]

    store.clear(["LOST"])
    assert values(store.manifest(), "ticker", by="ticker") == ["AHEAD"]
    store.clear()
    assert (
        spark.read.parquet(f"{tmp_path}/store/bars").count()
        == store.manifest().count()
        == 0
    )


def test_new_snapshot_appends_and_refresh_rewrites_one_bucket(spark, store, tmp_path):
    def list_bar_files() -> set:
        return set(tmp_path.glob("store/bars/*/part-*"))

    refresh_snapshots(make_quote_payloads(spark, FIRST=0), store)
    files_before = list_bar_files()
    refresh_snapshots(make_quote_payloads(spark, NEW=0), store)
    assert files_before < list_bar_files()
    refresh_snapshots(make_quote_payloads(spark, STALE=0), store)
    assert len({file.parent for file in files_before - list_bar_files()}) == 1

"""Tests that streaming jobs match their batch results, even after a mid-batch crash."""

from __future__ import annotations

import itertools
import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from barwatch import schemas, settings
from barwatch.operators.ingest import resolve_requests
from barwatch.queries import alerts_sql, streams_sql
from barwatch.streaming.bars import (
    LateBarsJob,
    RunningVwapJob,
    BarValidationJob,
    WeeklyBarsJob,
)
from barwatch.streaming.fetches import (
    FailureBurstsJob,
    FetchHealthJob,
    FetchRecoveryJob,
)
from barwatch.streaming.live_alerts import LiveAlertsJob
from barwatch.streaming.restating import FeedFeaturesJob, QuoteRefreshJob
from tests.support import (
    NOW,
    assert_same_rows,
    bar,
    day,
    run_duckdb_query,
    make_df,
    with_feed_metadata,
    make_payload,
    random_walk,
    make_series_body,
    stop_after_write,
    values,
    write_landed_tables,
)

THROTTLED_BODY = '{"Note": "wait"}'
EMPTY_SERIES_BODY = make_series_body([])


def run_with_restarts(make_job, batches, base_dir, writes_per_batch: int):
    """Land each batch and run a new job on it; crash the second after its last write and resume."""
    landing_dir = f"{base_dir}/landing"

    def run_job():
        job.start(job.read_landed(landing_dir)).awaitTermination()

    for batch_index, rows in enumerate(batches):
        job = make_job(f"{base_dir}/job")
        make_df(job.spark, rows, job.source_schema).write.mode("append").parquet(
            landing_dir
        )
        if batch_index == 1:
            with stop_after_write(writes_per_batch), pytest.raises(
                StreamingQueryException
            ):
                run_job()
            job = make_job(f"{base_dir}/job")
        run_job()
    return job


def make_feed_batches() -> list[list[dict]]:
    """Build batches with duplicate, late and misdated bars, and a halt spanning a batch boundary."""
    intraday_bars = random_walk("BUSY", 160, seed=5, step=0.25)
    daily_bars = random_walk("CALM", 60, seed=6)
    intraday_bars[55:95] = [
        bar(i / 4, 90.0, "BUSY", high=90.0, low=90.0, volume=0) for i in range(55, 95)
    ]
    late_bars = [intraday_bars.pop(30), daily_bars.pop(3)]
    first_batch = [
        *intraday_bars[:90],
        *daily_bars[:10],
        bar(0, ticker="BAD", close=-1.0),
        bar(0, ticker="GAP", close=None),
        bar(0, ticker="NIL", volume=0),
        bar(900, ticker="CALM"),
        daily_bars[5] | {"close": 1.0},
    ]
    second_batch = [
        *late_bars,
        *intraday_bars[90:120],
        bar(0, ticker="BAD"),
        bar(0, ticker="GAP"),
        *daily_bars[10:30],
    ]
    duplicates_batch = [row | {"volume": 5} for row in intraday_bars[:40]]
    batches = [
        first_batch,
        second_batch,
        duplicates_batch,
        [*intraday_bars[120:], *daily_bars[30:]],
    ]
    rows = iter(with_feed_metadata(row for batch in batches for row in batch))
    # Reverse each batch, since row order within a batch is not guaranteed.
    return [[next(rows) for _ in batch][::-1] for batch in batches]


@pytest.mark.parametrize(
    ("job_type", "expected", "writes_per_batch"),
    [
        (BarValidationJob, streams_sql.STREAM_VALID_BARS, 2),
        (RunningVwapJob, streams_sql.STREAM_VWAP, 2),
        (WeeklyBarsJob, streams_sql.STREAM_WEEKLY_BARS, 2),
        (LateBarsJob, streams_sql.STREAM_LATE_BARS, 3),
        (LiveAlertsJob, streams_sql.STREAM_LIVE_ALERTS, 4),
    ],
    ids=["valid", "vwap", "weekly", "late", "live"],
)
def test_feed_job_matches_reference_sql(
    spark, tmp_path, configure, job_type, expected, writes_per_batch
):
    configure(settings.SLICE_ROWS, 55)
    batches = make_feed_batches()
    job = run_with_restarts(
        lambda job_dir: job_type(spark, job_dir), batches, tmp_path, writes_per_batch
    )
    data_dir = write_landed_tables(tmp_path / "all", raw_bars=sum(batches, []))
    assert not job.result().isEmpty()
    assert_same_rows(job.result(), run_duckdb_query(expected, data_dir))


def test_features_and_alerts_are_restated_regardless_of_arrival_order(spark, tmp_path):
    rows = sum(make_feed_batches(), [])
    random.Random(1).shuffle(rows)
    # This ticker alerts until a duplicate with a lower seq supersedes its only price spike.
    spike_bars = [bar(i, 110.0 if i == 39 else 100.0, "JUMPY") for i in range(40)]
    spike_bars = [
        row | {"seq": 1000 + i, "loaded_at": NOW} for i, row in enumerate(spike_bars)
    ]
    correction = bar(39, ticker="JUMPY", seq=999, loaded_at=NOW)
    batches = [rows[:150] + spike_bars, [*rows[150:], correction]]

    job = run_with_restarts(
        lambda job_dir: FeedFeaturesJob(spark, job_dir), batches, tmp_path, 3
    )
    data_dir = write_landed_tables(tmp_path / "all", raw_bars=sum(batches, []))
    assert_same_rows(
        job.result(), run_duckdb_query(streams_sql.STREAM_FEATURES, data_dir)
    )
    assert_same_rows(
        job.alerts.read(), run_duckdb_query(alerts_sql.DETECT_ANOMALIES, data_dir)
    )


def test_refresh_keeps_latest_accepted_payload_per_request(spark, tmp_path):
    def make_quote_payload(payload_id: int, ticker: str, fetched_day: int) -> dict:
        body = make_series_body(random_walk(ticker, 60, seed=payload_id))
        return make_payload(payload_id, body, day(fetched_day), ticker)

    symbols = ["KEPT", "NEWER", "EMPTIED"]
    batches = [
        [
            make_quote_payload(1, "KEPT", 90),
            make_quote_payload(2, "NEWER", 90),
            make_quote_payload(3, "EMPTIED", 90),
        ],
        [
            make_quote_payload(4, "NEWER", 91),
            make_payload(5, EMPTY_SERIES_BODY, day(91), "EMPTIED"),
            make_quote_payload(6, "X", 91),
        ],
        [
            make_quote_payload(7, "KEPT", 80),
            make_payload(8, THROTTLED_BODY, day(99), "KEPT"),
            make_quote_payload(2, "NEWER", 90),
        ],
    ]
    requests = resolve_requests(spark, None, symbols)
    job = run_with_restarts(
        lambda job_dir: QuoteRefreshJob(spark, job_dir, requests, NOW),
        batches,
        tmp_path,
        2,
    )
    data_dir = write_landed_tables(
        tmp_path / "all",
        quote_payloads=sum(batches, []),
        watchlists=[{"watchlist_id": 1, "symbols": symbols}],
    )
    assert {row.ticker for row in job.result().collect()} == {"KEPT", "NEWER"}
    assert_same_rows(
        job.result(), run_duckdb_query(streams_sql.SCHEDULED_REFRESH, data_dir)
    )


def make_fetch_batches() -> list[list[dict]]:
    """Build batches with a late failure merging two bursts, and late, tied or out-of-window retries."""

    def make_timestamp(minutes: float, micros: int = 0):
        return day(68) + timedelta(minutes=minutes, microseconds=micros)

    failures = [
        make_payload(1, THROTTLED_BODY, make_timestamp(1410)),
        make_payload(2, None, make_timestamp(1470)),
    ]
    return [
        [
            *failures,
            make_payload(3, "{}", make_timestamp(1500, 1)),
            make_payload(4, EMPTY_SERIES_BODY, make_timestamp(2910)),
        ],
        [
            make_payload(5, THROTTLED_BODY, make_timestamp(1440)),
            make_payload(6, EMPTY_SERIES_BODY, make_timestamp(1410)),
            *failures,
        ],
        [
            make_payload(8, EMPTY_SERIES_BODY, make_timestamp(1420)),
            make_payload(7, EMPTY_SERIES_BODY, make_timestamp(1420)),
            make_payload(
                9, EMPTY_SERIES_BODY, make_timestamp(1415), output_size="full"
            ),
            make_payload(10, "", make_timestamp(1400), ticker="aaa"),
        ],
    ]


@pytest.mark.parametrize(
    ("job_type", "expected", "writes_per_batch"),
    [
        (FetchHealthJob, streams_sql.STREAM_FETCH_HEALTH, 2),
        (FailureBurstsJob, streams_sql.STREAM_FAILURE_BURSTS, 3),
        (FetchRecoveryJob, streams_sql.STREAM_FETCH_RECOVERY, 3),
    ],
    ids=["health", "bursts", "recovery"],
)
def test_fetch_job_matches_reference_sql(
    spark, tmp_path, job_type, expected, writes_per_batch
):
    batches = make_fetch_batches()
    job = run_with_restarts(
        lambda job_dir: job_type(spark, job_dir), batches, tmp_path, writes_per_batch
    )
    data_dir = write_landed_tables(tmp_path / "all", quote_payloads=sum(batches, []))
    assert_same_rows(job.result(), run_duckdb_query(expected, data_dir))


def test_interval_trigger_processes_new_files_and_preserves_session_conf(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    original_conf = dict(spark.conf.getAll)
    job = BarValidationJob(spark, f"{tmp_path}/job")
    query = job.start(
        job.read_landed(str(landing_dir)), every=timedelta(milliseconds=200)
    )
    try:
        for expected_count, row in enumerate(
            with_feed_metadata([bar(0), bar(1)]), start=1
        ):
            make_df(spark, [row], schemas.RAW_BARS).write.mode("append").parquet(
                str(landing_dir)
            )
            query.processAllAvailable()
            assert job.result().count() == expected_count
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def list_table_files(directory) -> set:
    return {
        file for file in directory.rglob("part-*") if "current_batch" not in file.parts
    }


def test_duplicates_rewrite_no_files_and_staging_is_cleaned_up(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "barwatch.plans.staging.shared_folder", lambda _: f"{tmp_path}/shared"
    )
    job = FeedFeaturesJob(spark, f"{tmp_path}/job")
    rows = with_feed_metadata(random_walk("A", 45, 1) * 2)
    files_after_batch = []
    for batch in (rows[:45], rows[45:]):
        make_df(spark, batch, schemas.RAW_BARS).write.mode("append").parquet(
            f"{tmp_path}/landing"
        )
        job.start(job.read_landed(f"{tmp_path}/landing")).awaitTermination()
        files_after_batch.append(list_table_files(tmp_path / "job"))
    assert files_after_batch[0] == files_after_batch[1] != set()
    assert not list_table_files(tmp_path / "shared")


def test_deduplication_stores_only_keys_and_recovers_from_crash_after_state_write(
    spark, tmp_path
):
    rows = with_feed_metadata([bar(0), bar(0, 5.0), bar(40)])
    job = run_with_restarts(
        lambda job_dir: BarValidationJob(spark, job_dir),
        [rows[:1], rows[1:]],
        tmp_path,
        3,
    )
    assert values(job.result(), "seq") == [0, 2]
    keys = spark.read.parquet(f"{tmp_path}/job/seen_keys").distinct()
    assert values(keys, *keys.columns) == [
        ("AAA", day(0), 0, 202401),
        ("AAA", day(40), 1, 202402),
    ]


def make_future_spike_payloads() -> list[dict]:
    """Build a payload whose only alert is future-dated at fetch time, plus an unrelated payload."""
    spike_payload = make_payload(
        1, make_series_body([*map(bar, range(40)), bar(40, 110.0)]), day(39)
    )
    return [spike_payload, make_payload(2, EMPTY_SERIES_BODY, day(40), "OTHER")]


@pytest.mark.parametrize("cut", [1, 2], ids=["two batches with a replay", "one batch"])
def test_future_dated_bars_are_processed_once_due(spark, tmp_path, cut):
    payloads = make_future_spike_payloads()
    requests = resolve_requests(spark, None, ["AAA", "OTHER"])
    batches = [batch for batch in (payloads[:cut], payloads[cut:]) if batch]
    clock = itertools.chain(
        [day(39)] * (len(batches) - 1), itertools.repeat(day(40))
    ).__next__
    job = run_with_restarts(
        lambda job_dir: QuoteRefreshJob(spark, job_dir, requests, clock),
        batches,
        tmp_path,
        3,
    )
    assert values(job.result(), "timestamp", "anomaly_type") == [
        (day(40), "Price Spike")
    ]
    assert job.featured.read().count() == 21

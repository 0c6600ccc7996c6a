"""Tests for scan counts in scheduled runs and for correct output on edge-case input."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from barwatch import schemas, settings
from barwatch.jobs.dashboards import write_anomaly_dashboard
from barwatch.operators.ingest import resolve_requests
from barwatch.queries import streams_sql
from barwatch.sinks.files import write_parquet
from barwatch.streaming.restating import QuoteRefreshJob
from tests.support import (
    NOW,
    assert_same_rows,
    bar,
    day,
    run_duckdb_query,
    make_df,
    make_payload,
    random_walk,
    track_rows_read,
    make_series_body,
    stop_after_write,
    values,
    write_landed_tables,
)


def ingest_payloads(job: QuoteRefreshJob, payloads: list[dict]) -> None:
    landing_dir = f"{job.folder}/landing"
    make_df(job.spark, payloads, schemas.QUOTE_PAYLOADS).write.mode("append").parquet(
        landing_dir
    )
    job.start(job.read_landed(landing_dir)).awaitTermination()


def make_chart_bars(ticker: str | None, premiums) -> list[dict]:
    scatter_fields = {"volume_ma_20": 1000.0, "volatility_20d": 0.01}
    return [
        bar(i, ticker=ticker, vwap_premium=p, **scatter_fields)
        for i, p in enumerate(premiums)
    ]


def test_refresh_counts_bars_only_once(spark, tmp_path):
    bars = random_walk("AAA", 300, seed=1)
    job = QuoteRefreshJob(
        spark, str(tmp_path), resolve_requests(spark, None, ["AAA"]), day(250)
    )
    batch_df = job.prepare(
        make_df(
            spark, [make_payload(1, make_series_body(bars))], schemas.QUOTE_PAYLOADS
        )
    )
    with track_rows_read(spark) as read_counts:
        job.apply_batch(batch_df, 0)
    # One scan each to store, look up, count and clean the bars.
    assert sum(read_counts) < 5 * len(bars)
    assert spark.read.parquet(f"{tmp_path}/held_fetches").first().next_due == day(251)


def test_applies_edge_case_payloads_without_batch_copy_and_recovers_from_crash(
    spark, tmp_path, configure
):
    configure(settings.SLICE_ROWS, 60)
    symbols = ["it's HOT", "AAA", "LATER"]
    # The invalid responses are synthetic.
    invalid_payloads = [
        make_payload(1, None),
        make_payload(2, "{"),
        make_payload(3, make_series_body([])),
    ]
    quotes = [
        make_payload(
            4, make_series_body(random_walk("it's HOT", 100, seed=9)), ticker="it's HOT"
        ),
        make_payload(5, make_series_body(random_walk("AAA", 50, seed=1))),
        make_payload(6, make_series_body(random_walk("AAA", 50, seed=2)), ticker=None),
        make_payload(7, make_series_body([bar(900)]), ticker="LATER"),
    ]
    job = QuoteRefreshJob(
        spark, f"{tmp_path}/job", resolve_requests(spark, None, symbols), NOW
    )
    # Crash after the payloads have landed and the bars are stored, but before any restatement.
    with stop_after_write(2), pytest.raises(StreamingQueryException):
        ingest_payloads(job, invalid_payloads + quotes * 2)
    ingest_payloads(job, [])
    assert not (tmp_path / "job/current_batch").exists()
    watchlists = [{"watchlist_id": 1, "symbols": symbols}]
    data_dir = write_landed_tables(
        tmp_path / "all",
        quote_payloads=invalid_payloads + quotes,
        watchlists=watchlists,
    )
    assert not job.result().isEmpty()
    assert_same_rows(
        job.result(), run_duckdb_query(streams_sql.SCHEDULED_REFRESH, data_dir)
    )


def test_dashboard_computes_stats_once_and_prunes_unplotted_tickers(spark, tmp_path):
    rows = [
        row
        for n in range(30)
        for row in make_chart_bars(f"T{n:02}", map(float, range(20)))
    ]
    bars_df = make_df(spark, rows, schemas.FEATURED_BARS).repartitionByRange(
        10, "ticker"
    )
    features_df = write_parquet(bars_df, f"{tmp_path}/featured")
    alerts_df = make_df(
        spark, [rows[0] | {"anomaly_type": "Price Spike"}], schemas.ALERTS
    )
    with track_rows_read(spark) as read_counts:
        panels = write_anomaly_dashboard(features_df, alerts_df, str(tmp_path))
    # One scan each for the top tickers, value range, histogram, density curve and scatter plot.
    assert 5 * len(rows) < sum(read_counts) < 5.5 * len(rows)
    assert panels["prices"].count() == 60


def test_dashboard_keeps_duplicate_bars_and_excludes_nulls(spark, tmp_path):
    rows = [
        *make_chart_bars(None, [2.0, None, float("nan")]),
        *make_chart_bars("it's", [2.0]) * 2,
    ]
    features_df = make_df(spark, rows, schemas.FEATURED_BARS)
    alerts_df = make_df(
        spark, [r | {"anomaly_type": "Price Spike"} for r in rows[:4]], schemas.ALERTS
    )
    panels = write_anomaly_dashboard(features_df, alerts_df, str(tmp_path))
    assert (
        values(panels["prices"], "ticker", "ticker_rank", "is_alert")
        == [("it's", 2, True)] * 2
    )
    bins = values(
        panels["premium_histogram"], "bin_low", "bin_high", "bars", by="bin_no"
    )
    assert (bins[0][0], bins[-1][1], sum(count for *_, count in bins)) == (1.5, 2.5, 3)
    assert panels["premium_density"].isEmpty()


def test_dashboard_panels_are_empty_for_empty_input(spark, tmp_path):
    features_df = make_df(spark, [], schemas.FEATURED_BARS)
    alerts_df = make_df(spark, [], schemas.ALERTS)
    panels = write_anomaly_dashboard(features_df, alerts_df, str(tmp_path))
    assert all(panel.isEmpty() for panel in panels.values())

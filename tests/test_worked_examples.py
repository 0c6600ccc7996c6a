"""Tests for reports on small inputs with hand-calculated expected results."""

from __future__ import annotations

import math
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from barwatch import schemas
from barwatch.jobs.csv_deliveries import clean_delivery_batches
from barwatch.jobs.dashboards import write_anomaly_dashboard, write_performance_report
from barwatch.operators import (
    alert_review,
    anomalies,
    diagnostics,
    history,
    ingest,
    market,
    quality,
    reports,
)
from barwatch.operators.cleaning import clean_series
from barwatch.operators.portfolios import watchlist_performance
from barwatch.queries import ingestion
from tests.support import (
    NOW,
    bar,
    day,
    feed,
    make_df,
    make_payload,
    make_series_body,
    values,
    write_landed_tables,
)

SPIKE = "Price Spike"
SHOCK = "Volume Shock"
DRIFT = "VWAP Divergence"
BAR_KEY_SCHEMA = "ticker string, timestamp timestamp_ntz"
DAILY_RETURNS_SCHEMA = "ticker string, bar_date date, day_return double"


def table(spark, schema_ddl: str, rows):
    schema = StructType.fromDDL(schema_ddl)
    return make_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def series(spark, schema_ddl: str, rows):
    """Build a single-ticker DataFrame with the rows on consecutive days."""
    return table(
        spark,
        f"{BAR_KEY_SCHEMA}, {schema_ddl}",
        [("AAA", day(n), *row) for n, row in enumerate(rows)],
    )


def assert_rows(result, order_by, expected):
    actual = values(result, *result.columns, by=order_by)
    approx_expected = [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in r)
        for r in expected
    ]
    assert actual == approx_expected


def test_episode_ends_only_at_bar_without_alert(spark):
    anomaly_types = [DRIFT, SHOCK, None, None, SPIKE]
    episodes = alert_review.alert_episodes(
        series(spark, "anomaly_type string", zip(anomaly_types))
    )
    expected = [
        ("AAA", day(0), day(1), 2, 0, 1, 1, "MEDIUM", False),
        ("AAA", day(4), day(4), 1, 1, 0, 0, "HIGH", True),
    ]
    assert_rows(episodes, "started_at", expected)


def test_restatements_ignore_severity_only_changes(spark):
    old_alerts, new_alerts = (
        series(spark, "anomaly_type string, severity double", rows).dropna()
        for rows in (
            [(SPIKE, 4.0), (DRIFT, 3.0), (DRIFT, 2.5), ()],
            [(SPIKE, 4.1), (), (SHOCK, 6.0), (DRIFT, 2.1)],
        )
    )
    expected = [
        ("AAA", day(1), "withdrawn", DRIFT, 3.0, None, None),
        ("AAA", day(2), "retyped", DRIFT, 2.5, SHOCK, 6.0),
        ("AAA", day(3), "added", None, None, DRIFT, 2.1),
    ]
    assert_rows(
        alert_review.find_alert_restatements(old_alerts, new_alerts),
        "timestamp",
        expected,
    )


def test_forward_returns_require_later_bar_and_do_not_count_zero_as_gain(spark):
    rows = [
        (100.0, 0.1, SPIKE),
        (110.0, 0.1, SPIKE),
        (110.0, 0.0, None),
        (99.0, -0.1, SHOCK),
    ]
    bars = series(spark, "close double, daily_return double, anomaly_type string", rows)
    expected = [
        ("No Alert", "flat", 1, 1, 0, -10.0, None),
        (SPIKE, "up", 1, 2, 1, 5.0, 50**0.5),
    ]
    assert_rows(alert_review.alert_forward_returns(bars), "anomaly_type", expected)


def test_severity_ties_at_six_decimals_are_broken_by_ticker_and_timestamp(spark):
    rows = [
        ("a", day(0), 3.0000004),
        ("B", day(1), 3.0),
        ("B", day(0), 3.0),
        ("z", day(0), 3.1),
    ]
    alerts = table(spark, f"{BAR_KEY_SCHEMA}, severity double", rows)
    alerts = alerts.selectExpr(
        "*", "1D AS close", "'' AS anomaly_type", "'' AS priority"
    )
    ranked = values(anomalies.rank_alerts(alerts), *schemas.BAR_KEY, by="severity_rank")
    assert ranked == [("z", day(0)), ("B", day(0)), ("B", day(1)), ("a", day(0))]


@pytest.mark.parametrize(
    ("rule", "score"),
    [
        (anomalies.price_spikes, 19 / math.sqrt(20)),
        (anomalies.volume_shocks, 5.0),
        (anomalies.vwap_divergences, 2.0),
    ],
)
def test_each_rule_fires_only_strictly_above_its_threshold(spark, rule, score):
    rows = [(100.0, 15.0, 0.0)] * 19 + [(90.0, 95.0, -2.0)]
    bars = series(spark, "close double, volume double, vwap_premium double", rows)
    assert rule(bars, score).isEmpty()
    alerts = rule(bars, score - 1e-6).select("timestamp", "severity")
    assert_rows(alerts, "timestamp", [(day(19), score)])


def test_reverted_quote_creates_version_but_unchanged_quote_does_not(spark):
    quotes = zip([10.0, 10.0, 11.0, 10.0], [5, 6, 7, 7])
    payloads = [
        make_payload(n, make_series_body([bar(0, price)]), day(fetched_day))
        for n, (price, fetched_day) in enumerate(quotes)
    ]
    entries = ingest.parse_quotes(make_df(spark, payloads, schemas.QUOTE_PAYLOADS))
    columns = ("version_no", "close", "payload_id", "valid_from", "valid_to")
    expected = [
        (1, 10, 0, day(5), day(7)),
        (2, 11, 2, day(7), day(7)),
        (3, 10, 3, day(7), None),
    ]
    assert_rows(
        history.build_quote_versions(entries).select(*columns), "version_no", expected
    )


def test_sources_are_reconciled_only_within_quote_time_range(spark):
    def make_closes_df(*pairs):
        return table(
            spark,
            f"{BAR_KEY_SCHEMA}, close double",
            [("AAA", day(n), close) for n, close in pairs],
        )

    quotes_df = make_closes_df((1, 10.0), (2, 10.0), (3, None), (4, 10.0))
    feed_df = make_closes_df(
        (0, 1.0), (1, 10.0), (1.5, 10.0), (2, 10.25), (3, 10.0), (5, 1.0)
    )
    assert_rows(
        history.reconcile_sources(quotes_df, feed_df),
        "ticker",
        [("AAA", 1, 2, 1, 1, 0.25)],
    )


def test_ingest_profile_includes_total_and_ignores_null_closes(spark):
    bars = feed(spark, [bar(0, 5.0), bar(3, 7.0), bar(9, ticker="B", close=None)])
    columns = (
        "ticker",
        "tickers",
        "row_count",
        "min_close",
        "max_close",
        "last_timestamp",
    )
    expected = [
        (None, 2, 3, 5.0, 7.0, day(9)),
        ("AAA", 1, 2, 5.0, 7.0, day(3)),
        ("B", 1, 1, None, None, day(9)),
    ]
    assert_rows(ingest.profile_ingested_bars(bars).select(*columns), "ticker", expected)


def test_ingest_report_covers_all_requests_and_writes_rejected_records(spark, tmp_path):
    throttled = make_payload(3, '{"Note": "wait"}', day(2), "DOWN")
    manifest_entry = {
        "snapshot_id": 1,
        "ticker": "HELD",
        "output_size": "compact",
        "fetched_at": NOW,
    }
    data_dir = write_landed_tables(
        tmp_path / "landed",
        watchlists=[{"watchlist_id": 1, "symbols": ["AAA", "DOWN", "HELD", "MUTE"]}],
        snapshot_manifest=[manifest_entry | {"row_count": 2, "column_names": []}],
        snapshot_bars=[
            bar(n, price, "HELD", snapshot_id=1)
            for n, price in enumerate([3.0, math.nan])
        ],
        quote_payloads=[
            make_payload(
                0,
                make_series_body(
                    [bar(0, 5.0), bar(1, 7.0), bar(2, close="N/A"), bar(999)]
                ),
            ),
            make_payload(1, '{"b": 1, "\\u0041": 2, "b": 3}', day(2), "DOWN"),
            make_payload(2, '{"b": 1, "": 2}', day(1), "DOWN"),
            *[throttled] * 2,
            make_payload(4, "{}", day(1), "HELD"),
        ],
    )
    expected = [
        ("AAA", "compact", "fetch", 2, 5.0, 7.0, 0, None, None, None),
        ("DOWN", "compact", "failed", 0, None, None, 3, "throttled", "wait", "|A|b"),
        ("HELD", "compact", "cache", 2, 3.0, 3.0, 1, "unexpected", None, None),
        ("MUTE", "compact", "no_response", 0, None, None, 0, None, None, None),
    ]
    assert_rows(
        ingestion.ingest_report(spark, data_dir, str(tmp_path)), "ticker", expected
    )
    rejected_entries = pq.read_table(tmp_path / "rejected_entries.parquet").to_pylist()
    assert [(r["entry_key"], r["reject_reason"]) for r in rejected_entries] == [
        ("2024-01-03", "bad_price")
    ]
    failed_payloads = pq.read_table(tmp_path / "failed_payloads.parquet").sort_by(
        "payload_id"
    )
    assert failed_payloads["top_keys"].to_pylist() == [["A", "b"], ["", "b"], None, []]


def test_repairs_include_high_low_swaps_and_volume_caps_but_not_rounding(spark):
    bars = [bar(n, 100.004, volume=0) for n in range(14)]
    bars += [bar(14, high=9.0, low=11.0, volume=0), bar(15, volume=1600)]
    expected = [
        ("AAA", day(14), 14, True, False, 9.0, 11.0, 0, 11.0, 9.0, 0.0),
        (
            "AAA",
            day(15),
            15,
            False,
            True,
            101.0,
            99.0,
            1600,
            101.0,
            99.0,
            100 + 3 * 400.0,
        ),
    ]
    assert_rows(quality.get_repaired_bars(feed(spark, bars)), "seq", expected)


def test_identical_and_incomplete_duplicates_are_not_conflicts(spark):
    bars = [
        bar(0),
        bar(0),
        bar(0, close=None),
        bar(1),
        bar(1),
        bar(1, close=-1.0, volume=5),
    ]
    expected = [("AAA", day(1), 3, 2, 3, 5, 100.0, -1.0, 1000, 5)]
    assert_rows(quality.duplicate_conflicts(feed(spark, bars)), "timestamp", expected)


def test_price_on_range_boundary_is_not_a_violation(spark):
    bars = [
        bar(0, open=101.0, close=99.0),
        bar(1, high=100.0, low=50.0, open=40.0, close=101.0),
    ]
    violations = diagnostics.find_range_violations(feed(spark, bars)).select(
        "field", "excess_pct"
    )
    assert_rows(violations, "field", [("close", 1.0), ("open", -20.0)])


def halted(number: int) -> dict:
    return bar(number, high=100.0, low=100.0, volume=0)


def test_halts_require_minimum_length_and_may_be_ongoing(spark):
    bars = [halted(0), bar(1), halted(2), halted(3), bar(4, 90.0), halted(5), halted(6)]
    expected = [
        ("AAA", day(2), day(3), 2, day(4), -0.1),
        ("AAA", day(5), day(6), 2, None, None),
    ]
    assert_rows(diagnostics.trading_halts(feed(spark, bars), 2), "started_at", expected)


def test_feature_dropouts_start_at_fifth_halted_bar(spark):
    clean_bars = clean_series(
        feed(spark, [*map(bar, range(22)), *map(halted, range(22, 28))])
    )
    assert_rows(
        diagnostics.feature_dropouts(clean_bars),
        "ticker",
        [("AAA", 28, 20, 0, 2, 0, 6)],
    )


def test_intraday_bars_aggregate_to_daily_and_zero_close_has_null_return(spark):
    bars = [bar(0.75, 20.0), bar(0.25, 10.0), bar(3, 30.0), bar(4, close=0.0), bar(5)]
    columns = ("open", "high", "low", "close", "volume", "bars", "day_return")
    expected = [
        (10.0, 21.0, 9.0, 20.0, 2000, 2, None),
        (30.0, 31.0, 29.0, 30.0, 1000, 1, 0.5),
        (100.0, 101.0, 99.0, 0.0, 1000, 1, None),
        (100.0, 101.0, 99.0, 100.0, 1000, 1, None),
    ]
    assert_rows(
        market.daily_bars(feed(spark, bars)).select(*columns), "bar_date", expected
    )


def test_top_movers_tie_at_nine_decimals_and_exclude_flat_tickers(spark):
    returns_by_ticker = {
        "b": 0.1 + 1e-11,
        "A": 0.1,
        "C": 0.05,
        "D": 0.0,
        "E": None,
        "F": -0.2,
    }
    daily_returns = table(
        spark,
        DAILY_RETURNS_SCHEMA,
        [
            (ticker, day(0).date(), day_return)
            for ticker, day_return in returns_by_ticker.items()
        ],
    )
    movers = market.get_top_movers(
        daily_returns.selectExpr("*", "1D AS close", "1D AS volume"), 2
    )
    expected = [("gainer", 1, "A"), ("gainer", 2, "b"), ("loser", 1, "F")]
    assert_rows(
        movers.select("side", "mover_rank", "ticker"), ["side", "mover_rank"], expected
    )


def test_history_gaps_count_only_days_when_other_tickers_traded(spark):
    bars = [*map(bar, (0, 5, 7, 30)), *(bar(n, ticker="B") for n in (1, 1.5, 2))]
    expected = [("AAA", day(0).date(), day(5).date(), 2)]
    assert_rows(market.history_gaps(feed(spark, bars), day(20)), "ticker", expected)


def test_market_beta_against_mean_of_varying_and_constant_returns(spark):
    rows = [("MOVING", day(n).date(), (n - 9) / 64) for n in range(20)]
    rows += [("STILL", day(n).date(), 0.25) for n in range(20)]
    rows += [("SHORT", day(30 + n).date(), n / 64) for n in range(19)]
    expected = [("MOVING", 20, 2.0, -0.25, 1.0), ("STILL", 20, 0.0, 0.25, None)]
    assert_rows(
        market.compute_market_beta(table(spark, DAILY_RETURNS_SCHEMA, rows)),
        "ticker",
        expected,
    )


def test_portfolio_averages_only_symbols_with_returns(spark):
    bars = [bar(0, 100.0), bar(1, 999.0), bar(1.5, 50.0), bar(2, 150.0), bar(3, 75.0)]
    bars += [bar(0, 10.0, "B"), bar(1, 10.0, "B", adj_close=0.0), bar(2, 20.0, "B")]
    watchlists = [
        {"watchlist_id": 1, "symbols": ["AAA", "B", "B", None, "aaa"]},
        {"watchlist_id": 2},
    ]
    expected = [
        (1, day(1).date(), 1, -0.5, 0.5, 0.5),
        (1, day(2).date(), 2, 1.5, 1.25, 0.0),
        (1, day(3).date(), 1, -0.5, 0.625, 0.5),
    ]
    result = watchlist_performance(
        feed(spark, bars), make_df(spark, watchlists, schemas.WATCHLISTS)
    )
    assert_rows(result, "bar_date", expected)


@pytest.fixture(scope="module")
def labelled(spark):
    """Build bars for a January Monday and Tuesday and a February Monday, with 1%, 3% and 2% returns."""
    rows = [
        ("A", day(0), 0.01, SPIKE),
        ("A", day(1), 0.03, None),
        ("B", day(35), 0.02, DRIFT),
    ]
    bars = table(
        spark, f"{BAR_KEY_SCHEMA}, daily_return double, anomaly_type string", rows
    )
    constant_columns = (
        "close",
        "returns_20d",
        "volume_ratio",
        "price_position",
        "volume_ma_20",
    )
    return bars.selectExpr(
        "*",
        "weekday(timestamp) AS day_of_week",
        "month(timestamp) AS month",
        "daily_return AS volatility_20d",
        "100 * daily_return AS vwap_premium",
        *(f"1D AS {name}" for name in constant_columns),
    )


def test_latest_indicators_as_of_cutoff_is_inclusive(labelled):
    def get_latest_rows(as_of):
        columns = ("timestamp", "age_days", "anomaly_type", "last_spike_at")
        return values(reports.latest_indicators(labelled, as_of), *columns, by="ticker")

    assert get_latest_rows(day(35)) == [
        (day(1), 34, None, day(0)),
        (day(35), 0, DRIFT, None),
    ]
    assert get_latest_rows(day(35) - timedelta(microseconds=1)) == [
        (day(1), 33, None, day(0))
    ]


def test_seasonality_has_all_subtotals_and_null_stddev_for_single_bar(labelled):
    expected = [
        ("all", None, None, 3, 2.0, 1.0, 1.0, 2),
        ("month", None, 1, 2, 2.0, 2**0.5, 1.0, 1),
        ("month", None, 2, 1, 2.0, None, 1.0, 1),
        ("weekday", 0, None, 2, 1.5, 0.5**0.5, 1.0, 2),
        ("weekday", 1, None, 1, 3.0, None, 1.0, 0),
        ("weekday_month", 0, 1, 1, 1.0, None, 1.0, 1),
        ("weekday_month", 0, 2, 1, 2.0, None, 1.0, 1),
        ("weekday_month", 1, 1, 1, 3.0, None, 1.0, 0),
    ]
    assert_rows(
        reports.compute_return_seasonality(labelled),
        ["grain", "day_of_week", "month"],
        expected,
    )


def test_alert_counts_break_ties_by_name_and_include_zeros(spark):
    alerts = anomalies.add_alert_priority(
        series(spark, "anomaly_type string", zip([SHOCK, DRIFT]))
    )
    expected = [(1, DRIFT, 1, 50.0), (2, SHOCK, 1, 50.0)]
    assert_rows(reports.count_alerts_by_type(alerts), "type_rank", expected)
    assert_rows(
        reports.count_alerts_by_priority(alerts), "total_alerts", [(2, 0, 1, 1)]
    )


def test_written_dashboard_panels_match_expected_values(labelled, tmp_path):
    alerts = labelled.where("anomaly_type IS NOT NULL")
    panels = write_performance_report(labelled, str(tmp_path))
    panels |= write_anomaly_dashboard(
        labelled.drop("anomaly_type"), alerts, str(tmp_path)
    )
    assert_rows(panels["return_stats"], "bars", [(3, 2.0, 1.0)])
    assert_rows(
        panels["volatility_ranking"], "ticker", [(1, "A", 2, 0.02), (2, "B", 1, 0.02)]
    )

    bandwidth = 3**-0.2
    kernel_sum = sum(
        math.exp(-((distance / bandwidth) ** 2) / 2) for distance in (0, 1, 2)
    )
    endpoint_density = kernel_sum / (3 * bandwidth * math.sqrt(2 * math.pi))
    for measure in ("return", "premium"):
        counts = values(panels[f"{measure}_histogram"], "bars", by="bin_no")
        assert counts == [1, *[0] * 24, 1, *[0] * 23, 1]
        endpoints = panels[f"{measure}_density"].where("point_no IN (1, 200)")
        expected = [
            (x, endpoint_density, endpoint_density * 3 * 2 / 50) for x in (1.0, 3.0)
        ]
        assert_rows(endpoints.select("x", "density", "scaled_count"), "x", expected)


def test_batch_counts_are_written_with_total(spark, tmp_path):
    lines = [
        "timestamp,ticker,close,volume",
        *(f"2024-01-0{n},A,1,1" for n in (1, 1, 1, 2, 3)),
    ]
    rows = [{"file_id": 7, "line_no": n, "line": line} for n, line in enumerate(lines)]
    clean_delivery_batches(
        make_df(spark, rows, schemas.BAR_CSV_LINES), str(tmp_path), batch_rows=2
    )
    counts = spark.read.parquet(f"{tmp_path}/batch_counts.parquet")
    assert values(counts, "clean_rows", by="batch_no") == [4, 1, 2, 1]

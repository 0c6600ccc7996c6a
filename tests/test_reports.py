"""Test charts, samples and approximate statistics on edge cases and against exact values."""

from __future__ import annotations

import math

import numpy as np
import pytest

from barwatch import schemas
from barwatch.operators import comovement, diagnostics, distributions, market, reports
from barwatch.queries import alerts_sql, indicators_sql
from barwatch.queries.catalogue import QUERIES
from tests.support import (
    assert_same_rows,
    bar,
    day,
    run_duckdb_query,
    feed,
    make_df,
    values,
)

DAILY_RETURNS_SCHEMA = "ticker string, bar_date date, day_return double"


@pytest.fixture(scope="module")
def featured(data_dir):
    return run_duckdb_query(indicators_sql.BUILD_FEATURES, data_dir).to_pandas()


def numbers(spark, *xs):
    return make_df(spark, [{"x": x} for x in xs], "x double")


def test_histogram_counts_match_reported_bin_edges(spark):
    xs = [i / 10 for i in range(31)]
    bins = distributions.compute_histogram(
        numbers(spark, *xs, None, math.nan), "x", bins=30
    ).collect()
    assert sum(row.bars for row in bins) == len(xs)
    for row in bins:
        bin_values = [
            x for x in xs if row.bin_low <= x and (x < row.bin_high or row.bin_no == 30)
        ]
        assert row.bars == len(bin_values)


def test_constant_column_has_widened_histogram_and_no_density(spark):
    constant_df = numbers(spark, 2.0, 2.0)
    bins_df = distributions.compute_histogram(constant_df, "x", bins=2)
    assert values(bins_df, "bin_low", "bin_high", "bars", by="bin_no") == [
        (1.5, 2, 0),
        (2, 2.5, 2),
    ]
    assert distributions.estimate_kernel_density(constant_df, "x").isEmpty()


def test_any_numeric_column_can_be_charted(spark):
    bars_df = feed(spark, [bar(5, volume=7), bar(1, volume=3)])
    points_df = reports.ticker_series(bars_df, "volume")
    assert values(points_df, "point_no", "points", "value") == [
        (1, 2, 3.0),
        (2, 2, 7.0),
    ]
    with pytest.raises(ValueError, match="numeric"):
        reports.ticker_series(bars_df, "ticker")


def test_sample_is_uniform_and_independent_of_row_order_and_partitioning(
    spark, data_dir, featured
):
    sample_table = QUERIES["volume_volatility_sample"](spark, data_dir).toArrow()
    reordered_df = spark.createDataFrame(
        run_duckdb_query(f"{indicators_sql.BUILD_FEATURES} ORDER BY close", data_dir),
        schemas.FEATURED_BARS,
    )
    assert_same_rows(
        reports.volume_volatility_sample(reordered_df.repartition(7)), sample_table
    )

    sample = sample_table.to_pandas()
    assert len(sample.drop_duplicates(["ticker", "timestamp"])) == 1000
    for get_group_key in (
        lambda bars: bars.ticker,
        lambda bars: bars.timestamp.dt.month,
    ):
        proportions = [
            get_group_key(bars).value_counts(normalize=True)
            for bars in (sample, featured)
        ]
        assert proportions[0].sub(proportions[1], fill_value=0).abs().max() < 0.06


def assert_rank_within(
    population, estimate: float, quantile: float, relative_error: float
) -> None:
    rank_tolerance = relative_error * len(population) + 1
    assert (population < estimate - 1e-12).sum() <= quantile * len(
        population
    ) + rank_tolerance
    assert (population <= estimate + 1e-12).sum() >= quantile * len(
        population
    ) - rank_tolerance


def test_return_quantiles_are_within_rank_error(spark, data_dir, featured):
    groups = {None: featured.daily_return} | dict(
        list(featured.groupby("ticker").daily_return)
    )
    estimates = QUERIES["approx_return_quantiles"](spark, data_dir).collect()
    assert len(estimates) == 5 * len(groups)
    for row in estimates:
        assert (row.is_total, row.bars) == (row.ticker is None, len(groups[row.ticker]))
        assert_rank_within(
            groups[row.ticker], row.return_value, row.percentile / 100, 0.002
        )


def test_calibrated_thresholds_are_within_rank_error(spark, data_dir):
    bars = run_duckdb_query(alerts_sql.ANOMALY_SCORES, data_dir).to_pandas()
    scores = {
        "Price Spike": bars.z_score.abs().dropna(),
        "Volume Shock": bars.volume_ratio.dropna(),
        "VWAP Divergence": bars.vwap_premium.abs(),
    }
    estimates = QUERIES["approx_alert_thresholds"](spark, data_dir).collect()
    assert len(estimates) == 9
    for row in estimates:
        assert row.scored_bars == len(scores[row.anomaly_type])
        assert_rank_within(
            scores[row.anomaly_type], row.threshold, 1 - 1 / row.one_in, 0.0002
        )


def test_feed_coverage_is_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT period, count(*), count(DISTINCT ticker), count(DISTINCT (ticker, timestamp))
        FROM (
            SELECT *, unnest([strftime(timestamp, '%Y-%m'), year(timestamp)::TEXT, 'all']) AS period
            FROM raw_bars WHERE ticker IS NOT NULL AND timestamp IS NOT NULL)
        GROUP BY period ORDER BY period"""
    estimates = (
        QUERIES["approx_feed_coverage"](spark, data_dir).orderBy("period").collect()
    )
    for estimate, row in zip(
        estimates, run_duckdb_query(exact_sql, data_dir).to_pylist(), strict=True
    ):
        expected = tuple(row.values())
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_median_return_per_date_is_exact(spark, either_layout):
    returns = {
        0: [*range(50), *[7] * 20, None],
        1: [*range(-30, 31)],
        2: [-1, 4],
        3: [None],
    }
    rows = [
        {"ticker": str(i), "bar_date": day(day_offset).date(), "day_return": value}
        for day_offset, day_returns in returns.items()
        for i, value in enumerate(day_returns)
    ]
    medians_df = market.compute_median_returns(
        make_df(spark, rows, DAILY_RETURNS_SCHEMA)
    )
    assert values(medians_df, "median_return", by="bar_date") == [14.5, 0.0, 1.5]


@pytest.mark.parametrize("block_tickers", [2, 64])
def test_correlations_use_common_dates_of_each_pair(spark, block_tickers):
    returns = dict(
        zip("ABCDE", np.random.default_rng(1).normal(size=(5, 40)), strict=True)
    )
    returns["B"][:15] = returns["C"][30:] = np.nan
    returns["D"][15:] = 0.1
    rows = [
        {
            "ticker": ticker,
            "bar_date": day(i).date(),
            "day_return": None if np.isnan(r) else r,
        }
        for ticker, series in returns.items()
        for i, r in enumerate(series)
    ]
    watchlists = [[*"EDCBA", None, "A", "unknown"], ["E", "A"], ["A"], [], None]
    watchlists = [
        {"watchlist_id": i, "symbols": symbols} for i, symbols in enumerate(watchlists)
    ]
    pairs = comovement.compute_watchlist_correlations(
        make_df(spark, rows, DAILY_RETURNS_SCHEMA),
        make_df(spark, watchlists, schemas.WATCHLISTS),
        block_tickers=block_tickers,
    ).collect()

    assert sorted(a + b for a, b, *_ in pairs) == "AB AC AD AE BD BE CD CE DE".split()
    for a, b, shared_lists, common_days, correlation in pairs:
        common_mask = ~np.isnan(returns[a] + returns[b])
        assert (shared_lists, common_days) == (
            2 if a + b == "AE" else 1,
            common_mask.sum(),
        )
        if a + b == "BD":
            assert correlation is None
        else:
            expected = np.corrcoef(returns[a][common_mask], returns[b][common_mask])[
                0, 1
            ]
            assert correlation == pytest.approx(expected)


def test_ticker_aliases_map_to_most_frequent_spelling(spark):
    tickers = ["A.B", "A.B", "a.b", " A.B\xa0", "Ａ．Ｂ", "A.C", "", " ", None]
    aliases_df = diagnostics.find_ticker_aliases(
        feed(spark, [bar(0, ticker=t) for t in tickers])
    )
    assert values(aliases_df, "alias", "ticker", "ticker_rows", by="alias") == [
        (alias, "A.B", 2) for alias in (" A.B\xa0", "a.b", "Ａ．Ｂ")
    ]


def test_corporate_actions_detects_splits_and_ignores_bad_ticks(spark):
    closes = [100.0, 100.0, 100.0, 130.0, 100.0, 100.01, 50.0, 50.0]
    bars_df = feed(
        spark, [bar(i, close, adj_close=50.0) for i, close in enumerate(closes)]
    )
    actions_df = diagnostics.corporate_actions(bars_df)
    assert values(actions_df, "timestamp", "action", "ratio") == [
        (day(6), "split", pytest.approx(2.0002))
    ]

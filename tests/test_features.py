"""Tests for indicators and risk metrics against row-by-row reference calculations."""

from __future__ import annotations

import math
from statistics import fmean, stdev

import numpy as np
import pytest

from barwatch import build_features, clean_bars
from barwatch.operators import features, risk
from tests.support import assert_same_rows, bar, day, feed, make_df, random_walk, values


def compute_latest_indicators(bars: list) -> dict:
    """Compute the expected indicators for the latest bar. Requires at least 21 clean bars."""
    latest = bars[-1]
    closes = [b.close for b in bars]
    volumes = [b.volume for b in bars]
    returns = [closes[i] / closes[i - 1] - 1 for i in range(1, len(bars))]
    typical_prices = [(b.high + b.low + b.close) / 3 for b in bars]
    vwap = fmean(typical_prices, volumes)
    high_5d = max(b.high for b in bars[-5:])
    low_5d = min(b.low for b in bars[-5:])
    return {
        "daily_return": returns[-1],
        "log_return": math.log1p(returns[-1]),
        "typical_price": typical_prices[-1],
        "vwap": vwap,
        "returns_5d": latest.close / closes[-6] - 1,
        "returns_20d": latest.close / closes[-21] - 1,
        "volatility_5d": stdev(returns[-5:]),
        "volatility_20d": stdev(returns[-20:]),
        "vwap_premium": 100 * (latest.close / vwap - 1),
        "volume_ma_5": fmean(volumes[-5:]),
        "volume_ma_20": fmean(volumes[-20:]),
        "volume_ratio": latest.volume / fmean(volumes[-20:]),
        "high_low_range": 100 * (latest.high - latest.low) / latest.close,
        "high_5d": high_5d,
        "low_5d": low_5d,
        "price_position": 100 * (latest.close - low_5d) / (high_5d - low_5d),
        "day_of_week": latest.timestamp.weekday(),
        "month": latest.timestamp.month,
    }


def test_all_indicators_match_reference_for_every_bar(spark, either_layout):
    clean_df = clean_bars(
        feed(spark, random_walk("AAA", 150, 1) + random_walk("B", 25, 2))
    )
    actual = build_features(clean_df).orderBy("ticker", "timestamp").collect()
    expected = []
    for ticker in ("AAA", "B"):
        bars = clean_df.where(clean_df.ticker == ticker).orderBy("timestamp").collect()
        expected += [
            compute_latest_indicators(bars[:end]) for end in range(21, len(bars) + 1)
        ]
    for row, expected_row in zip(actual, expected, strict=True):
        assert {name: row[name] for name in expected_row} == pytest.approx(expected_row)


def test_chained_indicator_transforms_match_build_features(spark):
    df = clean_bars(feed(spark, random_walk("AAA", 60, 3)))
    expected_df = build_features(df)
    for transform in (
        features.daily_return,
        features.log_return,
        features.period_returns,
        features.typical_price,
        features.vwap,
        features.vwap_premium,
        features.volatility,
        features.volume_averages,
        features.volume_ratio,
        features.price_channel,
        features.price_position,
        features.high_low_range,
        features.calendar_parts,
        features.drop_warmup,
    ):
        df = df.transform(transform)
    assert_same_rows(df.select(*expected_df.columns), expected_df)


def test_drops_bars_with_undefined_indicator(spark):
    bars_by_ticker = {
        "20 bars": [bar(i) for i in range(20)],
        "21 bars": [bar(i) for i in range(21)],
        "flat": [bar(i, high=100.0, low=100.0) for i in range(25)],
        "no volume": [bar(i, volume=0) for i in range(25)],
        "zero close": [bar(i, close=0.0 if i == 22 else 100.0) for i in range(45)],
    }
    bars = [
        row | {"ticker": ticker}
        for ticker, rows in bars_by_ticker.items()
        for row in rows
    ]
    features_df = build_features(clean_bars(feed(spark, bars)))
    assert values(features_df, "ticker", "timestamp", by=["ticker", "timestamp"]) == [
        ("21 bars", day(20)),
        *(("zero close", day(i)) for i in (20, 21, 43, 44)),
    ]


def test_constant_returns_have_exactly_zero_volatility(spark):
    bars_df = feed(spark, [bar(i, close=0.1 * 2**i) for i in range(7)])
    assert values(features.volatility(bars_df), "volatility_5d") == [None] * 5 + [
        0.0,
        0.0,
    ]


@pytest.mark.parametrize("decay", [0.94, 1e-10], ids=["one block", "many blocks"])
def test_ewma_matches_recursive_formula_over_full_history(spark, either_layout, decay):
    returns = [
        0.0,
        0.0,
        *(math.sin(i) / 50 for i in range(1, 60)),
        *[0.0] * 25,
        0.3,
        -0.1,
    ]
    rows = [
        {"ticker": "A", "timestamp": day(i), "daily_return": r}
        for i, r in enumerate(returns)
    ]
    bars_df = make_df(
        spark, rows, "ticker string, timestamp timestamp_ntz, daily_return double"
    )
    variance, expected = None, []
    for daily_return in returns:
        surprise = daily_return / math.sqrt(variance) if variance else None
        variance = (
            daily_return**2
            if variance is None
            else decay * variance + (1 - decay) * daily_return**2
        )
        expected.append((math.sqrt(variance), surprise))
    actual = values(risk.ewma_volatility(bars_df, decay), "ewma_volatility", "surprise")
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), rtol=1e-9
    )


def test_max_drawdown_uses_earliest_peak_and_trough(spark):
    closes = {
        "recovers": [10, 20, 20, 10, 15, 10, 0, 20, 40, 20],
        "rises": [10, 10, 30],
        "stays down": [10, 8],
    }
    bars = [
        bar(i, ticker=t, adj_close=c)
        for t, cs in closes.items()
        for i, c in enumerate(cs)
    ]
    drawdowns_df = risk.max_drawdown(feed(spark, bars))
    assert values(drawdowns_df, *drawdowns_df.columns, by="ticker") == [
        ("recovers", 1.0, 0.5, day(1), day(3), day(7)),
        ("rises", 2.0, 0.0, None, None, None),
        ("stays down", pytest.approx(-0.2), pytest.approx(0.2), day(0), day(1), None),
    ]

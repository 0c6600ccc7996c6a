"""Tests for anomaly rules, rule precedence and thresholds."""

from __future__ import annotations

import math

import pytest

from barwatch import (
    Thresholds,
    build_features,
    clean_series,
    find_anomalies,
    schemas,
    score_bars,
)
from barwatch.operators import alert_review, anomalies, tuning
from tests.support import bar, day, feed, make_df, physical_plan, values

BASELINE_BARS = [bar(i) for i in range(39)]
PRICE_SPIKE_BAR = bar(39, price=110.0)
VOLUME_SPIKE_BAR = bar(39, volume=10_000)


def featured(spark, bars):
    return build_features(clean_series(feed(spark, bars)))


def compute_alerts(spark, bars, **thresholds):
    return find_anomalies(featured(spark, bars), Thresholds(**thresholds)).to_frame()


def test_no_anomalies_returns_empty_df_with_full_schema(spark):
    alerts_df = compute_alerts(spark, [*BASELINE_BARS, bar(39)])
    assert alerts_df.schema.simpleString() == schemas.ALERTS.simpleString()
    assert alerts_df.count() == 0


def test_rule_order_takes_precedence_over_severity(spark):
    (alert,) = compute_alerts(spark, [*BASELINE_BARS, PRICE_SPIKE_BAR]).collect()
    assert (alert.anomaly_type, alert.priority) == ("Price Spike", "HIGH")
    assert alert.severity == pytest.approx(19 / math.sqrt(20))
    assert alert.vwap_premium == pytest.approx(9.725686)

    hits_df = anomalies.find_rule_hits(
        score_bars(featured(spark, [*BASELINE_BARS, PRICE_SPIKE_BAR])).to_frame()
    )
    assert values(
        hits_df, "anomaly_type", "rules_fired", "is_reported", by="anomaly_type"
    ) == [
        ("Price Spike", 2, True),
        ("VWAP Divergence", 2, False),
    ]


def test_detector_needs_own_warmup_after_feature_warmup(spark):
    (alert,) = compute_alerts(spark, [*BASELINE_BARS[1:], PRICE_SPIKE_BAR]).collect()
    assert (alert.anomaly_type, alert.priority) == ("VWAP Divergence", "LOW")
    assert alert.severity == pytest.approx(9.718670)
    null_cols = (
        "price_ma_20",
        "price_std_20",
        "z_score",
        "volume_ma_20",
        "volume_ratio",
    )
    assert [alert[name] for name in null_cols] == [None] * 5


def test_volume_cap_can_hide_volume_shock(spark):
    raw_df = feed(spark, [*BASELINE_BARS, VOLUME_SPIKE_BAR])
    (uncapped_alert,) = find_anomalies(build_features(raw_df)).collect()
    assert (uncapped_alert.anomaly_type, uncapped_alert.priority) == (
        "Volume Shock",
        "MEDIUM",
    )
    assert compute_alerts(spark, [*BASELINE_BARS, VOLUME_SPIKE_BAR]).count() == 0
    (hidden_shock,) = alert_review.hidden_volume_shocks(raw_df).collect()
    assert hidden_shock[2:] == pytest.approx((10_000, 6.896552, 5494.074841, 4.486044))


def test_score_within_tolerance_of_threshold_does_not_trigger_rule(spark):
    alerts_df = compute_alerts(
        spark,
        [*BASELINE_BARS, PRICE_SPIKE_BAR],
        price_zscore=19 / math.sqrt(20) - 5e-10,
    )
    assert values(alerts_df, "anomaly_type") == ["VWAP Divergence"]


def test_stock_split_is_not_confirmed_as_spike(spark):
    split_bars = [
        row | {"ticker": "SPLIT", "adj_close": 50.0}
        for row in (*BASELINE_BARS, bar(39, price=50.0))
    ]
    spikes_df = alert_review.split_adjusted_spikes(
        featured(spark, [*BASELINE_BARS, PRICE_SPIKE_BAR, *split_bars])
    )
    assert values(spikes_df, "adj_z_score", "confirmed", by="ticker") == [
        (pytest.approx(4.248529), True),
        (None, False),
    ]


@pytest.fixture
def profiles(spark):
    rows = [
        {"profile_id": 1},
        {"profile_id": 2, "price_zscore_threshold": math.nan},
        {
            "profile_id": 3,
            "price_zscore_threshold": math.inf,
            "vwap_divergence_threshold": 50.0,
        },
        {
            "profile_id": 4,
            "volume_ratio_threshold": -0.0,
            "price_zscore_threshold": 9.0,
        },
        {"profile_id": 5, "price_zscore_threshold": 3.0},
    ]
    return make_df(spark, rows, schemas.ALERT_PROFILES)


@pytest.mark.parametrize("settings_per_pass", [256, 3])
def test_sweep_handles_default_nan_and_duplicate_thresholds(
    spark, profiles, monkeypatch, settings_per_pass
):
    monkeypatch.setattr(tuning, "SETTINGS_PER_PASS", settings_per_pass)
    sweep_df = tuning.threshold_sweep(
        score_bars(featured(spark, [*BASELINE_BARS, PRICE_SPIKE_BAR])), profiles
    )
    assert values(sweep_df, *sweep_df.columns, by="profile_id") == [
        (1, 1, 0, 0, 1, 1),
        (2, 0, 0, 1, 1, 1),
        (3, 0, 0, 0, 0, 0),
        (4, 0, 1, 0, 1, 1),
        (5, 1, 0, 0, 1, 1),
    ]


def test_watchlist_alerts_handle_symbol_and_profile_edge_cases(spark, profiles):
    rows = [
        {
            "watchlist_id": 1,
            "symbols": ["AAA", "AAA", None, "aaa", ""],
            "profile_id": 99,
        },
        {"watchlist_id": 2, "symbols": ["AAA"], "profile_id": 2},
        {"watchlist_id": 3, "symbols": ["AAA"], "profile_id": 3},
        {"watchlist_id": 4, "symbols": []},
        {"watchlist_id": 5},
    ]
    scored_bars = score_bars(featured(spark, [*BASELINE_BARS, PRICE_SPIKE_BAR]))
    summary_df = tuning.watchlist_alerts(
        scored_bars, make_df(spark, rows, schemas.WATCHLISTS), profiles
    )
    assert values(summary_df, *summary_df.columns, by="watchlist_id") == [
        (1, 3, 1, 1, 0, 0, day(39)),
        (2, 1, 1, 0, 0, 1, day(39)),
        (3, 1, 1, 0, 0, 0, None),
        (4, 0, 0, 0, 0, 0, None),
        (5, 0, 0, 0, 0, 0, None),
    ]


def test_sweep_evaluates_1000_profiles_in_single_pass(spark):
    profiles_df = spark.range(1000).selectExpr(
        "id AS profile_id",
        "id / 100 AS price_zscore_threshold",
        "5D AS volume_ratio_threshold",
        "99D AS vwap_divergence_threshold",
    )
    sweep_df = tuning.threshold_sweep(
        score_bars(featured(spark, [*BASELINE_BARS, PRICE_SPIKE_BAR])), profiles_df
    )
    assert physical_plan(sweep_df).count("Generate inline(") == 1
    assert values(sweep_df, "alerts", by="profile_id") == [1] * 425 + [0] * 575

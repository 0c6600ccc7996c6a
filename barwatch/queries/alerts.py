"""Queries for anomaly alerts, anomaly scores, alert review and threshold tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwatch.functions.times import timestamp_literal
from barwatch.jobs.processing import store_alerts
from barwatch.operators import alert_review, anomalies, cleaning, tuning
from barwatch.operators.anomalies import DEFAULT_THRESHOLDS, Thresholds
from barwatch.operators.features import build_features
from barwatch.plans.series import Series
from barwatch.plans.skew import join_lookup
from barwatch.plans.staging import stage
from barwatch.queries import inputs
from barwatch.schemas import BAR_KEY
from barwatch.sources.tables import read_table


def detect_anomalies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write and return the highest-priority alert for each bar that triggers a rule."""
    alerts = anomalies.find_anomalies(inputs.featured(spark, data_dir), thresholds)
    staged = stage(anomalies.drop_derived_alert_columns(alerts.to_frame()))
    return store_alerts(staged, inputs.target(spark, out_dir), packed=True)


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three anomaly scores for every bar with features, whether or not it alerts."""
    scored = inputs.load_scored_bars(spark, data_dir).to_frame()
    return scored.selectExpr(
        *BAR_KEY,
        "close",
        "price_ma_20",
        "price_std_20",
        "z_score",
        "detector_volume_ma AS volume_ma_20",
        "detector_volume_ratio AS volume_ratio",
        "vwap_premium",
    )


def rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rule hits, including those suppressed by a higher-priority rule."""
    return anomalies.find_rule_hits(inputs.load_scored_bars(spark, data_dir).to_frame())


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closes far from their 20-bar mean, with supporting metrics (price rule only)."""
    spikes = anomalies.price_spikes(
        inputs.featured(spark, data_dir).keep("close")
    ).to_frame()
    return spikes.select(
        *BAR_KEY, "close", "price_ma_20", "price_std_20", "z_score", "severity"
    )


def volume_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volumes far above their 20-bar mean, with supporting metrics (volume rule only)."""
    shocks = anomalies.volume_shocks(
        inputs.featured(spark, data_dir).keep("volume")
    ).to_frame()
    return shocks.selectExpr(
        *BAR_KEY, "volume", "detector_volume_ma AS volume_ma_20", "severity"
    )


def vwap_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closes far from the running VWAP, with supporting metrics (VWAP rule only)."""
    divergences = anomalies.vwap_divergences(
        inputs.featured(spark, data_dir)
    ).to_frame()
    return divergences.select(*BAR_KEY, "close", "vwap", "vwap_premium", "severity")


def rank_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all alerts globally for review, most severe first."""
    alerts = inputs.load_alerting_bars(spark, data_dir).to_frame()
    return anomalies.rank_alerts(alerts.select(*anomalies.ALERT_SUMMARY_COLUMNS))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alerting bars into episodes, so a sustained divergence is reported once."""
    return alert_review.alert_episodes(inputs.load_labelled_bars(spark, data_dir))


def alert_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return past alerts withdrawn, reclassified or added by bars landed since the earlier run."""
    before_cutoff = f"timestamp < {timestamp_literal(inputs.EARLIER_RUN_AT)}"
    return alert_review.find_alert_restatements(
        inputs.compute_run_alerts(spark, data_dir, inputs.EARLIER_RUN_AT).where(
            before_cutoff
        ),
        inputs.compute_run_alerts(spark, data_dir).where(before_cutoff),
    )


def alert_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forward returns for each alert type with those of non-alerting bars."""
    return alert_review.alert_forward_returns(
        inputs.load_labelled_bars(spark, data_dir, "daily_return")
    )


def split_adjusted_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recheck price spikes on adjusted closes to separate real moves from splits and dividends."""
    return alert_review.split_adjusted_spikes(inputs.featured(spark, data_dir))


def hidden_volume_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume shocks that the detector misses because cleaning capped the volume first."""
    valid_bars = Series.of(read_table(spark, data_dir, "raw_bars")).map(
        cleaning.valid_bars
    )
    return alert_review.hidden_volume_shocks(
        valid_bars.keep("high", "low", "close", "volume")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each threshold profile would raise, by type."""
    profiles = read_table(spark, data_dir, "alert_profiles")
    return tuning.threshold_sweep(inputs.load_scored_bars(spark, data_dir), profiles)


def watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per watchlist, using its symbols and threshold profile."""
    watchlists = read_table(spark, data_dir, "watchlists")
    profiles = read_table(spark, data_dir, "alert_profiles")
    raw_bars = read_table(spark, data_dir, "raw_bars")
    watchlist_bars = join_lookup(
        raw_bars, tuning.get_watchlist_symbols(watchlists), ["ticker"], "left_semi"
    )
    features = build_features(cleaning.clean_series(watchlist_bars)).keep(
        *anomalies.RULE_INPUT_COLUMNS
    )
    return tuning.watchlist_alerts(anomalies.score_bars(features), watchlists, profiles)


def approx_alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the thresholds at which each rule would flag about one bar in 20, 100 or 1000."""
    return tuning.approx_alert_thresholds(
        inputs.load_scored_bars(spark, data_dir).to_frame()
    )

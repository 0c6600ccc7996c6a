"""DuckDB SQL equivalents of the queries in :mod:`barwatch.queries.alerts`."""

from barwatch.queries.cleaning_sql import (
    BAR_COLUMNS_SQL,
    COMPLETE_ROWS,
    VALID_BARS,
    cap_volumes_sql,
    valid,
)
from barwatch.queries.indicators_sql import (
    BUILD_FEATURES,
    WINDOW_CLAUSE,
    featured,
    full_window_sql,
)

_EARLIER_RUN_AT = "TIMESTAMP '2024-12-01'"


def _scored_bars_sql(feature_bars: str) -> str:
    return f"""
    WITH windowed AS (
        SELECT *,
            {full_window_sql("avg", "close", 20)} AS price_ma_20,
            {full_window_sql("stddev_samp", "close", 20)} AS price_std_20,
            {full_window_sql("avg", "volume", 20)} AS own_volume_ma,
            (close - price_ma_20) / nullif(price_std_20, 0) AS z
        FROM ({feature_bars}) {WINDOW_CLAUSE})
    SELECT * EXCLUDE (z), IF(abs(z) <= 1e-9, 0, z) AS z_score,
        volume / nullif(own_volume_ma, 0) AS own_ratio
    FROM windowed"""


def _first_matching_rule_sql(
    price_threshold: str, volume_threshold: str, vwap_threshold: str
) -> str:
    return f"""CASE WHEN abs(z_score) > {price_threshold} + 1e-9 THEN 1
                    WHEN own_ratio > {volume_threshold} + 1e-9 THEN 2
                    WHEN abs(vwap_premium) > {vwap_threshold} + 1e-9 THEN 3 END"""


def _labelled_bars_sql(feature_bars: str) -> str:
    return f"""
    SELECT *, {_first_matching_rule_sql("3", "5", "2")} AS rule,
        ['Price Spike', 'Volume Shock', 'VWAP Divergence'][rule] AS anomaly_type,
        [abs(z_score), own_ratio, abs(vwap_premium)][rule] AS severity,
        ['HIGH', 'MEDIUM', 'LOW'][rule] AS priority
    FROM ({_scored_bars_sql(feature_bars)})"""


def alerts(clean_bars: str) -> str:
    """Return SQL that builds the alert table from clean bars."""
    return f"""
    SELECT * EXCLUDE (rule, own_volume_ma, own_ratio) REPLACE (
        IF(rule = 1, volume_ma_20, own_volume_ma) AS volume_ma_20,
        IF(rule = 1, volume_ratio, own_ratio) AS volume_ratio)
    FROM ({_labelled_bars_sql(featured(clean_bars))}) WHERE rule IS NOT NULL"""


def alerts_from_raw_sql(complete_bars: str, order_by: str) -> str:
    """Return SQL that builds the alert table from complete raw bars.

    Deduplication keeps the first row for each bar according to ``order_by``.
    """
    return alerts(
        f"SELECT {BAR_COLUMNS_SQL}, is_clean FROM ({cap_volumes_sql(valid(complete_bars, order_by))})"
    )


LABELLED_BARS = _labelled_bars_sql(BUILD_FEATURES)
DETECT_ANOMALIES = alerts_from_raw_sql(COMPLETE_ROWS, "seq")
EARLIER_ALERTS = alerts_from_raw_sql(
    f"{COMPLETE_ROWS} AND loaded_at < {_EARLIER_RUN_AT}", "seq"
)

ANOMALY_SCORES = f"""
    SELECT ticker, timestamp, close, price_ma_20, price_std_20, z_score,
        own_volume_ma AS volume_ma_20, own_ratio AS volume_ratio, vwap_premium
    FROM ({LABELLED_BARS})"""

RULE_HITS = f"""
    WITH tests AS (
        SELECT ticker, timestamp, anomaly_type AS reported,
            unnest(['Price Spike', 'Volume Shock', 'VWAP Divergence']) AS tested,
            unnest([abs(z_score), own_ratio, abs(vwap_premium)]) AS score,
            unnest([3, 5, 2]) AS threshold
        FROM ({LABELLED_BARS}))
    SELECT ticker, timestamp, tested AS anomaly_type, score AS severity,
        (count(*) OVER (PARTITION BY ticker, timestamp))::INT AS rules_fired,
        tested = reported AS is_reported
    FROM tests WHERE score > threshold + 1e-9"""

PRICE_SPIKES = f"""
    SELECT ticker, timestamp, close, price_ma_20, price_std_20, z_score, abs(z_score) AS severity
    FROM ({_scored_bars_sql(BUILD_FEATURES)}) WHERE severity > 3 + 1e-9"""

VOLUME_SHOCKS = f"""
    SELECT ticker, timestamp, volume, own_volume_ma AS volume_ma_20, own_ratio AS severity
    FROM ({_scored_bars_sql(BUILD_FEATURES)}) WHERE severity > 5 + 1e-9"""

VWAP_DIVERGENCES = f"""
    SELECT ticker, timestamp, close, vwap, vwap_premium, abs(vwap_premium) AS severity
    FROM ({BUILD_FEATURES}) WHERE severity > 2 + 1e-9"""

RANK_ALERTS = f"""
    SELECT row_number() OVER (ORDER BY round(severity, 6) DESC, ticker, timestamp) AS severity_rank,
        ticker, timestamp, close, anomaly_type, severity, priority
    FROM ({DETECT_ANOMALIES})"""

ALERT_EPISODES = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER series AS n, count(*) OVER (PARTITION BY ticker) AS total
        FROM ({LABELLED_BARS}) {WINDOW_CLAUSE}),
    runs AS (
        SELECT *, n - row_number() OVER series AS run FROM numbered WHERE rule > 0 {WINDOW_CLAUSE})
    SELECT ticker, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS bars,
        count(*) FILTER (rule = 1) AS price_spikes,
        count(*) FILTER (rule = 2) AS volume_shocks,
        count(*) FILTER (rule = 3) AS vwap_divergences,
        arg_min(priority, rule) AS top_priority, bool_or(n = total) AS ongoing
    FROM runs GROUP BY ticker, run"""

ALERT_RESTATEMENTS = f"""
    SELECT ticker, timestamp,
        CASE WHEN later.anomaly_type IS NULL THEN 'withdrawn'
             WHEN earlier.anomaly_type IS NULL THEN 'added' ELSE 'retyped' END AS change_kind,
        earlier.anomaly_type AS old_type, earlier.severity AS old_severity,
        later.anomaly_type AS new_type, later.severity AS new_severity
    FROM ({EARLIER_ALERTS}) AS earlier
    FULL JOIN ({DETECT_ANOMALIES}) AS later USING (ticker, timestamp)
    WHERE timestamp < {_EARLIER_RUN_AT} AND old_type IS DISTINCT FROM new_type"""

ALERT_FORWARD_RETURNS = f"""
    WITH ahead AS (
        SELECT *, [lead(close, 1) OVER series, lead(close, 5) OVER series,
                   lead(close, 20) OVER series] AS closes
        FROM ({LABELLED_BARS}) {WINDOW_CLAUSE}),
    outcomes AS (
        SELECT coalesce(anomaly_type, 'No Alert') AS anomaly_type,
            CASE WHEN daily_return > 0 THEN 'up' WHEN daily_return < 0 THEN 'down' ELSE 'flat' END
                AS direction,
            unnest([1, 5, 20]) AS horizon, 100 * (unnest(closes) / close - 1) AS gain
        FROM ahead)
    SELECT anomaly_type, direction, horizon, count(*) AS bars,
        count(*) FILTER (gain > 0) AS rising_bars,
        avg(gain) AS mean_return_pct, stddev_samp(gain) AS std_return_pct
    FROM outcomes WHERE gain IS NOT NULL GROUP BY ALL"""

SPLIT_ADJUSTED_SPIKES = f"""
    SELECT ticker, timestamp, spike.close, spike.adj_close, spike.z_score,
        adjusted.z_score AS adj_z_score, coalesce(abs(adj_z_score) > 3 + 1e-9, false) AS confirmed
    FROM ({LABELLED_BARS}) AS spike
    JOIN ({_scored_bars_sql(f"SELECT * REPLACE (adj_close AS close) FROM ({BUILD_FEATURES})")}) AS adjusted
        USING (ticker, timestamp)
    WHERE spike.rule = 1"""

HIDDEN_VOLUME_SHOCKS = f"""
    SELECT ticker, timestamp, raw.volume::DOUBLE AS raw_volume, raw.own_ratio AS raw_ratio,
        seen.volume, seen.own_ratio AS volume_ratio
    FROM ({_scored_bars_sql(featured(VALID_BARS))}) AS raw
    JOIN ({LABELLED_BARS}) AS seen USING (ticker, timestamp)
    WHERE raw.own_ratio > 5 + 1e-9 AND coalesce(seen.own_ratio <= 5 + 1e-9, true)"""

_RULE_UNDER_PROFILE = _first_matching_rule_sql(
    "coalesce(price_zscore_threshold, 3)",
    "coalesce(volume_ratio_threshold, 5)",
    "coalesce(vwap_divergence_threshold, 2)",
)

THRESHOLD_SWEEP = f"""
    WITH scores AS MATERIALIZED ({_scored_bars_sql(BUILD_FEATURES)}),
    tried AS (
        SELECT profile_id, ticker, {_RULE_UNDER_PROFILE} AS rule
        FROM alert_profiles LEFT JOIN scores ON {_RULE_UNDER_PROFILE} IS NOT NULL)
    SELECT profile_id,
        count(*) FILTER (rule = 1) AS price_spikes,
        count(*) FILTER (rule = 2) AS volume_shocks,
        count(*) FILTER (rule = 3) AS vwap_divergences,
        count(rule) AS alerts, count(DISTINCT ticker) AS alerted_tickers
    FROM tried GROUP BY profile_id"""

WATCHLIST_ALERTS = f"""
    WITH members AS (SELECT DISTINCT watchlist_id, unnest(symbols) AS symbol FROM watchlists),
    tried AS (
        SELECT watchlist_id, symbol, ticker, timestamp, {_RULE_UNDER_PROFILE} AS rule
        FROM watchlists
        LEFT JOIN alert_profiles USING (profile_id)
        LEFT JOIN members USING (watchlist_id)
        LEFT JOIN ({_scored_bars_sql(BUILD_FEATURES)}) ON symbol = ticker)
    SELECT watchlist_id, count(DISTINCT symbol) AS symbol_count,
        count(DISTINCT ticker) AS covered_symbols,
        count(*) FILTER (rule = 1) AS high_alerts,
        count(*) FILTER (rule = 2) AS medium_alerts,
        count(*) FILTER (rule = 3) AS low_alerts,
        max(timestamp) FILTER (rule > 0) AS last_alert_at
    FROM tried GROUP BY watchlist_id"""

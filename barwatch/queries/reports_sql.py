"""DuckDB SQL equivalents of the queries in :mod:`barwatch.queries.reports`."""

from barwatch.queries.alerts_sql import DETECT_ANOMALIES, LABELLED_BARS
from barwatch.queries.cleaning_sql import NOW
from barwatch.queries.indicators_sql import BUILD_FEATURES

_MEASURES = f"""
    SELECT unnest(['vwap_premium', 'return_pct']) AS measure,
        unnest([vwap_premium, 100 * daily_return]) AS value
    FROM ({BUILD_FEATURES})"""

ANOMALY_DASHBOARD = f"""
    WITH bars AS ({LABELLED_BARS}),
    ranked AS (
        SELECT (row_number() OVER (ORDER BY count(*) DESC, ticker))::INT AS ticker_rank,
            ticker, count(*) AS ticker_rows
        FROM bars GROUP BY ticker)
    SELECT ticker_rank, ticker, ticker_rows, timestamp, close,
        anomaly_type IS NOT NULL AS is_alert, anomaly_type
    FROM ranked JOIN bars USING (ticker) WHERE ticker_rank <= 3"""

PERFORMANCE_REPORT = f"""
    SELECT row_number() OVER (ORDER BY round(avg(volatility_20d), 9), ticker) AS volatility_rank,
        ticker, count(*) AS bars, avg(volatility_20d) AS mean_volatility
    FROM ({BUILD_FEATURES}) GROUP BY ticker"""

ALERTS_BY_TYPE = f"""
    SELECT (row_number() OVER (ORDER BY count(*) DESC, anomaly_type))::INT AS type_rank,
        anomaly_type, count(*) AS alerts, 100 * count(*) / sum(count(*)) OVER () AS share_pct
    FROM ({DETECT_ANOMALIES}) GROUP BY anomaly_type"""

ALERTS_BY_PRIORITY = f"""
    SELECT count(*) AS total_alerts,
        count(*) FILTER (priority = 'HIGH') AS high_alerts,
        count(*) FILTER (priority = 'MEDIUM') AS medium_alerts,
        count(*) FILTER (priority = 'LOW') AS low_alerts
    FROM ({DETECT_ANOMALIES})"""

RETURN_STATS = f"""
    SELECT count(*) AS bars, avg(100 * daily_return) AS mean_return_pct,
        stddev_samp(100 * daily_return) AS std_return_pct
    FROM ({BUILD_FEATURES})"""

FEATURE_HISTOGRAMS = f"""
    WITH measured AS ({_MEASURES}),
    ranges AS (
        SELECT measure, IF(min(value) = max(value), 0.5, 0) AS margin,
            min(value) - margin AS lowest, max(value) + margin AS highest
        FROM measured GROUP BY measure),
    bins AS (
        SELECT measure, bin_no::INT AS bin_no, (highest - lowest) / 50 AS width,
            lowest + (bin_no - 1) * width AS bin_low,
            IF(bin_no = 50, highest, lowest + bin_no * width) AS bin_high
        FROM (SELECT *, unnest(generate_series(1, 50)) AS bin_no FROM ranges))
    SELECT bins.measure, bin_no, bin_low, bin_high, count(value) AS bars
    FROM bins LEFT JOIN measured ON measured.measure = bins.measure
        AND value >= bin_low AND value < IF(bin_no = 50, 'inf'::DOUBLE, bin_high)
    GROUP BY ALL"""

DENSITY_CURVES = f"""
    WITH measured AS ({_MEASURES}),
    shapes AS (
        SELECT measure, min(value) AS lowest, max(value) - min(value) AS span, count(*) AS n,
            stddev_samp(value) * count(*) ** -0.2 AS h
        FROM measured GROUP BY measure HAVING span > 0),
    points AS (
        SELECT *, lowest + (point_no - 1) * span / 199 AS x
        FROM (SELECT *, unnest(generate_series(1, 200))::INT AS point_no FROM shapes)),
    estimates AS (
        SELECT measure, point_no, x, n, span,
            sum(exp(-(((x - value) / h) ** 2) / 2) / (n * h * sqrt(2 * pi()))) AS estimate
        FROM points JOIN measured USING (measure) GROUP BY ALL)
    SELECT measure, point_no, x, IF(estimate < 1e-12, 0, estimate) AS density,
        density * n * span / 50 AS scaled_count
    FROM estimates"""

RETURN_SEASONALITY = f"""
    SELECT CASE WHEN grouping(day_of_week, month) = 0 THEN 'weekday_month'
                WHEN grouping(day_of_week) = 0 THEN 'weekday'
                WHEN grouping(month) = 0 THEN 'month' ELSE 'all' END AS grain,
        day_of_week, month, count(*) AS bars, avg(100 * daily_return) AS mean_return_pct,
        stddev_samp(100 * daily_return) AS std_return_pct,
        avg(volume_ratio) AS mean_volume_ratio, count(anomaly_type) AS alerts
    FROM ({LABELLED_BARS}) GROUP BY CUBE (day_of_week, month) HAVING bars > 0"""

TICKER_SERIES = f"""
    SELECT ticker, timestamp,
        row_number() OVER (PARTITION BY ticker ORDER BY timestamp) AS point_no,
        count(*) OVER (PARTITION BY ticker) AS points, close AS value
    FROM ({BUILD_FEATURES})"""

LATEST_INDICATORS = f"""
    SELECT ticker, timestamp, close, daily_return, returns_20d, volatility_20d, vwap_premium,
        volume_ratio, price_position, ({NOW}::DATE - timestamp::DATE)::INT AS age_days,
        anomaly_type, max(timestamp) FILTER (rule = 1) OVER (PARTITION BY ticker) AS last_spike_at
    FROM ({LABELLED_BARS}) WHERE timestamp <= {NOW}
    QUALIFY timestamp = max(timestamp) OVER (PARTITION BY ticker)"""

"""DuckDB SQL equivalents of the queries in :mod:`barwatch.queries.loading`."""

from barwatch.queries.alerts_sql import DETECT_ANOMALIES, EARLIER_ALERTS
from barwatch.queries.cleaning_sql import BAR_COLUMNS_SQL, NOW
from barwatch.queries.indicators_sql import BUILD_FEATURES

LOAD_DAILY_TRADES = f"""
    SELECT * REPLACE (strftime(timestamp, '%Y-%m-%d %H:%M:%S') AS timestamp)
    FROM ({BUILD_FEATURES})"""

LOAD_WITH_FALLBACK = f"""
    WITH tables AS (
        SELECT 'daily_trades' AS table_name, [1, 1] AS held, count(*) AS bars, sum(close) AS closes
        FROM ({BUILD_FEATURES})
        UNION ALL
        SELECT 'anomaly_alerts', [1, 2], count(*), sum(close) FROM ({DETECT_ANOMALIES}))
    SELECT table_name, unnest([1, 2]) AS attempt, 'csv' AS sink,
        unnest(['no_connection', 'load_failed']) AS reason, bars AS rows_offered,
        unnest(held) * bars AS rows_stored, bars AS bars_stored, unnest(held) * closes AS close_sum
    FROM tables"""

APPEND_ALERT_HISTORY = f"""
    SELECT run_no, ticker, timestamp, close, anomaly_type, severity, priority
    FROM (
        SELECT 1 AS run_no, * FROM ({EARLIER_ALERTS})
        UNION ALL
        SELECT 2, * FROM ({DETECT_ANOMALIES}))"""

APPEND_NEW_ALERTS = f"""
    SELECT DISTINCT ON (ticker, timestamp) * FROM ({APPEND_ALERT_HISTORY}) ORDER BY run_no"""

EXPORT_RAW_BARS = f"""
    SELECT unnest(['csv', 'parquet']) AS file_format, seq, {BAR_COLUMNS_SQL}
    FROM raw_bars WHERE timestamp <= {NOW}"""

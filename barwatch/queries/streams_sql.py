"""DuckDB SQL equivalents of the queries in :mod:`barwatch.queries.streams`."""

from barwatch.queries.alerts_sql import alerts
from barwatch.queries.cleaning_sql import BAR_COLUMNS_SQL, VALID_BARS
from barwatch.queries.indicators_sql import BUILD_FEATURES, featured
from barwatch.queries.ingestion_sql import (
    INGEST_QUOTES,
    LATEST_FETCH_BARS,
    REQUESTS,
    TRIAGE_PAYLOADS,
)
from barwatch.queries.runs_sql import build_clean_ingested_sql


def _delivered(run_at: str, fetch_cutoff: str) -> str:
    """Build SQL that summarizes the featured bars and alerts loaded by one run, per ticker."""
    bars_sql = f"""FROM ({LATEST_FETCH_BARS}) SEMI JOIN ({REQUESTS}) USING (ticker, output_size)
        WHERE timestamp <= TIMESTAMP '{run_at}'"""
    return f"""(
    WITH quote_payloads AS (FROM main.quote_payloads WHERE fetched_at <= TIMESTAMP '{fetch_cutoff}'),
    run_bars AS MATERIALIZED ({build_clean_ingested_sql(bars_sql)})
    SELECT TIMESTAMP '{run_at}' AS run_at, ticker, count(*) AS trades, sum(f.close) AS close_sum,
        count(severity) AS alerts, sum(severity) AS severity
    FROM ({featured("FROM run_bars")}) f
    LEFT JOIN ({alerts("FROM run_bars")}) USING (ticker, timestamp) GROUP BY ticker)"""


SCHEDULED_REFRESH = alerts(build_clean_ingested_sql(INGEST_QUOTES))

SCHEDULED_DELIVERY = f"""
    WITH loads AS MATERIALIZED (
        {_delivered("2024-12-30", "2024-12-30")} UNION ALL {_delivered("2024-12-31", "2024-12-31")}
        UNION ALL {_delivered("2025-01-01", "infinity")}),
    runs AS (
        SELECT run_at, (SELECT max(l.run_at) FROM loads l WHERE l.run_at <= r.run_at AND alerts > 0)
            AS drawn_at
        FROM generate_series(TIMESTAMP '2024-12-30', '2025-01-01', INTERVAL 1 DAY) r(run_at)),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY run_at ORDER BY trades DESC, ticker) AS place
        FROM loads)
    SELECT r.run_at, ticker, sum(IF(l.run_at = r.run_at, trades, 0))::BIGINT AS trade_rows,
        sum(close_sum) FILTER (l.run_at = r.run_at) AS close_sum,
        sum(alerts)::BIGINT AS alert_rows, sum(severity) AS severity_sum,
        min(place::INTEGER) FILTER (l.run_at = drawn_at AND place <= 3) AS dashboard_rank
    FROM runs r JOIN ranked l ON l.run_at <= r.run_at
    GROUP BY r.run_at, ticker HAVING trade_rows + alert_rows > 0"""

STREAM_FEATURES = BUILD_FEATURES

STREAM_VALID_BARS = f"SELECT seq, {BAR_COLUMNS_SQL} FROM ({VALID_BARS})"

STREAM_VWAP = f"""
    WITH totals AS (
        SELECT ticker, count(*) AS bars, sum(volume)::DOUBLE AS total_volume,
            sum((high + low + close) / 3 * volume) / nullif(total_volume, 0) AS vwap,
            max(timestamp) AS last_timestamp, arg_max(close, timestamp) AS last_close,
            100 * (last_close - vwap) / nullif(vwap, 0) AS vwap_premium
        FROM ({VALID_BARS}) GROUP BY ticker)
    SELECT * REPLACE (IF(abs(vwap_premium) <= 1e-9, 0, vwap_premium) AS vwap_premium) FROM totals"""

STREAM_WEEKLY_BARS = f"""
    SELECT ticker, date_trunc('week', timestamp)::DATE AS week_start,
        arg_min(open, timestamp) AS open, max(high) AS high, min(low) AS low,
        arg_max(close, timestamp) AS close, sum(volume)::DOUBLE AS volume, count(*) AS bars
    FROM ({VALID_BARS}) GROUP BY ticker, week_start"""

_BARS_WITH_MAX_TIMESTAMP = f"""
    SELECT *, max(timestamp) OVER earlier AS newest_seen
    FROM ({VALID_BARS}) WHERE timestamp <= loaded_at
    WINDOW earlier AS (
        PARTITION BY ticker ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

STREAM_LATE_BARS = f"""
    SELECT seq, ticker, timestamp, loaded_at, newest_seen,
        epoch_us(newest_seen) - epoch_us(timestamp) AS behind_micros
    FROM ({_BARS_WITH_MAX_TIMESTAMP}) WHERE timestamp < newest_seen"""

STREAM_LIVE_ALERTS = f"""
    SELECT seq, ticker, timestamp, close, anomaly_type, severity, priority
    FROM ({alerts(f"FROM ({_BARS_WITH_MAX_TIMESTAMP}) WHERE coalesce(timestamp > newest_seen, true)")})"""

STREAM_FETCH_HEALTH = f"""
    SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS payloads,
        count(*) FILTER (status = 'accepted') AS accepted,
        count(*) FILTER (status = 'error') AS errors,
        count(*) FILTER (status = 'throttled') AS throttled,
        count(*) FILTER (status = 'unexpected') AS unexpected,
        count(*) FILTER (status = 'malformed') AS malformed,
        count(*) FILTER (status <> 'accepted') / count(*) AS failure_share
    FROM ({TRIAGE_PAYLOADS}) GROUP BY hour_start"""

STREAM_FAILURE_BURSTS = f"""
    WITH paused AS (
        SELECT *, fetched_at - lag(fetched_at) OVER in_order > INTERVAL 30 MINUTES AS after_pause
        FROM ({TRIAGE_PAYLOADS}) WHERE status <> 'accepted'
        WINDOW in_order AS (PARTITION BY ticker ORDER BY fetched_at)),
    numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY ticker ORDER BY fetched_at) AS n
        FROM paused)
    SELECT ticker, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
        count(*) AS failures, count(*) FILTER (status = 'throttled') AS throttled
    FROM numbered GROUP BY ticker, n"""

STREAM_FETCH_RECOVERY = f"""
    WITH outcomes AS MATERIALIZED ({TRIAGE_PAYLOADS})
    SELECT DISTINCT ON (failed.payload_id)
        failed.payload_id, failed.ticker, failed.output_size, failed.fetched_at, failed.status,
        retry.payload_id AS recovery_id,
        (epoch_us(retry.fetched_at) - epoch_us(failed.fetched_at)) / 1e6 AS wait_seconds
    FROM outcomes AS failed LEFT JOIN outcomes AS retry
        ON retry.ticker = failed.ticker AND retry.output_size = failed.output_size
        AND retry.status = 'accepted' AND retry.fetched_at > failed.fetched_at
        AND retry.fetched_at <= failed.fetched_at + INTERVAL 24 HOURS
    WHERE failed.status <> 'accepted' ORDER BY retry.fetched_at, retry.payload_id"""

"""DuckDB SQL equivalents of the queries in :mod:`barwatch.queries.runs`."""

from barwatch.queries.alerts_sql import DETECT_ANOMALIES, alerts
from barwatch.queries.cleaning_sql import (
    BAR_COLUMNS_SQL,
    CLEAN_BARS,
    CLEAN_CSV_FILES,
    cap_volumes_sql,
    valid,
)
from barwatch.queries.indicators_sql import BUILD_FEATURES
from barwatch.queries.ingestion_sql import INGEST_WITH_CACHE


def build_clean_ingested_sql(bars_sql: str) -> str:
    """Build SQL that cleans the ingested bars selected by ``bars_sql``."""
    complete_bars_sql = f"FROM ({bars_sql}) WHERE NOT isnan(open + high + low + close + adj_close + volume)"
    dedup_order = "fetched_at DESC, open, high, low, close, adj_close, volume"
    return f"SELECT {BAR_COLUMNS_SQL}, is_clean FROM ({cap_volumes_sql(valid(complete_bars_sql, dedup_order))})"


DAILY_RUN = alerts(build_clean_ingested_sql(INGEST_WITH_CACHE))

CSV_TO_ALERTS = alerts(f"FROM ({CLEAN_CSV_FILES}) WHERE high + low + close IS NOT NULL")

BACKFILL_RUN = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, count(*) AS row_count, {column_count} AS column_count,
        count(DISTINCT ticker) AS tickers, min(timestamp) AS first_timestamp,
        max(timestamp) AS last_timestamp, sum(volume)::DOUBLE AS volume_sum
    FROM ({stage_sql})"""
    for stage, column_count, stage_sql in (
        ("raw", 8, "FROM raw_bars"),
        ("clean", 9, CLEAN_BARS),
        ("featured", 27, BUILD_FEATURES),
        ("alerts", 33, DETECT_ANOMALIES),
    )
)

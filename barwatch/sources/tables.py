"""Readers for the Parquet landing tables, using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwatch import schemas
from barwatch.sources.files import exists, read_parquet

LANDED_TABLES = {
    "raw_bars": schemas.RAW_BARS,
    "quote_payloads": schemas.QUOTE_PAYLOADS,
    "bar_csv_lines": schemas.BAR_CSV_LINES,
    "snapshot_manifest": schemas.SNAPSHOT_MANIFEST,
    "snapshot_bars": schemas.SNAPSHOT_BARS,
    "watchlists": schemas.WATCHLISTS,
    "cache_clears": schemas.CACHE_CLEARS,
    "alert_profiles": schemas.ALERT_PROFILES,
}


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the named table exists in ``data_dir``."""
    return exists(spark, f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which can be a single file or a directory."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", LANDED_TABLES[name])

"""Default dates and shared input loaders for the queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barwatch.functions.times import timestamp_literal
from barwatch.operators.anomalies import (
    RULE_INPUT_COLUMNS,
    find_anomalies,
    label_bars,
    score_bars,
    score_clean_bars,
)
from barwatch.operators.cleaning import clean_series
from barwatch.operators.features import build_features
from barwatch.operators.ingest import get_watchlist_requests
from barwatch.operators.market import daily_bars
from barwatch.plans.series import Series
from barwatch.plans.staging import make_unique_path
from barwatch.sinks.snapshot_store import SnapshotStore
from barwatch.sources.tables import has_table, read_table

# Reference timestamp that the queries use as the current time.
AS_OF = datetime(2025, 1, 1)
# Load cutoff of the baseline run that alert histories and restatements are compared against.
EARLIER_RUN_AT = datetime(2024, 12, 1)
# Run timestamps of the scheduled deliveries.
DELIVERY_RUNS = (datetime(2024, 12, 30), datetime(2024, 12, 31), AS_OF)
# Payloads fetched before this cutoff form the initial bar history; later ones are merged in.
FIRST_HISTORY_LOAD = datetime(2024, 12, 30)
# Models are trained on data available before this cutoff and evaluated on the rest.
TRAINING_CUTOFF = datetime(2024, 7, 1)


def target(spark: SparkSession, out_dir: str | None) -> str:
    """Return the query's output directory, generating a unique path if none is given."""
    return out_dir or make_unique_path(spark, "output")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote service requests derived from the watchlists."""
    return get_watchlist_requests(read_table(spark, data_dir, "watchlists"))


def read_snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the landed snapshot manifest and its bars."""
    manifest = read_table(spark, data_dir, "snapshot_manifest")
    return manifest, read_table(spark, data_dir, "snapshot_bars")


def init_snapshot_store(
    spark: SparkSession, data_dir: str, out_dir: str
) -> SnapshotStore:
    """Initialize the job's store in ``out_dir``, seeded with a copy of any landed snapshots."""
    store = SnapshotStore(spark, f"{out_dir}/snapshots")
    if has_table(spark, data_dir, "snapshot_manifest"):
        store.seed(*read_snapshots(spark, data_dir))
    return store


def clean(spark: SparkSession, data_dir: str) -> Series:
    """Read and clean the raw bars."""
    return clean_series(read_table(spark, data_dir, "raw_bars"))


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clean bars aggregated to one row per ticker and date."""
    return daily_bars(clean(spark, data_dir))


def featured(spark: SparkSession, data_dir: str) -> Series:
    """Load clean bars with their indicators, keeping rows where all indicators are defined."""
    return build_features(clean(spark, data_dir))


def load_scored_bars(spark: SparkSession, data_dir: str, *columns: str) -> Series:
    """Load featured bars, select the rule inputs and ``columns``, and add anomaly scores."""
    return score_bars(featured(spark, data_dir).keep(*RULE_INPUT_COLUMNS, *columns))


def load_labelled_bars(spark: SparkSession, data_dir: str, *columns: str) -> Series:
    """Load scored bars with alert labels, which are null where no rule fires."""
    return load_scored_bars(spark, data_dir, *columns).map(label_bars)


def load_labelled_clean_bars(
    spark: SparkSession, data_dir: str, *columns: str
) -> Series:
    """Load all clean bars, even those lacking features, with ``columns`` and any alert labels."""
    return score_clean_bars(clean(spark, data_dir), "close", *columns).map(label_bars)


def load_alerting_bars(spark: SparkSession, data_dir: str) -> Series:
    """Load the scored bars that trigger an alert rule."""
    return load_labelled_bars(spark, data_dir).where("anomaly_type IS NOT NULL")


def compute_run_alerts(
    spark: SparkSession, data_dir: str, run_at: datetime | None = None
) -> DataFrame:
    """Compute the full alert table from rows loaded before ``run_at`` (all rows by default)."""
    raw_bars = read_table(spark, data_dir, "raw_bars")
    if run_at is not None:
        raw_bars = raw_bars.where(f"loaded_at < {timestamp_literal(run_at)}")
    return find_anomalies(build_features(clean_series(raw_bars))).to_frame()

"""Queries that clean bars and audit the rows removed or repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwatch.jobs import csv_deliveries
from barwatch.jobs.processing import store_clean_bars
from barwatch.operators import quality, volume_caps
from barwatch.operators.cleaning import valid_bars
from barwatch.queries import inputs
from barwatch.sinks.files import write_parquet
from barwatch.sources.tables import read_table


def clean_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the raw feed, write it as CSV and return it."""
    return store_clean_bars(
        inputs.clean(spark, data_dir).to_frame(), inputs.target(spark, out_dir)
    )


def clean_csv_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean all CSV files as one dataset, regardless of their column order."""
    lines_df = read_table(spark, data_dir, "bar_csv_lines")
    return csv_deliveries.clean_deliveries(lines_df, inputs.target(spark, out_dir))


def clean_csv_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_rows: int = csv_deliveries.BATCH_ROWS,
) -> DataFrame:
    """Clean each batch of each CSV file independently."""
    lines_df = read_table(spark, data_dir, "bar_csv_lines")
    return csv_deliveries.clean_delivery_batches(
        lines_df, inputs.target(spark, out_dir), batch_rows
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed or repaired by each cleaning step."""
    return quality.audit_cleaning(read_table(spark, data_dir, "raw_bars"))


def quarantine_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return every raw row rejected by cleaning, with its rejection reason."""
    quarantined_df = quality.get_quarantined_bars(
        read_table(spark, data_dir, "raw_bars")
    )
    return write_parquet(
        quarantined_df, f"{inputs.target(spark, out_dir)}/quarantine.parquet"
    )


def repaired_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and cleaned values for bars with a swapped high and low or a capped volume."""
    return quality.get_repaired_bars(read_table(spark, data_dir, "raw_bars"))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate bars with conflicting values."""
    return quality.duplicate_conflicts(read_table(spark, data_dir, "raw_bars"))


def settled_volume_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's volume cap by iterating three-sigma clipping until it converges."""
    return volume_caps.compute_converged_volume_caps(
        valid_bars(read_table(spark, data_dir, "raw_bars"))
    )

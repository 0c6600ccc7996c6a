"""Jobs that clean and score bars delivered as CSV files.

The input is a DataFrame of text lines; see :func:`barwatch.sources.csv_lines.read_text_lines`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from barwatch.functions.columns import named
from barwatch.functions.windows import ROW_NUMBER
from barwatch.jobs.processing import store_alerts, store_clean_bars
from barwatch.operators import cleaning
from barwatch.operators.anomalies import DEFAULT_THRESHOLDS, Thresholds, find_anomalies
from barwatch.operators.features import build_features
from barwatch.plans.series import Series
from barwatch.plans.staging import stage
from barwatch.schemas import CLEAN_BARS, PRICE_COLUMNS
from barwatch.sinks.files import write_parquet
from barwatch.sources.csv_lines import parse_csv_lines, read_bars_csv

log = logging.getLogger(__name__)

BATCH_ROWS = 100_000

_BATCH_KEY = ("file_id", "batch_no")
# In a complete line, a price is null only if its file lacks the column.
_NULLABLE_COLUMNS = (*PRICE_COLUMNS, "unread_line")


def clean_all_records(records: DataFrame) -> Series:
    """Clean all parsed records as one dataset, deduplicating bars by earliest delivery.

    A price column missing from a file stays null and does not cause its bars to be dropped.
    """
    return cleaning.clean_series(
        records.where("complete"), ["file_id", "line_no"], _NULLABLE_COLUMNS
    )


def clean_in_batches(records: DataFrame, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Clean each file in independent batches of ``batch_rows`` successfully parsed lines."""
    batched = (
        Series.of(records.where("status = 'ok'"), key=["file_id"], order=["line_no"])
        .with_windows(
            {"position": ROW_NUMBER}, {"batch_no": f"(position - 1) DIV {batch_rows}"}
        )
        .where("complete")
    )
    bars = Series.of_bounded(batched.to_frame(), [*_BATCH_KEY, "ticker"], ["timestamp"])
    cleaned_bars = cleaning.clean_bars(bars, ["line_no"], _NULLABLE_COLUMNS)
    return cleaned_bars.to_frame().select(*_BATCH_KEY, "line_no", *CLEAN_BARS.names)


def clean_csv(
    spark: SparkSession, path: str, batch_rows: int | None = None
) -> DataFrame:
    """Read and clean bars from the CSV files at ``path``, as one dataset or in batches."""
    records = stage(read_bars_csv(spark, path))
    if batch_rows is None:
        return clean_all_records(records).to_frame()
    return clean_in_batches(records, batch_rows)


def _parse_and_quarantine(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse CSV lines and quarantine invalid ones with their raw text and rejection reason."""
    records = stage(parse_csv_lines(lines))
    invalid_lines = records.where("status <> 'ok'").select(
        "file_id", "line_no", "status", "unread_line"
    )
    write_parquet(invalid_lines, f"{out_dir}/unusable_lines.parquet")
    return records


def clean_deliveries(lines: DataFrame, out_dir: str) -> DataFrame:
    """Clean all files as one dataset, then write and return the cleaned bars."""
    return store_clean_bars(
        clean_all_records(_parse_and_quarantine(lines, out_dir)).to_frame(), out_dir
    )


def clean_delivery_batches(
    lines: DataFrame, out_dir: str, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Clean each batch independently so later deliveries never change earlier output.

    Writes and returns the cleaned bars. Also writes the per-batch and total row counts.
    """
    cleaned_bars = clean_in_batches(_parse_and_quarantine(lines, out_dir), batch_rows)
    cleaned_bars = write_parquet(cleaned_bars, f"{out_dir}/clean_batches.parquet")
    counts = cleaned_bars.groupingSets([list(_BATCH_KEY), []], *_BATCH_KEY).agg(
        *named(clean_rows="count(*)")
    )
    write_parquet(counts, f"{out_dir}/batch_counts.parquet")
    log.info(
        "cleaned %d bars; batch_counts.parquet has the count of each batch",
        cleaned_bars.count(),
    )
    return cleaned_bars


def score_deliveries(
    lines: DataFrame, out_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Clean and score CSV bars and write alerts. Bars missing a high, low or close are dropped."""
    records = _parse_and_quarantine(lines, out_dir)
    valid_bars = clean_all_records(records).map(
        lambda df: df.dropna(subset=["high", "low", "close"])
    )
    featured = build_features(valid_bars)
    alerts = store_alerts(
        stage(find_anomalies(featured, thresholds).to_frame()), out_dir
    )
    log.info(
        "read %d rows, built %d featured columns and found %d alerts",
        records.count(),
        len(featured.columns),
        alerts.count(),
    )
    return alerts

"""CSV and Parquet writers. Every output is a directory with one file per task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from barwatch import settings
from barwatch.plans.concurrency import side_by_side
from barwatch.plans.ranking import sort_balanced
from barwatch.plans.shuffles import reuse_shuffle
from barwatch.plans.staging import row_count
from barwatch.sources.files import CSV_DIALECT, read_csv, read_parquet

# Numeric data has little repetition, so higher compression levels gain little.
_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(
    df: DataFrame, path: str, mode: str = "overwrite", rows: int = 0
) -> DataFrame:
    """Write CSV with a header and return a DataFrame that reads the output directory.

    Args:
        rows: the row count of ``df``, if known. Output is gzipped when this exceeds
            ``spark.barwatch.plainCsvRows``.
    """
    compression = (
        _FAST_GZIP if rows > settings.get_plain_csv_rows(df.sparkSession) else {}
    )
    df.write.mode(mode).options(**CSV_DIALECT, **compression).csv(path)
    return read_csv(df.sparkSession, path, df.schema)


def write_parquet(
    df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None
) -> DataFrame:
    """Write Parquet and return a DataFrame that reads the output directory."""
    df.write.mode(mode).parquet(path, compression=compression)
    return read_parquet(df.sparkSession, path, df.schema)


def publish(
    df: DataFrame,
    base_path: str,
    order_by: Sequence[str | Column] = (),
    post_transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Overwrite ``<base_path>.parquet`` and ``<base_path>.csv`` and return the Parquet table.

    An empty DataFrame still overwrites earlier output and keeps its columns. With ``order_by``,
    both outputs are globally sorted when their files are read in name order. Sorting scans ``df``
    several times, so it must then be a stored or staged table.

    Args:
        post_transform: a row-wise transform applied after sorting, for columns that need not be
            carried through the sort.
    """
    output_df = reuse_shuffle(sort_balanced(df, order_by)) if order_by else df
    output_df = post_transform(output_df) if post_transform else output_df
    if not order_by:
        parquet_df = write_parquet(
            output_df, f"{base_path}.parquet", compression="zstd"
        )
        write_csv(parquet_df, f"{base_path}.csv", rows=parquet_df.count())
        return parquet_df
    parquet_df, _ = side_by_side(
        df.sparkSession,
        lambda: write_parquet(output_df, f"{base_path}.parquet", compression="zstd"),
        lambda: write_csv(output_df, f"{base_path}.csv", rows=row_count(df)),
    )
    return parquet_df

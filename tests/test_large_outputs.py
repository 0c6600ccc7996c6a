"""Tests that large outputs are compressed, sorted only once and written without data loss."""

from __future__ import annotations

import csv
import gzip
from pathlib import Path

import pyarrow.parquet as pq

from barwatch import build_features, clean_series, find_anomalies, settings
from barwatch.operators.anomalies import (
    drop_derived_alert_columns,
    restore_derived_alert_columns,
)
from barwatch.plans.staging import stage
from barwatch.sinks.files import publish
from tests.support import feed, random_walk, track_shuffled_rows


def read_gzipped_csv_rows(csv_dir: Path) -> list[dict]:
    contents = [
        gzip.decompress(file.read_bytes()).decode()
        for file in sorted(csv_dir.glob("part*gz"))
    ]
    return [row for text in contents for row in csv.DictReader(text.splitlines())]


def test_publish_writes_sorted_csv_and_parquet_with_single_shuffle(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure(settings.PLAIN_CSV_ROWS, 10)
    with track_shuffled_rows(spark) as shuffle_counts:
        publish(
            spark.range(500).selectExpr("id * 7 % 500 AS n"),
            f"{tmp_path}/numbers",
            ["n"],
        )
    assert shuffle_counts.count(500) == 1
    assert [
        int(row["n"]) for row in read_gzipped_csv_rows(tmp_path / "numbers.csv")
    ] == [*range(500)]
    files = sorted(tmp_path.glob("numbers.parquet/part-*"))
    assert [n for file in files for n in pq.read_table(file)["n"].to_pylist()] == [
        *range(500)
    ]


def test_dropping_and_restoring_derived_alert_columns_is_lossless(spark):
    raw_df = feed(spark, random_walk("A", 600, seed=1))
    alerts_df = stage(find_anomalies(build_features(clean_series(raw_df))).to_frame())
    restored_df = restore_derived_alert_columns(
        stage(drop_derived_alert_columns(alerts_df))
    )
    assert alerts_df.select("anomaly_type").distinct().count() == 3
    assert restored_df.dtypes == alerts_df.dtypes
    assert sorted(restored_df.collect()) == sorted(alerts_df.collect())

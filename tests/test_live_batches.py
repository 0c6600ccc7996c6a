"""Tests for scan counts and on-disk staging in live alert micro-batches."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from barwatch import schemas, settings
from barwatch.queries import streams_sql
from barwatch.streaming.live_alerts import LiveAlertsJob
from tests.support import (
    assert_same_rows,
    bar,
    run_duckdb_query,
    feed,
    make_df,
    with_feed_metadata,
    random_walk,
    track_rows_read,
    staged_columns,
    stop_after_write,
    write_landed_tables,
)


def test_batch_stages_only_new_bars_and_scoring_inputs(spark, tmp_path):
    bars_df = feed(spark, random_walk("A", 80, seed=1))
    job = LiveAlertsJob(spark, str(tmp_path))
    job.apply_batch(bars_df.where("seq < 40"), 0)
    with staged_columns() as columns_per_table:
        job.apply_batch(bars_df.where("seq >= 30"), 1)
    assert [len(columns) for columns in columns_per_table] == [10, 12]


def test_batch_counts_bars_only_once(spark, tmp_path):
    bars = random_walk("A", 200, seed=1)
    job = LiveAlertsJob(spark, str(tmp_path))
    with track_rows_read(spark) as read_counts:
        job.apply_batch(feed(spark, bars), 0)
    # One scan each for the count, the indicators, the scores, the two state tables and the keys.
    assert sum(read_counts) < 7 * len(bars)


def test_scores_edge_case_batches_without_batch_copy_and_recovers_from_crash(
    spark, tmp_path, configure
):
    configure(settings.SLICE_ROWS, 60)
    hot_key_bars = random_walk("it's HOT", 130, seed=9)
    regular_bars = random_walk("", 60, seed=1)
    incomplete_bars = [
        bar(0, ticker=None),
        bar(1, timestamp=None),
        bar(2, close=float("nan")),
    ]
    late_bar = hot_key_bars.pop(30)
    rows = with_feed_metadata(
        [
            *incomplete_bars,
            *regular_bars[:45],
            *hot_key_bars[:50],
            late_bar,
            *hot_key_bars,
            *regular_bars,
            *incomplete_bars,
        ]
    )
    job = LiveAlertsJob(spark, f"{tmp_path}/job")
    landing_dir = f"{tmp_path}/landing"

    def ingest_batch(batch: list[dict]) -> None:
        make_df(spark, batch, schemas.RAW_BARS).write.mode("append").parquet(
            landing_dir
        )
        job.start(job.read_landed(landing_dir)).awaitTermination()

    ingest_batch(rows[:3])
    ingest_batch(rows[3:98] * 2)
    # Crash after writing the alerts and both state tables, but before writing the keys.
    with stop_after_write(4), pytest.raises(StreamingQueryException):
        ingest_batch(rows[98:])
    ingest_batch([])
    assert not (tmp_path / "job/current_batch").exists()
    data_dir = write_landed_tables(tmp_path / "all", raw_bars=rows)
    assert not job.result().isEmpty()
    assert_same_rows(
        job.result(), run_duckdb_query(streams_sql.STREAM_LIVE_ALERTS, data_dir)
    )

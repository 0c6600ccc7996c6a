"""Test the staging, shuffles and file rewrites involved in recomputing a ticker's history."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from barwatch import schemas, settings
from barwatch.queries import alerts_sql, streams_sql
from barwatch.sinks.keyed_table import KeyedTable
from barwatch.streaming.restating import FeedFeaturesJob
from tests.support import (
    assert_same_rows,
    bar,
    run_duckdb_query,
    make_df,
    with_feed_metadata,
    random_walk,
    track_rows_read,
    track_shuffled_rows,
    staged_columns,
    stop_after_write,
    write_landed_tables,
)


def make_random_walks(num_tickers: int, num_bars: int) -> list[dict]:
    return [
        row
        for seed in range(num_tickers)
        for row in random_walk(f"T{seed}", num_bars, seed)
    ]


def assert_equals_batch_run(job: FeedFeaturesJob, rows: list[dict], directory) -> None:
    data_dir = write_landed_tables(directory, raw_bars=rows)
    assert_same_rows(
        job.result(), run_duckdb_query(streams_sql.STREAM_FEATURES, data_dir)
    )
    assert_same_rows(
        job.alerts.read(), run_duckdb_query(alerts_sql.DETECT_ANOMALIES, data_dir)
    )


def test_indicators_are_written_without_staging_or_extra_shuffle(
    spark, tmp_path, configure
):
    configure(settings.TASK_ROWS, 250)
    job = FeedFeaturesJob(spark, f"{tmp_path}/job")
    rows = with_feed_metadata(make_random_walks(40, 50))
    with track_shuffled_rows(spark) as shuffle_counts, staged_columns() as staged:
        job.apply_batch(make_df(spark, rows, schemas.RAW_BARS), 0)
    assert not any("vwap" in columns for columns in staged)
    for output_df in (job.featured.read(), job.alerts.read()):
        assert output_df.count() not in shuffle_counts
        assert 4 < len(output_df.inputFiles()) <= 8
    assert_equals_batch_run(job, rows, tmp_path / "all")


def test_feature_and_alert_tables_share_one_scan_of_bars(spark, tmp_path):
    job = FeedFeaturesJob(spark, f"{tmp_path}/job")
    rows = with_feed_metadata(make_random_walks(10, 50))
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with track_rows_read(spark) as read_counts, track_shuffled_rows(
        spark
    ) as shuffle_counts:
        job.apply_batch(make_df(spark, rows, schemas.RAW_BARS), 0)
    # Rows are read once each for counting, cleaning and writing to the state table.
    assert sum(read_counts) < 4 * len(rows)
    # Rows are shuffled once each for deduplication, cleaning and writing to the state table.
    assert sum(shuffle_counts) < 4 * len(rows)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before


def test_edge_case_batches_are_applied_without_copying_and_recover_from_failure(
    spark, tmp_path, configure
):
    configure(settings.SLICE_ROWS, 60)
    skewed_rows = random_walk("it's HOT", 100, seed=9)
    regular_rows = random_walk("", 45, seed=1)
    incomplete = [
        bar(0, ticker=None),
        bar(1, timestamp=None),
        bar(2, close=float("nan")),
    ]
    rows = with_feed_metadata(
        [*incomplete, *regular_rows, *skewed_rows[::2], *skewed_rows, *incomplete]
    )
    job = FeedFeaturesJob(spark, f"{tmp_path}/job")
    landing_dir = f"{tmp_path}/landing"

    def ingest_batch(batch: list[dict]) -> None:
        make_df(spark, batch, schemas.RAW_BARS).write.mode("append").parquet(
            landing_dir
        )
        job.start(job.read_landed(landing_dir)).awaitTermination()

    ingest_batch(rows[:3])
    ingest_batch(rows[3:98] * 2)
    # Fail after both output tables are written but before the bars are saved to the state table.
    with stop_after_write(3), pytest.raises(StreamingQueryException):
        ingest_batch(rows[98:])
    ingest_batch([])
    assert not (tmp_path / "job/current_batch").exists()
    assert_equals_batch_run(job, rows, tmp_path / "all")


def test_large_batch_preserves_state_files_and_keeps_earliest_duplicates(
    spark, tmp_path, configure
):
    configure(settings.BROADCAST_ROWS, 10)
    configure(settings.SLICE_ROWS, 100)
    bars = make_random_walks(3, 45) + random_walk("HOT", 120, seed=9)
    corrections = [row | {"volume": 7} for row in bars[::10]]
    rows = with_feed_metadata(corrections + bars)
    earliest_rows = rows[: len(corrections)]
    head_rows = rows[len(corrections) : -30]
    tail_rows = rows[-30:]
    job = FeedFeaturesJob(spark, f"{tmp_path}/job")
    state_files = []
    for batch_id, batch in enumerate(
        [head_rows, earliest_rows * 2, head_rows + tail_rows, earliest_rows]
    ):
        job.apply_batch(make_df(spark, batch, schemas.RAW_BARS), batch_id)
        state_files.append(set(tmp_path.glob("job/first_copies/*/part-*")))
    assert state_files[0] < state_files[1] < state_files[2] == state_files[3]
    assert_equals_batch_run(job, rows, tmp_path / "all")


@pytest.mark.parametrize(
    "buckets", [3, 4], ids=["other buckets", "the table's buckets"]
)
def test_prepartitioned_rows_are_shuffled_only_if_bucket_count_differs(
    spark, tmp_path, buckets
):
    table = KeyedTable(spark, str(tmp_path), schemas.schema(id=schemas.LONG), ["id"])
    table.replace(spark.range(20), buckets=4)
    with track_shuffled_rows(spark) as shuffle_counts:
        table.replace(
            spark.range(500).selectExpr("id % 20 AS id"), spark.range(20), buckets
        )
    assert (500 in shuffle_counts) == (buckets == 3)
    assert (table.bucket_count(), table.read().count()) == (4, 500)

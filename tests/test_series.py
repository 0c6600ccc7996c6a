"""Test that slicing preserves the results of long series and the efficient plan of short ones."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from barwatch import Series, build_features, clean_series, find_anomalies, settings
from barwatch.functions.windows import (
    ROW_NUMBER,
    RunningAggregate,
    lag,
    lead,
    rolling,
    forward_rolling,
)
from barwatch.operators.cleaning import first_copies
from barwatch.sources.tables import read_table
from tests.support import assert_same_rows, bar, feed, physical_plan, random_walk

TIME_WINDOW_PREFIX = "OVER (PARTITION BY key ORDER BY time"


@pytest.fixture
def points(spark):
    """Return two long series and many short ones, including some null values."""
    return spark.range(400).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'a' WHEN id % 4 = 1 THEN 'b' ELSE string(id % 60) END AS key",
        "id AS time",
        "IF(id % 17 = 0, NULL, id * 7919 % 101) AS value",
    )


@pytest.mark.parametrize(
    "condition",
    ["true", "time % 23 < 2", "time < 30 OR time > 370", "false"],
    ids=["full slices", "thin slices", "empty slices", "no rows"],
)
def test_sliced_windows_match_plain_windows(points, configure, condition):
    configure(settings.SLICE_ROWS, 20)
    configure("spark.sql.shuffle.partitions", 15)
    series = Series.of(points, key=["key"], order=["time"])
    assert series.slices == 15

    result = (
        series.with_totals(total="sum(value)")
        .where(condition)
        .with_windows(
            {
                "position": ROW_NUMBER,
                "so_far": RunningAggregate("sum", "value"),
                "lowest": RunningAggregate("min", "value"),
                "highest": RunningAggregate("max", "value"),
                "before": lag("value", 7),
                "after": lead("value", 4),
                "ahead": forward_rolling("max", "time", 3),
            },
            {"stacked": rolling("sum", "coalesce(before, 0)", 5)},
        )
    )

    expected_df = (
        points.selectExpr("*", "sum(value) OVER (PARTITION BY key) AS total")
        .where(condition)
        .selectExpr(
            "*",
            f"count(*) {TIME_WINDOW_PREFIX}) AS position",
            f"sum(value) {TIME_WINDOW_PREFIX}) AS so_far",
            f"min(value) {TIME_WINDOW_PREFIX}) AS lowest",
            f"max(value) {TIME_WINDOW_PREFIX}) AS highest",
            f"lag(value, 7) {TIME_WINDOW_PREFIX}) AS before",
            f"lead(value, 4) {TIME_WINDOW_PREFIX}) AS after",
            f"lead(time, 3) {TIME_WINDOW_PREFIX}) AS ahead",
        )
        .selectExpr(
            "*",
            f"IF(position < 5, NULL, sum(coalesce(before, 0)) {TIME_WINDOW_PREFIX} ROWS 4 PRECEDING)) stacked",
        )
    )
    assert_same_rows(result.to_frame(), expected_df)


def test_running_aggregates_are_rejected_after_first_layer(points):
    series = Series.of(points, key=["key"], order=["time"])
    with pytest.raises(ValueError, match="first layer"):
        series.with_windows(
            {"before": lag("value")}, {"so_far": RunningAggregate("sum", "before")}
        )


def test_skewed_ticker_is_split_across_partitions(spark, configure):
    configure(settings.SLICE_ROWS, 200)
    configure("spark.sql.shuffle.partitions", 10)
    raw_df = feed(
        spark,
        random_walk("HOT", 2000, seed=1, step=0.001) + random_walk("B", 100, seed=2),
    )
    features_df = build_features(clean_series(raw_df)).to_frame()
    partition_sizes = [
        row["count"]
        for row in features_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2060
    assert max(partition_sizes) < 300


def test_duplicate_bars_are_partially_deduplicated_before_shuffle(spark, configure):
    configure(settings.SLICE_ROWS, 200)
    duplicates_df = feed(spark, [bar(0, price=100.0 + i % 7) for i in range(1000)])
    long_series_df = Series.of(duplicates_df).map(first_copies).long
    assert "row_number(), 1, Partial" in physical_plan(long_series_df)
    assert [row.close for row in long_series_df.collect()] == [100.0]


def test_short_series_use_one_shuffle_and_one_sort_from_raw_bars_to_alerts(
    spark, data_dir
):
    raw_df = read_table(spark, data_dir, "raw_bars")
    plan = physical_plan(
        find_anomalies(build_features(clean_series(raw_df))).to_frame()
    )
    assert plan.count("Exchange ") == 1
    assert plan.count("+- Sort ") == 1
    assert "Python" not in plan


def test_ticker_filter_on_alerts_is_pushed_down_to_scan(spark, data_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 2000)
    raw_df = read_table(spark, data_dir, "raw_bars")
    alerts_df = find_anomalies(build_features(clean_series(raw_df))).to_frame()
    assert "EqualTo(ticker,AAA)" in physical_plan(alerts_df.where("ticker = 'AAA'"))

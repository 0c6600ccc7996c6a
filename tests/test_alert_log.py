"""Tests for appending only alerts that are not already in the alert log."""

from __future__ import annotations

from barwatch.sinks.alert_log import append_alerts
from tests.support import assert_same_rows, bar, feed, track_shuffled_rows, values


def test_shuffles_only_keys_of_existing_alerts(spark, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    alerts_df = feed(spark, map(bar, range(500)))
    path = f"{tmp_path}/alerts"
    append_alerts(alerts_df.where("seq < 480"), path, skip_existing=True)
    with track_shuffled_rows(spark) as shuffle_counts:
        result_df = append_alerts(alerts_df, path, skip_existing=True)
    # The keys of both tables are shuffled, then the bitmap, the new keys and their full rows.
    assert sorted(count for count in shuffle_counts if count >= 20) == [
        20,
        20,
        20,
        480,
        500,
    ]
    assert_same_rows(result_df, alerts_df)


def test_skips_existing_bar_on_bitmap_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("barwatch.sinks.alert_log._WORD", "0L")
    monkeypatch.setattr("barwatch.sinks.alert_log._BIT", "1L")
    append_alerts(feed(spark, [bar(0, 1.0)]), f"{tmp_path}/alerts")
    rerun_df = feed(
        spark, [bar(0, 2.0), bar(1, 3.0), bar(1, 4.0), bar(0, 5.0, ticker=None)]
    )
    result_df = append_alerts(rerun_df, f"{tmp_path}/alerts", skip_existing=True)
    assert values(result_df, "close", by="close") == [1.0, 3.0, 4.0, 5.0]

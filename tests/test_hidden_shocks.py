"""Tests for detecting volume shocks hidden by volume capping."""

from __future__ import annotations

from barwatch.queries import alerts, alerts_sql
from tests.support import (
    assert_same_rows,
    bar,
    run_duckdb_query,
    with_feed_metadata,
    physical_plan,
    random_walk,
    write_landed_tables,
)


def test_compares_capped_and_uncapped_scores_without_self_join(
    spark, tmp_path, either_layout
):
    bars = [bar(i, volume=8000 if i in (70, 140) else 1000) for i in range(200)]
    data_dir = write_landed_tables(
        tmp_path, raw_bars=with_feed_metadata(bars + random_walk("B", 120, seed=3))
    )
    shocks_df = alerts.hidden_volume_shocks(spark, data_dir)
    joins = [line for line in physical_plan(shocks_df).splitlines() if "Join" in line]
    assert not any("timestamp" in line for line in joins)
    expected = run_duckdb_query(alerts_sql.HIDDEN_VOLUME_SHOCKS, data_dir)
    assert len(expected) >= 2
    assert_same_rows(shocks_df, expected)

"""Tests that task count, rather than task size, scales with the input without changing results."""

from __future__ import annotations

import pytest

from barwatch import settings
from barwatch.queries.catalogue import QUERIES
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    with_feed_metadata,
    physical_plan,
    random_walk,
    get_partition_sizes,
    write_landed_tables,
)
from tests.test_queries import get_reference_sql


@pytest.fixture
def checked(spark, tmp_path, configure):
    """Check a query against its reference SQL on 3,000 bars, each sent twice, at 300 rows per task."""
    configure(settings.TASK_ROWS, 300)
    tickers = [f"T{i}" for i in range(100)]
    bars = [
        row
        for seed, ticker in enumerate(tickers)
        for row in random_walk(ticker, 30, seed)
    ]
    symbol_lists = [
        tickers,
        [],
        None,
        *([*tickers[i : i + 3], "T0", None, "X"] for i in range(60)),
    ]
    data_dir = write_landed_tables(
        tmp_path,
        raw_bars=with_feed_metadata([*bars, *(row | {"volume": 1} for row in bars)]),
        watchlists=[
            {"watchlist_id": i, "symbols": symbols}
            for i, symbols in enumerate(symbol_lists)
        ],
    )

    def run_and_verify(query_name: str):
        result = QUERIES[query_name](spark, data_dir)
        assert_same_rows(
            result, run_duckdb_query(get_reference_sql(query_name), data_dir)
        )
        return result

    return run_and_verify


def test_portfolio_partitions_are_balanced_by_day_count(checked, monkeypatch):
    monkeypatch.setattr("barwatch.operators.portfolios._SYMBOLS_PER_PART", 7)
    assert max(get_partition_sizes(checked("watchlist_performance"))) <= 300


def test_duplicate_conflicts_partition_size_is_bounded(checked):
    assert max(get_partition_sizes(checked("duplicate_conflicts"))) <= 450


def test_daily_median_partition_count_scales_with_return_count(checked):
    plan = physical_plan(checked("market_breadth")).splitlines()
    assert any("hashpartitioning(bar_date" in line and ", 12)" in line for line in plan)


def test_daily_bars_partition_size_is_bounded(checked):
    assert max(get_partition_sizes(checked("daily_bars"))) <= 450

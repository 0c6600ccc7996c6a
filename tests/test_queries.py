"""Compare each SQL-expressible query with its reference SQL implementation."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from barwatch import settings
from barwatch.queries.catalogue import QUERIES
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_rows, run_duckdb_query, write_landed_tables


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


def assert_matches_sql(spark, name: str, data_dir: str) -> None:
    assert_same_rows(
        QUERIES[name](spark, data_dir),
        run_duckdb_query(get_reference_sql(name), data_dir),
    )


@pytest.fixture(scope="module")
def comparisons(
    request, spark, data_dir, tmp_path_factory
) -> dict[tuple[str, str], Future]:
    """Return a future per selected comparison. The jobs are small, so they run concurrently."""
    data_dirs = {
        "landed": data_dir,
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        "empty": write_landed_tables(tmp_path_factory.mktemp("empty")),
    }
    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (name, dataset): pool.submit(
                assert_matches_sql, spark, name, data_dirs[dataset]
            )
            for name, dataset in cases
        }


@pytest.mark.parametrize(
    "name",
    [
        "detect_anomalies",
        "alert_episodes",
        "alert_forward_returns",
        "clean_csv_batches",
        "market_breadth",
        "max_drawdown",
        "watchlist_alerts",
    ],
)
def test_query_matches_reference_sql_with_sliced_series_and_no_broadcasts(
    spark, data_dir, configure, name
):
    configure(settings.SLICE_ROWS, 530)
    configure(settings.BROADCAST_ROWS, 0)
    assert_matches_sql(spark, name, data_dir)

"""End-to-end tests for the CLI commands on small datasets."""

from __future__ import annotations

import logging

import pytest
from pyspark.errors import AnalysisException

from barwatch import schemas
from barwatch.cli import main
from barwatch.queries.catalogue import QUERIES
from tests.support import (
    NOW,
    bar,
    feed,
    make_df,
    make_payload,
    make_series_body,
    values,
    write_landed_tables,
)

PRICE_SPIKE_BARS = [bar(i, 110.0 if i == 39 else 100.0) for i in range(40)]
PAYLOADS = [
    make_payload(1, make_series_body(PRICE_SPIKE_BARS)),
    make_payload(2, '{"Note": "wait"}', ticker="FAILED"),
]


@pytest.fixture
def out(tmp_path) -> str:
    return f"{tmp_path}/out"


@pytest.fixture
def daily(tmp_path, out) -> list[str]:
    watchlists = [{"watchlist_id": 1, "symbols": ["AAA", "FAILED"]}]
    data_dir = write_landed_tables(
        tmp_path / "data", quote_payloads=PAYLOADS, watchlists=watchlists
    )
    return ["daily", "--data", data_dir, "--out", out, "--as-of", NOW.isoformat()]


def read_alert_types(spark, path: str) -> list[str]:
    return values(spark.read.parquet(path), "anomaly_type")


def test_failed_stage_propagates_error(spark, out, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        main(["daily", "--data", f"{tmp_path}/nowhere", "--out", out])


def test_refresh_once(spark, out, tmp_path):
    make_df(spark, PAYLOADS, schemas.QUOTE_PAYLOADS).write.parquet(
        f"{tmp_path}/landing"
    )
    main(
        [
            "refresh",
            "--input",
            f"{tmp_path}/landing",
            "--out",
            out,
            "--symbols",
            "AAA",
            "--once",
        ]
    )
    assert read_alert_types(spark, f"{out}/alerts") == ["Price Spike"]


def test_deliver_rerun_does_not_duplicate_alerts(spark, out, tmp_path):
    make_df(spark, PAYLOADS, schemas.QUOTE_PAYLOADS).write.parquet(
        f"{tmp_path}/landing"
    )
    deliver_args = [
        "deliver",
        "--input",
        f"{tmp_path}/landing",
        "--out",
        out,
        "--symbols",
        "AAA",
    ]
    for _ in range(2):
        main([*deliver_args, "--as-of", "2025-01-01", "--alerts", "raised"])
    alerts_df = spark.read.csv(f"{out}/fallback/raised.csv/*", header=True)
    assert values(alerts_df, "anomaly_type") == ["Price Spike"]


def test_backfill_and_stream_accept_threshold_options(spark, out, tmp_path):
    feed(spark, PRICE_SPIKE_BARS).write.parquet(f"{tmp_path}/feed")
    options = ["--input", f"{tmp_path}/feed", "--out", out, "--price-zscore", "9"]
    main(["backfill", *options])
    main(["stream", "live-alerts", "--once", *options])
    assert read_alert_types(spark, f"{out}/alerts.parquet") == ["VWAP Divergence"]
    assert read_alert_types(spark, f"{out}/live_alerts") == ["VWAP Divergence"]


def test_csv_command_writes_alerts(spark, out, tmp_path):
    lines = [
        ",".join(PRICE_SPIKE_BARS[0]),
        *(",".join(map(str, row.values())) for row in PRICE_SPIKE_BARS),
    ]
    (tmp_path / "bars.csv").write_text("\n".join(lines))
    main(["csv", "--input", f"{tmp_path}/bars.csv", "--out", out])
    assert read_alert_types(spark, f"{out}/alerts.parquet") == ["Price Spike"]


def test_lists_queries_and_writes_query_result(spark, data_dir, out, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    main(["query", "snapshot_stats", "--data", data_dir, "--out", out])
    stats_df = spark.read.parquet(f"{out}/results/snapshot_stats.parquet")
    assert stats_df.where("is_total").count() == 1

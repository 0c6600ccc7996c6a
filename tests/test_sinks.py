"""Tests for file sinks, SQL tables and tables that are updated in place."""

from __future__ import annotations

import csv
import math
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import desc

from barwatch import schemas, settings
from barwatch.operators import history, ingest
from barwatch.sinks.alert_log import append_alerts
from barwatch.sinks.bar_history import BarHistory
from barwatch.sinks.files import publish, write_csv
from barwatch.sinks.keyed_table import KeyedTable
from tests.support import (
    NOW,
    bar,
    day,
    feed,
    make_df,
    make_payload,
    make_series_body,
    values,
)

# Synthetic tickers used only for testing.
EDGE_CASE_TICKERS = [
    "",
    " ",
    " A ",
    'A,"B"',
    '"',
    '""',
    "A\\",
    "#A",
    "null",
    "ＡＢ😀",
    "x" * 300,
]
KEY_VALUE_SCHEMA = schemas.schema(key=schemas.LONG, value=schemas.LONG)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    tickers = [None, *EDGE_CASE_TICKERS, "A\nB", "A\r\nB", "A\r", "\tA", "\ufeffA"]
    prices = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
    ]
    timestamps = [
        None,
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1, 1, 1),
        datetime.max,
    ]
    bars = feed(
        spark,
        [bar(0, ticker=ticker) for ticker in tickers]
        + [bar(0, close=price, volume=2**63 - 1) for price in prices]
        + [bar(0, timestamp=timestamp, volume=None) for timestamp in timestamps],
    )
    read_back = write_csv(bars, str(tmp_path))
    assert repr(read_back.orderBy("seq").collect()) == repr(
        bars.orderBy("seq").collect()
    )


def read_csv_rows(directory: Path) -> list[dict]:
    files = sorted(directory.glob("part-*"))
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_publish_sorts_rows_and_overwrites_existing_output(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbers = spark.range(100)
    publish(numbers, f"{tmp_path}/numbers", [desc("id")])
    assert [int(row["id"]) for row in read_csv_rows(tmp_path / "numbers.csv")] == [
        *range(99, -1, -1)
    ]

    publish(numbers.where("id < 0"), f"{tmp_path}/numbers", [desc("id")])
    empty_df = spark.read.parquet(f"{tmp_path}/numbers.parquet")
    assert (empty_df.columns, empty_df.count()) == (["id"], 0)
    assert {file.read_text() for file in tmp_path.glob("numbers.csv/part-*")} == {
        "id\n"
    }


def test_publish_distributes_identical_rows_across_tasks(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    published_df = publish(
        spark.range(1000).selectExpr("id DIV 1000 AS n"), f"{tmp_path}/equal", ["n"]
    )
    assert published_df.count() == 1000
    assert len(published_df.inputFiles()) == 4


def test_append_alerts_skips_existing_only_when_requested(spark, tmp_path):
    path = f"{tmp_path}/alerts"
    append_alerts(feed(spark, [bar(0, 1.0)]), path, skip_existing=True)
    rerun_df = feed(spark, [bar(0, 2.0), bar(1, 3.0)])
    assert values(append_alerts(rerun_df, path, skip_existing=True), "close") == [
        1.0,
        3.0,
    ]
    assert values(append_alerts(rerun_df, path), "close", by="close") == [
        1.0,
        2.0,
        3.0,
        3.0,
    ]


def test_replacing_a_key_rewrites_only_its_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.replace(spark.range(80).selectExpr("id % 40 AS key", "id AS value"))
    files_before = set(tmp_path.glob("*/part-*"))
    table.replace(make_df(spark, [{"key": 7, "value": -1}], KEY_VALUE_SCHEMA))
    assert (
        len({file.parent for file in files_before ^ set(tmp_path.glob("*/part-*"))})
        == 1
    )
    assert table.read().count() == 79
    lookup_keys = spark.range(7, 9).selectExpr("id AS key")
    assert values(table.lookup(lookup_keys), "value", by="value") == [-1, 8, 48]


def test_skewed_key_is_written_by_multiple_tasks(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", 8)
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "id DIV 40000 AS key", "id AS value"
    )
    KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).replace(df)
    assert len(list(tmp_path.glob("*/part-*"))) == 8


def test_delete_empties_buckets_after_bucket_setting_changes(
    spark, tmp_path, configure
):
    df = spark.range(40).selectExpr("id AS key", "id AS value")
    KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).replace(df)
    configure(settings.TABLE_BUCKETS, 7)
    KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).delete(
        df.where("key > 0")
    )
    assert values(spark.read.parquet(str(tmp_path)), "key", by="key") == [0]


def test_bucket_is_recovered_after_interrupted_commit(spark, tmp_path):
    df = spark.range(40).selectExpr("int(id) AS key", "id AS value")
    KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).replace(df)
    staging_dir = tmp_path / ".spark-staging-killed"
    bucket_dir = next(tmp_path.glob("bucket_of_*"))
    staging_dir.mkdir()
    (staging_dir / "_SUCCESS").touch()
    bucket_dir.rename(staging_dir / bucket_dir.name)

    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    assert table.read().count() == 40
    table.delete(df)
    assert KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).read().isEmpty()


def test_bar_history_merge_is_order_independent_and_idempotent(spark, tmp_path):
    payloads = [
        make_payload(1, make_series_body([bar(0, 10.0), bar(1, 11.0)]), day(5)),
        make_payload(
            2,
            make_series_body([bar(1, 12.0), bar(2, 13.0), bar(0, close="N/A")]),
            day(6),
        ),
    ]
    table = BarHistory(spark, str(tmp_path))
    for payload in (payloads[1], payloads[0], payloads[0]):
        entries = ingest.parse_quotes(make_df(spark, [payload], schemas.QUOTE_PAYLOADS))
        table.merge(history.to_revisions(entries, NOW))
    assert values(table.read(), "close", "payload_id", "first_fetched_at") == [
        (10.0, 1, day(5)),
        (12.0, 2, day(5)),
        (13.0, 2, day(6)),
    ]


def test_merge_rewrites_only_affected_month_and_rerun_is_noop(spark, tmp_path):
    def merge_and_list_files(payload_id: int, days: list[int]) -> set[Path]:
        payload = make_payload(
            payload_id, make_series_body(map(bar, days)), day(100 + payload_id)
        )
        entries = ingest.parse_quotes(make_df(spark, [payload], schemas.QUOTE_PAYLOADS))
        BarHistory(spark, str(tmp_path)).merge(history.to_revisions(entries, NOW))
        return set(tmp_path.glob("*/part-*"))

    initial_files = merge_and_list_files(1, [0, 40, 70])
    revised_files = merge_and_list_files(2, [70])
    rerun_files = merge_and_list_files(2, [70])
    assert {file.parent.name for file in initial_files ^ revised_files} == {
        "bucket_of_month=202403"
    }
    assert rerun_files == revised_files


def test_bucket_count_scales_with_initial_write_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("barwatch.sinks.keyed_table.ROWS_PER_BUCKET", 10)
    df = spark.range(90).selectExpr("id AS key", "id AS value")
    KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).replace(df)
    assert len(list(tmp_path.glob("bucket_of_9=*"))) == 9

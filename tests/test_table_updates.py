"""Tests for the shuffle volume of keyed table upserts."""

from __future__ import annotations

from barwatch import schemas
from barwatch.sinks.keyed_table import KeyedTable
from tests.support import assert_same_rows, track_shuffled_rows

KEY_VALUE_SCHEMA = schemas.schema(key=schemas.LONG, value=schemas.LONG)


def test_upsert_does_not_shuffle_unchanged_rows_in_large_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("barwatch.sinks.keyed_table.SMALL_FILE_BYTES", 5000)
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.replace(spark.range(8000).selectExpr("id AS key", "id AS value"))
    with track_shuffled_rows(spark) as shuffled_row_counts:
        for start_key in (0, 40, 80):
            table.replace(
                spark.range(start_key, start_key + 40).selectExpr(
                    "id AS key", "-id AS value"
                )
            )
    assert max(shuffled_row_counts) == 120
    assert len(list(tmp_path.glob("*/part-*"))) == 8
    expected = spark.range(8000).selectExpr(
        "id AS key", "IF(id < 120, -id, id) AS value"
    )
    assert_same_rows(table.read(), expected)

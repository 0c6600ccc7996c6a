"""Tests for cleaning, type casting and data quality audits."""

from __future__ import annotations

import math
import statistics
from datetime import datetime

import numpy as np
import pytest

from barwatch.operators import casting, cleaning, ingest, quality
from barwatch.operators.cleaning import clean_bars
from barwatch.operators.volume_caps import compute_converged_volume_caps
from tests.support import NOW, bar, day, feed, make_df, values


def test_cleans_bars_with_string_dates_integer_prices_and_no_adj_close(spark):
    schema = "ticker string, timestamp string, open int, high int, low int, close int, volume int"
    rows = [
        ("AAA", "2024-01-01", 50, 55, 45, 52, 700),
        ("AAA", "2024-01-01 00:00:00", 50, 55, 45, 52, 700),
        ("AAA", "2024-01-02", 51, 46, 56, 53, 800),
        ("AAA", "2024-01-03", -1, -1, -2, -1, 900),
        ("AAA", "2024-01-04", 20000, 20500, 19500, 20100, 900),
        ("AAA", "2024-02-30", 50, 55, 45, 52, 700),
    ]
    clean_df = clean_bars(spark.createDataFrame(rows, schema))
    assert values(clean_df, *clean_df.columns) == [
        ("AAA", day(0), 50.0, 55.0, 45.0, 52.0, 700.0, True),
        ("AAA", day(1), 51.0, 56.0, 46.0, 53.0, 800.0, True),
    ]


def test_missing_required_column_raises(spark):
    with pytest.raises(ValueError, match="volume"):
        clean_bars(feed(spark, [bar(0)]).drop("volume"))


def test_drops_rows_with_null_or_nan(spark):
    invalid_fields = [
        {"open": math.nan},
        {"high": None},
        {"volume": None},
        {"ticker": None},
    ]
    bars = [
        bar(0),
        bar(9, timestamp=None),
        *(bar(i + 1, **fields) for i, fields in enumerate(invalid_fields)),
    ]
    assert values(clean_bars(feed(spark, bars)), "timestamp") == [day(0)]


@pytest.mark.parametrize(
    ("first_close", "kept"),
    [(101.0, [101.0]), (None, [100.0]), (-1.0, []), (math.inf, [])],
)
def test_deduplication_selects_first_complete_row(spark, first_close, kept):
    assert (
        values(clean_bars(feed(spark, [bar(0, close=first_close), bar(0)])), "close")
        == kept
    )


def test_tickers_are_compared_without_normalization(spark):
    tickers = ["", " AAA", "AAA", "aaa", "ＡＡＡ"]
    clean_df = clean_bars(feed(spark, [bar(0, ticker=ticker) for ticker in tickers]))
    assert values(clean_df, "ticker", by="ticker") == tickers


def test_price_bounds_are_inclusive_in_cleaning_and_exclusive_in_ingestion(spark):
    bars_df = feed(
        spark, [bar(0, low=0.0), bar(1, high=10_000.0), bar(2, high=10_000.001), bar(3)]
    )
    assert values(cleaning.filter_prices(bars_df), "timestamp") == [
        day(0),
        day(1),
        day(3),
    ]
    assert values(ingest.filter_prices_strict(bars_df), "timestamp") == [day(3)]


def test_rounding_matches_numpy_for_every_tenth_of_a_cent(spark):
    prices_df = spark.range(50_000).selectExpr("id", "id / 1000D AS close")
    rounded = (
        cleaning.round_prices(prices_df).toArrow().sort_by("id")["close"].to_numpy()
    )
    assert np.array_equal(rounded, (np.arange(50_000) / 1000).round(2))


@pytest.mark.parametrize(("quiet_bars", "largest"), [(10, 1194.987437), (9, 1200.0)])
def test_capping_single_outlier_requires_at_least_eleven_bars(
    spark, quiet_bars, largest
):
    bars = [*(bar(i, volume=100) for i in range(quiet_bars)), bar(20, volume=1200)]
    bars += [bar(i, ticker="BIG", volume=10**12) for i in range(15)]
    clean_df = clean_bars(feed(spark, bars)).where("ticker = 'AAA'")
    assert values(clean_df, "volume") == pytest.approx([100.0] * quiet_bars + [largest])


def test_cap_volume_preserves_nulls(spark):
    bars_df = feed(spark, [bar(0, volume=1), bar(1, volume=2), bar(2, volume=None)])
    assert values(cleaning.cap_volume(bars_df), "volume") == [1.0, 2.0, None]


def test_audit_and_quarantine_reconcile_with_input_rows(spark, either_layout):
    bars = [
        bar(0, open=None, close=math.nan),
        bar(0, low=-1.0),
        bar(1, high=98.999),
        bar(2),
    ]
    raw_df = feed(spark, bars + [bar(0)] * 40)
    assert quality.audit_cleaning(raw_df).first().asDict() == {
        "rows_in": 44,
        "missing_cells": 2,
        "incomplete_rows": 1,
        "duplicate_rows": 40,
        "bad_price_rows": 1,
        "inverted_rows": 1,
        "capped_rows": 0,
        "rows_out": 2,
        "rows_removed": 42,
    }
    quarantined = values(
        quality.get_quarantined_bars(raw_df), "reason", "first_seq", by="seq"
    )
    assert quarantined == [
        ("incomplete", None),
        ("bad_price", None),
        *[("duplicate", 1)] * 40,
    ]


def iterate_three_sigma(volumes: list[int]) -> tuple:
    """Compute reference volume cap statistics by iterative three-sigma clipping."""
    inliers, bounds = volumes, []
    while True:
        stddev = statistics.stdev(inliers) if len(inliers) > 1 else None
        bounds.append(
            None if stddev is None else statistics.fmean(inliers) + 3 * stddev
        )
        if not stddev or max(inliers) <= bounds[-1]:
            counts = (len(volumes), len(volumes) - len(inliers), len(bounds) - 1)
            return (*counts, bounds[0], bounds[-1], statistics.fmean(inliers))
        inliers = [volume for volume in inliers if volume <= bounds[-1]]


def test_converged_caps_match_iterative_sigma_clipping(spark, either_layout):
    heavy_tail = np.random.default_rng(3).lognormal(8, 3, 200).astype(int).tolist()
    volumes = {
        "constant": [5] * 20,
        "ladder": [1] * 30 + [2**power for power in range(1, 55)],
        "negative": [-(10**9), 0, 0, *range(30), 10**10, 10**10],
        "single": [7],
        "tail": heavy_tail,
    }
    rows = [
        {"ticker": ticker, "volume": v}
        for ticker, series in volumes.items()
        for v in series
    ]
    caps = compute_converged_volume_caps(
        make_df(spark, rows, "ticker string, volume bigint")
    ).collect()
    assert {row.ticker: row[1:] for row in caps} == {
        ticker: pytest.approx(iterate_three_sigma(series))
        for ticker, series in volumes.items()
    }


def test_parse_numbers_strips_all_but_digits_and_decimal_points(spark):
    cases = {
        "$1,234.50": 1234.5,
        "-5.25": 5.25,
        "1e3": 13.0,
        ".5": 0.5,
        "5.": 5.0,
        "(12.00)": 12.0,
    }
    cases |= dict.fromkeys(["1.2.3", "N/A", ".", "", "٣", "9" * 400, None])
    rows = [{"id": i, "text": text, "number": -2} for i, text in enumerate(cases)]
    input_df = make_df(spark, rows, "id int, text string, number int")
    parsed_df = casting.parse_numbers(input_df, ["text", "number"])
    assert values(parsed_df, "text", "number", by="id") == [
        (n, -2.0) for n in cases.values()
    ]


def test_cast_volume_truncates_to_integer(spark):
    rows = [
        {"id": i, "volume": v} for i, v in enumerate([12.9, -0.5, 1e18, 1e19, math.nan])
    ]
    result_df = casting.cast_volume(make_df(spark, rows, "id int, volume double"))
    assert values(result_df, "volume", by="id") == [12, 0, 10**18, None, None]


def test_timestamps_are_parsed_and_formatted_without_time_zone(spark):
    # This time falls in the daylight saving gap of the test session's time zone.
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 999999)
    rows = [
        {"timestamp": t}
        for t in (dst_gap_ts.isoformat(), "10.03.2024 02:30", "2024-03-10Z")
    ]
    input_df = make_df(spark, rows, "timestamp string")
    assert values(casting.parse_timestamps(input_df), "timestamp") == [
        None,
        None,
        dst_gap_ts,
    ]
    custom_format_df = casting.parse_timestamps(input_df, "dd.MM.yyyy HH:mm")
    assert values(custom_format_df, "timestamp") == [
        None,
        None,
        dst_gap_ts.replace(microsecond=0),
    ]
    formatted_df = casting.format_timestamps(input_df)
    assert values(formatted_df, "timestamp") == [None, None, "2024-03-10 02:30:00"]


def test_union_filter_and_sort_bars(spark):
    left_df = feed(
        spark, [bar(2, ticker="B"), bar(400), bar(0, timestamp=NOW), bar(1, ticker="C")]
    )
    right_df = feed(spark, [bar(1, ticker="B"), bar(1, ticker="B")]).drop("adj_close")
    combined_df = ingest.drop_future_bars(ingest.union_bars(left_df, right_df), NOW)
    sorted_rows = ingest.sort_bars(
        ingest.select_tickers(combined_df, ["AAA", "B"])
    ).collect()
    assert [(row.ticker, row.timestamp, row.adj_close) for row in sorted_rows] == [
        ("AAA", NOW, 100.0),
        ("B", day(1), None),
        ("B", day(1), None),
        ("B", day(2), 100.0),
    ]

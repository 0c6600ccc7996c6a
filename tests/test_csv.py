"""Tests for parsing and cleaning CSV deliveries. The malformed lines are synthetic."""

from __future__ import annotations

from datetime import datetime

from barwatch import schemas
from barwatch.jobs.csv_deliveries import clean_csv, clean_deliveries, clean_in_batches
from barwatch.sources.csv_lines import parse_csv_lines, read_text_lines
from tests.support import day, make_df, values

HEADER = "timestamp,ticker,close,volume"


def make_csv_lines_df(spark, *files):
    rows = [
        {"file_id": file_id, "line_no": 10 * line_no + 5, "line": line}
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(lines)
    ]
    return make_df(spark, reversed(rows), schemas.BAR_CSV_LINES)


def test_parse_csv_lines_handles_edge_cases(spark):
    malformed = ("malformed", None, None, None, None)
    afternoon_ts = datetime(2024, 1, 1, 14, 0, 0, 500_000)
    cases = {
        "2024-01-01,AAA,1.5,1.000e+03": ("ok", day(0), "AAA", 1.5, 1000.0),
        '"2024-01-01T14:00:00.5","A, ""B""","-.5",+5.': (
            "ok",
            afternoon_ts,
            'A, "B"',
            -0.5,
            5.0,
        ),
        '2024-02-30, AAA ,NaN,"1,204.50"': ("ok", None, " AAA ", None, None),
        '2024-01-01 14:00,"",$12.40, 5': ("ok", None, None, None, None),
        "2024-1-1,A\\,1e999,5d": ("ok", None, "A\\", None, None),
        ",,,": ("ok", None, None, None, None),
        HEADER: ("ok", None, "ticker", None, None),
        "2024-01-01,AAA,1.5": malformed,
        "2024-01-01,AAA,1.5,1,": malformed,
        '2024-01-01,"AAA,1.5,1': malformed,
        '"' * 50_000: malformed,
        " ": malformed,
    }
    parsed_df = parse_csv_lines(make_csv_lines_df(spark, [HEADER, "", *cases, ""]))
    actual = values(
        parsed_df, "status", "timestamp", "ticker", "close", "volume", by="line_no"
    )
    assert dict(zip(cases, actual, strict=True)) == cases


def test_each_file_is_parsed_with_its_own_header(spark, either_layout):
    lines_df = make_csv_lines_df(
        spark,
        [
            'volume,note,"ticker",close,timestamp,close',
            *["7,x,AAA,1,2024-01-01,2"] * 40,
        ],
        ["timestamp,ticker,close,Volume", "2024-01-01,AAA,1,7"],
        ["", HEADER],
        [HEADER],
    )
    assert values(
        parse_csv_lines(lines_df), "status", "close", "volume", by="file_id"
    ) == [
        *[("ok", 1.0, 7.0)] * 40,
        *[("bad_header", None, None)] * 2,
    ]


def test_allows_missing_optional_column_but_drops_rows_with_empty_values(
    spark, tmp_path
):
    lines_df = make_csv_lines_df(
        spark,
        [f"{HEADER},open", "2024-01-01,AAA,1,7,", "2024-01-02,AAA,2,7,9", "too short"],
        [HEADER, "2024-01-01T00:00:00,AAA,3,7", "2024-01-02,AAA,4,7"],
    )
    clean_df = clean_deliveries(lines_df, str(tmp_path))
    assert values(clean_df, "close", "open") == [(3.0, None), (2.0, 9.0)]
    rejected_df = spark.read.parquet(f"{tmp_path}/unusable_lines.parquet")
    assert values(rejected_df, "status", "unread_line", by="line_no") == [
        ("malformed", "too short")
    ]


def test_batches_count_parseable_lines_and_deduplicate_independently(
    spark, either_layout
):
    rows = [f"2024-01-01,AAA,{close},7" for close in range(100)]
    rows[0] = "2024-01-01,AAA,,7"
    parsed_df = parse_csv_lines(make_csv_lines_df(spark, [HEADER, "too short", *rows]))
    clean_df = clean_in_batches(parsed_df, batch_rows=40)
    assert values(clean_df, "batch_no", "close", by="batch_no") == [
        (0, 1.0),
        (1, 40.0),
        (2, 80.0),
    ]


def test_preserves_line_order_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 700)
    lines_a = [
        HEADER,
        *(f"2024-01-0{n % 3 + 1},AAA,{n},7" for n in range(200)),
        *[""] * 900,
        "end",
    ]
    lines_b = [
        "ticker,timestamp,volume,close",
        "AAA,2024-01-01,7,500",
        "AAA,2024-01-04,7,600",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines_a))
    (tmp_path / "b.csv").write_text("\r\n".join(lines_b))
    lines_df = read_text_lines(spark, str(tmp_path))
    assert values(lines_df, "line", by=["file_id", "line_no"]) == lines_a + lines_b
    assert lines_df.select("file_id", "line_no").distinct().count() == len(
        lines_a + lines_b
    )
    assert values(clean_csv(spark, str(tmp_path)), "close") == [0.0, 1.0, 2.0, 600.0]

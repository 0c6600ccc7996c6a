"""Reader for raw bar CSV files that parses each file using its own header.

Spark's CSV reader applies one schema to all files by position, which silently misaligns columns
when headers differ. This module reads the files as text lines instead. Each header is reduced to
column positions and joined to its file's lines, so large files are still parsed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwatch.functions.columns import derive, derive_once, named
from barwatch.functions.numbers import finite_or_null
from barwatch.functions.text import split_csv_line, parse_double
from barwatch.functions.times import iso_timestamp
from barwatch.plans.ranking import add_global_row_number
from barwatch.plans.skew import join_lookup
from barwatch.plans.staging import stage
from barwatch.schemas import BAR_COLUMNS, BAR_VALUE_COLUMNS

REQUIRED_HEADER = ("ticker", "timestamp", "volume")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_id, line_no, line``, numbering the files in path order.

    ``line_no`` increases monotonically within a file but can have gaps between input splits.
    """
    lines = stage(
        spark.read.text(path).selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS block_start",
            "monotonically_increasing_id() AS row_id",
            "value AS line",
        )
    )
    blocks = stage(
        lines.groupBy("path", "block_start").agg(*named(first_id="min(row_id)"))
    )
    files = add_global_row_number(blocks.select("path").distinct(), ["path"], "file_id")
    # Double the offset to avoid collisions: a block of n bytes can contain n + 1 lines.
    return join_lookup(
        lines, blocks.join(files, "path"), ["path", "block_start"]
    ).selectExpr(
        "file_id", "2 * block_start + row_id - first_id + 1 AS line_no", "line"
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line number, field count and bar column positions."""
    headers = lines.groupBy("file_id").agg(
        *named(header_no="min(line_no)", header="min_by(line, line_no)")
    )
    positions = [
        f"int(nullif(array_position(names, '{c}'), 0)) AS {c}_at" for c in BAR_COLUMNS
    ]
    return derive(headers, names=split_csv_line("header")).selectExpr(
        "file_id", "header_no", "size(names) AS width", *positions
    )


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse every non-empty line after its file's header into typed bar columns.

    ``status`` is 'bad_header' if the file lacks a required column, 'malformed' if the line's field
    count differs from the header's, and 'ok' otherwise. A bar column is null if the line is not
    'ok', or if the value is empty, unparseable or missing from the file. ``complete`` is true when
    an 'ok' line has a value for every bar column in its file. ``unread_line`` holds the raw text
    of lines that are not 'ok'.
    """
    records = join_lookup(lines.where("line <> ''"), _parse_headers(lines), ["file_id"])
    records = derive_once(
        records.where("line_no > header_no"), "fields", split_csv_line("line")
    )
    has_bad_header = " OR ".join(f"{name}_at IS NULL" for name in REQUIRED_HEADER)
    records = derive(
        records,
        status=f"""CASE WHEN {has_bad_header} THEN 'bad_header'
                        WHEN size(fields) <> width THEN 'malformed'
                        ELSE 'ok' END""",
    )
    raw_fields = {
        c: f"IF(status = 'ok', nullif(fields[{c}_at - 1], ''), NULL)"
        for c in BAR_COLUMNS
    }
    numeric_fields = ", ".join(
        f"{parse_double(name)} AS {name}" for name in BAR_VALUE_COLUMNS
    )
    records = derive_once(
        derive(records, **raw_fields),
        "bar",
        f"struct({iso_timestamp('timestamp')} AS time, {numeric_fields})",
    )
    records = derive(
        records,
        timestamp="bar.time",
        **{c: finite_or_null(f"bar.{c}") for c in BAR_VALUE_COLUMNS},
    )
    has_all_values = " AND ".join(
        f"({c}_at IS NULL OR {c} IS NOT NULL)" for c in BAR_COLUMNS
    )
    return records.selectExpr(
        "file_id",
        "line_no",
        "status",
        *BAR_COLUMNS,
        f"status = 'ok' AND {has_all_values} AS complete",
        "IF(status = 'ok', NULL, line) AS unread_line",
    )


def read_bars_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read bars from a CSV file or directory. See :func:`parse_csv_lines` for the output."""
    return parse_csv_lines(read_text_lines(spark, path))

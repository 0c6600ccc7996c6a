"""Conversions between raw strings and typed bar columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, struct, to_json

from barwatch.functions.columns import derive, quoted
from barwatch.functions.numbers import finite_or_null
from barwatch.functions.text import strip_non_numeric, parse_bigint
from barwatch.functions.times import iso_timestamp, format_timestamp


def parse_numbers(
    df: DataFrame, columns: Sequence[str], strip: bool = True
) -> DataFrame:
    """Parse the columns as doubles. Invalid values become null.

    With ``strip``, all characters except digits and dots are removed first, so '$1,234.50' becomes
    1234.5. Note that this also turns '-5.25' into 5.25 and '1e3' into 13. Numeric columns are only
    cast.
    """
    string_cols = [
        name
        for name, dtype in df.dtypes
        if strip and name in columns and dtype == "string"
    ]
    strip_exprs = {name: strip_non_numeric(quoted(name)) for name in string_cols}
    cast_exprs = {
        name: finite_or_null(f"try_cast({quoted(name)} AS DOUBLE)") for name in columns
    }
    return derive(derive(df, **strip_exprs), **cast_exprs)


def cast_volume(df: DataFrame) -> DataFrame:
    """Truncate ``volume`` to a bigint. Unparseable or overflowing values become null."""
    return derive(df, volume=parse_bigint("string(volume)"))


def parse_timestamps(df: DataFrame, pattern: str | None = None) -> DataFrame:
    """Convert ``timestamp`` to ``TIMESTAMP_NTZ``. Unparseable values become null.

    Strings are parsed as ISO dates or date-times, or with the Spark datetime ``pattern`` if given.
    """
    dtype = dict(df.dtypes)["timestamp"]
    if dtype == "timestamp_ntz":
        return df
    if dtype != "string":
        return derive(df, timestamp="CAST(timestamp AS TIMESTAMP_NTZ)")
    if pattern is None:
        return derive(df, timestamp=iso_timestamp("timestamp"))
    # from_json is the only lenient parser that accepts a pattern and avoids time zone conversion.
    json_col = to_json(struct("timestamp"))
    parsed = from_json(
        json_col, "timestamp TIMESTAMP_NTZ", {"timestampNTZFormat": pattern}
    )
    return df.withColumn("timestamp", parsed["timestamp"])


def format_timestamps(df: DataFrame) -> DataFrame:
    """Format ``timestamp``, if present, as a string with second precision."""
    if "timestamp" not in df.columns:
        return df
    return derive(parse_timestamps(df), timestamp=format_timestamp("timestamp"))

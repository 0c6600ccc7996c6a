"""Grand total rows that, unlike a rollup, are produced even for empty input."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barwatch.functions.columns import named
from barwatch.plans.staging import stage


def with_total_row(per_ticker: DataFrame, **aggregates: str) -> DataFrame:
    """Append a grand total row, computed with ``aggregates``, to a table of one row per ticker.

    ``is_total`` flags the total row and ``tickers`` is the number of tickers each row covers.
    """
    per_ticker = stage(per_ticker)
    total = per_ticker.agg(
        *named(is_total="true", ticker="string(NULL)", tickers="count(*)", **aggregates)
    )
    detail = per_ticker.selectExpr(
        "false AS is_total", "ticker", "1L AS tickers", *aggregates
    )
    return detail.unionByName(total)

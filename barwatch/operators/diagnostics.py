"""Diagnostics for data issues that remain after cleaning and distort or suppress alerts."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_replace, translate

from barwatch.functions.columns import derive, named
from barwatch.functions.numbers import double, percent
from barwatch.functions.windows import ROW_NUMBER, RunningAggregate, lag, lead
from barwatch.operators.features import LONG_WINDOW, add_indicators
from barwatch.plans.series import Series, series_operator
from barwatch.plans.skew import join_lookup
from barwatch.plans.staging import stage
from barwatch.schemas import BAR_KEY

MIN_HALT_BARS = 2
# Minimum change in the adjustment factor, in either direction, that is classified as a split.
SPLIT_RATIO = 1.2

_HALF_CENT = 0.005
_PRINTABLE_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH_CHARS = "".join(chr(ord(char) + 0xFEE0) for char in _PRINTABLE_ASCII)


def find_ticker_aliases(raw: DataFrame) -> DataFrame:
    """Find case, whitespace and full-width variants of each ticker's most frequent spelling.

    Tickers are matched exactly everywhere else, so each alias forms a separate series and its bars
    are missing from the canonical one.
    """
    half_width = translate(
        regexp_replace("ticker", r"[\s\p{Z}]", ""), _FULL_WIDTH_CHARS, _PRINTABLE_ASCII
    )
    variants = raw.groupBy("ticker").agg(*named(rows="count(*)"))
    variants = variants.withColumn(
        "plain", translate(half_width, string.ascii_lowercase, string.ascii_uppercase)
    )
    variants = stage(variants.where("plain <> ''"))
    canonical = variants.groupBy("plain").agg(
        *named(usual="min(struct(-rows AS fewer, ticker))", spellings="count(*)")
    )
    aliases = join_lookup(variants, canonical.where("spellings > 1"), ["plain"])
    return aliases.where("ticker <> usual.ticker").selectExpr(
        "ticker AS alias",
        "rows AS alias_rows",
        "usual.ticker",
        "-usual.fewer AS ticker_rows",
    )


def find_range_violations(clean: DataFrame) -> DataFrame:
    """Find opens and closes outside their bar's high-low range, with the excess in percent."""
    prices = clean.unpivot(
        [*BAR_KEY, "low", "high"], ["open", "close"], "field", "price"
    )
    nearest_bound = "IF(price > high, high, low)"
    violations = derive(
        prices.where("price NOT BETWEEN low AND high"), edge=nearest_bound
    )
    return derive(violations, excess_pct=percent("price - edge", "edge")).drop("edge")


@series_operator
def trading_halts(clean: Series, min_bars: int = MIN_HALT_BARS) -> DataFrame:
    """Find runs of flat, zero-volume bars and compute the return when trading resumes."""
    with_halt_id = (
        clean.derive(halted="high = low AND volume = 0")
        .keep("close", "halted")
        .with_windows(
            {
                "halt": RunningAggregate("sum", "int(NOT halted)"),
                "next": lead("struct(timestamp, close)"),
            }
        )
    )
    agg_exprs = named(
        started_at="min(timestamp)",
        ended_at="max(timestamp)",
        bars="count(*)",
        resumed_at="max_by(next.timestamp, timestamp)",
        resume_return="max_by(try_divide(next.close, close) - 1, timestamp)",
    )
    halts = with_halt_id.where("halted").summarise(
        lambda df: df.groupBy("ticker", "halt").agg(*agg_exprs)
    )
    return halts.where(f"bars >= {min_bars}").drop("halt")


@series_operator
def corporate_actions(clean: Series) -> DataFrame:
    """Infer splits and dividends from persistent step changes in ``adj_close / close``.

    A change must exceed the error from rounding to cents. The ratio must also be stable over the
    two preceding bars and over the current and next bar, which rules out a single bad close.
    """

    def is_stable_expr(a: str, b: str) -> str:
        return f"abs({a}.factor / {b}.factor - 1) <= {a}.error + {b}.error"

    adjustment_expr = f"""struct(adj_close / close AS factor,
                            {double(_HALF_CENT)} * (1 / close + 1 / adj_close) AS error)"""
    factor_changes = (
        clean.keep("close", "adj_close")
        .where("close > 0 AND adj_close > 0")
        .derive(now=adjustment_expr)
        .with_windows(
            {"earlier": lag("now", 2), "last": lag("now"), "next": lead("now")}
        )
        .where(
            f"{is_stable_expr('last', 'earlier')} AND {is_stable_expr('next', 'now')}"
        )
        .where(f"NOT ({is_stable_expr('now', 'last')})")
        .derive(ratio="now.factor / last.factor")
    )
    action_expr = f"""CASE WHEN ratio >= {double(SPLIT_RATIO)} THEN 'split'
                    WHEN ratio <= {double(1 / SPLIT_RATIO)} THEN 'reverse_split'
                    WHEN ratio > 1 THEN 'dividend'
                    ELSE 'other' END"""
    return factor_changes.to_frame().selectExpr(
        *BAR_KEY, f"{action_expr} AS action", "ratio", "close", "adj_close"
    )


@series_operator
def feature_dropouts(clean: Series) -> DataFrame:
    """Count the clean bars excluded from detection, by ticker and first matching reason."""
    reasons = {
        "warm_up": f"position <= {LONG_WINDOW}",
        "zero_close": "log_return + returns_20d + volatility_20d IS NULL",
        "flat_channel": "price_position IS NULL",
        "no_volume": "vwap_premium + volume_ratio IS NULL",
    }
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in reasons.items()
    )
    numbered = clean.keep("high", "low", "close", "volume").with_windows(
        {"position": ROW_NUMBER}
    )
    agg_exprs = named(
        clean_bars="count(*)",
        **{name: f"count_if(reason = '{name}')" for name in reasons},
        featured_bars="count_if(reason IS NULL)",
    )
    with_reason = add_indicators(numbered).derive(reason=f"CASE {cases} END")
    return with_reason.summarise(lambda df: df.groupBy("ticker").agg(*agg_exprs))

"""Risk metrics computed over each ticker's full history."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from barwatch.functions.columns import derive, named
from barwatch.functions.numbers import double
from barwatch.functions.windows import ROW_NUMBER, RunningAggregate, lag
from barwatch.plans.series import Series, series_operator
from barwatch.plans.skew import join_lookup
from barwatch.plans.staging import stage

EWMA_DECAY = 0.94
RISK_PERCENTILES = (1, 5, 50, 95, 99)

_DRAWDOWN_TIE_TOLERANCE = 1e-12
# EWMA blocks are sized so that weights decay by this factor across one block. Weights more than
# _LOOKBACK_BLOCKS blocks back therefore underflow a double.
_BLOCK_DECAY = 1e-100
_LOOKBACK_BLOCKS = 4


@series_operator
def max_drawdown(clean: Series) -> DataFrame:
    """Compute each ticker's total return and maximum drawdown from positive adjusted closes.

    The peak, trough and recovery timestamps are null if the price never falls.
    """
    is_trough = f"worst > 0 AND drawdown >= worst - {double(_DRAWDOWN_TIE_TOLERANCE)}"
    drawdowns = (
        clean.keep("adj_close")
        .where("adj_close > 0")
        .with_windows(
            {"peak": RunningAggregate("max", "adj_close")},
            {"drawdown": "1 - adj_close / peak"},
        )
        .with_totals(worst="max(drawdown)")
        .with_totals(
            trough=f"min(IF({is_trough}, timestamp, NULL))",
            lost_peak=f"min(IF({is_trough}, peak, NULL))",
        )
    )
    aggregates = named(
        total_return="max_by(adj_close, timestamp) / min_by(adj_close, timestamp) - 1",
        max_drawdown="max(worst)",
        peak_at="min(IF(adj_close >= lost_peak, timestamp, NULL))",
        trough_at="min(trough)",
        recovered_at="min(IF(adj_close >= lost_peak AND timestamp > trough, timestamp, NULL))",
    )
    return drawdowns.summarise(lambda df: df.groupBy("ticker").agg(*aggregates))


@series_operator
def ewma_volatility(featured: Series, decay: float = EWMA_DECAY) -> DataFrame:
    """Compute EWMA volatility, and each return as a multiple of the previous row's volatility.

    The variance starts as the first squared return and then follows
    ``decay * previous + (1 - decay) * return ** 2`` over the whole history. Within a block of rows
    that recursion is a running sum of squares scaled by ``decay ** -step``. Each block is seeded
    with the decayed totals of the preceding blocks, so no task has to process a whole series.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie strictly between 0 and 1")
    block_rows = math.ceil(math.log(_BLOCK_DECAY) / math.log(decay))
    rate = double(decay)
    block_window = (
        "PARTITION BY ticker, block ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    terms = featured.keep("daily_return").with_windows(
        {"position": ROW_NUMBER},
        {
            "block": f"(position - 1) DIV {block_rows}",
            "step": f"(position - 1) % {block_rows}",
        },
        {
            "term": f"IF(position = 1, 1, 1 - {rate}) * pow(daily_return, 2) * pow({rate}, -step)"
        },
    )
    preceding_sum = f"coalesce(sum(term) OVER ({block_window} 1 PRECEDING), 0)"
    terms = stage(terms.summarise(lambda df: derive(df, earlier=preceding_sum)))

    seed_expr = "0D"
    for offset in range(_LOOKBACK_BLOCKS, 0, -1):
        seed_expr = (
            f"{double(decay**block_rows)} * (coalesce(total_{offset}, 0) + {seed_expr})"
        )
    totals = stage(
        terms.groupBy("ticker", "block").agg(*named(total="max(earlier + term)"))
    )
    lags = {
        f"total_{offset}": lag("total", offset)
        for offset in range(1, _LOOKBACK_BLOCKS + 1)
    }
    block_seeds = Series.of(totals, order=["block"]).with_windows(
        lags, {"opening": seed_expr}
    )
    block_seeds = block_seeds.where("block > 0").keep("opening").to_frame()

    seeded_terms = join_lookup(terms, block_seeds, ["ticker", "block"], "left")
    return derive(seeded_terms, earlier="coalesce(opening, 0) + earlier").selectExpr(
        "ticker",
        "timestamp",
        "daily_return",
        f"sqrt(pow({rate}, step) * (earlier + term)) AS ewma_volatility",
        f"try_divide(daily_return, sqrt(pow({rate}, step - 1) * earlier)) AS surprise",
    )


def approx_return_quantiles(
    featured: DataFrame,
    percentiles: Sequence[int] = RISK_PERCENTILES,
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate ``daily_return`` percentiles per ticker and overall.

    The relative rank error is at most ``1 / accuracy``.
    """
    probabilities = ", ".join(double(percentile / 100) for percentile in percentiles)
    quantiles = featured.rollup("ticker").agg(
        *named(
            is_total="grouping(ticker) = 1",
            bars="count(*)",
            estimates=f"approx_percentile(daily_return, array({probabilities}), {accuracy})",
        )
    )
    percentile_map = (
        f"map_from_arrays(array({', '.join(map(str, percentiles))}), estimates)"
    )
    return quantiles.selectExpr(
        "*", f"explode({percentile_map}) AS (percentile, return_value)"
    ).select("is_total", "ticker", "percentile", "bars", "return_value")

"""Market-wide analytics on daily bars.

Bars are first aggregated to one row per ticker and date. This bounds the rows per ticker
regardless of its input size, so plain windows partitioned by ticker are skew-safe.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barwatch.functions.columns import derive, named
from barwatch.functions.numbers import snap_to_zero
from barwatch.functions.times import timestamp_literal
from barwatch.functions.windows import ROW_NUMBER
from barwatch.operators.anomalies import PRICE_SPIKE
from barwatch.plans.ranking import add_global_row_number, top_n_per_group
from barwatch.plans.series import Series, series_operator
from barwatch.plans.skew import join_lookup
from barwatch.plans.staging import stage

MIN_RETURN_DAYS = 20
MOVERS_PER_SIDE = 10

_TICKER_DATE_WINDOW = "OVER (PARTITION BY ticker ORDER BY bar_date)"
_ZERO_MEDIAN_TOLERANCE = 1e-12


@series_operator
def daily_bars(clean: Series, **further: str) -> DataFrame:
    """Aggregate to one bar per ticker and date, with the return since the ticker's previous date.

    ``further`` maps additional output columns to aggregate expressions over each day's bars.
    """
    aggregates = named(
        open="min_by(open, timestamp)",
        high="max(high)",
        low="min(low)",
        close="max_by(close, timestamp)",
        volume="sum(volume)",
        bars="count(*)",
        **further,
    )

    def aggregate_daily(bars: DataFrame) -> DataFrame:
        daily = bars.groupBy("ticker", "bar_date").agg(*aggregates)
        return derive(
            daily,
            day_return=f"try_divide(nullif(close, 0), lag(close) {_TICKER_DATE_WINDOW}) - 1",
        )

    return clean.derive(bar_date="date(timestamp)").summarise(aggregate_daily)


def select_non_null_returns(daily: DataFrame) -> DataFrame:
    """Select ticker, date and return from the daily bars with a non-null return."""
    return daily.where("day_return IS NOT NULL").select(
        "ticker", "bar_date", "day_return"
    )


def compute_median_returns(daily: DataFrame) -> DataFrame:
    """Compute the exact median return per date, using ranks so no task holds a whole date."""
    middle_rows = (
        Series.of(
            select_non_null_returns(daily),
            key=["bar_date"],
            order=["day_return", "ticker"],
        )
        .with_totals(returns="count(*)")
        .with_windows({"position": ROW_NUMBER})
        .where("2 * position BETWEEN returns AND returns + 2")
    )
    median = named(
        median_return=snap_to_zero("avg(day_return)", _ZERO_MEDIAN_TOLERANCE)
    )
    return middle_rows.summarise(lambda df: df.groupBy("bar_date").agg(*median))


@series_operator
def market_breadth(labelled: Series) -> DataFrame:
    """Count daily advancers, decliners and alerted tickers in clean bars with ``anomaly_type``."""
    alert_aggs = {
        "alerted": "count(anomaly_type) > 0",
        "spiked": f"bool_or({PRICE_SPIKE.reported})",
    }
    daily = daily_bars(labelled, **alert_aggs)
    daily = stage(
        daily.select("ticker", "bar_date", "day_return", "volume", *alert_aggs)
    )
    breadth_aggs = {
        "tickers": "count(*)",
        "advancers": "count_if(day_return > 0)",
        "decliners": "count_if(day_return < 0)",
        "unchanged": "count_if(day_return = 0)",
    }
    activity_aggs = {
        "total_volume": "sum(volume)",
        "alerted_tickers": "count_if(alerted)",
        "spiked_tickers": "count_if(spiked)",
    }
    per_date = daily.groupBy("bar_date").agg(*named(**breadth_aggs, **activity_aggs))
    per_date = per_date.join(compute_median_returns(daily), "bar_date", "left")
    return per_date.select("bar_date", *breadth_aggs, "median_return", *activity_aggs)


def get_top_movers(daily: DataFrame, count: int = MOVERS_PER_SIDE) -> DataFrame:
    """Return the top gainers and losers for each date."""
    movers = derive(
        daily.where("day_return <> 0"), side="IF(day_return > 0, 'gainer', 'loser')"
    )
    order = [expr("round(abs(day_return), 9)").desc(), "ticker"]
    return top_n_per_group(
        movers, ["bar_date", "side"], order, count, "mover_rank"
    ).select(
        "bar_date", "side", "mover_rank", "ticker", "close", "day_return", "volume"
    )


@series_operator
def history_gaps(clean: Series, as_of: datetime) -> DataFrame:
    """Find runs of missing trading days per ticker. Any date with a bar is a trading day."""

    def pair_consecutive_dates(bars: DataFrame) -> DataFrame:
        dates = bars.selectExpr("ticker", "date(timestamp) AS bar_date").distinct()
        return derive(dates, last_date=f"lag(bar_date) {_TICKER_DATE_WINDOW}")

    date_pairs = stage(
        clean.where(f"timestamp <= {timestamp_literal(as_of)}").summarise(
            pair_consecutive_dates
        )
    )
    calendar = add_global_row_number(
        date_pairs.select("bar_date").distinct(), ["bar_date"], "day_no"
    )
    last_date_lookup = calendar.selectExpr(
        "bar_date AS last_date", "day_no AS last_day_no"
    )
    candidates = join_lookup(
        date_pairs.where("datediff(bar_date, last_date) > 1"), calendar, ["bar_date"]
    )
    gaps = join_lookup(candidates, last_date_lookup, ["last_date"]).selectExpr(
        "ticker",
        "last_date",
        "bar_date AS next_date",
        "day_no - last_day_no - 1 AS missing_days",
    )
    return gaps.where("missing_days > 0")


def compute_market_beta(daily: DataFrame, min_days: int = MIN_RETURN_DAYS) -> DataFrame:
    """Fit an OLS regression of each ticker's daily return on the mean return of all tickers."""
    returns = stage(select_non_null_returns(daily))
    market = returns.groupBy("bar_date").agg(*named(market="avg(day_return)"))
    moments = (
        join_lookup(returns, market, ["bar_date"])
        .groupBy("ticker")
        .agg(
            *named(
                return_days="count(*)",
                own_mean="avg(day_return)",
                market_mean="avg(market)",
                covariance="covar_pop(day_return, market)",
                own_variance="IF(min(day_return) < max(day_return), var_pop(day_return), NULL)",
                market_variance="IF(min(market) < max(market), var_pop(market), NULL)",
            )
        )
        .where(f"return_days >= {min_days}")
    )
    return derive(moments, beta="try_divide(covariance, market_variance)").selectExpr(
        "ticker",
        "return_days",
        "beta",
        "own_mean - beta * market_mean AS alpha",
        "beta * try_divide(covariance, own_variance) AS r_squared",
    )

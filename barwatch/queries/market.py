"""Cross-ticker queries on daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwatch.operators import comovement, market, portfolios
from barwatch.operators.ingest import drop_future_bars
from barwatch.operators.reports import get_distinct_tickers
from barwatch.plans.staging import stage
from barwatch.queries import inputs
from barwatch.sources.tables import read_table


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate intraday and daily bars to one bar per ticker and date."""
    return inputs.daily(spark, data_dir)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing, declining and alerting tickers per date."""
    return market.market_breadth(
        inputs.load_labelled_clean_bars(spark, data_dir, "open", "high", "low")
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers per date."""
    return market.get_top_movers(inputs.daily(spark, data_dir))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trading days missing from each ticker's history, which row-based windows ignore."""
    return market.history_gaps(inputs.clean(spark, data_dir), inputs.AS_OF)


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's market beta from daily returns."""
    return market.compute_market_beta(inputs.daily(spark, data_dir))


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return correlation of each pair of tickers that share a watchlist."""
    watchlists = read_table(spark, data_dir, "watchlists")
    return comovement.compute_watchlist_correlations(
        inputs.daily(spark, data_dir), watchlists
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into connected components of strongly correlated watchlist pairs."""
    watchlists = read_table(spark, data_dir, "watchlists")
    daily_returns = stage(
        inputs.daily(spark, data_dir).select("ticker", "bar_date", "day_return")
    )
    correlated_pairs = comovement.compute_watchlist_correlations(
        daily_returns, watchlists, min_correlation=comovement.MIN_EDGE_CORRELATION
    )
    return comovement.find_comovement_groups(
        get_distinct_tickers(daily_returns), correlated_pairs
    )


def watchlist_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily return, growth and drawdown of each watchlist as an equal-weight portfolio."""
    history = inputs.clean(spark, data_dir).map(
        lambda bars: drop_future_bars(bars, inputs.AS_OF)
    )
    return portfolios.watchlist_performance(
        history, read_table(spark, data_dir, "watchlists")
    )

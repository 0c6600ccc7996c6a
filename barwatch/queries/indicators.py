"""Queries for per-bar indicators and per-ticker risk measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwatch.jobs.processing import store_features
from barwatch.operators import features, risk
from barwatch.queries import inputs
from barwatch.schemas import BAR_KEY


def build_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the clean bars for which all 18 indicators are non-null."""
    return store_features(inputs.clean(spark, data_dir), inputs.target(spark, out_dir))


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple, log, 5-bar and 20-bar returns for each clean bar."""
    bars_df = features.all_returns(inputs.clean(spark, data_dir)).to_frame()
    return bars_df.select(
        *BAR_KEY, "close", "daily_return", "log_return", "returns_5d", "returns_20d"
    )


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's cumulative VWAP and the close's premium over it."""
    bars_df = features.vwap(inputs.clean(spark, data_dir)).to_frame()
    bars_df = bars_df.transform(features.typical_price).transform(features.vwap_premium)
    return bars_df.select(*BAR_KEY, "close", "typical_price", "vwap", "vwap_premium")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-bar and 20-bar rolling volatility for each clean bar."""
    bars_df = features.volatility(inputs.clean(spark, data_dir)).to_frame()
    return bars_df.select(*BAR_KEY, "daily_return", "volatility_5d", "volatility_20d")


def volume_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume moving averages and relative volume for each clean bar."""
    bars_df = features.volume_averages(inputs.clean(spark, data_dir)).to_frame()
    columns = ("volume", "volume_ma_5", "volume_ma_20", "volume_ratio")
    return features.volume_ratio(bars_df).select(*BAR_KEY, *columns)


def price_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clean bar's high-low range, 5-bar channel and close position in the channel."""
    bars_df = features.price_channel(inputs.clean(spark, data_dir)).to_frame()
    bars_df = bars_df.transform(features.high_low_range).transform(
        features.price_position
    )
    return bars_df.select(
        *BAR_KEY, "close", "high_low_range", "high_5d", "low_5d", "price_position"
    )


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EWMA volatility and the standardised return for each bar in the feature table."""
    return risk.ewma_volatility(inputs.featured(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's total return and maximum drawdown from adjusted closes."""
    return risk.max_drawdown(inputs.clean(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate tail and median return quantiles per ticker and for the whole market."""
    return risk.approx_return_quantiles(inputs.featured(spark, data_dir).to_frame())

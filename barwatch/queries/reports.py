"""Dashboards, screeners and summary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwatch.jobs import dashboards
from barwatch.operators import distributions, reports
from barwatch.plans.staging import stage
from barwatch.queries import inputs
from barwatch.sources.tables import read_table

_MEASURES = {**distributions.VWAP_PREMIUM, **distributions.RETURN_PCT}


def _stage_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(
        inputs.featured(spark, data_dir)
        .to_frame()
        .select("vwap_premium", "daily_return")
    )


def anomaly_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dashboard tables and return the three longest series with alerts flagged."""
    labelled_bars = inputs.load_labelled_bars(
        spark, data_dir, *dashboards.DASHBOARD_COLUMNS
    )
    bars = stage(
        labelled_bars.keep(*dashboards.DASHBOARD_COLUMNS, "anomaly_type").to_frame()
    )
    alerts = bars.where("anomaly_type IS NOT NULL")
    return dashboards.write_anomaly_dashboard(
        bars, alerts, inputs.target(spark, out_dir)
    )["prices"]


def performance_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the performance report tables and return the tickers ranked by volatility."""
    featured_bars = inputs.featured(spark, data_dir).to_frame()
    bars = stage(featured_bars.select("ticker", *dashboards.PERFORMANCE_COLUMNS))
    panels = dashboards.write_performance_report(bars, inputs.target(spark, out_dir))
    return panels["volatility_ranking"]


def alerts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each alert type, ranked by descending count."""
    return reports.count_alerts_by_type(
        inputs.load_alerting_bars(spark, data_dir).to_frame()
    )


def alerts_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts in total and by priority."""
    return reports.count_alerts_by_priority(
        inputs.load_alerting_bars(spark, data_dir).to_frame()
    )


def return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of percentage bar returns across all tickers."""
    return reports.return_stats(inputs.featured(spark, data_dir).to_frame())


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the VWAP premium and bar returns."""
    return distributions.compute_histogram(_stage_measures(spark, data_dir), _MEASURES)


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate kernel densities of the VWAP premium and bar returns, scaled to their histograms."""
    return distributions.estimate_kernel_density(
        _stage_measures(spark, data_dir), _MEASURES
    )


def volume_volatility_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of featured bars for the volume vs. volatility plot."""
    return reports.volume_volatility_sample(inputs.featured(spark, data_dir).to_frame())


def return_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returns, relative volume and alert counts by weekday and by month."""
    columns = ("daily_return", "volume_ratio", "day_of_week", "month")
    return reports.compute_return_seasonality(
        inputs.load_labelled_bars(spark, data_dir, *columns).to_frame()
    )


def ticker_series(
    spark: SparkSession, data_dir: str, column: str = "close"
) -> DataFrame:
    """Return a numeric column of the featured bars as a row-numbered time series per ticker."""
    return reports.ticker_series(inputs.featured(spark, data_dir), column)


def latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicators and alert status of each ticker's latest bar."""
    labelled_bars = inputs.load_labelled_bars(
        spark, data_dir, *reports.SCREENER_COLUMNS
    )
    return reports.latest_indicators(labelled_bars, inputs.AS_OF)


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of tickers and bars in the raw feed, by month and year."""
    return reports.approx_feed_coverage(read_table(spark, data_dir, "raw_bars"))

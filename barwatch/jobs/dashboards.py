"""Jobs that write the source tables for the anomaly dashboard and the performance report."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barwatch.operators import reports
from barwatch.operators.distributions import (
    RETURN_PCT,
    VWAP_PREMIUM,
    estimate_kernel_density,
    compute_histogram,
    compute_measure_stats,
)
from barwatch.plans.concurrency import side_by_side
from barwatch.sinks.files import write_parquet

DASHBOARD_COLUMNS = ("close", "vwap_premium", "volume_ma_20", "volatility_20d")
PERFORMANCE_COLUMNS = ("daily_return", "volatility_20d")


def _write_panels(
    spark: SparkSession, out_dir: str, **panel_builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    def write_panel(name: str) -> tuple[str, DataFrame]:
        return name, write_parquet(panel_builders[name](), f"{out_dir}/{name}.parquet")

    return dict(
        side_by_side(spark, *(partial(write_panel, name) for name in panel_builders))
    )


def write_anomaly_dashboard(
    featured: DataFrame, alerts: DataFrame, out_dir: str
) -> dict[str, DataFrame]:
    """Write the dashboard panels and return them by name. Inputs should be materialised."""
    premium_stats = compute_measure_stats(featured, VWAP_PREMIUM)
    return _write_panels(
        featured.sparkSession,
        f"{out_dir}/dashboard",
        prices=lambda: reports.build_price_alert_overlay(featured, alerts),
        alert_types=lambda: reports.count_alerts_by_type(alerts),
        premium_histogram=lambda: compute_histogram(
            featured, VWAP_PREMIUM, shapes=premium_stats
        ),
        premium_density=lambda: estimate_kernel_density(
            featured, VWAP_PREMIUM, shapes=premium_stats
        ),
        scatter=lambda: reports.volume_volatility_sample(featured),
    )


def write_performance_report(featured: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write the report panels and return them by name. The input should be materialised."""
    return _write_panels(
        featured.sparkSession,
        f"{out_dir}/performance",
        volatility_ranking=lambda: reports.rank_tickers_by_volatility(featured),
        return_histogram=lambda: compute_histogram(featured, RETURN_PCT),
        return_density=lambda: estimate_kernel_density(featured, RETURN_PCT),
        return_stats=lambda: reports.return_stats(featured),
    )

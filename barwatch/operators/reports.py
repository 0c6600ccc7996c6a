"""Reporting tables for dashboards and run summaries.

*Labelled* bars have feature columns and an ``anomaly_type`` that is null where no rule fires.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, lit, xxhash64
from pyspark.sql.types import NumericType

from barwatch.functions.columns import derive, listed, named, quoted
from barwatch.functions.times import timestamp_literal
from barwatch.functions.windows import ROW_NUMBER
from barwatch.operators.anomalies import PRICE_SPIKE, RULES
from barwatch.operators.ingest import select_tickers, union_bars
from barwatch.plans.ranking import add_global_row_number
from barwatch.plans.series import Series, series_operator
from barwatch.plans.staging import stage_and_measure
from barwatch.schemas import BAR_KEY

# Number of tickers on the price panel, and size and seed of the scatter plot sample.
PANEL_TICKERS = 3
SAMPLE_ROWS = 1000
SAMPLE_SEED = 42

_RETURN_STATS = {
    "bars": "count(*)",
    "mean_return_pct": "avg(100 * daily_return)",
    "std_return_pct": "stddev_samp(100 * daily_return)",
}
SCREENER_COLUMNS = (
    "timestamp",
    "close",
    "daily_return",
    "returns_20d",
    "volatility_20d",
    "vwap_premium",
    "volume_ratio",
    "price_position",
)


def _rank_label_counts(counts: DataFrame, label: str) -> DataFrame:
    """Add ``rank`` (largest count first) and the ``total`` to a small table of label counts."""
    ordered = f"sort_array(collect_list(struct(-count AS fewer, {label} AS label)))"
    return (
        counts.agg(*named(total="sum(count)", ordered=ordered))
        .selectExpr("total", "posexplode(ordered)")
        .selectExpr(
            "pos + 1 AS rank", f"col.label AS {label}", "-col.fewer AS count", "total"
        )
    )


def get_distinct_tickers(bars: DataFrame) -> DataFrame:
    """Return the distinct tickers."""
    return bars.select("ticker").distinct()


def get_top_tickers(bars: DataFrame, count: int = PANEL_TICKERS) -> DataFrame:
    """Return the top tickers ranked by row count, not by traded volume."""
    top_counts = (
        bars.groupBy("ticker").count().orderBy(desc("count"), "ticker").limit(count)
    )
    return _rank_label_counts(top_counts, "ticker").selectExpr(
        "rank AS ticker_rank", "ticker", "count AS ticker_rows"
    )


def build_price_alert_overlay(
    featured: DataFrame, alerts: DataFrame, count: int = PANEL_TICKERS
) -> DataFrame:
    """Return the closes of the ``count`` tickers with the most rows, flagging bars with alerts."""
    top_tickers, metrics = stage_and_measure(
        get_top_tickers(featured, count), tickers="collect_list(ticker)"
    )
    # Unlike a join, a filter lets Parquet skip the row groups and pages of all other tickers.
    panel_bars = select_tickers(featured, metrics["tickers"])
    closes = panel_bars.select(*BAR_KEY, "close").join(broadcast(top_tickers), "ticker")
    panel_alerts = select_tickers(alerts, metrics["tickers"]).select(
        *BAR_KEY, "anomaly_type"
    )
    return closes.join(panel_alerts, list(BAR_KEY), "left").selectExpr(
        "ticker_rank",
        "ticker",
        "ticker_rows",
        "timestamp",
        "close",
        "anomaly_type IS NOT NULL AS is_alert",
        "anomaly_type",
    )


def count_alerts_by_type(alerts: DataFrame) -> DataFrame:
    """Return the count and share of each alert type present, ranked by descending count."""
    return _rank_label_counts(
        alerts.groupBy("anomaly_type").count(), "anomaly_type"
    ).selectExpr(
        "rank AS type_rank",
        "anomaly_type",
        "count AS alerts",
        "100 * count / total AS share_pct",
    )


def count_alerts_by_priority(alerts: DataFrame) -> DataFrame:
    """Return a single row with the total alert count and the count for each priority."""
    counts = {
        f"{r.priority.lower()}_alerts": f"count_if(priority = '{r.priority}')"
        for r in RULES
    }
    return alerts.agg(*named(total_alerts="count(*)", **counts))


def return_stats(featured: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of percentage returns, pooled across all tickers."""
    return featured.agg(*named(**_RETURN_STATS))


def compute_return_seasonality(labelled: DataFrame) -> DataFrame:
    """Aggregate returns, relative volume and alerts by weekday and month, with all subtotals."""
    aggregates = {
        **_RETURN_STATS,
        "mean_volume_ratio": "avg(volume_ratio)",
        "alerts": "count(anomaly_type)",
    }
    grain = "array('weekday_month', 'weekday', 'month', 'all')[int(grouping_id())]"
    cube = labelled.cube("day_of_week", "month").agg(*named(grain=grain, **aggregates))
    return cube.select("grain", "day_of_week", "month", *aggregates)


def rank_tickers_by_volatility(featured: DataFrame) -> DataFrame:
    """Rank tickers by mean 20-bar volatility, lowest first."""
    means = featured.groupBy("ticker").agg(
        *named(bars="count(*)", mean_volatility="avg(volatility_20d)")
    )
    return add_global_row_number(
        means, [F.round("mean_volatility", 9), "ticker"], "volatility_rank"
    )


def volume_volatility_sample(
    featured: DataFrame, sample_size: int = SAMPLE_ROWS, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Draw a uniform sample for the scatter plot, by hash so it is independent of partitioning."""
    points = featured.select(
        *BAR_KEY, "volume_ma_20", "volatility_20d", "vwap_premium"
    ).dropna()
    return points.orderBy(xxhash64(lit(seed), *BAR_KEY), *BAR_KEY).limit(sample_size)


@series_operator
def ticker_series(bars: Series, column: str = "close") -> DataFrame:
    """Return a numeric column as a numbered series of points per ticker."""
    if not any(
        f.name == column and isinstance(f.dataType, NumericType) for f in bars.schema
    ):
        raise ValueError(f"not a numeric column: {column!r}")
    points = bars.derive(value=f"double({quoted(column)})").keep("value")
    numbered = points.with_totals(points="count(*)").with_windows(
        {"point_no": ROW_NUMBER}
    )
    return numbered.to_frame().select(*BAR_KEY, "point_no", "points", "value")


@series_operator
def latest_indicators(labelled: Series, as_of: datetime) -> DataFrame:
    """Return each ticker's latest indicators, bar age, alert and last spike time at ``as_of``."""
    aggregates = named(
        latest=f"max_by(struct({listed(SCREENER_COLUMNS)}, anomaly_type), timestamp)",
        last_spike_at=f"max(IF({PRICE_SPIKE.reported}, timestamp, NULL))",
    )
    bars_as_of = labelled.where(f"timestamp <= {timestamp_literal(as_of)}")
    return bars_as_of.summarise(
        lambda df: df.groupBy("ticker").agg(*aggregates)
    ).selectExpr(
        "ticker",
        *(f"latest.{name}" for name in SCREENER_COLUMNS),
        f"datediff(date({timestamp_literal(as_of)}), date(latest.timestamp)) AS age_days",
        "latest.anomaly_type",
        "last_spike_at",
    )


def run_summary(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per stage: row, column and ticker counts, time range and total volume."""
    parts = []
    for name, bars in stages.items():
        stage_cols = (
            lit(name).alias("stage"),
            lit(len(bars.columns)).alias("column_count"),
        )
        parts.append(
            bars.select(
                *stage_cols, *BAR_KEY, *named(volume="double(volume)", is_bar="true")
            )
        )
        # Add an uncounted placeholder row so that an empty stage still appears in the summary.
        parts.append(bars.sparkSession.range(1, numPartitions=1).select(*stage_cols))
    aggregates = {
        "tickers": "count(DISTINCT ticker)",
        "first_timestamp": "min(timestamp)",
        "last_timestamp": "max(timestamp)",
        "volume_sum": "sum(volume)",
    }
    summary = union_bars(*parts).groupBy("stage", "column_count")
    summary = summary.agg(*named(row_count="count(is_bar)", **aggregates))
    return summary.select("stage", "row_count", "column_count", *aggregates)


def approx_feed_coverage(raw: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count rows and estimate distinct tickers and bars per month, per year and overall.

    HyperLogLog sketches are built per month and merged for the longer periods. The
    standard error is about 0.8% at the default size.
    """
    with_month = derive(
        raw.dropna(subset=list(BAR_KEY)), month="trunc(date(timestamp), 'month')"
    )
    monthly_sketches = with_month.groupBy("month").agg(
        *named(
            rows="count(*)",
            tickers=f"hll_sketch_agg(xxhash64(ticker), {sketch_bits})",
            bars=f"hll_sketch_agg(xxhash64(ticker, timestamp), {sketch_bits})",
        )
    )
    periods = """explode(array(format_string('%04d-%02d', year(month), month(month)),
                               format_string('%04d', year(month)),
                               'all'))"""
    return (
        derive(monthly_sketches, period=periods)
        .groupBy("period")
        .agg(
            *named(
                row_count="sum(rows)",
                tickers="hll_sketch_estimate(hll_union_agg(tickers))",
                distinct_bars="hll_sketch_estimate(hll_union_agg(bars))",
            )
        )
    )

"""Threshold tuning: alert counts per profile and approximate score percentiles."""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit, pmod, struct, xxhash64

from barwatch.functions.columns import derive, named
from barwatch.functions.numbers import double
from barwatch.operators.anomalies import DEFAULT_THRESHOLDS, RULES, anomaly_type_expr
from barwatch.plans.series import Series, series_operator
from barwatch.plans.skew import join_lookup
from barwatch.plans.staging import row_count, stage

# Approximate limit on threshold settings per pass over the bars, as every task receives them all.
SETTINGS_PER_PASS = 10_000
RARITIES = (20, 100, 1000)

_LIMITS = {rule.threshold: f"{rule.threshold}_threshold" for rule in RULES}
_LIMIT_COLUMNS = list(_LIMITS.values())


def _fill_default_thresholds(profiles: DataFrame) -> DataFrame:
    defaults = {
        _LIMITS[name]: double(value)
        for name, value in asdict(DEFAULT_THRESHOLDS).items()
    }
    return derive(
        profiles, **{c: f"coalesce({c}, {value})" for c, value in defaults.items()}
    )


def _count_alerts(bars_with_thresholds: DataFrame) -> DataFrame:
    """Count alerts per ticker and threshold setting, given bars paired with settings.

    Each bar is evaluated against its settings and partially aggregated in the same task, so only
    counts are shuffled, never a copy of the bar per setting.
    """
    aggregates = named(
        **{rule.counter: f"count_if({rule.reported})" for rule in RULES},
        last_alert_at="max(IF(anomaly_type IS NULL, NULL, timestamp))",
    )
    labelled = derive(bars_with_thresholds, anomaly_type=anomaly_type_expr(_LIMITS))
    return labelled.groupBy("ticker", *_LIMIT_COLUMNS).agg(*aggregates)


def _count_alerts_per_setting(scored: Series, profiles: DataFrame) -> DataFrame:
    """Count alerts per ticker for each distinct threshold setting in ``profiles``."""
    distinct_settings = stage(profiles.select(*_LIMIT_COLUMNS).distinct())
    num_passes = max(math.ceil(row_count(distinct_settings) / SETTINGS_PER_PASS), 1)

    def run_pass(pass_index: int) -> DataFrame:
        batch = distinct_settings.where(
            pmod(xxhash64(*_LIMIT_COLUMNS), lit(num_passes)) == pass_index
        )
        settings = batch.agg(collect_list(struct(*_LIMIT_COLUMNS))).scalar()
        return scored.summarise(
            lambda bars: _count_alerts(
                bars.withColumn("settings", settings).selectExpr(
                    "*", "inline(settings)"
                )
            )
        )

    return functools.reduce(DataFrame.unionByName, map(run_pass, range(num_passes)))


@series_operator
def threshold_sweep(scored: Series, profiles: DataFrame) -> DataFrame:
    """Count the alerts each profile would raise, by type. Null thresholds use the defaults."""
    profiles = _fill_default_thresholds(profiles)
    counters = [rule.counter for rule in RULES]
    aggregates = {
        **{counter: f"sum({counter})" for counter in counters},
        "alerts": f"sum({' + '.join(counters)})",
        "alerted_tickers": "count(last_alert_at)",
    }
    counts = (
        _count_alerts_per_setting(scored, profiles)
        .groupBy(*_LIMIT_COLUMNS)
        .agg(*named(**aggregates))
    )
    return (
        profiles.join(counts, _LIMIT_COLUMNS, "left")
        .select("profile_id", *aggregates)
        .fillna(0)
    )


def get_watchlist_symbols(watchlists: DataFrame) -> DataFrame:
    """Return the distinct tickers across all watchlists."""
    return watchlists.selectExpr("explode(array_compact(symbols)) AS ticker").distinct()


@series_operator
def watchlist_alerts(
    scored: Series, watchlists: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Count alerts per watchlist, using its symbols and threshold profile.

    Alerts are aggregated once per distinct ticker and threshold setting before the join to the
    watchlists. A ticker's cost therefore scales with its settings, not its number of watchlists.
    """
    watchlist_thresholds = join_lookup(
        watchlists.select("watchlist_id", "symbols", "profile_id"),
        profiles.select("profile_id", *_LIMIT_COLUMNS),
        ["profile_id"],
        "left",
    )
    watchlist_thresholds = _fill_default_thresholds(watchlist_thresholds)
    members = derive(
        watchlist_thresholds,
        ticker="explode_outer(array_distinct(array_compact(symbols)))",
    )
    ticker_settings = stage(members.select("ticker", *_LIMIT_COLUMNS).distinct())
    counts = scored.summarise(
        lambda bars: _count_alerts(join_lookup(bars, ticker_settings, ["ticker"]))
    )
    return (
        join_lookup(
            members.drop("symbols"), counts, ["ticker", *_LIMIT_COLUMNS], "left"
        )
        .groupBy("watchlist_id")
        .agg(
            *named(
                symbol_count="count(ticker)",
                covered_symbols=f"count({RULES[0].counter})",
                **{
                    f"{r.priority.lower()}_alerts": f"coalesce(sum({r.counter}), 0)"
                    for r in RULES
                },
                last_alert_at="max(last_alert_at)",
            )
        )
    )


def approx_alert_thresholds(
    scored: DataFrame, rarities: Sequence[int] = RARITIES, accuracy: int = 20_000
) -> DataFrame:
    """Estimate per rule the score one bar in ``one_in`` exceeds, to ``1 / accuracy`` rank error."""
    stack_args = ", ".join(f"'{rule.anomaly_type}', {rule.score}" for rule in RULES)
    scores = scored.selectExpr(
        f"stack({len(RULES)}, {stack_args}) AS (anomaly_type, score)"
    )
    percentiles = ", ".join(double(1 - 1 / rarity) for rarity in rarities)
    estimates = (
        scores.where("score IS NOT NULL")
        .groupBy("anomaly_type")
        .agg(
            *named(
                scored_bars="count(*)",
                estimates=f"approx_percentile(score, array({percentiles}), {accuracy})",
            )
        )
    )
    threshold_map = (
        f"map_from_arrays(array({', '.join(map(str, rarities))}), estimates)"
    )
    return estimates.selectExpr(
        "*", f"explode({threshold_map}) AS (one_in, threshold)"
    ).select("anomaly_type", "one_in", "scored_bars", "threshold")

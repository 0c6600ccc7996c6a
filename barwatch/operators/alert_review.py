"""Alert analysis: episodes, restatements, forward returns, false positives and missed alerts.

*Labelled* bars are scored bars with an ``anomaly_type`` that is null where no rule fires.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barwatch.functions.columns import derive, named
from barwatch.functions.numbers import double, exceeds
from barwatch.functions.windows import RunningAggregate, lead
from barwatch.operators.anomalies import (
    PRICE_SPIKE,
    RULES,
    Thresholds,
    detector_volume_ratio,
    build_zscore_layers,
)
from barwatch.operators.cleaning import cap_volume
from barwatch.operators.features import build_features
from barwatch.plans.series import Series, series_operator
from barwatch.schemas import BAR_KEY

HORIZONS = (1, 5, 20)


@series_operator
def alert_episodes(labelled: Series) -> DataFrame:
    """Aggregate consecutive alerting bars into episodes. Only a non-alerting bar ends one."""
    # Gaps and islands: the running count of non-alerting bars is the episode ID.
    with_episode_id = labelled.keep("anomaly_type").with_windows(
        {
            "episode": RunningAggregate("sum", "int(anomaly_type IS NULL)"),
            "next_bar": lead("timestamp"),
        }
    )
    priority_cases = " ".join(
        f"WHEN bool_or({r.reported}) THEN '{r.priority}'" for r in RULES
    )
    agg_exprs = named(
        started_at="min(timestamp)",
        ended_at="max(timestamp)",
        bars="count(*)",
        **{rule.counter: f"count_if({rule.reported})" for rule in RULES},
        top_priority=f"CASE {priority_cases} END",
        ongoing="bool_or(next_bar IS NULL)",
    )
    alerts = with_episode_id.where("anomaly_type IS NOT NULL")
    episodes = alerts.summarise(
        lambda df: df.groupBy("ticker", "episode").agg(*agg_exprs)
    )
    return episodes.drop("episode")


def find_alert_restatements(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two alert tables, labelling each change as 'withdrawn', 'added' or 'retyped'."""
    before = old_df.selectExpr(
        *BAR_KEY, "anomaly_type AS old_type", "severity AS old_severity"
    )
    after = new_df.selectExpr(
        *BAR_KEY, "anomaly_type AS new_type", "severity AS new_severity"
    )
    changed = before.join(after, list(BAR_KEY), "full").where(
        "NOT (old_type <=> new_type)"
    )
    return changed.selectExpr(
        *BAR_KEY,
        """CASE WHEN new_type IS NULL THEN 'withdrawn'
                WHEN old_type IS NULL THEN 'added'
                ELSE 'retyped' END AS change_kind""",
        "old_type",
        "old_severity",
        "new_type",
        "new_severity",
    )


@series_operator
def alert_forward_returns(
    labelled: Series, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Aggregate forward returns by alert type, direction of the bar's own return and horizon."""
    with_future_closes = labelled.keep(
        "close", "daily_return", "anomaly_type"
    ).with_windows({f"close_{n}": lead("close", n) for n in horizons})
    stack_args = ", ".join(f"{n}, 100 * (close_{n} / close - 1)" for n in horizons)
    forward_returns = with_future_closes.to_frame().selectExpr(
        "coalesce(anomaly_type, 'No Alert') AS anomaly_type",
        "array('down', 'flat', 'up')[int(sign(daily_return)) + 1] AS direction",
        f"stack({len(horizons)}, {stack_args}) AS (horizon, forward_return)",
    )
    return (
        forward_returns.where("forward_return IS NOT NULL")
        .groupBy("anomaly_type", "direction", "horizon")
        .agg(
            *named(
                bars="count(*)",
                rising_bars="count_if(forward_return > 0)",
                mean_return_pct="avg(forward_return)",
                std_return_pct="stddev_samp(forward_return)",
            )
        )
    )


@series_operator
def split_adjusted_spikes(
    featured: Series, threshold: float = Thresholds.price_zscore
) -> DataFrame:
    """Return price spikes with their z-score recomputed on adjusted closes.

    ``confirmed`` is false for spikes caused by a split or dividend.
    """
    close_stats, close_score = build_zscore_layers(
        "close", "mean", "deviation", "z_score"
    )
    adj_stats, adj_score = build_zscore_layers(
        "adj_close", "adj_mean", "adj_deviation", "adj_z_score"
    )
    scored = featured.keep("close", "adj_close").with_windows(
        {**close_stats, **adj_stats}, {**close_score, **adj_score}
    )
    spikes = scored.to_frame().where(exceeds(PRICE_SPIKE.score, double(threshold)))
    return spikes.selectExpr(
        *BAR_KEY,
        "close",
        "adj_close",
        "z_score",
        "adj_z_score",
        f"{exceeds('abs(adj_z_score)', double(threshold))} IS TRUE AS confirmed",
    )


@series_operator
def hidden_volume_shocks(
    valid: Series, threshold: float = Thresholds.volume_ratio
) -> DataFrame:
    """Find bars that trigger a volume shock on raw volumes but not on capped volumes.

    ``valid`` holds clean bars with uncapped volumes. The raw and capped versions of a ticker are
    scored as two series in the same task, so their scores can be compared without a join.
    """
    is_shock = exceeds("detector_volume_ratio", double(threshold))

    def explode_versions(bars: DataFrame) -> DataFrame:
        versions = bars.selectExpr("*", "explode(array(false, true)) AS _capped")
        return derive(versions, volume="IF(_capped, volume, _delivered)").drop(
            "_delivered"
        )

    def pivot_versions(scores: DataFrame) -> DataFrame:
        pivoted = scores.groupBy(*BAR_KEY).agg(
            *named(
                raw_volume="max(volume) FILTER (WHERE NOT _capped)",
                raw_ratio="max(detector_volume_ratio) FILTER (WHERE NOT _capped)",
                volume="max(volume) FILTER (WHERE _capped)",
                volume_ratio="max(detector_volume_ratio) FILTER (WHERE _capped)",
            )
        )
        return pivoted.where("raw_volume IS NOT NULL AND volume IS NOT NULL")

    capped = cap_volume(valid.derive(_delivered="double(volume)"))
    featured = build_features(capped.map(explode_versions).split_by("_capped"))
    scored = detector_volume_ratio(featured.keep("volume"))
    return scored.where(f"IF(_capped, {is_shock} IS NOT TRUE, {is_shock})").summarise(
        pivot_versions
    )

"""Quote service health metrics, computed from fetch outcomes.

An *outcome* is one row per payload with its request, ``fetched_at`` and ``status``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barwatch.functions.columns import derive, named
from barwatch.functions.times import floor_minutes, micros_between
from barwatch.functions.windows import RunningAggregate
from barwatch.plans.series import Series
from barwatch.schemas import REQUEST_KEY

BURST_GAP_MINUTES = 30
RECOVERY_HOURS = 24

STATUS_COUNTERS = {
    "accepted": "accepted",
    "error": "errors",
    "throttled": "throttled",
    "unexpected": "unexpected",
    "malformed": "malformed",
}
# Aggregate expressions for merging partial hourly counts and partial bursts.
HOURLY_AGGREGATES = {
    **{name: f"sum({name})" for name in ("payloads", *STATUS_COUNTERS.values())},
    "failure_share": "sum(payloads - accepted) / sum(payloads)",
}
BURST_AGGREGATES = {
    "started_at": "min(started_at)",
    "ended_at": "max(ended_at)",
    "failures": "sum(failures)",
    "throttled": "sum(throttled)",
}


def to_hourly_counts(outcomes: DataFrame) -> DataFrame:
    """Add an hourly bucket and 0/1 status counters to each outcome, ready for aggregation."""
    counts = {
        name: f"bigint(status = '{status}')" for status, name in STATUS_COUNTERS.items()
    }
    return derive(
        outcomes, hour_start=floor_minutes("fetched_at", 60), payloads="1L", **counts
    )


def to_single_failure_bursts(outcomes: DataFrame) -> DataFrame:
    """Convert each failure to a single-failure burst with its time bucket, ``slot``.

    The slot length equals the burst gap, so all failures in a slot belong to the same burst.
    """
    return outcomes.where("status <> 'accepted'").selectExpr(
        "ticker",
        f"{floor_minutes('fetched_at', BURST_GAP_MINUTES)} AS slot",
        "fetched_at AS started_at",
        "fetched_at AS ended_at",
        "1L AS failures",
        "bigint(status = 'throttled') AS throttled",
    )


def failure_bursts(slots: DataFrame) -> DataFrame:
    """Sessionize each ticker's slot totals into bursts, split at gaps over ``BURST_GAP_MINUTES``.

    Slots per ticker are bounded by elapsed time, not failure count, so a plain window is skew-safe.
    """
    window = "OVER (PARTITION BY ticker ORDER BY slot)"
    exceeds_gap = (
        f"started_at > lag(ended_at) {window} + INTERVAL {BURST_GAP_MINUTES} MINUTES"
    )
    flagged = derive(slots, opens_burst=f"int(({exceeds_gap}) IS TRUE)")
    numbered = derive(flagged, burst=f"sum(opens_burst) {window}")
    return (
        numbered.groupBy("ticker", "burst")
        .agg(*named(**BURST_AGGREGATES))
        .drop("burst")
    )


def match_recoveries(
    outcomes: DataFrame, within_hours: int = RECOVERY_HOURS
) -> DataFrame:
    """Match each failure to the first strictly later accepted fetch of the same request.

    ``recovery_id`` and ``wait_seconds`` are null if there is none within ``within_hours``. Uses a
    running minimum in reverse time order to avoid joining failures to successes.
    """
    # On timestamp ties the failure sorts first, which keeps the success out of its window frame.
    with_sort_keys = derive(
        outcomes,
        countdown="TIMESTAMP_NTZ '1970-01-01' - fetched_at",
        usable="status = 'accepted'",
    )
    success_expr = "IF(usable, struct(fetched_at, payload_id), NULL)"
    within_limit = f"next.fetched_at <= fetched_at + INTERVAL {within_hours} HOURS"
    failures = (
        Series.of(
            with_sort_keys, key=REQUEST_KEY, order=["countdown", "usable", "payload_id"]
        )
        .with_windows({"next": RunningAggregate("min", success_expr)})
        .where("NOT usable")
        .derive(next=f"IF({within_limit}, next, NULL)")
    )
    return failures.to_frame().selectExpr(
        *outcomes.columns,
        "next.payload_id AS recovery_id",
        f"{micros_between('fetched_at', 'next.fetched_at')} / 1e6 AS wait_seconds",
    )

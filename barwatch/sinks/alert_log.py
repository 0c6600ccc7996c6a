"""Append-only log of raised alerts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from barwatch.functions.columns import listed, named
from barwatch.plans.staging import row_count, stage
from barwatch.schemas import BAR_KEY
from barwatch.sinks.files import write_parquet
from barwatch.sources.files import exists, read_parquet

log = logging.getLogger(__name__)

# Hash each bar key into a fixed-size bitmap, which is safe to broadcast for any number of keys.
_BITMAP_WORDS = 2**18
_WORD = f"pmod(shiftright(xxhash64({listed(BAR_KEY)}), 6), {_BITMAP_WORDS})"
_BIT = f"shiftleft(1L, int(xxhash64({listed(BAR_KEY)}) & 63))"


def append_alerts(
    alerts: DataFrame, path: str, skip_existing: bool = False
) -> DataFrame:
    """Append to the Parquet table at ``path``, creating it on first use, and return the table.

    Args:
        skip_existing: skip bars that already have an alert in the table, so a repeated or resumed
            load adds no duplicates. Existing rows are never modified either way.
    """
    spark = alerts.sparkSession
    if skip_existing and exists(spark, path):
        existing_keys = read_parquet(spark, path, alerts.schema).select(*BAR_KEY)
        alerts = _filter_new_alerts(stage(alerts), existing_keys)
    table = write_parquet(alerts, path, mode="append")
    log.info("%s now holds %d alerts", path, table.count())
    return table


def _filter_new_alerts(alerts: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Return the staged alerts whose bar keys are not in ``existing_keys``.

    Most alerts in a run already exist, so the anti join uses only the key columns. A bitmap of the
    new keys then prefilters the alerts, so few full rows reach the exact join.
    """
    new_keys = stage(
        alerts.select(*BAR_KEY).join(existing_keys, list(BAR_KEY), "left_anti")
    )
    if not row_count(new_keys):
        return alerts.where("false")
    bitmap = new_keys.groupBy(*named(_word=_WORD)).agg(*named(_bits=f"bit_or({_BIT})"))
    in_bitmap = expr(f"_word = {_WORD} AND (_bits & {_BIT}) <> 0")
    candidates = alerts.join(broadcast(bitmap), in_bitmap, "left_semi")
    return candidates.join(
        new_keys, [candidates[n].eqNullSafe(new_keys[n]) for n in BAR_KEY], "left_semi"
    )

"""Data quality reports on the raw rows that cleaning drops or changes, for review and resending."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barwatch.functions.columns import derive, missing_value_conditions, named
from barwatch.operators import cleaning
from barwatch.plans.series import Series
from barwatch.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUE_COLUMNS, PRICE_COLUMNS

_PRICES_IN_RANGE = cleaning.prices_in_range_expr(PRICE_COLUMNS)


def _delivered(raw: DataFrame) -> DataFrame:
    return raw.selectExpr("seq", *BAR_COLUMNS)


def _missing_count_expr(raw: DataFrame) -> str:
    return " + ".join(
        f"int({check})" for check in missing_value_conditions(raw, BAR_COLUMNS)
    )


def audit_cleaning(raw: DataFrame) -> DataFrame:
    """Return a single row of counts showing the effect of each cleaning step."""
    raw = _delivered(raw)
    input_stats = derive(raw, missing=_missing_count_expr(raw)).agg(
        *named(
            rows_in="count(*)",
            missing_cells="sum(missing)",
            incomplete_rows="count_if(missing > 0)",
        )
    )
    deduplicated = (
        Series.of(raw).map(cleaning.first_copies).derive(priced=_PRICES_IN_RANGE)
    )
    with_bounds = cleaning.with_volume_bound(
        deduplicated, volume="IF(priced, volume, NULL)"
    )
    output_stats = with_bounds.to_frame().agg(
        *named(
            bad_price_rows="count_if(NOT priced)",
            inverted_rows="count_if(priced AND high < low)",
            capped_rows="count_if(priced AND volume > volume_bound)",
            rows_out="count_if(priced)",
        )
    )
    stats = input_stats.unionByName(output_stats, allowMissingColumns=True)
    return stats.agg(
        *named(**{n: f"coalesce(sum({n}), 0)" for n in stats.columns})
    ).selectExpr(
        *input_stats.columns,
        "rows_in - incomplete_rows - bad_price_rows - rows_out AS duplicate_rows",
        *output_stats.columns,
        "rows_in - rows_out AS rows_removed",
    )


def get_quarantined_bars(raw: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning drops, labelled 'incomplete', 'duplicate' or 'bad_price'.

    For a duplicate, ``first_seq`` is the ``seq`` of the row that deduplication retained.
    """
    raw = _delivered(raw)
    incomplete = raw.where(f"{_missing_count_expr(raw)} > 0")
    complete = Series.of(cleaning.drop_incomplete(raw), key=BAR_KEY, order=["seq"])
    dropped = (
        complete.with_totals(lowest_seq="min(seq)")
        .where(f"seq > lowest_seq OR NOT ({_PRICES_IN_RANGE})")
        .derive(
            reason="IF(seq > lowest_seq, 'duplicate', 'bad_price')",
            first_seq="IF(seq > lowest_seq, lowest_seq, NULL)",
        )
        .drop("lowest_seq")
    )
    labelled = derive(incomplete, reason="'incomplete'", first_seq="bigint(NULL)")
    return labelled.unionByName(dropped.to_frame())


def get_repaired_bars(raw: DataFrame) -> DataFrame:
    """Return raw and cleaned values for bars that had high and low swapped or volume capped."""
    deduplicated = Series.of(_delivered(raw)).map(cleaning.first_copies)
    normalised = deduplicated.derive(raw_high="high", raw_low="low").map(
        cleaning.tidy_prices
    )
    repairs = cleaning.with_volume_bound(normalised).to_frame()
    return repairs.selectExpr(
        *BAR_KEY,
        "seq",
        "raw_high < raw_low AS swapped",
        "(volume > volume_bound) IS TRUE AS capped",
        "raw_high",
        "raw_low",
        "volume AS raw_volume",
        "high",
        "low",
        f"{cleaning.CAPPED_VOLUME} AS volume",
    ).where("swapped OR capped")


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Find duplicate bars with differing values, where keeping the first discards a correction."""
    return (
        Series.of(_delivered(raw))
        .map(cleaning.drop_incomplete)
        .summarise(_find_conflicting_duplicates)
    )


def _find_conflicting_duplicates(copies: DataFrame) -> DataFrame:
    versions = copies.groupBy(*BAR_KEY, *BAR_VALUE_COLUMNS).agg(
        *named(rows="count(*)", earliest="min(seq)", latest="max(seq)")
    )
    bars = versions.groupBy(*BAR_KEY).agg(
        *named(
            copies="sum(rows)",
            versions="count(*)",
            first_seq="min(earliest)",
            last_seq="max(latest)",
            first_close="min_by(close, earliest)",
            last_close="max_by(close, latest)",
            first_volume="min_by(volume, earliest)",
            last_volume="max_by(volume, latest)",
        )
    )
    return bars.where("versions > 1")

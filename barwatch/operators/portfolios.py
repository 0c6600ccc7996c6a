"""Performance of watchlists as equal-weighted portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barwatch.functions.columns import derive, named
from barwatch.functions.numbers import snap_to_zero
from barwatch.plans.series import Series, series_operator
from barwatch.plans.shuffles import repartition_by_row_count
from barwatch.plans.skew import join_lookup

# Approximate size of a multi-year array of daily returns, measured in narrow rows.
_HISTORY_WIDTH = 100
# Pre-aggregate large watchlists in chunks of this many symbols, so no task gets every history.
_SYMBOLS_PER_PART = 500


@series_operator
def watchlist_performance(clean: Series, watchlists: DataFrame) -> DataFrame:
    """Compute each watchlist's equal-weighted daily return, cumulative growth and drawdown.

    A ticker's price on a date is its last positive adjusted close, and a date's return is the mean
    over the symbols that have one. Each ticker's history is collected into one row before the join,
    so a ticker on every watchlist is handled as a skewed lookup key. The histories are exploded
    after repartitioning by their total day count, and all windows have at most one row per date.
    """

    def collect_return_histories(bars: DataFrame) -> DataFrame:
        daily = bars.groupBy("ticker", "bar_date").agg(
            *named(price="max_by(adj_close, timestamp)")
        )
        daily = derive(
            daily,
            ratio="price / lag(price) OVER (PARTITION BY ticker ORDER BY bar_date)",
        )
        by_ticker = daily.where("ratio IS NOT NULL").groupBy("ticker")
        return by_ticker.agg(*named(history="collect_list(struct(bar_date, ratio))"))

    valid_bars = clean.where("adj_close > 0").derive(bar_date="date(timestamp)")
    members = watchlists.selectExpr(
        "watchlist_id", "posexplode(array_distinct(symbols))"
    )
    members = members.selectExpr(
        "watchlist_id", f"pos DIV {_SYMBOLS_PER_PART} AS part", "col AS ticker"
    )
    histories = derive(
        valid_bars.summarise(collect_return_histories), days="size(history)"
    )
    daily = _compute_mean_returns(
        join_lookup(members, histories, ["ticker"], width=_HISTORY_WIDTH)
    )
    running_window = "OVER (PARTITION BY watchlist_id ORDER BY bar_date)"
    daily = derive(daily, growth=f"exp(sum(log1p(portfolio_return)) {running_window})")
    daily = derive(
        daily, drawdown=f"1 - growth / greatest(max(growth) {running_window}, 1)"
    )
    return derive(daily, drawdown=snap_to_zero("drawdown"))


def _compute_mean_returns(holdings: DataFrame) -> DataFrame:
    """Compute the count and mean of member returns per watchlist and date."""
    return_count = holdings.selectExpr("coalesce(sum(days), 0)").first()[0]
    partition_key = ("watchlist_id", "part")
    partial_sums = (
        repartition_by_row_count(holdings, partition_key, return_count)
        .selectExpr(*partition_key, "inline(history)")
        .groupBy(*partition_key, "bar_date")
        .agg(*named(symbols="count(*)", total="sum(ratio - 1)"))
    )
    grouped = repartition_by_row_count(
        partial_sums, ["watchlist_id"], return_count
    ).groupBy("watchlist_id", "bar_date")
    mean_return = snap_to_zero("sum(total) / sum(symbols)")
    return grouped.agg(
        *named(priced_symbols="sum(symbols)", portfolio_return=mean_return)
    )

"""Small synthetic input tables with edge-case rows for tests."""

from __future__ import annotations

import math
import random
from datetime import datetime
from pathlib import Path

from barwatch.schemas import BAR_COLUMNS, PRICE_COLUMNS
from tests.support import (
    NOW,
    bar,
    day,
    with_feed_metadata,
    make_payload,
    random_walk,
    make_series_body,
    write_landed_tables,
)

_TICKERS = ["", "AAA", "aaa", "😀", "\uffff", 'A,"B"']
_TIMES = [
    datetime(1, 1, 8),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    NOW,
    datetime(9999, 1, 1),
]
_PRICES = [-0.0, 0.004, 9999.996, 10_000.0, 1e308, -math.inf, math.nan]


def _make_raw_bars(rng: random.Random) -> list[dict]:
    bars = [
        row
        for seed, ticker in enumerate(_TICKERS)
        for row in random_walk(ticker, 90, seed // 2)
    ]
    bars += random_walk("INTRADAY", 300, seed=9, step=0.1)
    bars += [row | {"close": 100.0} for row in random_walk("PEGGED", 60, seed=10)]
    bars += [
        row | {"volume": -row["volume"]} for row in random_walk("NEGATIVE", 60, seed=11)
    ]
    bars += [
        bar(i, ticker="HALTED", high=100.0, low=100.0, volume=i // 55)
        for i in range(60)
    ]
    for row in rng.sample(bars, 12):
        bars.append(row | {"timestamp": rng.choice(_TIMES)})
        bars.append(row | {rng.choice(PRICE_COLUMNS): rng.choice(_PRICES)})
        bars.append(row | {rng.choice(BAR_COLUMNS): None})
    bars += [bar(50, volume=i % 5) for i in range(500)]
    rng.shuffle(bars)
    return [
        row | {"loaded_at": day(row["seq"] / 4)} for row in with_feed_metadata(bars)
    ]


def _make_payloads() -> list[dict]:
    original_bars = random_walk("AAA", 30, seed=0)
    revised_bars = [row | {"close": 1.0} for row in original_bars[10:20]]
    bodies = [
        make_series_body(original_bars),
        make_series_body(revised_bars),
        None,
        make_series_body(original_bars),
        make_series_body([]),
    ]
    return [
        make_payload(-i, body, day(100 + i // 2)) for i, body in enumerate(bodies)
    ] * 2


def write_edge_case_tables(data_dir: Path) -> str:
    """Write the edge-case tables and return their directory path."""
    symbol_lists = [
        [*_TICKERS, None],
        ["PEGGED", "INTRADAY", "AAA", "AAA", ""],
        [],
        None,
    ]
    return write_landed_tables(
        data_dir,
        raw_bars=_make_raw_bars(random.Random(1)),
        quote_payloads=_make_payloads(),
        watchlists=[
            {"watchlist_id": i, "symbols": symbols}
            for i, symbols in enumerate(symbol_lists)
        ],
    )

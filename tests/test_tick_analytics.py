"""Test numeric edge cases in tick analytics, and sigma clipping against a brute-force reference."""

from statistics import fmean, pstdev

import pytest

from tests.rows import make_input_df, to_epoch_ms, make_tick
from tests.support import assert_matches_sql, assert_same_rows, connect_duckdb
from tickmart.analytics.intraday import trailing_vwap, volume_bars
from tickmart.analytics.outliers import clipped_daily_bars
from tickmart.analytics.ticks import clean_ticks
from tickmart.functions.times import DAY_MS
from tickmart.plans.catalog import named_queries, get_reference_sql
from tickmart.plans.inputs import read_ticks

START = to_epoch_ms("2024-05-01T10:20:00")


def brute_force_clipped_bars(ticks_df):
    ticks_by_symbol_date = {}
    for row in ticks_df.collect():
        ticks_by_symbol_date.setdefault((row.symbol, row.trade_date), []).append(row)
    for key, rows in ticks_by_symbol_date.items():
        remaining, rounds = rows, 0
        while True:
            prices = [row.price for row in remaining]
            mean, threshold = fmean(prices), 3.5 * pstdev(prices)
            inliers = [
                row
                for row in remaining
                if threshold == 0 or abs(row.price - mean) <= threshold
            ]
            if len(inliers) == len(remaining):
                break
            remaining, rounds = inliers, rounds + 1
        vwap = sum(row.notional_usd for row in remaining) / sum(
            row.quantity for row in remaining
        )
        yield *key, rounds, len(remaining), len(rows) - len(remaining), max(
            prices
        ), min(prices), vwap


def test_clipped_bars_match_brute_force(spark, folder):
    bars_df = named_queries()["clipped_daily_bars"](spark, folder)
    assert_same_rows(bars_df, brute_force_clipped_bars(read_ticks(spark, folder)))


@pytest.mark.parametrize("most_prices_per_task", [0, 5, 100])
def test_clipping_is_independent_of_task_size_limit(spark, most_prices_per_task):
    prices_by_pair = {
        "NESTED": [100 + i % 7 for i in range(60)] + [1e9, 1e4, 300, 1],
        "SINGLE": [5.0] * 30 + [50.0],
        "FROZEN": [0.1] * 30,
    }
    rows = [
        make_tick(pair, trade_id, START, float(price), 1.0 + trade_id % 3)
        for pair in prices_by_pair
        for trade_id, price in enumerate(prices_by_pair[pair])
    ]
    ticks_df = clean_ticks(make_input_df(spark, "raw_trades", rows))
    bars = clipped_daily_bars(
        ticks_df, most_prices_per_task=most_prices_per_task
    ).collect()
    assert {bar.symbol: bar.rounds for bar in bars} == {
        "NESTED": 3,
        "SINGLE": 1,
        "FROZEN": 0,
    }
    assert_same_rows(bars, brute_force_clipped_bars(ticks_df))


def test_trailing_vwap_keeps_precision_after_large_trade_exits_window(spark):
    rows = [
        make_tick("BTCUSDT", 1, START, 1e9, 1e9),
        make_tick("BTCUSDT", 2, START + DAY_MS - 1, 2.0, 1e-6),
        make_tick("BTCUSDT", 3, START + DAY_MS, 4.0, 1e-6),
        make_tick("BTCUSDT", 4, START + DAY_MS, 6.0, 1e-6),
    ]
    vwap_df = trailing_vwap(clean_ticks(make_input_df(spark, "raw_trades", rows)))
    expected = [(1, 1, 1e9), (2, 2, 1e9), (3, 3, 4.0), (4, 3, 4.0)]
    assert_same_rows(vwap_df.select("trade_id", "trades_24h", "vwap_24h"), expected)


def test_volume_bar_numbering_handles_notional_beyond_int64(spark):
    rows = [make_tick("BTCUSDT", trade_id, START, 1e10, 1e9) for trade_id in range(3)]
    bars_df = volume_bars(clean_ticks(make_input_df(spark, "raw_trades", rows)))
    assert_same_rows(bars_df.select("bar_no"), [[0], [2 * 10**14], [4 * 10**14]])


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "name",
    [
        "volume_bars",
        "price_spikes",
        "trade_id_gaps",
        "feed_outages",
        "market_share_history",
    ],
)
def test_order_dependent_queries_match_reference_across_partitions(
    spark, odd_folder, name
):
    result_df = named_queries()[name](spark, odd_folder)
    assert_matches_sql(result_df, connect_duckdb(odd_folder), get_reference_sql(name))

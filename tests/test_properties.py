"""Property-based tests that results are independent of input order and partitioning."""

from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.rows import at, make_input_df, to_epoch_ms, make_tick
from tests.support import assert_same_rows
from tickmart.models.metrics import daily_ohlcv
from tickmart.models.staging import stage_trades

# Use narrow value ranges around one midnight so that duplicate IDs, seconds and rows are common.
TRADES = st.tuples(
    st.sampled_from(["BTCUSDT", "btcusdt", "ETHUSDT"]),
    st.integers(1, 4),
    st.integers(-1500, 1500).map(lambda offset: to_epoch_ms("2024-05-01") + offset),
    st.integers(-1, 5).map(float),
    st.integers(-1, 2).map(float),
)


def brute_force_bars(trades):
    ticks = [
        (s.upper(), at(t).date(), t // 1000, n, p, q)
        for s, n, t, p, q in trades
        if p > 0
    ]
    for group_key, group in groupby(sorted(ticks), lambda row: row[:2]):
        prices, sizes = zip(*(row[4:] for row in group))
        volume = sum(price * size for price, size in zip(prices, sizes))
        vwap = volume / sum(sizes) if sum(sizes) else None
        yield *group_key, prices[0], max(prices), min(prices), prices[-1], volume, len(
            prices
        ), vwap


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(trades=st.lists(TRADES, min_size=5, max_size=60), partitions=st.integers(1, 5))
def test_daily_bars(spark, trades, partitions):
    raw_df = make_input_df(
        spark, "raw_trades", [make_tick(*trade) for trade in trades]
    ).repartition(partitions)
    assert_same_rows(daily_ohlcv(stage_trades(raw_df)), brute_force_bars(trades))

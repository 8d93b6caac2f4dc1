"""Test named queries on small synthetic inputs against hand-calculated results."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import exp, log, sqrt

import pytest

from tests.rows import (
    at,
    iso,
    make_message,
    to_epoch_ms,
    score,
    make_snapshot,
    make_tick,
    make_trade_message,
    write_table,
)
from tests.support import assert_same_rows
from tickmart.plans.catalog import named_queries
from tickmart.sources.schemas import INPUT_TABLES

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000
SUNDAY = to_epoch_ms("2024-01-07")
BITCOIN_PAIR_MAPPING = [{"symbol": "BTCUSDT", "coin_id": "bitcoin"}]
EXAMPLES = {}


def example(name, columns, expected, where="true", **tables):
    EXAMPLES[name] = columns.split(), expected, where, tables


def jan(day):
    return date(2024, 1, day)


def make_btc_tick(trade_id, offset_ms, price, quantity=1.0, **overrides):
    """Build a BTCUSDT tick ``offset_ms`` milliseconds after the start of Sunday, January 7."""
    return (
        make_tick("BTCUSDT", trade_id, SUNDAY + offset_ms, price, quantity) | overrides
    )


def make_price_snapshots(coin, prices_by_day, **overrides):
    return [
        make_snapshot(coin, jan(day), price, **overrides)
        for day, price in prices_by_day.items()
    ]


def make_market_cap_snapshots(day, price=1.0, **caps):
    return [
        make_snapshot(coin, jan(day), price, market_cap_usd=cap)
        for coin, cap in caps.items()
    ]


def make_market_response(response_id, price, status=200, page_no=1):
    body = json.dumps([{"id": "a", "symbol": "a", "name": "A", "current_price": price}])
    metadata = {"response_id": response_id, "run_date": jan(7), "page_no": page_no}
    return metadata | {
        "fetched_at": at(SUNDAY + response_id * HOUR),
        "http_status": status,
        "body": body,
    }


def with_received_at(row, offset_ms):
    return row | {"received_at": at(SUNDAY + offset_ms)}


example(
    "dedup_trades",
    "symbol trade_id price notional_usd",
    [("BTCUSDT", 1, 6.0, 12.0), ("BTCUSDT", 2, 9.0, 9.0), (" BTCUSDT", 1, 3.0, 3.0)],
    raw_trades=[
        make_btc_tick(1, 0, 7.0, ingested_at=None),
        make_btc_tick(1, 0, 6.0, 2.0, symbol="btcusdt"),
        make_btc_tick(1, 99, 8.0, 0.0),
        make_btc_tick(1, 0, 3.0, symbol=" BTCUSDT"),
        make_btc_tick(2, 0, 9.0),
        make_btc_tick(2, 0, 8.0),
        make_btc_tick(None, 0, 1.0),
    ],
)
example(
    "intraday_ohlcv",
    "bar_minutes bar_start open_price high_price low_price close_price volume_usd trade_count vwap",
    [
        (1, at(SUNDAY), 2.0, 6.0, 2.0, 6.0, 20.0, 2, 5.0),
        (1, at(SUNDAY + MINUTE), 1.0, 1.0, 1.0, 1.0, 1.0, 1, 1.0),
        (15, at(SUNDAY), 2.0, 6.0, 1.0, 1.0, 21.0, 3, 4.2),
        (60, at(SUNDAY), 2.0, 6.0, 1.0, 1.0, 21.0, 3, 4.2),
    ],
    raw_trades=[
        make_btc_tick(3, MINUTE - 1, 6.0, 3.0),
        make_btc_tick(2, MINUTE - 1, 2.0),
        make_btc_tick(1, MINUTE, 1.0),
    ],
)
example(
    "realized_volatility",
    "trade_date slot_count realized_volatility",
    [(jan(6), 1, None), (jan(7), 3, sqrt(log(2) ** 2 + log(8) ** 2))],
    raw_trades=[
        make_btc_tick(*row)
        for row in [
            (1, -1, 50.0),
            (2, 0, 9.0),
            (3, 1, 4.0),
            (4, 5 * MINUTE, 8.0),
            (5, HOUR, 1.0),
        ]
    ],
)
example(
    "taker_flow",
    "trade_count buy_volume_usd sell_volume_usd unknown_volume_usd buy_share",
    [(3, 1.0, 3.0, 5.0, 0.25), (1, 0.0, 0.0, 7.0, None)],
    raw_trades=[
        make_btc_tick(1, 0, 1.0),
        make_btc_tick(2, 1, 3.0, is_buyer_maker=True),
        make_btc_tick(3, HOUR - 1, 5.0, is_buyer_maker=None),
        make_btc_tick(4, HOUR, 7.0, is_buyer_maker=None),
    ],
)
example(
    "price_impact",
    "hour_count slope intercept r_squared",
    [(10, 0.02, 0.01, 1.0)],
    raw_trades=[
        make_btc_tick(
            2 * hour + is_close,
            hour * HOUR,
            exp(is_close * log_return),
            is_buyer_maker=log_return < 0,
        )
        for hour, log_return in enumerate([0.03, -0.01] * 5)
        for is_close in (0, 1)
    ]
    + [make_btc_tick(99, DAY, 5.0)],
)
example(
    "trading_hour_profile",
    "day_of_week hour is_weekend trade_count active_days volume_usd volume_share",
    [(0, 0, True, 3, 2, 3.0, 0.75), (1, 23, False, 1, 1, 1.0, 0.25)],
    raw_trades=[
        make_btc_tick(*row, 1.0) for row in enumerate([0, 1, 7 * DAY, 2 * DAY - 1])
    ],
)
example(
    "largest_trades",
    "position trade_id day_share",
    [(1, 5, 0.5), (2, 0, 0.1), (3, 1, 0.1), (4, 2, 0.1), (5, 3, 0.1)],
    raw_trades=[make_btc_tick(i, 9 - i, 5.0 if i == 5 else 1.0) for i in range(6)],
)
example(
    "price_spikes",
    "trade_id reference_price price_ratio",
    [(6, 9.0, 2.0)],
    raw_trades=[
        make_btc_tick(i, i, price)
        for i, price in enumerate([8.0, 8.0, 8.0, 12.0, 99.0, 10.0, 18.0])
    ],
)
example(
    "clipped_daily_bars",
    "kept_count removed_count",
    [(53, 0)] * 30,
    raw_trades=[
        make_btc_tick(100 * day + i, day * DAY, 0.1 * (day + 1) + 0.7 * (i < 4))
        for day in range(30)
        for i in range(53)
    ],
)
example(
    "snapshot_tick_deviation",
    "market_date trade_id tick_price price_ratio",
    [(jan(6), None, None, None), (jan(7), 2, 6.0, 1.5), (jan(20), 3, 9.0, None)],
    raw_trades=[
        make_btc_tick(1, HOUR, 5.0),
        make_btc_tick(2, HOUR, 6.0),
        make_btc_tick(3, HOUR + 1, 9.0),
    ],
    raw_markets=make_price_snapshots("bitcoin", {6: 4.0, 7: 4.0, 20: 0.0})
    + make_price_snapshots("other", {7: 1.0}),
    pair_coins=BITCOIN_PAIR_MAPPING,
)
example(
    "suggest_pair_coins",
    "symbol coin_id matched_days agreeing_days candidate_coins configured_coin_id",
    [("BTCUSDT", "copy", 3, 2, 3, "bitcoin")],
    raw_trades=[make_btc_tick(day, day * DAY, 100.0) for day in range(3)],
    raw_markets=make_price_snapshots("bitcoin", {7: 100.0, 8: 0.0}, symbol="btc")
    + make_price_snapshots("copy", {7: 80.0, 8: 125.0, 9: 126.0}, symbol="BTC")
    + make_price_snapshots("double", {7: 100.0, 8: 100.0}, symbol="BTC"),
    pair_coins=BITCOIN_PAIR_MAPPING,
)

RENAMED_COIN_SNAPSHOTS = [
    make_snapshot("a", jan(day), 1.0, name=name)
    for day, name in [(1, "Old"), (3, "Old"), (4, None), (5, None), (9, "Old")]
]
example(
    "coin_first_seen",
    "name first_seen_date",
    [("Old", jan(1)), (None, jan(4))],
    raw_markets=RENAMED_COIN_SNAPSHOTS,
)
example(
    "coin_name_history",
    "version_no name valid_from valid_to is_current",
    [
        (1, "Old", jan(1), jan(4), False),
        (2, None, jan(4), jan(9), False),
        (3, "Old", jan(9), None, True),
    ],
    raw_markets=RENAMED_COIN_SNAPSHOTS,
)
example(
    "star_join",
    "name full_date week day_of_week is_weekend score rolling_7d_avg_price",
    [("New", jan(7), 1, 0, True, 20, 2.0), ("New", jan(8), 2, 1, False, None, 4.0)],
    raw_markets=[
        make_snapshot("a", "2023-12-31", 1.0),
        *make_price_snapshots("a", {7: 3.0}),
        *make_price_snapshots("a", {8: 8.0}, name="New"),
    ],
    raw_sentiment=[score(jan(7), 20)],
)

TOP_20_MARKET_CAPS = {f"c{i:02d}": 100 - i for i in range(20)}
example(
    "top_coins",
    "market_date position coin_id",
    [(jan(1), 1, "B"), (jan(1), 2, "a"), (jan(1), 3, "A"), (jan(2), 20, "c19")],
    where="day(market_date) = 1 OR position >= 20",
    raw_markets=make_market_cap_snapshots(1, a=5, B=5, A=None)
    + make_market_cap_snapshots(2, **TOP_20_MARKET_CAPS, small=1),
)
example(
    "top_coin_changes",
    "market_date coin_id previous_date movement position",
    [(jan(4), "new", jan(1), "entered", 1), (jan(4), "c19", jan(1), "left", 20)],
    raw_markets=make_market_cap_snapshots(1, **TOP_20_MARKET_CAPS, new=1)
    + make_market_cap_snapshots(4, **TOP_20_MARKET_CAPS, new=500),
)
example(
    "market_share_history",
    "market_date coin_id pct_of_total cap_rank rank_change",
    [
        (jan(1), "a", 40.0, 1, None),
        (jan(1), "b", 40.0, 1, None),
        (jan(1), "c", 20.0, 3, None),
        (jan(2), "c", 100.0, 1, 2),
        (jan(4), "c", None, 1, None),
    ],
    raw_markets=make_market_cap_snapshots(1, a=2, b=2, c=1)
    + make_market_cap_snapshots(2, a=None, c=7)
    + make_market_cap_snapshots(4, c=0),
)
example(
    "cap_weighted_index",
    "market_date member_count growth index_level",
    [(jan(1), 0, 1.0, 1000.0), (jan(3), 2, 1.75, 1750.0), (jan(4), 1, 0.5, 875.0)],
    raw_markets=[
        *make_market_cap_snapshots(1, a=3, b=1, gone=9),
        *make_market_cap_snapshots(3, 2.0, a=6),
        *make_market_cap_snapshots(3, b=1, new=9),
        *make_market_cap_snapshots(4, a=3),
    ],
)
example(
    "coin_returns",
    "market_date daily_return volatility_30d drawdown",
    [
        (jan(1), None, None, 0.0),
        (jan(2), 1.0, None, 0.0),
        (jan(3), -0.5, 1.5 / sqrt(2), -0.5),
        (jan(5), None, 1.5 / sqrt(2), -0.25),
        (date(2024, 2, 1), None, None, 0.0),
    ],
    raw_markets=[
        *make_price_snapshots("a", {1: 2.0, 2: 4.0, 3: 2.0, 4: 0.0, 5: 3.0}),
        make_snapshot("a", "2024-02-01", 9.0),
    ],
)
example(
    "benchmark_betas",
    "coin_id benchmark_id common_days beta correlation",
    [
        ("bitcoin", "bitcoin", 20, 1.0, 1.0),
        ("contrary", "bitcoin", 20, -2.5, -1.0),
        ("pegged", "bitcoin", 20, 0.0, None),
    ],
    raw_markets=[
        make_snapshot(coin, jan(day + 1), prices[day % 2])
        for coin, prices, num_days in [
            ("bitcoin", (1.0, 2.0), 21),
            ("contrary", (4.0, 1.0), 21),
            ("pegged", (1.0, 1.0), 21),
            ("young", (1.0, 2.0), 20),
        ]
        for day in range(num_days)
    ],
)
example(
    "returns_by_sentiment",
    "classification day_count avg_volume_usd return_days up_days avg_next_return",
    [
        ("Fear", 2, 5000.0, 2, 1, 0.25),
        ("fear", 1, 5000.0, 0, 0, None),
        (None, 1, None, 0, 0, None),
    ],
    raw_markets=make_price_snapshots("a", {1: 2.0, 2: 4.0, 3: 2.0})
    + make_price_snapshots("a", {5: 9.0}, total_volume_usd=None),
    raw_sentiment=[score(jan(1), 1), score(jan(2), 1), score(jan(3), 1, "fear")],
)
example(
    "period_rollup",
    "period period_start open_price close_price volume_usd market_cap_usd day_count",
    [
        ("week", jan(1), 1.0, 2.0, 10_000.0, 1_000_000, 2),
        ("week", jan(8), 3.0, 3.0, 5000.0, None, 1),
        ("month", jan(1), 1.0, 3.0, 15_000.0, None, 3),
        ("quarter", jan(1), 1.0, 3.0, 15_000.0, None, 3),
    ],
    raw_markets=make_price_snapshots("a", {2: 1.0, 7: 2.0})
    + make_price_snapshots("a", {8: 3.0}, market_cap_usd=None),
)
example(
    "filled_daily_prices",
    "full_date close_price days_stale avg_7_days",
    [(jan(7), 1.0, 5, 2.0), (jan(8), 1.0, 6, 1.0), (jan(9), 15.0, 0, 3.0)],
    where="day(full_date) >= 7",
    raw_markets=make_price_snapshots("a", {1: 8.0, 2: 1.0, 9: 15.0}),
)

# The rolling averages are 4, 3, 4, 4, 5, 4.5, 5 and 5.
VOLATILE_SNAPSHOTS = make_price_snapshots(
    "a", {1: 4.0, 2: 2.0, 4: 6.0, 5: 4.0, 6: 9.0, 7: 2.0, 8: 8.0, 9: 4.0}
)
example(
    "rolling_avg_crossovers",
    "market_date direction rolling_7d_avg_price",
    [
        (jan(4), "above", 4.0),
        (jan(7), "below", 4.5),
        (jan(8), "above", 5.0),
        (jan(9), "below", 5.0),
    ],
    raw_markets=VOLATILE_SNAPSHOTS,
)
example(
    "backtest_crossovers",
    "coin_id step_count held_steps entry_count strategy_growth hold_growth trough_ratio",
    [("a", 7, 4, 2, 1 / 6, 1.0, 1 / 9), ("b", 1, 0, 0, 1.0, 3.0, 1.0)],
    raw_markets=VOLATILE_SNAPSHOTS
    + make_price_snapshots("b", {1: 1.0, 2: 0.0, 3: 3.0}),
)
example(
    "momentum_indicators",
    "market_date ema_12 ema_26 rsi_14",
    [
        (jan(1), 1.0, 1.0, None),
        (jan(2), 1.0, 1.0, None),
        (jan(5), 55.0, 27.0, 100.0),
        (jan(6), 55 - 108 / 13, 27 - 52 / 27, 1300 / 27),
    ],
    raw_markets=make_price_snapshots("a", {1: 1.0, 2: 1.0, 5: 352.0, 6: 1.0}),
)

example(
    "orphan_keys",
    "relation orphan_value row_count",
    [
        ("tick_pair", "DOGE", 2),
        ("pair_coin", "bitcoin", 1),
        ("snapshot_date", "2023-12-31", 1),
        ("snapshot_sentiment", "2024-01-07", 2),
        ("bar_snapshot", "bitcoin|2024-01-07", 1),
    ],
    raw_trades=[
        make_btc_tick(1, 0, 1.0, symbol=pair)
        for pair in ("BTCUSDT", "doge", "DOGE", None)
    ],
    raw_markets=[
        make_snapshot("a", "2023-12-31", 1.0),
        *make_market_cap_snapshots(7, a=1, b=1),
    ],
    raw_sentiment=[score("2023-12-31", 5)],
    pair_coins=BITCOIN_PAIR_MAPPING,
)
example(
    "calendar_coverage",
    "full_date coin_count tick_priced_count trade_count has_sentiment",
    [(jan(7), 2, 1, 3, True), (jan(8), 0, 0, 0, False)],
    where="full_date BETWEEN '2024-01-07' AND '2024-01-08'",
    raw_trades=[make_btc_tick(i, 0, 1.0) for i in range(3)],
    raw_markets=make_market_cap_snapshots(7, bitcoin=1, other=1),
    raw_sentiment=[score(jan(7), 5)],
    pair_coins=BITCOIN_PAIR_MAPPING,
)
example(
    "frozen_prices",
    "price first_date last_date snapshot_count",
    [(1.0, jan(1), jan(5), 3)],
    raw_markets=make_price_snapshots(
        "a", {1: 1.0, 2: 1.0, 5: 1.0, 6: 2.0, 7: 1.0, 8: 1.0}
    ),
)
example(
    "tick_corrections",
    "trade_id version_count first_price last_price time_shift_ms",
    [(1, 3, 5.0, 6.0, 20)],
    raw_trades=[
        make_btc_tick(1, 0, 5.0),
        make_btc_tick(1, 10, 9.0),
        make_btc_tick(1, 20, 6.0),
        make_btc_tick(2, 0, 5.0),
        make_btc_tick(2, 0, 5.0),
    ],
)
example(
    "duplicate_trade_ids",
    "trade_id row_count pair_count surplus_rows conflicting",
    [(1, 3, 2, 1, False), (2, 2, 1, 1, True)],
    raw_trades=[
        *[
            make_btc_tick(1, 0, 5.0),
            make_btc_tick(1, 9, 5.0, symbol="btcusdt"),
            make_btc_tick(1, 0, 7.0, symbol=None),
        ],
        *[make_btc_tick(2, 0, 5.0), make_btc_tick(2, 0, 5.0) | {"quantity": None}],
        *[make_btc_tick(3, 0, 5.0), make_btc_tick(3, 0, 0.0)],
    ],
)
example(
    "restated_bars",
    "trade_date late_ticks published_close close_price published_volume volume_usd",
    [(jan(7), 1, 2.0, 4.0, 3.0, 7.0), (jan(6), 1, None, 8.0, None, 8.0)],
    raw_trades=[
        make_btc_tick(1, 0, 1.0, ingested_at=None),
        make_btc_tick(2, 0, 2.0, ingested_at="2024-01-08T02:59:59"),
        make_btc_tick(3, 0, 4.0, ingested_at="2024-01-08T03:00:00"),
        make_btc_tick(4, -1, 8.0, ingested_at="2024-01-08T02:59:59"),
        make_btc_tick(5, DAY, 1.0),
    ],
)
example(
    "loaded_row_counts",
    "source symbol load_day row_count last_ingested_at",
    [
        ("trades", "BTCUSDT", "2024-01-07", 2, iso(SUNDAY + 59)),
        ("trades", "btc", "", 1, None),
        ("markets", None, "2024-02-30", 1, "2024-02-30T01:00:00+00:00"),
    ],
    raw_trades=[
        make_btc_tick(1, 0, 1.0),
        make_btc_tick(None, 9, -1.0),
        make_btc_tick(1, 0, 1.0, symbol="btc", trade_time_utc="", ingested_at=None),
    ],
    raw_markets=[make_snapshot("a", "2024-02-30", None)],
)
example(
    "raw_schema_audit",
    "table_name column_name row_count null_count max_bytes overlong_count",
    [
        ("raw_trades", "symbol", 4, 1, 22, 1),
        ("raw_trades", "price", 4, 0, None, None),
        ("raw_markets", "symbol", 0, 0, None, 0),
    ],
    where="column_name IN ('symbol', 'price')",
    raw_trades=[
        make_btc_tick(1, 0, float("nan"), symbol=pair)
        for pair in ("é" * 10, "é" * 11, "", None)
    ],
)
example(
    "landed_partitions",
    "dt landed_rows hours_present has_data load_ready",
    [
        (jan(7), 3, 2, True, True),
        (jan(8), 0, 0, False, False),
        (jan(9), 0, 0, False, False),
    ],
    landed_trades=[
        *[
            make_btc_tick(1, 0, 1.0),
            make_btc_tick(None, 0, 0.0, symbol="btcusdt"),
            make_btc_tick(1, HOUR, 1.0),
        ],
        make_btc_tick(1, 2 * DAY, 1.0, symbol="DOGE"),
    ],
    pair_coins=BITCOIN_PAIR_MAPPING,
)
example(
    "layer_reconciliation",
    "trade_date received landed loaded received_not_landed landed_not_loaded",
    [(jan(7), 3, 2, 1, 1, 1), (jan(8), 0, 0, 1, 0, 0)],
    trade_messages=[
        make_trade_message(*ids, SUNDAY, 1.0) for ids in enumerate([1, 1, 2, 3])
    ],
    landed_trades=[
        make_btc_tick(1, 0, 1.0),
        make_btc_tick(2, 0, -1.0, symbol="btcusdt"),
    ],
    raw_trades=[
        make_btc_tick(1, 5, 1.0),
        make_btc_tick(2, DAY, 1.0),
        make_btc_tick(None, 0, 1.0),
    ],
)
example(
    "trade_id_gaps",
    "first_missing_id last_missing_id missing_count",
    [(-1, 62, 64), (65, 65, 1)],
    raw_trades=[
        make_btc_tick(trade_id, -day * DAY, 0.0)
        for day, trade_id in enumerate([-2, 63, 64, 64, 66, None])
    ],
)
example(
    "feed_outages",
    "silent_from silent_until silent_seconds",
    [(at(SUNDAY - 1), at(SUNDAY + 5 * MINUTE), 300.001)],
    trade_messages=[
        make_message(i, None, SUNDAY + offset_ms)
        for i, offset_ms in enumerate([10 * MINUTE, -1, -1, 5 * MINUTE])
    ],
)
example(
    "reject_bad_responses",
    "source response_id http_status recovered",
    [
        ("markets", 1, 429, True),
        ("markets", 3, None, False),
        ("sentiment", 1, 200, False),
    ],
    market_responses=[
        make_market_response(1, 1.0, 429),
        make_market_response(2, 1.0),
        make_market_response(3, 1.0, None, page_no=2),
    ],
    sentiment_responses=[make_market_response(1, 1.0) | {"body": '{"data": []}'}],
)

example(
    "stream_latest_prices",
    "symbol coin_id trade_id price",
    [("BTCUSDT", "bitcoin", 5, 2.0), ("DOGE", None, 1, 7.0)],
    trade_messages=[
        make_trade_message(1, 5, SUNDAY, 1.0),
        make_trade_message(2, 5, SUNDAY, 2.0),
        make_trade_message(3, 9, SUNDAY - 1, 3.0),
        make_trade_message(4, 6, SUNDAY + 1, 0.0),
        make_trade_message(5, 1, SUNDAY, 7.0, s="doge"),
    ],
    pair_coins=BITCOIN_PAIR_MAPPING,
)
example(
    "stream_feed_health",
    "interval_start message_count rejected_count late_count max_lag_ms pair_count",
    [(at(SUNDAY), 2, 0, 1, 300_001, 1), (at(SUNDAY + 5 * MINUTE), 1, 1, 0, None, 0)],
    trade_messages=[
        with_received_at(make_trade_message(1, 1, SUNDAY - 5 * MINUTE, 1.0), 0),
        with_received_at(
            make_trade_message(2, 1, SUNDAY - 5 * MINUTE, 0.0, s="btcusdt"), 1
        ),
        make_message(3, None, SUNDAY + 5 * MINUTE),
    ],
)
example(
    "stream_market_snapshots",
    "coin_id symbol market_date current_price_usd",
    [("a", "A", jan(7), 2.0)],
    market_responses=[
        make_market_response(2, 2.0, page_no=2),
        make_market_response(1, 1.0),
        make_market_response(3, None),
        make_market_response(4, 4.0, 500),
    ],
)


def work_through(spark, name, folder):
    columns, expected, where, tables = EXAMPLES[name]
    for table in INPUT_TABLES:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    assert_same_rows(
        named_queries()[name](spark, str(folder)).where(where).select(columns), expected
    )


@pytest.fixture(scope="module")
def workings(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since small Spark jobs leave most cores idle."""
    items = [item for item in request.session.items if "workings" in item.fixturenames]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(work_through, spark, name, tmp_path_factory.mktemp(name))
            for name in (item.callspec.params["name"] for item in items)
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(workings, name):
    workings[name].result()

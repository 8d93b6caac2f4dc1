"""Tests for the warehouse models against hand-calculated results."""

from datetime import date

import pytest

from tests.rows import make_input_df, to_epoch_ms, score, make_snapshot, make_tick
from tests.support import assert_same_rows
from tickmart.dates import calendar_through
from tickmart.models import dashboard
from tickmart.models.lineage import Models
from tickmart.plans import models as queries


def make_models(spark, ticks=(), snapshots=(), scores=()):
    return Models(
        make_input_df(spark, "raw_trades", ticks),
        make_input_df(spark, "raw_markets", snapshots),
        make_input_df(spark, "raw_sentiment", scores),
        make_input_df(
            spark, "pair_coins", [{"symbol": "BTCUSDT", "coin_id": "bitcoin"}]
        ),
        calendar_through(date(2024, 6, 30)),
    )


def test_open_and_close_break_same_second_ties_by_trade_id(spark):
    ticks = [
        make_tick("BTCUSDT", 2, to_epoch_ms("2024-05-01T00:00:01.100"), 12.0, 1.0),
        make_tick("btcusdt", 1, to_epoch_ms("2024-05-01T00:00:01.900"), 10.0, 2.0),
        make_tick("BTCUSDT", 3, to_epoch_ms("2024-05-01T12:00:00"), 15.0, 1.0),
        make_tick("BTCUSDT", 5, to_epoch_ms("2024-05-01T23:59:59.200"), 11.0, 2.0),
        make_tick("BTCUSDT", 4, to_epoch_ms("2024-05-01T23:59:59.800"), 8.0, 4.0),
        make_tick("BTCUSDT", 6, to_epoch_ms("2024-05-02"), 9.0, 0.0),
    ]
    expected_bars = [
        ("BTCUSDT", date(2024, 5, 1), 10.0, 15.0, 8.0, 11.0, 101.0, 5, 10.1),
        ("BTCUSDT", date(2024, 5, 2), 9.0, 9.0, 9.0, 9.0, 0.0, 1, None),
    ]
    assert_same_rows(make_models(spark, ticks).daily_ohlcv, expected_bars)


def test_metrics_fall_back_to_snapshot_when_bar_is_missing(spark):
    ticks = [
        make_tick("BTCUSDT", 1, to_epoch_ms(day), 7.0, 2.0)
        for day in ("2024-05-01", "2024-05-09")
    ]
    snapshots = [
        make_snapshot("bitcoin", day, 100.0) for day in ("2024-05-01", "2024-05-02")
    ]
    metrics = make_models(spark, ticks, snapshots).coin_daily_metrics
    expected = [
        (date(2024, 5, 1), 7.0, 7.0, 7.0, 7.0, 14.0, 1, 7.0, 7.0),
        (date(2024, 5, 2), 100.0, 110.0, 90.0, 100.0, 5000.0, 0, None, 53.5),
    ]
    assert_same_rows(
        metrics.drop("coin_id", "symbol", "name", "market_cap_usd"), expected
    )


def test_rolling_average_is_row_based_and_includes_rows_before_calendar_start(spark):
    days = [
        "2023-12-31",
        *(f"2024-01-0{day}" for day in range(1, 7)),
        "2024-06-30",
        "2024-07-01",
    ]
    snapshots = [
        make_snapshot("solana", day, float(close))
        for close, day in enumerate(days, start=1)
    ]
    fact_df = make_models(spark, [], snapshots, [score("2024-01-02", 40)]).fact_trades
    rows = sorted(fact_df.collect(), key=lambda row: row.market_date)
    assert [row.rolling_7d_avg_price for row in rows] == [1.5, 2, 2.5, 3, 3.5, 4, 5]
    assert [row.sentiment_key for row in rows] == [None, rows[1].date_key, *[None] * 5]


def test_market_cap_share_counts_renamed_coin_once(spark):
    snapshots = [
        make_snapshot("acorn", "2024-05-01", 1.0),
        make_snapshot(
            "acorn", "2024-05-02", 1.0, name="Oak", symbol="oak", market_cap_usd=200
        ),
        make_snapshot("birch", "2024-05-02", 1.0, market_cap_usd=100),
        make_snapshot("cedar", "2024-05-02", 1.0, market_cap_usd=None),
    ]
    models = make_models(spark, [], snapshots)
    shares = dashboard.market_cap_share(models.fact_trades, models.dim_coin)
    assert shares.collect() == [("OAK", "Oak", 200, 66.7), ("BIR", "Birch", 100, 33.3)]


@pytest.mark.parametrize(
    ("chart", "order"),
    [
        (queries.price_over_time, lambda row: (row.full_date, row.symbol)),
        (queries.sentiment_over_time, lambda row: row.score_date),
        (queries.volume_by_coin, lambda row: (row.full_date, row.symbol)),
        (queries.price_vs_rolling_avg, lambda row: row.full_date),
        (queries.market_cap_share, lambda row: -row.market_cap_usd),
    ],
)
def test_chart_queries_return_sorted_rows(spark, small_folder, chart, order):
    sort_keys = list(map(order, chart(spark, small_folder).collect()))
    assert len(sort_keys) > 1
    assert sort_keys == sorted(sort_keys)

"""Queries that run each streaming job to the end of a captured feed and return its output table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickmart.jobs.warehouse import Warehouse
from tickmart.sources.inputs import read_table, stream_table
from tickmart.streaming.bars import DailyBars, MinuteBars
from tickmart.streaming.bursts import TradeBursts
from tickmart.streaming.job import StreamJob
from tickmart.streaming.landing import MarketSnapshots, TradeLanding
from tickmart.streaming.monitors import FeedHealth, LatestPrices, PriceAlerts


def stream_ingest_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Write the trade stream to the landing zone, partitioned by pair and hour."""
    return _drain_stream(TradeLanding(Warehouse.scratch(spark)), folder)


def stream_market_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest valid snapshot for each coin and day."""
    return _drain_stream(MarketSnapshots(Warehouse.scratch(spark)), folder)


def stream_daily_ohlcv(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily OHLCV bars, applying trade corrections."""
    return _drain_stream(DailyBars(Warehouse.scratch(spark)), folder)


def stream_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain one-minute bars, deduplicating redelivered trades."""
    return _drain_stream(MinuteBars(Warehouse.scratch(spark)), folder)


def stream_trade_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each pair's trades into bursts of activity."""
    return _drain_stream(TradeBursts(Warehouse.scratch(spark)), folder)


def stream_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a table of the latest trade for each pair."""
    pair_coins_df = read_table(spark, folder, "pair_coins")
    return _drain_stream(LatestPrices(Warehouse.scratch(spark), pair_coins_df), folder)


def stream_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on large deviations between a configured pair's trade and snapshot prices."""
    pair_coins_df = read_table(spark, folder, "pair_coins")
    read_snapshots = partial(read_table, spark, folder, "raw_markets")
    return _drain_stream(
        PriceAlerts(Warehouse.scratch(spark), pair_coins_df, read_snapshots), folder
    )


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages, rejects and late ticks per five-minute window."""
    return _drain_stream(FeedHealth(Warehouse.scratch(spark)), folder)


def _drain_stream(job: StreamJob, folder: str) -> DataFrame:
    return job.drain(stream_table(job.warehouse.spark, folder, job.source))

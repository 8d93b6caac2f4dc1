"""Queries that analyse ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmart.analytics import flow, intraday, outliers, pairing, ticks
from tickmart.learning import anomalies
from tickmart.models.metrics import daily_ohlcv
from tickmart.plans.inputs import read_markets, read_ticks, read_trades
from tickmart.sources.inputs import read_table


def dedup_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid version of each trade, with millisecond timestamps."""
    return ticks.dedup_trades(read_table(spark, folder, "raw_trades"))


def intraday_ohlcv(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 1-, 15- and 60-minute OHLCV bars."""
    return intraday.intraday_ohlcv(read_ticks(spark, folder))


def volume_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bars sampled by traded dollar volume."""
    return intraday.volume_bars(read_ticks(spark, folder))


def trailing_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trailing 24-hour volume-weighted average price (VWAP) at each tick."""
    return intraday.trailing_vwap(read_ticks(spark, folder))


def realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each pair's daily realized volatility from five-minute closes."""
    return intraday.realized_volatility(read_ticks(spark, folder))


def taker_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly taker buy and sell flow."""
    return flow.taker_flow(read_ticks(spark, folder))


def price_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the price impact of order flow imbalance for each pair."""
    return flow.price_impact(read_ticks(spark, folder))


def trading_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each pair's trading activity by day of week and hour."""
    return flow.trading_hour_profile(read_ticks(spark, folder))


def largest_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five largest trades for each pair and day."""
    return flow.largest_trades(read_ticks(spark, folder))


def approx_trade_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate trade size quantiles for each pair."""
    return flow.approx_trade_size_quantiles(read_trades(spark, folder))


def price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find ticks whose price deviates sharply from the immediately preceding prices."""
    return outliers.price_spikes(read_ticks(spark, folder))


def clipped_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily price range and VWAP, excluding outlier ticks."""
    return outliers.clipped_daily_bars(read_ticks(spark, folder))


def unusual_trading_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each traded hour by its deviation from the pair's baseline."""
    return anomalies.unusual_trading_hours(read_ticks(spark, folder))


def snapshot_tick_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each snapshot price with the latest trade as of the snapshot time."""
    snapshots_df = read_markets(spark, folder)
    pair_coins_df = read_table(spark, folder, "pair_coins")
    return pairing.snapshot_tick_deviation(
        snapshots_df, read_ticks(spark, folder), pair_coins_df
    )


def suggest_pair_coins(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best-matching coin and the configured coin for each pair."""
    bars_df = daily_ohlcv(read_trades(spark, folder))
    pair_coins_df = read_table(spark, folder, "pair_coins")
    return pairing.suggest_pair_coins(
        bars_df, read_markets(spark, folder), pair_coins_df
    )

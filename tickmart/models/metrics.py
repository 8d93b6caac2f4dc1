"""Daily metrics: OHLCV bars aggregated from ticks and combined with coin snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, coalesce, col, zeroifnull

from tickmart.operators.bars import finalize_bars, partial_bars

ROLLING_ROWS = 7

COIN_DAYS = {
    "coin_id": "string",
    "symbol": "string",
    "name": "string",
    "market_date": "date",
    "open_price": "double",
    "high_price": "double",
    "low_price": "double",
    "close_price": "double",
    "volume_usd": "double",
    "market_cap_usd": "bigint",
    "trade_count": "bigint",
    "vwap": "double",
}

# Maps each bar measure to the snapshot column used when the tick-derived value is missing.
SNAPSHOT_FALLBACKS = {
    "open_price": "current_price_usd",
    "high_price": "high_24h_usd",
    "low_price": "low_24h_usd",
    "close_price": "current_price_usd",
    "volume_usd": "total_volume_usd",
}


def daily_ohlcv(staged_trades: DataFrame) -> DataFrame:
    """Compute OHLCV and VWAP for each pair and day that has ticks."""
    keys = ["symbol", "trade_date"]
    return finalize_bars(
        partial_bars(staged_trades, keys, "trade_time_utc", "quote_qty"), keys
    )


def map_pairs_to_coins(bars: DataFrame, pair_coins: DataFrame) -> DataFrame:
    """Re-key daily bars by ``coin_id`` and ``market_date``, dropping unmapped pairs."""
    # If the mapping is small enough to broadcast, Spark pushes this semi join below the bar
    # aggregation, so ticks for unmapped pairs are dropped as they are scanned.
    mapped_bars = bars.join(pair_coins, "symbol", "semi").join(pair_coins, "symbol")
    return mapped_bars.select(
        "coin_id",
        col("trade_date").alias("market_date"),
        *(name for name in bars.columns if name not in ("symbol", "trade_date")),
    )


def join_bars(staged_markets: DataFrame, coin_bars: DataFrame) -> DataFrame:
    """Left join snapshots to their daily bars. Bars without a snapshot are dropped."""
    return staged_markets.join(coin_bars, ["coin_id", "market_date"], "left")


def coalesce_bar_measures(snapshots_with_bars: DataFrame) -> DataFrame:
    """Fill null bar measures from the snapshot. ``trade_count`` is 0 on days without ticks."""
    measures = {
        name: coalesce(name, fallback) for name, fallback in SNAPSHOT_FALLBACKS.items()
    }
    measures["trade_count"] = zeroifnull("trade_count")
    return snapshots_with_bars.withColumns(measures).select(*COIN_DAYS)


def coin_days(
    staged_markets: DataFrame, bars: DataFrame, pair_coins: DataFrame
) -> DataFrame:
    """Combine bar and snapshot measures per coin and day. Each day is computed independently."""
    return coalesce_bar_measures(
        join_bars(staged_markets, map_pairs_to_coins(bars, pair_coins))
    )


def rolling_average(daily_df: DataFrame, window_size: int = ROLLING_ROWS) -> DataFrame:
    """Add the average close over each coin's last ``window_size`` rows, regardless of date gaps.

    A coin has at most one row per day, so the number of days bounds each window partition.
    """
    window = (
        Window.partitionBy("coin_id")
        .orderBy("market_date")
        .rowsBetween(1 - window_size, 0)
    )
    return daily_df.withColumn("rolling_7d_avg_price", avg("close_price").over(window))


def coin_daily_metrics(
    staged_markets: DataFrame, bars: DataFrame, pair_coins: DataFrame
) -> DataFrame:
    """Return one row per snapshot with coalesced prices and the rolling average close."""
    return rolling_average(coin_days(staged_markets, bars, pair_coins))

"""Order flow analytics: taker flow, hourly activity, trade sizes and price impact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, log, try_divide, when

from tickmart.analytics.intraday import build_time_bars
from tickmart.functions.numbers import approx_quantiles, correlation, regression_slope
from tickmart.functions.times import (
    HOUR_MS,
    day_of_week,
    epoch_date,
    epoch_hour,
    from_epoch_ms,
    is_weekend,
)
from tickmart.operators.selection import top_per_key

TOP_TRADE_COUNT = 5
MIN_IMPACT_HOURS = 10


def hourly_activity(ticks: DataFrame) -> DataFrame:
    """Aggregate clean ticks into hourly partial bars, with volume split by taker side.

    ``imbalance`` ranges from -1 (all taker sells) to 1 (all taker buys).
    """
    is_taker_sell = col("is_buyer_maker")

    def sum_volume_if(condition: Column, name: str) -> Column:
        return F.sum(when(condition, col("notional_usd")).otherwise(0.0)).alias(name)

    hourly_bars = build_time_bars(
        ticks,
        HOUR_MS,
        sum_volume_if(~is_taker_sell, "buy_volume_usd"),
        sum_volume_if(is_taker_sell, "sell_volume_usd"),
        sum_volume_if(is_taker_sell.isNull(), "unknown_volume_usd"),
    )
    buy_volume = col("buy_volume_usd")
    sell_volume = col("sell_volume_usd")
    return hourly_bars.withColumns(
        {
            "hour_start": from_epoch_ms("start_ms"),
            "buy_share": try_divide(buy_volume, buy_volume + sell_volume),
            "imbalance": try_divide(
                buy_volume - sell_volume,
                buy_volume + sell_volume + col("unknown_volume_usd"),
            ),
        }
    )


def taker_flow(ticks: DataFrame) -> DataFrame:
    """Return taker buy and sell volume per pair and hour."""
    return hourly_activity(ticks).select(
        *("symbol", "hour_start", "trade_count"),
        *("buy_volume_usd", "sell_volume_usd", "unknown_volume_usd", "buy_share"),
    )


def price_impact(ticks: DataFrame, min_hours: int = MIN_IMPACT_HOURS) -> DataFrame:
    """Fit a least-squares regression of hourly log return on taker imbalance for each pair."""
    hourly_bars = hourly_activity(ticks).where(col("trade_count") >= 2)
    hourly_bars = hourly_bars.withColumn(
        "move", log(col("closing.price") / col("opening.price"))
    )
    slope = regression_slope("move", "imbalance")
    regressions = hourly_bars.groupBy("symbol").agg(
        count("*").cast("int").alias("hour_count"),
        slope.alias("slope"),
        (avg("move") - slope * avg("imbalance")).alias("intercept"),
        (correlation("move", "imbalance") ** 2).alias("r_squared"),
    )
    return regressions.where(col("hour_count") >= min_hours)


def trading_hour_profile(ticks: DataFrame) -> DataFrame:
    """Aggregate each pair's full trading history by day of week and hour of day."""
    weekday = day_of_week(epoch_date("start_ms"))
    profile = (
        build_time_bars(ticks, HOUR_MS)
        .groupBy(
            "symbol",
            weekday.alias("day_of_week"),
            epoch_hour("start_ms").alias("hour"),
            is_weekend(weekday).alias("is_weekend"),
        )
        .agg(
            F.sum("trade_count").alias("trade_count"),
            count("*").cast("int").alias("active_days"),
            F.sum("volume_usd").alias("volume_usd"),
        )
    )
    pair_volume = F.sum("volume_usd").over(Window.partitionBy("symbol"))
    return profile.withColumn("volume_share", try_divide("volume_usd", pair_volume))


def largest_trades(ticks: DataFrame, top_n: int = TOP_TRADE_COUNT) -> DataFrame:
    """Return the ``top_n`` largest trades per pair and day, with their share of daily volume."""
    day_keys = ["symbol", "trade_date"]
    daily_volumes = ticks.groupBy(*day_keys).agg(
        F.sum("notional_usd").alias("day_volume")
    )
    top_trades = top_per_key(ticks, day_keys, [desc("notional_usd"), "trade_id"], top_n)
    day_share = try_divide("notional_usd", "day_volume").alias("day_share")
    return top_trades.join(daily_volumes, day_keys).select(
        *day_keys, "position", "trade_id", "trade_time", "notional_usd", day_share
    )


def approx_trade_size_quantiles(staged_trades: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of trade size in USD for each pair."""
    valid_trades = staged_trades.where("symbol IS NOT NULL AND quote_qty IS NOT NULL")
    return valid_trades.groupBy("symbol").agg(
        count("*").alias("trade_count"),
        *approx_quantiles(
            "quote_qty", {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
        ),
    )

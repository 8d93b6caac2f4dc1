"""Coin history: period rollups, forward-filled daily prices and versioned names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    date_diff,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    zeroifnull,
)

from tickmart.analytics.returns import coin_date_window
from tickmart.functions.times import explode_periods

MOVING_AVERAGE_DAYS = 7


def period_rollup(daily_facts: DataFrame) -> DataFrame:
    """Aggregate weekly, monthly and quarterly bars per coin. Weeks start on Monday."""
    return (
        daily_facts.select(
            "*", explode_periods("market_date", "week", "month", "quarter")
        )
        .groupBy("coin_id", "period", "period_start")
        .agg(
            min_by("open_price", "market_date").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "market_date").alias("close_price"),
            F.sum("volume_usd").alias("volume_usd"),
            max_by("market_cap_usd", "market_date").alias("market_cap_usd"),
            F.sum("trade_count").alias("trade_count"),
            count("*").cast("int").alias("day_count"),
        )
    )


def filled_daily_prices(daily_facts: DataFrame) -> DataFrame:
    """Forward-fill each coin's daily close and add a seven-day moving average.

    Covers every day between the coin's first and last fact row. ``days_stale`` is the number of
    days since the last observed close.
    """
    days_until_next = date_diff(
        lead("market_date").over(coin_date_window()), "market_date"
    )
    filled = (
        daily_facts.withColumn(
            "ages", sequence(lit(0), zeroifnull(days_until_next - 1))
        )
        .withColumn("days_stale", explode("ages"))
        .withColumn("market_date", date_add("market_date", "days_stale"))
    )
    rolling_window = coin_date_window().rowsBetween(1 - MOVING_AVERAGE_DAYS, 0)
    return filled.select(
        "coin_id",
        col("market_date").alias("full_date"),
        "close_price",
        "days_stale",
        avg("close_price").over(rolling_window).alias("avg_7_days"),
    )


def coin_name_history(staged_markets: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each coin's ticker and name; ``valid_to`` is exclusive."""
    attributes = struct("symbol", "name")
    is_new = ~attributes.eqNullSafe(lag(attributes).over(coin_date_window()))
    version_starts = staged_markets.withColumn("is_new", is_new).where("is_new")
    next_start = lead("market_date").over(coin_date_window())
    return version_starts.select(
        "coin_id",
        row_number().over(coin_date_window()).alias("version_no"),
        "symbol",
        "name",
        col("market_date").alias("valid_from"),
        next_start.alias("valid_to"),
        next_start.isNull().alias("is_current"),
    )

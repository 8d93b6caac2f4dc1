"""Daily coin returns and their relationship to benchmark coins and sentiment.

Windows are partitioned by coin, so partition size is bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    date_diff,
    lead,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from tickmart.functions.numbers import correlation, regression_slope
from tickmart.sources.inputs import DEFAULT_PAIR_COINS

VOLATILITY_DAYS = 30
BENCHMARKS = tuple(DEFAULT_PAIR_COINS.values())
MIN_BETA_DAYS = 20


def coin_date_window() -> WindowSpec:
    """Return a per-coin window ordered by date. Range frames are measured in calendar days."""
    return Window.partitionBy("coin_id").orderBy(unix_date("market_date"))


def adjacent_day_value(column: str, offset: int) -> Column:
    """Return the coin's value on the previous (-1) or next (1) calendar day, or null if missing."""
    day_diff = date_diff(
        lead("market_date", offset).over(coin_date_window()), "market_date"
    )
    return when(day_diff == offset, lead(column, offset).over(coin_date_window()))


def with_daily_return(staged_markets: DataFrame) -> DataFrame:
    """Add ``daily_return``: the relative price change since the previous calendar day."""
    price = col("current_price_usd")
    previous_price = adjacent_day_value("current_price_usd", -1)
    return staged_markets.withColumn(
        "daily_return", _relative_change(previous_price, price)
    )


def daily_returns(staged_markets: DataFrame) -> DataFrame:
    """Return ``coin_id``, ``market_date`` and ``daily_return`` for rows with a non-null return."""
    returns = with_daily_return(staged_markets).select(
        "coin_id", "market_date", "daily_return"
    )
    return returns.where(col("daily_return").isNotNull())


def coin_returns(staged_markets: DataFrame) -> DataFrame:
    """Compute daily return, rolling 30-day volatility and drawdown from the running peak."""
    price = col("current_price_usd")
    volatility_window = coin_date_window().rangeBetween(1 - VOLATILITY_DAYS, 0)
    return with_daily_return(staged_markets.where(price > 0)).select(
        "coin_id",
        "market_date",
        price.alias("price"),
        "daily_return",
        stddev_samp("daily_return").over(volatility_window).alias("volatility_30d"),
        (price / F.max(price).over(coin_date_window()) - 1).alias("drawdown"),
    )


def benchmark_betas(
    returns: DataFrame,
    benchmarks: Sequence[str] = BENCHMARKS,
    min_days: int = MIN_BETA_DAYS,
) -> DataFrame:
    """Compute each coin's beta and correlation against each benchmark over their common days."""
    benchmark_returns = returns.where(col("coin_id").isin(*benchmarks)).select(
        col("coin_id").alias("benchmark_id"),
        "market_date",
        col("daily_return").alias("benchmark_return"),
    )
    # Safe to broadcast: one row per benchmark and day, regardless of the number of coins.
    joined = returns.join(broadcast(benchmark_returns), "market_date")
    regression_stats = joined.groupBy("coin_id", "benchmark_id").agg(
        count("*").cast("int").alias("common_days"),
        regression_slope("daily_return", "benchmark_return").alias("beta"),
        correlation("daily_return", "benchmark_return").alias("correlation"),
    )
    return regression_stats.where(col("common_days") >= min_days)


def returns_by_sentiment(daily_facts: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Aggregate same-day volume and next-day returns by coin and sentiment label."""
    next_return = _relative_change(
        col("close_price"), adjacent_day_value("close_price", 1)
    )
    # Safe to broadcast: at most one row per calendar day.
    labels = sentiment.select(col("score_date").alias("market_date"), "classification")
    return (
        daily_facts.withColumn("next_return", next_return)
        .join(broadcast(labels), "market_date", "left")
        .groupBy("coin_id", "classification")
        .agg(
            count("*").cast("int").alias("day_count"),
            avg("volume_usd").alias("avg_volume_usd"),
            count("next_return").cast("int").alias("return_days"),
            count_if(col("next_return") > 0).cast("int").alias("up_days"),
            avg("next_return").alias("avg_next_return"),
        )
    )


def _relative_change(start_price: Column, end_price: Column) -> Column:
    """Return the relative change between two prices, or null unless both are positive."""
    return when(
        (start_price > 0) & (end_price > 0), try_divide(end_price, start_price) - 1
    )

"""Star schema queries for the five dashboard charts.

Coin-level sorts use the coin key as a final tiebreaker. This makes the order deterministic and lets
large groups of tied rows be spread across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from tickmart.functions.numbers import exact_sum, percent_of_total
from tickmart.operators.selection import broadcast_if_small

# Tickers shown on the dashboard; the first is also used for the rolling-average chart.
TICKERS = ("BTC", "ETH", "SOL")


def price_over_time(
    fact: DataFrame,
    coins: DataFrame,
    dates: DataFrame,
    tickers: Sequence[str] = TICKERS,
) -> DataFrame:
    """Return daily close prices for all coins matching ``tickers``, ordered by date and ticker."""
    facts = _ordered_facts(fact, coins, dates, tickers)
    return facts.select("full_date", "symbol", "close_price")


def sentiment_over_time(sentiment: DataFrame) -> DataFrame:
    """Return daily sentiment scores and their classifications, ordered by date."""
    return sentiment.select("score_date", "score", "classification").orderBy(
        "score_date"
    )


def volume_by_coin(
    fact: DataFrame,
    coins: DataFrame,
    dates: DataFrame,
    tickers: Sequence[str] = TICKERS,
) -> DataFrame:
    """Return non-null daily USD volumes for coins in ``tickers``, ordered by date and ticker."""
    facts = _ordered_facts(
        fact.where(col("volume_usd").isNotNull()), coins, dates, tickers
    )
    return facts.select("full_date", "symbol", "volume_usd")


def price_vs_rolling_avg(
    fact: DataFrame, coins: DataFrame, dates: DataFrame, ticker: str = TICKERS[0]
) -> DataFrame:
    """Return the daily close and rolling average of coins matching ``ticker``, ordered by date."""
    rolling_avg = col("rolling_7d_avg_price")
    facts = _ordered_facts(fact.where(rolling_avg.isNotNull()), coins, dates, [ticker])
    return facts.select("full_date", "close_price", rolling_avg.alias("rolling_avg_7d"))


def filter_latest_day(fact: DataFrame) -> DataFrame:
    """Return the fact rows for the latest market date, a single partition of the stored table."""
    return fact.where(col("market_date") == fact.agg(F.max("market_date")).scalar())


def market_cap_share(fact: DataFrame, coins: DataFrame) -> DataFrame:
    """Return each coin's percentage of the tracked market cap on the latest day, largest first."""
    market_caps = filter_latest_day(fact).select("coin_key", "market_cap_usd").dropna()
    share = percent_of_total("market_cap_usd", "total_cap").alias("pct_of_total")
    return (
        market_caps.withColumn(
            "total_cap", market_caps.agg(exact_sum("market_cap_usd")).scalar()
        )
        .join(coins, "coin_key")
        .orderBy(desc("market_cap_usd"), "coin_key")
        .select("symbol", "name", "market_cap_usd", share)
    )


def _ordered_facts(
    fact: DataFrame, coins: DataFrame, dates: DataFrame, tickers: Sequence[str]
) -> DataFrame:
    selected_coins = broadcast_if_small(coins.where(col("symbol").isin(*tickers)))
    facts = fact.join(selected_coins, "coin_key").join(broadcast(dates), "date_key")
    return facts.orderBy("full_date", "symbol", "coin_key")

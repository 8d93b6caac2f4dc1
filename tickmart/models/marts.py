"""The star schema: a daily fact table with coin, date and sentiment dimensions.

The date and sentiment dimensions have at most one row per calendar day, so they are safe to
broadcast. The coin dimension grows with the data, so Spark picks its join strategy by runtime size.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct

from tickmart.dates import DateRange
from tickmart.functions.keys import surrogate_key
from tickmart.functions.times import calendar_attributes

MEASURES = {
    "open_price": "double",
    "high_price": "double",
    "low_price": "double",
    "close_price": "double",
    "volume_usd": "double",
    "market_cap_usd": "bigint",
    "trade_count": "bigint",
    "vwap": "double",
    "rolling_7d_avg_price": "double",
}
FACT_TRADES = {
    "trade_id": "string",
    "date_key": "string",
    "coin_key": "string",
    "sentiment_key": "string",
    **MEASURES,
    "loaded_at": "timestamp",
    "market_date": "date",
}
DIM_COIN = {
    "coin_key": "string",
    "coin_id": "string",
    "symbol": "string",
    "name": "string",
    "first_seen_date": "date",
}
DIM_DATE = {
    "date_key": "string",
    "full_date": "date",
    "year": "int",
    "quarter": "int",
    "month": "int",
    "week": "int",
    "day_of_week": "int",
    "is_weekend": "boolean",
}
DIM_SENTIMENT = {
    "sentiment_key": "string",
    "score_date": "date",
    "score": "int",
    "classification": "string",
}


def coin_first_seen(staged_markets: DataFrame) -> DataFrame:
    """Return the first-seen date for each combination of coin, ticker and name."""
    return staged_markets.groupBy("coin_id", "symbol", "name").agg(
        F.min("market_date").alias("first_seen_date")
    )


def dim_coin(staged_markets: DataFrame) -> DataFrame:
    """Build one row per coin with its latest ticker and name. A renamed coin keeps its key."""
    coins = staged_markets.groupBy("coin_id").agg(
        F.max(struct("market_date", "symbol", "name")).alias("latest"),
        F.min("market_date").alias("first_seen_date"),
    )
    coin_key = surrogate_key("coin_id").alias("coin_key")
    return coins.select(
        coin_key, "coin_id", "latest.symbol", "latest.name", "first_seen_date"
    )


def dim_date(spark: SparkSession, calendar: DateRange) -> DataFrame:
    """Build one row per calendar day with its date attributes."""
    columns = {
        "date_key": surrogate_key("full_date"),
        **calendar_attributes("full_date"),
    }
    return calendar.spine(spark, "full_date").withColumns(columns).select(*DIM_DATE)


def dim_sentiment(staged_sentiment: DataFrame) -> DataFrame:
    """Build one row per day with a score. ``sentiment_key`` equals that day's ``date_key``."""
    keyed_df = staged_sentiment.withColumn("sentiment_key", surrogate_key("score_date"))
    return keyed_df.select(*DIM_SENTIMENT)


def lookup_required_keys(metrics: DataFrame, calendar: DateRange) -> DataFrame:
    """Filter coin-days to the calendar range and add the fact, date and coin surrogate keys.

    Dimension keys are hashes of the natural keys, so they can be computed without a join.
    """
    return metrics.where(calendar.contains("market_date")).withColumns(
        {
            "trade_id": surrogate_key("coin_id", "market_date"),
            "date_key": surrogate_key("market_date"),
            "coin_key": surrogate_key("coin_id"),
        }
    )


def lookup_sentiment_key(metrics: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Look up ``sentiment_key`` by exact date, leaving it null when there is no match."""
    # Grouping tells Spark the join key is unique, so it drops the join if sentiment_key is unused.
    sentiment_keys = sentiment.groupBy(col("score_date").alias("market_date")).agg(
        F.max("sentiment_key").alias("sentiment_key")
    )
    return metrics.join(broadcast(sentiment_keys), "market_date", "left")


def fact_trades(
    metrics: DataFrame, sentiment: DataFrame, calendar: DateRange, loaded_at: datetime
) -> DataFrame:
    """Build one fact row per coin and calendar day. Earlier days only feed the rolling average.

    ``market_date`` is retained because the stored table is partitioned by it.
    """
    keyed_df = lookup_sentiment_key(lookup_required_keys(metrics, calendar), sentiment)
    return keyed_df.withColumn("loaded_at", lit(loaded_at)).select(*FACT_TRADES)


def star_join(
    fact: DataFrame, coins: DataFrame, dates: DataFrame, sentiment: DataFrame
) -> DataFrame:
    """Join the fact table to all three dimensions to produce a denormalized table."""
    return (
        fact.join(broadcast(dates), "date_key")
        .join(broadcast(sentiment), "sentiment_key", "left")
        .join(coins, "coin_key")
        .select(
            *("coin_id", "symbol", "name"),
            *("full_date", "week", "day_of_week", "is_weekend"),
            *("score", "classification"),
            *MEASURES,
        )
    )

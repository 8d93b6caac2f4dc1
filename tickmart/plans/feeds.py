"""Queries that parse the captured feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmart.feeds import failures, markets, sentiment, trades
from tickmart.jobs.warehouse import Warehouse
from tickmart.sources.inputs import read_table


def normalize_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each valid trade message into a raw tick."""
    return trades.normalize_trades(read_table(spark, folder, "trade_messages"))


def normalize_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Parse usable snapshot responses into one raw row per coin and response."""
    return markets.normalize_markets(read_table(spark, folder, "market_responses"))


def normalize_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Parse usable sentiment responses into one raw row per valid score."""
    return sentiment.normalize_sentiment(
        read_table(spark, folder, "sentiment_responses")
    )


def reject_malformed_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine unparseable trade messages with a rejection reason."""
    rejected_df = trades.reject_malformed_trades(
        read_table(spark, folder, "trade_messages")
    )
    return Warehouse.scratch(spark).set_aside("trade_messages", rejected_df)


def reject_bad_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine daily requests that returned no data, flagging whether a retry succeeded."""
    rejected_df = failures.reject_bad_responses(
        read_table(spark, folder, "market_responses"),
        read_table(spark, folder, "sentiment_responses"),
    )
    quarantined_df = Warehouse.scratch(spark).set_aside("failed_responses", rejected_df)
    return quarantined_df.select(
        "source", "response_id", "run_date", "http_status", "recovered", "reason"
    )

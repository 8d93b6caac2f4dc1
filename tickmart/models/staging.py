"""Staging: typed, cleaned views of the three raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, upper

from tickmart.functions.numbers import finite_or_null, is_positive
from tickmart.functions.times import parse_date, parse_iso_date, parse_iso_time
from tickmart.operators.selection import latest_per_key
from tickmart.sources.schemas import RAW_MARKETS

STAGED_MARKETS = {
    name: sql_type
    for name, sql_type in RAW_MARKETS.items()
    if name not in ("last_updated", "ingested_date", "ingested_at")
} | {"market_date": "date", "ingested_at": "string"}


def stage_trades(raw_trades: DataFrame, *extra_cols: str) -> DataFrame:
    """Stage ticks that have an id and a positive price, passing through any raw ``extra_cols``.

    Time and date are parsed from the timestamp string's prefix, ignoring fractional seconds and
    the UTC offset. Unparseable values become null and the row is kept. Duplicates are not removed.
    """
    return raw_trades.where(col("trade_id").isNotNull() & is_positive("price")).select(
        "trade_id",
        upper("symbol").alias("symbol"),
        "price",
        finite_or_null("quantity").alias("quantity"),
        finite_or_null("quote_qty").alias("quote_qty"),
        parse_iso_time("trade_time_utc").alias("trade_time_utc"),
        parse_iso_date("trade_time_utc").alias("trade_date"),
        "is_buyer_maker",
        *extra_cols,
    )


def stage_markets(raw_markets: DataFrame) -> DataFrame:
    """Return the latest valid snapshot for each coin and day.

    Invalid rows are dropped before deduplication, so a rerun without a price cannot replace an
    earlier valid snapshot.
    """
    return deduplicate_snapshots(filter_valid_snapshots(raw_markets))


def filter_valid_snapshots(raw_markets: DataFrame) -> DataFrame:
    """Return typed snapshots with a coin id, a price and a valid date, without deduplicating."""
    double_cols = [
        name for name, sql_type in STAGED_MARKETS.items() if sql_type == "double"
    ]
    typed_df = raw_markets.withColumns(
        {
            **{name: finite_or_null(name) for name in double_cols},
            "symbol": upper("symbol"),
            "market_date": parse_date("ingested_date"),
        }
    )
    valid_df = typed_df.where(
        "coin_id IS NOT NULL AND current_price_usd IS NOT NULL AND market_date IS NOT NULL"
    )
    return valid_df.select(*STAGED_MARKETS)


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep the most recently ingested snapshot for each coin and day."""
    return latest_per_key(snapshots, ["coin_id", "market_date"], ["ingested_at"])


def stage_sentiment(raw_sentiment: DataFrame) -> DataFrame:
    """Return the latest score per day. ``classification`` comes from the feed, not the score."""
    typed_df = raw_sentiment.select(
        parse_date("score_date").alias("score_date"),
        "score",
        "classification",
        "ingested_at",
    )
    valid_df = typed_df.where("score_date IS NOT NULL AND score IS NOT NULL")
    return latest_per_key(valid_df, ["score_date"], ["ingested_at"])

"""Validated, deduplicated tick history used by all intraday analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, upper

from tickmart.functions.numbers import is_positive
from tickmart.functions.times import epoch_date, from_epoch_ms, is_epoch_ms
from tickmart.operators.selection import latest_per_key


def filter_valid_trades(raw_trades: DataFrame) -> DataFrame:
    """Keep raw trades with a trade id, symbol, valid timestamp, and positive price and quantity."""
    valid_trades = raw_trades.where(
        "trade_id IS NOT NULL AND symbol IS NOT NULL"
    ).where(
        is_epoch_ms("trade_time_ms") & is_positive("price") & is_positive("quantity")
    )
    return valid_trades.select(
        upper("symbol").alias("symbol"),
        "trade_id",
        "ingested_at",
        "price",
        "quantity",
        "trade_time_ms",
        "is_buyer_maker",
    )


def clean_ticks(raw_trades: DataFrame) -> DataFrame:
    """Return the latest valid version of each trade, including ``trade_time_ms``.

    Unlike staging, this deduplicates trades, applies corrections and keeps millisecond precision.
    """
    valid_trades = filter_valid_trades(raw_trades)
    return latest_per_key(valid_trades, ["trade_id", "symbol"], ["ingested_at"]).select(
        "symbol",
        "trade_id",
        "price",
        "quantity",
        (col("price") * col("quantity")).alias("notional_usd"),
        from_epoch_ms("trade_time_ms").alias("trade_time"),
        epoch_date("trade_time_ms").alias("trade_date"),
        "is_buyer_maker",
        "trade_time_ms",
    )


def dedup_trades(raw_trades: DataFrame) -> DataFrame:
    """Return the analyst-facing clean tick history, without ``trade_time_ms``."""
    return clean_ticks(raw_trades).drop("trade_time_ms")

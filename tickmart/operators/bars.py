"""OHLCV bars computed as mergeable partial aggregates.

A partial bar stores its first and last ticks rather than just their prices, plus the VWAP numerator
and denominator. No window function runs over ticks, so even a high-volume pair shuffles only one
row per task and bar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, try_divide

from tickmart.functions.columns import ColumnOrName

_TICK_TYPE = "struct<time: bigint, trade_id: bigint, price: double>"

PARTIAL_BAR = {
    "opening": _TICK_TYPE,
    "closing": _TICK_TYPE,
    "high_price": "double",
    "low_price": "double",
    "volume_usd": "double",
    "trade_count": "bigint",
    "turnover": "double",
    "quantity": "double",
}
BAR = {
    "open_price": "double",
    "high_price": "double",
    "low_price": "double",
    "close_price": "double",
    "volume_usd": "double",
    "trade_count": "bigint",
    "vwap": "double",
}


def first_last_trade(time_col: str) -> tuple[Column, Column]:
    """Return ``opening`` and ``closing`` tick aggregates, ordered by time, trade id, then price."""
    tick = struct(col(time_col).alias("time"), "trade_id", "price")
    return F.min(tick).alias("opening"), F.max(tick).alias("closing")


def vwap(turnover: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Compute VWAP as total turnover divided by total quantity, or null if nothing was traded."""
    return try_divide(turnover, quantity).alias("vwap")


def partial_bars(
    ticks: DataFrame,
    keys: Sequence[ColumnOrName],
    time_col: str,
    volume_col: str,
    *aggs: Column,
) -> DataFrame:
    """Build one partial bar per key, with any extra ``aggs``. ``volume_col`` holds USD volume."""
    return ticks.groupBy(*keys).agg(
        *first_last_trade(time_col),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.sum(volume_col).alias("volume_usd"),
        count("*").alias("trade_count"),
        F.sum(col("price") * col("quantity")).alias("turnover"),
        F.sum("quantity").alias("quantity"),
        *aggs,
    )


def merge_bars(partials: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Merge partial bars into one partial bar per key."""
    additive_cols = ("volume_usd", "trade_count", "turnover", "quantity")
    return partials.groupBy(*keys).agg(
        F.min("opening").alias("opening"),
        F.max("closing").alias("closing"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        *(F.sum(name).alias(name) for name in additive_cols),
    )


def finalize_bars(partials: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Convert partial bars to final bars with the keys, OHLCV, trade count and VWAP."""
    return partials.select(
        *keys,
        col("opening.price").alias("open_price"),
        "high_price",
        "low_price",
        col("closing.price").alias("close_price"),
        "volume_usd",
        "trade_count",
        vwap("turnover", "quantity"),
    )

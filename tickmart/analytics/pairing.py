"""Price reconciliation between exchange trading pairs and snapshot feed coins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    negate,
    struct,
    try_divide,
)

from tickmart.analytics.outliers import PRICE_RATIO_BOUNDS
from tickmart.functions.times import from_epoch_ms, parse_iso_time, to_epoch_ms
from tickmart.operators.asof import asof_join
from tickmart.session import checkpoint

QUOTE_CURRENCY = "USDT"


def snapshot_tick_deviation(
    staged_markets: DataFrame, ticks: DataFrame, pair_coins: DataFrame
) -> DataFrame:
    """Compare each snapshot of a mapped coin with the latest clean tick as of the snapshot time."""
    snapshots = checkpoint(
        staged_markets.join(pair_coins, "coin_id", "semi")
        .select(
            "coin_id",
            "market_date",
            parse_iso_time("ingested_at").alias("snapshot_time"),
            col("current_price_usd").alias("snapshot_price"),
        )
        .join(pair_coins, "coin_id")
        .withColumn("snapshot_ms", to_epoch_ms("snapshot_time"))
    )
    mapped_ticks = ticks.join(pair_coins, "symbol", "semi")
    matched = asof_join(
        snapshots,
        mapped_ticks,
        "symbol",
        "snapshot_ms",
        "trade_time_ms",
        ["trade_id", "price"],
    )
    return matched.select(
        *("coin_id", "market_date", "snapshot_time", "snapshot_price"),
        "event.trade_id",
        from_epoch_ms("event.trade_time_ms").alias("trade_time"),
        col("event.price").alias("tick_price"),
        try_divide("event.price", "snapshot_price").alias("price_ratio"),
    )


def suggest_pair_coins(
    bars: DataFrame, staged_markets: DataFrame, pair_coins: DataFrame
) -> DataFrame:
    """Suggest the same-ticker coin whose price agrees with each pair's close on the most days.

    Tickers are not unique, so a pair's symbol alone does not identify its coin.
    """
    snapshots = staged_markets.select(
        concat("symbol", lit(QUOTE_CURRENCY)).alias("symbol"),
        col("market_date").alias("trade_date"),
        "coin_id",
        "current_price_usd",
    )
    within_tolerance = try_divide("close_price", "current_price_usd").between(
        *PRICE_RATIO_BOUNDS
    )
    candidates = (
        snapshots.join(bars, ["symbol", "trade_date"])
        .groupBy("symbol", "coin_id")
        .agg(
            count("*").cast("int").alias("matched_days"),
            count_if(within_tolerance).cast("int").alias("agreeing_days"),
        )
    )
    negated_agreeing_days = negate("agreeing_days").alias("shortfall")
    sort_key = struct(negated_agreeing_days, "coin_id", "matched_days", "agreeing_days")
    return (
        candidates.groupBy("symbol")
        .agg(
            F.min(sort_key).alias("best"),
            count("*").cast("int").alias("candidate_coins"),
        )
        .select("symbol", "best.*", "candidate_coins")
        .drop("shortfall")
        .where(col("agreeing_days") > 0)
        .join(
            pair_coins.withColumnRenamed("coin_id", "configured_coin_id"),
            "symbol",
            "left",
        )
    )

"""Audits for data that the build silently duplicates, drops or restates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    date_add,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    struct,
    when,
    xxhash64,
)

from tickmart.analytics.returns import coin_date_window
from tickmart.analytics.ticks import filter_valid_trades
from tickmart.functions.numbers import has_multiple_values
from tickmart.functions.times import explode_periods
from tickmart.models.lineage import Models
from tickmart.models.staging import stage_trades
from tickmart.operators.bars import partial_bars
from tickmart.session import checkpoint

NIGHTLY_BUILD_TIME = "03:00:00"
MIN_STALE_SNAPSHOTS = 3

# 2^14 registers estimate a distinct count with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def duplicate_trade_ids(staged_trades: DataFrame) -> DataFrame:
    """Find duplicate trade IDs, distinguishing duplicates within a pair from IDs shared by pairs.

    ``conflicting`` flags IDs whose rows within one pair differ in price or quantity.
    """
    partially_null = count("quantity").between(1, count("*") - 1)
    has_conflict = (
        has_multiple_values("price")
        | partially_null
        | coalesce(has_multiple_values("quantity"), lit(False))
    )
    per_pair = staged_trades.groupBy("trade_id", "symbol").agg(
        count("*").alias("rows"), has_conflict.alias("disagree")
    )
    per_id = per_pair.groupBy("trade_id").agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("pair_count"),
        (F.sum("rows") - count("*")).alias("surplus_rows"),
        bool_or("disagree").alias("conflicting"),
    )
    return per_id.where(col("row_count") > 1)


def tick_corrections(raw_trades: DataFrame) -> DataFrame:
    """Find trades whose first and last valid versions differ in price, quantity or time.

    Staging keeps both versions, so daily bars also include the outdated values of these trades.
    """
    version = struct("ingested_at", "price", "quantity", "trade_time_ms")
    trades = (
        filter_valid_trades(raw_trades)
        .groupBy("symbol", "trade_id")
        .agg(
            count("*").alias("rows"),
            F.min(version).alias("old"),
            F.max(version).alias("new"),
        )
    )
    old_values, new_values = (
        col(name).dropFields("ingested_at") for name in ("old", "new")
    )
    return trades.where(old_values != new_values).selectExpr(
        *("symbol", "trade_id", "rows AS version_count"),
        *("old.price AS first_price", "new.price AS last_price"),
        *("old.quantity AS first_quantity", "new.quantity AS last_quantity"),
        "new.trade_time_ms - old.trade_time_ms AS time_shift_ms",
        "new.ingested_at AS corrected_at",
    )


def approx_distinct_trades(staged_trades: DataFrame) -> DataFrame:
    """Count rows and estimate distinct trades per day, week and month to detect duplicate loads.

    One HyperLogLog sketch is built per day; longer periods are unions of the daily sketches.
    """
    trade_hash = xxhash64("symbol", "trade_id")
    daily_sketches = (
        staged_trades.where("symbol IS NOT NULL AND trade_date IS NOT NULL")
        .groupBy("trade_date")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(trade_hash, _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    return (
        daily_sketches.select(
            "rows", "sketch", explode_periods("trade_date", "day", "week", "month")
        )
        .groupBy("period", "period_start")
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_trades"),
        )
    )


def orphan_keys(models: Models) -> DataFrame:
    """Return foreign key values with no parent row, and their row counts, per relationship."""
    # Checkpoint so that both tick-based relationships share a single scan of the ticks.
    pair_days = checkpoint(
        models.stage_trades.where(col("symbol").isNotNull())
        .groupBy("symbol", col("trade_date").alias("market_date"))
        .agg(count("*").alias("rows"))
    )
    pairs = models.pair_coins.withColumn("rows", lit(1))
    coin_bars = (
        pair_days.drop("rows").where("market_date IS NOT NULL").join(pairs, "symbol")
    )
    snapshot_days = models.stage_markets.groupBy("market_date").agg(
        count("*").alias("rows")
    )
    calendar_days = models.dim_date.withColumnRenamed("full_date", "market_date")
    sentiment_days = models.dim_sentiment.withColumnRenamed("score_date", "market_date")
    orphan_counts = [
        _count_orphan_keys("tick_pair", pair_days, models.pair_coins, ["symbol"]),
        _count_orphan_keys("pair_coin", pairs, models.dim_coin, ["coin_id"]),
        _count_orphan_keys(
            "snapshot_date", snapshot_days, calendar_days, ["market_date"]
        ),
        _count_orphan_keys(
            "snapshot_sentiment", snapshot_days, sentiment_days, ["market_date"]
        ),
        _count_orphan_keys(
            "bar_snapshot", coin_bars, models.stage_markets, ["coin_id", "market_date"]
        ),
    ]
    return reduce(DataFrame.union, orphan_counts)


def calendar_coverage(fact_trades: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Summarize the fact table for every date in the date dimension to expose gaps."""
    daily_stats = fact_trades.groupBy("date_key").agg(
        count("*").alias("coin_count"),
        count_if(col("trade_count") > 0).alias("tick_priced_count"),
        F.sum("trade_count").alias("trade_count"),
        (count("sentiment_key") > 0).alias("has_sentiment"),
    )
    return dim_date.join(daily_stats, "date_key", "left").fillna(0).fillna(False)


def frozen_prices(
    staged_markets: DataFrame, min_snapshots: int = MIN_STALE_SNAPSHOTS
) -> DataFrame:
    """Find a coin's consecutive snapshots with an unchanged price (a stale feed or a peg)."""
    price = col("current_price_usd")
    return (
        staged_markets.withColumn("moved", price != lag(price).over(coin_date_window()))
        .withColumn("run_no", count_if("moved").over(coin_date_window()))
        .groupBy("coin_id", "run_no", price.alias("price"))
        .agg(
            F.min("market_date").alias("first_date"),
            F.max("market_date").alias("last_date"),
            count("*").cast("int").alias("snapshot_count"),
        )
        .where(col("snapshot_count") >= min_snapshots)
        .drop("run_no")
    )


def restated_bars(
    raw_trades: DataFrame, build_time: str = NIGHTLY_BUILD_TIME
) -> DataFrame:
    """Compare published and current daily bars where ticks arrived after the next day's build."""
    keys = ["symbol", "trade_date"]
    build_cutoff = concat(
        date_add("trade_date", 1).cast("string"), lit(f"T{build_time}")
    )
    ticks = (
        stage_trades(raw_trades, "ingested_at")
        .where("symbol IS NOT NULL AND trade_date IS NOT NULL")
        .withColumn("late", coalesce(col("ingested_at") >= build_cutoff, lit(False)))
    )
    bars_by_lateness = partial_bars(
        ticks, [*keys, "late"], "trade_time_utc", "quote_qty"
    )
    is_late = col("late")
    bars = bars_by_lateness.groupBy(*keys).agg(
        F.sum(when(is_late, col("trade_count"))).alias("late_ticks"),
        F.max(when(~is_late, col("closing.price"))).alias("published_close"),
        F.max("closing")["price"].alias("close_price"),
        F.sum(when(~is_late, col("volume_usd"))).alias("published_volume"),
        F.sum("volume_usd").alias("volume_usd"),
    )
    return bars.where(col("late_ticks") > 0)


def _count_orphan_keys(
    relation: str, child: DataFrame, parent: DataFrame, join_keys: list[str]
) -> DataFrame:
    orphan_value = concat_ws("|", *join_keys).alias("orphan_value")
    return (
        child.join(parent.select(join_keys), join_keys, "anti")
        .groupBy(lit(relation).alias("relation"), orphan_value)
        .agg(F.sum("rows").alias("row_count"))
    )

"""Market-wide analytics: top coins, market share and a cap-weighted price index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    lag,
    product,
    try_divide,
    when,
)

from tickmart.analytics.returns import coin_date_window, adjacent_day_value
from tickmart.functions.numbers import exact_sum
from tickmart.operators.ordered import with_exclusive_cumsum
from tickmart.operators.selection import top_per_key

TOP_COIN_COUNT = 20
INDEX_BASE = 1000.0


def top_coins(staged_markets: DataFrame, top_n: int = TOP_COIN_COUNT) -> DataFrame:
    """Return each day's ``top_n`` coins by market cap, ignoring the rank supplied by the feed."""
    order_by = [desc_nulls_last("market_cap_usd"), "coin_id"]
    return top_per_key(staged_markets, ["market_date"], order_by, top_n).select(
        "market_date", "position", "coin_id", "symbol", "market_cap_usd"
    )


def top_coin_changes(rankings: DataFrame) -> DataFrame:
    """Return the coins that entered or left ``top_coins`` since the previous available date."""
    members = rankings.select("market_date", "coin_id", "position")
    date_pairs = broadcast(
        _get_previous_dates(members).where(col("previous_date").isNotNull())
    )
    current = members.join(date_pairs, "market_date")
    previous = members.toDF("previous_date", "coin_id", "old_position").join(
        date_pairs, "previous_date"
    )
    has_exited = col("position").isNull()
    return (
        current.join(previous, ["market_date", "previous_date", "coin_id"], "full")
        .where(has_exited | col("old_position").isNull())
        .select(
            *("market_date", "coin_id", "previous_date"),
            when(has_exited, "left").otherwise("entered").alias("movement"),
            coalesce("position", "old_position").alias("position"),
        )
    )


def market_share_history(staged_markets: DataFrame) -> DataFrame:
    """Compute each coin's daily market cap share, rank and day-over-day rank improvement.

    The rank is a running count over the day's distinct caps, so no task sorts a whole day.
    """
    cap_keys = ["market_date", "market_cap_usd"]
    caps = staged_markets.where(col("market_cap_usd").isNotNull()).select(
        "coin_id", *cap_keys
    )
    cap_counts = caps.groupBy(cap_keys).agg(count("*").alias("coins"))
    ranks = with_exclusive_cumsum(
        cap_counts, ["market_date"], [desc("market_cap_usd")], larger="coins"
    )
    # The totals have one row per calendar day, so they are small enough to broadcast.
    total_cap = exact_sum("market_cap_usd").cast("double")
    daily_totals = caps.groupBy("market_date").agg(total_cap.alias("total"))
    return (
        caps.join(ranks, cap_keys)
        .join(broadcast(daily_totals), "market_date")
        .select(
            *("market_date", "coin_id", "market_cap_usd"),
            try_divide(100.0 * col("market_cap_usd"), "total").alias("pct_of_total"),
            (col("larger") + 1).cast("int").alias("cap_rank"),
        )
        .withColumn("rank_change", adjacent_day_value("cap_rank", -1) - col("cap_rank"))
    )


def cap_weighted_index(
    staged_markets: DataFrame, base: float = INDEX_BASE
) -> DataFrame:
    """Compute a chain-linked price index, weighted by market caps on the previous snapshot date.

    Only coins priced on both dates are included, so listings and delistings do not affect it.
    """
    price = col("current_price_usd")
    weight = col("previous_cap").cast("double")
    price_ratios = staged_markets.where(price > 0).select(
        "market_date",
        lag("market_date").over(coin_date_window()).alias("previous_date"),
        lag("market_cap_usd").over(coin_date_window()).alias("previous_cap"),
        (price / lag(price).over(coin_date_window())).alias("ratio"),
    )
    date_keys = ["market_date", "previous_date"]
    weighted_growth = (
        price_ratios.where(weight > 0)
        .groupBy(date_keys)
        .agg(
            count("*").alias("member_count"),
            (F.sum(weight * col("ratio")) / F.sum(weight)).alias("growth"),
        )
    )
    daily_growth = (
        _get_previous_dates(staged_markets)
        .join(weighted_growth, date_keys, "left")
        .select("market_date", "member_count", "growth")
        .fillna({"member_count": 0, "growth": 1.0})
    )
    return daily_growth.withColumn(
        "index_level", base * product("growth").over(_global_date_window())
    )


def _global_date_window() -> WindowSpec:
    """Return an unpartitioned date window, suitable for tables with one row per calendar day."""
    return Window.orderBy("market_date")


def _get_previous_dates(df: DataFrame) -> DataFrame:
    """Return each distinct date with the preceding available date as ``previous_date``."""
    dates = df.select("market_date").distinct()
    return dates.withColumn(
        "previous_date", lag("market_date").over(_global_date_window())
    )

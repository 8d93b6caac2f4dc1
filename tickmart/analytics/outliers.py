"""Price outlier detection and outlier-filtered daily bars, computed from ``clean_ticks`` rows."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_and,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    get,
    inline_outer,
    lit,
    pandas_udf,
    shiftright,
    sort_array,
    sqrt,
    struct,
    when,
)

from tickmart.operators.ordered import with_lookback_columns
from tickmart.operators.selection import MAX_BROADCAST_ROWS, broadcast_if_small
from tickmart.session import checkpoint

SPIKE_LOOKBACK_TICKS = 21
MIN_SPIKE_LOOKBACK_TICKS = 5
PRICE_RATIO_BOUNDS = (0.8, 1.25)

CLIP_STDDEVS = 3.5
MAX_PRICES_PER_TASK = 200_000

# Prevents floating-point rounding from clipping a price that lies exactly on the threshold.
_ROUNDING_TOLERANCE = 1e-9
_PAIR_DAY_KEYS = ["symbol", "trade_date"]


def price_spikes(ticks: DataFrame, lookback: int = SPIKE_LOOKBACK_TICKS) -> DataFrame:
    """Return ticks priced too far from the median of the pair's previous ``lookback`` ticks."""

    def collect_prior_prices(window: WindowSpec) -> dict[str, Column]:
        return {
            "earlier": collect_list("price").over(window.rowsBetween(-lookback, -1))
        }

    prices_df = ticks.select("symbol", "trade_id", "trade_time", "price")
    lookback_df = with_lookback_columns(
        prices_df,
        ["symbol"],
        ["trade_time", "trade_id"],
        lookback,
        collect_prior_prices,
    )
    size = F.size("earlier")
    sorted_prices = sort_array("earlier")
    median = (
        get(sorted_prices, shiftright(size - 1, 1))
        + get(sorted_prices, shiftright(size, 1))
    ) / 2
    # The median lies between the min and max, so this prefilter avoids the sort for most ticks.
    low, high = PRICE_RATIO_BOUNDS
    price = col("price")
    is_candidate = (price / array_max("earlier") < low) | (
        price / array_min("earlier") > high
    )
    return (
        lookback_df.where((size >= MIN_SPIKE_LOOKBACK_TICKS) & is_candidate)
        .withColumn("reference_price", median)
        .withColumn("price_ratio", price / col("reference_price"))
        .where(~col("price_ratio").between(low, high))
        .drop("earlier")
    )


def clipped_daily_bars(
    ticks: DataFrame,
    num_stddevs: float = CLIP_STDDEVS,
    most_prices_per_task: int = MAX_PRICES_PER_TASK,
) -> DataFrame:
    """Compute the daily high, low and VWAP after iterative sigma clipping.

    Ticks with the same price are kept or removed together, and the retained prices always form an
    interval, so the bounds can be computed from each day's price histogram. Small histograms are
    clipped within a single task; larger ones are clipped with distributed aggregations.
    """
    num_stddevs *= 1 + _ROUNDING_TOLERANCE
    price_levels = checkpoint(
        ticks.groupBy(*_PAIR_DAY_KEYS, "price").agg(
            count("*").alias("ticks"),
            F.sum("notional_usd").alias("notional_usd"),
            F.sum("quantity").alias("quantity"),
        )
    )
    daily_ranges = price_levels.groupBy(*_PAIR_DAY_KEYS).agg(
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        count("*").alias("prices"),
    )
    large_days = checkpoint(
        daily_ranges.where(col("prices") > most_prices_per_task)
        .drop("prices")
        .withColumn("rounds", lit(0))
    )
    clipped = _clip_in_tasks(
        price_levels.join(broadcast_if_small(large_days), _PAIR_DAY_KEYS, "anti"),
        num_stddevs,
    )
    if converged_dfs := _clip_by_aggregates(price_levels, large_days, num_stddevs):
        bounds = broadcast_if_small(reduce(DataFrame.union, converged_dfs))
        clipped = clipped.unionByName(price_levels.join(bounds, _PAIR_DAY_KEYS))

    def sum_within_bounds(name: str) -> Column:
        return F.sum(when(col("price").between(col("low"), col("high")), col(name)))

    return clipped.groupBy(*_PAIR_DAY_KEYS, "rounds").agg(
        sum_within_bounds("ticks").alias("kept_count"),
        (F.sum("ticks") - sum_within_bounds("ticks")).alias("removed_count"),
        F.max("high").alias("high_price"),
        F.min("low").alias("low_price"),
        (sum_within_bounds("notional_usd") / sum_within_bounds("quantity")).alias(
            "vwap"
        ),
    )


def _clip_in_tasks(price_levels: DataFrame, num_stddevs: float) -> DataFrame:
    """Add each pair-day's clipped bounds and iteration count to its levels via a pandas UDF."""

    def sigma_clip(prices: np.ndarray, counts: np.ndarray) -> tuple[float, float, int]:
        iterations = 0
        while True:
            distance = np.abs(prices - np.average(prices, weights=counts))
            is_outlier = distance > num_stddevs * np.sqrt(
                np.average(distance**2, weights=counts)
            )
            if is_outlier.all() or not is_outlier.any():
                return prices[0], prices[-1], iterations
            prices = prices[~is_outlier]
            counts = counts[~is_outlier]
            iterations = iterations + 1

    @pandas_udf("low double, high double, rounds int")
    def clip_days(prices: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(sigma_clip, prices, counts), columns=["low", "high", "rounds"]
        )

    level = struct("price", "ticks", "notional_usd", "quantity")
    return (
        price_levels.groupBy(*_PAIR_DAY_KEYS)
        .agg(sort_array(collect_list(level)).alias("histogram"))
        .withColumn("interval", clip_days("histogram.price", "histogram.ticks"))
        .select(*_PAIR_DAY_KEYS, "interval.*", inline_outer("histogram"))
    )


def _clip_by_aggregates(
    price_levels: DataFrame, bounds: DataFrame, num_stddevs: float
) -> list[DataFrame]:
    """Iteratively narrow ``bounds``; return one DataFrame of converged pair-days per iteration."""
    converged_dfs = []
    while pending_count := bounds.count():
        iteration_df = checkpoint(
            _clip_once(
                price_levels, bounds, num_stddevs, pending_count <= MAX_BROADCAST_ROWS
            )
        )
        converged_dfs.append(iteration_df.where("settled").select(*bounds.columns))
        bounds = iteration_df.where("NOT settled").selectExpr(
            *_PAIR_DAY_KEYS,
            "next_low AS low",
            "next_high AS high",
            "rounds + 1 AS rounds",
        )
    return converged_dfs


def _clip_once(
    price_levels: DataFrame, bounds: DataFrame, num_stddevs: float, use_broadcast: bool
) -> DataFrame:
    def join_on_pair_day(df: DataFrame, daily_df: DataFrame) -> DataFrame:
        return df.join(
            broadcast(daily_df) if use_broadcast else daily_df, _PAIR_DAY_KEYS
        )

    def with_weighted_mean(df: DataFrame, value: Column, name: str) -> DataFrame:
        weighted_mean = F.sum(value * col("ticks")) / F.sum("ticks")
        return join_on_pair_day(
            df, df.groupBy(*_PAIR_DAY_KEYS).agg(weighted_mean.alias(name))
        )

    price = col("price")
    distance = F.abs(price - col("mean"))
    is_inlier = distance <= num_stddevs * sqrt("variance")
    retained_levels = join_on_pair_day(price_levels, bounds).where(
        "price BETWEEN low AND high"
    )
    return (
        with_weighted_mean(
            with_weighted_mean(retained_levels, price, "mean"), distance**2, "variance"
        )
        .groupBy(*bounds.columns)
        .agg(
            F.min(when(is_inlier, price)).alias("next_low"),
            F.max(when(is_inlier, price)).alias("next_high"),
            (bool_and(is_inlier) | ~bool_or(is_inlier)).alias("settled"),
        )
    )

"""Momentum signals on each coin's daily close."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    exp,
    inline_outer,
    lag,
    last,
    log,
    max_by,
    min_by,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tickmart.analytics.returns import coin_date_window

# Relative tolerance for treating a close as equal to its average, to allow for rounding error.
CROSSOVER_TOLERANCE = 1e-9
EMA_SPANS = (12, 26)
RSI_DAYS = 14


def rolling_avg_crossovers(metrics: DataFrame) -> DataFrame:
    """Return the days on which a coin's close crosses its rolling average."""
    columns = (
        "coin_id",
        "market_date",
        "direction",
        "close_price",
        "rolling_7d_avg_price",
    )
    return _with_crossovers(metrics).where("crossed").select(*columns)


def backtest_crossovers(metrics: DataFrame) -> DataFrame:
    """Backtest buying each coin on upward crossovers and selling on downward ones, without fees.

    A step is the period between consecutive positive closes. The position is held for a step if
    the most recent prior crossover was upward. Returns step and entry counts, strategy and
    buy-and-hold growth factors, and the trough-to-peak equity ratio at maximum drawdown.
    """
    window = coin_date_window()
    signal = last(when(col("crossed"), col("direction")), ignorenulls=True).over(window)
    log_close = log("close_price")
    steps = (
        _with_crossovers(metrics)
        .withColumn("signal", signal)
        .where(col("close_price") > 0)
        .withColumn("held", lag("signal").over(window).eqNullSafe("above"))
        .withColumn("gain", when(col("held"), log_close - lag(log_close).over(window)))
        .withColumn("enters", col("held") & ~lag("held").over(window))
        .withColumn("log_wealth", zeroifnull(F.sum("gain").over(window)))
        .withColumn("below_peak", col("log_wealth") - F.max("log_wealth").over(window))
    )
    first_close, last_close = (
        agg_fn("close_price", "market_date") for agg_fn in (min_by, max_by)
    )
    return steps.groupBy("coin_id").agg(
        (count("*") - 1).cast("int").alias("step_count"),
        count_if("held").cast("int").alias("held_steps"),
        count_if("enters").cast("int").alias("entry_count"),
        exp(max_by("log_wealth", "market_date")).alias("strategy_growth"),
        (last_close / first_close).alias("hold_growth"),
        exp(F.min("below_peak")).alias("trough_ratio"),
    )


def momentum_indicators(metrics: DataFrame) -> DataFrame:
    """Compute exponential moving averages (EMA) and the relative strength index (RSI) per coin.

    Exponential smoothing is recursive and cannot be expressed as a window function, so each coin's
    full history is collected into one array.
    """
    daily_close = struct("market_date", "close_price")
    histories = metrics.groupBy("coin_id").agg(
        sort_array(collect_list(daily_close)).alias("day")
    )
    ema_columns = [f"ema_{span}" for span in EMA_SPANS]
    fields = ", ".join(f"{name} double" for name in (*ema_columns, "gain", "loss"))
    smooth_udf = arrow_udf(_smooth_price_histories, f"array<struct<{fields}>>")
    rsi = 100 * try_divide("smooth.gain", col("smooth.gain") + col("smooth.loss"))
    return (
        histories.withColumn("smooth", smooth_udf("day.close_price"))
        .select("coin_id", inline_outer(arrays_zip("day", "smooth")))
        .select(
            *("coin_id", "day.market_date", "day.close_price"),
            *(f"smooth.{name}" for name in ema_columns),
            rsi.alias(f"rsi_{RSI_DAYS}"),
        )
    )


def _with_crossovers(metrics: DataFrame) -> DataFrame:
    """Add ``direction`` (close vs. rolling average, null within tolerance) and ``crossed``."""
    average = col("rolling_7d_avg_price")
    deviation = col("close_price") - average
    direction = when(deviation > 0, "above").otherwise("below")
    with_direction = metrics.withColumn(
        "direction",
        when(F.abs(deviation) > CROSSOVER_TOLERANCE * F.abs(average), direction),
    )
    preceding_window = coin_date_window().rowsBetween(Window.unboundedPreceding, -1)
    previous_direction = last("direction", ignorenulls=True).over(preceding_window)
    return with_direction.withColumn("crossed", col("direction") != previous_direction)


def _smooth_price_histories(histories: pa.Array) -> pa.Array:
    """Compute daily EMAs and smoothed gains and losses for each list of closes."""
    closes = pd.Series(histories.flatten().to_numpy())
    coin_indices = histories.value_parent_indices().to_numpy()
    price_changes = closes.groupby(coin_indices).diff()

    def compute_ema(values: pd.Series, alpha: float) -> pa.Array:
        return pa.array(
            values.groupby(coin_indices).ewm(alpha=alpha, adjust=False).mean()
        )

    smoothed = {
        f"ema_{span}": compute_ema(closes, 2 / (span + 1)) for span in EMA_SPANS
    }
    smoothed["gain"] = compute_ema(price_changes.clip(lower=0), 1 / RSI_DAYS)
    smoothed["loss"] = compute_ema((-price_changes).clip(lower=0), 1 / RSI_DAYS)
    offsets = histories.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        offsets - offsets[0], pa.record_batch(smoothed).to_struct_array()
    )

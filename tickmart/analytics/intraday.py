"""Intraday bars, VWAP and volatility, all computed from ``clean_ticks`` rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lag,
    lit,
    log,
    rint,
    sqrt,
    when,
    zeroifnull,
)

from tickmart.functions.numbers import integer_divide
from tickmart.functions.times import DAY_MS, MINUTE_MS, floor_ms, from_epoch_ms
from tickmart.operators.bars import finalize_bars, merge_bars, partial_bars
from tickmart.operators.ordered import with_exclusive_cumsum

BAR_MINUTES = (1, 15, 60)
BAR_DOLLARS = 50_000
VOLATILITY_SLOT_MINUTES = 5

_SUM_COLUMNS = ("trades", "volume", "quantity")
_SLOT_MS = 15 * MINUTE_MS


def build_time_bars(
    ticks: DataFrame, interval_ms: int, *extra_aggs: Column
) -> DataFrame:
    """Build one partial bar per pair and non-empty interval, starting at ``start_ms``."""
    keys = ["symbol", floor_ms("trade_time_ms", interval_ms).alias("start_ms")]
    return partial_bars(ticks, keys, "trade_time_ms", "notional_usd", *extra_aggs)


def intraday_ohlcv(
    ticks: DataFrame, bar_minutes: Sequence[int] = BAR_MINUTES
) -> DataFrame:
    """Build OHLCV bars of each length by aggregating ticks once and merging the minute bars."""
    minute_bars = build_time_bars(ticks, MINUTE_MS).withColumn(
        "bar_minutes", explode(lit(list(bar_minutes)))
    )
    bar_start = from_epoch_ms(floor_ms("start_ms", col("bar_minutes") * MINUTE_MS))
    keys = ["symbol", "bar_minutes", "bar_start"]
    return finalize_bars(
        merge_bars(minute_bars.withColumn("bar_start", bar_start), keys), keys
    )


def volume_bars(ticks: DataFrame, bar_size_usd: int = BAR_DOLLARS) -> DataFrame:
    """Build dollar bars by bucketing each pair's cumulative volume into ``bar_size_usd`` steps.

    Each tick is assigned by the volume traded before it. Notionals are floored to whole dollars so
    the numbering is exact. Ticks are never split, so a large trade can skip bar numbers.
    """
    notional = col("price") * col("quantity")
    # Sum whole bars and remainders separately so an extreme notional does not overflow.
    remainder = notional % bar_size_usd
    whole_bars = rint((notional - remainder) / bar_size_usd).try_cast("bigint")
    amounts = {"bars": whole_bars, "rest": floor(remainder)}
    trades = ticks.select("symbol", "trade_time_ms", "trade_id", "price", "quantity")
    cumulative = with_exclusive_cumsum(
        trades, ["symbol"], ["trade_time_ms", "trade_id"], **amounts
    )
    bar_no = col("bars") + integer_divide("rest", bar_size_usd)
    bucketed_trades = cumulative.withColumns(
        {"bar_no": bar_no, "notional_usd": notional}
    )
    keys = ["symbol", "bar_no"]
    time_columns = [
        from_epoch_ms("opening.time").alias("first_time"),
        from_epoch_ms("closing.time").alias("last_time"),
    ]
    bars = partial_bars(bucketed_trades, keys, "trade_time_ms", "notional_usd")
    return finalize_bars(bars, [*keys, *time_columns]).drop("vwap")


def realized_volatility(
    ticks: DataFrame, slot_minutes: int = VOLATILITY_SLOT_MINUTES
) -> DataFrame:
    """Compute the root sum of squared log returns between slot closes, per pair and day."""
    day_keys = ["symbol", "trade_date"]
    slot = floor_ms(col("trade_time_ms") % DAY_MS, slot_minutes * MINUTE_MS).alias(
        "slot"
    )
    slot_bars = partial_bars(ticks, [*day_keys, slot], "trade_time_ms", "notional_usd")
    close = col("closing.price")
    previous_close = lag(close).over(Window.partitionBy(*day_keys).orderBy("slot"))
    return (
        slot_bars.withColumn("log_return", log(close / previous_close))
        .groupBy(*day_keys)
        .agg(
            count("*").cast("int").alias("slot_count"),
            sqrt(F.sum(col("log_return") ** 2)).alias("realized_volatility"),
        )
    )


def trailing_vwap(ticks: DataFrame) -> DataFrame:
    """Compute the pair's trailing 24-hour trade count, volume and VWAP at every tick.

    Each total has three parts: the current slot up to the tick, the preceding full slots, and the
    remainder of the same slot a day earlier. Nothing is subtracted, so a very large trade causes
    no residual rounding error after it leaves the 24-hour range. Ticks are pre-aggregated by
    millisecond and salt, which bounds each window partition to the milliseconds of two slots
    regardless of the pair's trade rate.
    """
    # Adjacent trade IDs share one of 64 salts, so only skewed milliseconds are split across tasks.
    ticks = ticks.withColumn("salt", expr("hash(shiftright(trade_id, 10)) & 63"))
    ms_totals = ticks.groupBy("trade_time_ms", "symbol", "salt").agg(
        count("*").alias("trades"),
        F.sum("notional_usd").alias("volume"),
        F.sum("quantity").alias("quantity"),
    )
    trade_count, volume, quantity = (
        col(name) + zeroifnull(f"whole_{name}") for name in _SUM_COLUMNS
    )
    trailing_metrics = (
        _sum_partial_slots(ms_totals)
        .join(_sum_full_slots(ticks), ["slot", "symbol"])
        .select(
            *("symbol", "trade_time_ms", "salt"),
            trade_count.alias("trades_24h"),
            volume.alias("volume_24h_usd"),
            (volume / quantity).alias("vwap_24h"),
        )
    )
    trade_time = from_epoch_ms("trade_time_ms").alias("trade_time")
    return ticks.join(trailing_metrics, ["trade_time_ms", "symbol", "salt"]).select(
        "symbol",
        "trade_id",
        trade_time,
        "price",
        "trades_24h",
        "volume_24h_usd",
        "vwap_24h",
    )


def _sum_full_slots(ticks: DataFrame) -> DataFrame:
    """For each pair and slot, sum the slots strictly between it and the same slot a day earlier."""
    window = Window.partitionBy("symbol").orderBy("start_ms")
    window = window.rangeBetween(_SLOT_MS - DAY_MS, -_SLOT_MS)
    column_pairs = zip(_SUM_COLUMNS, ("trade_count", "volume_usd", "quantity"))
    return build_time_bars(ticks, _SLOT_MS).select(
        "symbol",
        col("start_ms").alias("slot"),
        *(
            F.sum(source).over(window).alias(f"whole_{name}")
            for name, source in column_pairs
        ),
    )


def _sum_partial_slots(ms_totals: DataFrame) -> DataFrame:
    """Sum the current slot up to each timestamp plus the remainder of that slot a day earlier."""
    # Copy each row one day forward with a null salt to represent the previous day's slot.
    is_previous_day = col("salt").isNull()
    exploded = (
        ms_totals.withColumn("shift", explode(lit([0, DAY_MS])))
        .withColumn("at", col("trade_time_ms") + col("shift"))
        .withColumn("salt", when(col("shift") == 0, col("salt")))
        .select(
            "symbol",
            floor_ms("at", _SLOT_MS).alias("slot"),
            "at",
            "salt",
            *_SUM_COLUMNS,
        )
    )
    slot_window = Window.partitionBy("slot", "symbol")
    running_window = slot_window.orderBy("at")
    remaining_window = slot_window.orderBy(desc("at")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    sums = {
        name: F.sum(when(~is_previous_day, col(name))).over(running_window)
        + zeroifnull(F.sum(when(is_previous_day, col(name))).over(remaining_window))
        for name in _SUM_COLUMNS
    }
    return (
        exploded.withColumns(sums)
        .where(~is_previous_day)
        .withColumnRenamed("at", "trade_time_ms")
    )

"""Detect anomalous trading hours relative to each pair's own history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    greatest,
    lag,
    lit,
    log,
    log1p,
    median,
    row_number,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tickmart.analytics.flow import hourly_activity
from tickmart.functions.times import MINUTE_MS, epoch_hour
from tickmart.session import checkpoint

ANOMALY_THRESHOLD = 4.5
# Traded hours at which a pair's median absolute deviation (MAD) and the pooled MAD weigh equally.
PRIOR_HOURS = 12

# Signal name -> (minimum scale, label for high values, label for low values or None if one-sided).
_SIGNALS = {
    "volume": (0.25, "volume surge", "volume drought"),
    "range": (0.25, "price range", "frozen price"),
    "flow": (0.5, "one-sided buying", "one-sided selling"),
    "silence": (0.25, "long silence", None),
}
# Converts a MAD to a standard deviation, assuming normally distributed data.
_MAD_TO_STDDEV = 1.4826
# An hour-of-day effect approaches full weight once observed on many more days than this.
_SEASON_PRIOR_DAYS = 5
# One basis point, added to the range so that its log stays finite for single-price hours.
_MIN_RANGE = 1e-4


def unusual_trading_hours(
    ticks: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
    prior_hours: int = PRIOR_HOURS,
) -> DataFrame:
    """Score and rank each pair's traded hours against that pair's baseline.

    Baselines are medians, which are robust to the anomalies themselves. The signals are log volume
    adjusted for hour-of-day seasonality, log price range, taker imbalance weighted by trade count,
    and the time gap before the hour's first trade, which reveals outages. Each signal is converted
    to a robust z-score. ``anomaly_score`` is their Euclidean norm, ``reason`` labels the largest in
    magnitude, and ``position`` ranks the pair's hours. A MAD estimated from a short history is
    unreliable, so it is shrunk toward the mean MAD across all pairs.

    Ticks are aggregated by hour first, so window sizes are bounded by the date range.
    """
    pair_window = Window.partitionBy("symbol")
    centred = _compute_signals(ticks).withColumns(
        {name: col(name) - median(name).over(pair_window) for name in _SIGNALS}
    )
    mads = {
        f"{name}_spread": median(F.abs(name)).over(pair_window) for name in _SIGNALS
    }
    hour_counts = {f"{name}_hours": count(name).over(pair_window) for name in _SIGNALS}
    centred = checkpoint(centred.withColumns(mads | hour_counts))
    pooled_mads = dict(zip(_SIGNALS, centred.agg(*map(avg, mads)).first()))

    def compute_z_score(name: str) -> Column:
        min_scale, _, low_label = _SIGNALS[name]
        weight = col(f"{name}_hours") / (col(f"{name}_hours") + prior_hours)
        shrunk_mad = weight * col(f"{name}_spread") + (1 - weight) * (
            pooled_mads[name] or 0.0
        )
        scale = _MAD_TO_STDDEV * shrunk_mad
        score = zeroifnull(col(name) / greatest(scale, lit(min_scale)))
        return score if low_label else greatest(score, lit(0.0))

    scores = {f"{name}_score": compute_z_score(name) for name in _SIGNALS}
    scored_reasons = [
        struct(F.abs(score), when(col(score) >= 0, high).otherwise(low).alias("reason"))
        for score, (_, high, low) in zip(scores, _SIGNALS.values())
    ]
    scored = centred.withColumns(scores).withColumn(
        "anomaly_score", sqrt(sum(col(score) ** 2 for score in scores))
    )
    is_unusual = col("anomaly_score") > threshold
    return scored.select(
        *(
            "symbol",
            "hour_start",
            "trade_count",
            "volume_usd",
            "price_range",
            "imbalance",
        ),
        *scores,
        "anomaly_score",
        row_number()
        .over(pair_window.orderBy(desc("anomaly_score"), "start_ms"))
        .alias("position"),
        is_unusual.alias("is_unusual"),
        greatest(*scored_reasons)["reason"].alias("reason"),
    )


def _compute_signals(ticks: DataFrame) -> DataFrame:
    pair_window = Window.partitionBy("symbol")
    hour_window = Window.partitionBy("symbol", epoch_hour("start_ms"))
    log_volume = log("volume_usd")
    day_count = count("*").over(hour_window)
    seasonality = median(log_volume).over(hour_window) - median(log_volume).over(
        pair_window
    )
    price_range = log("high_price") - log("low_price")
    gap_ms = col("opening.time") - lag("closing.time").over(
        pair_window.orderBy("start_ms")
    )
    signals = {
        "price_range": price_range,
        "volume": log_volume
        - seasonality * day_count / (day_count + _SEASON_PRIOR_DAYS),
        "range": when(col("trade_count") > 1, log(price_range + _MIN_RANGE)),
        "flow": col("imbalance") * sqrt("trade_count"),
        "silence": log1p(gap_ms / MINUTE_MS),
    }
    return hourly_activity(ticks).repartition("symbol").withColumns(signals)

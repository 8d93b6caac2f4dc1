"""Completeness and latency metrics for ticks flowing from the exchange to the raw table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    try_subtract,
    upper,
    zeroifnull,
)

from tickmart.feeds.trades import select_valid_ticks, parse_messages, arrival_latency_ms
from tickmart.functions.numbers import approx_quantiles
from tickmart.functions.times import (
    SECOND_MS,
    epoch_date,
    floor_ms,
    is_epoch_ms,
    seconds_between,
    to_epoch_ms,
)
from tickmart.operators.ordered import with_lag
from tickmart.session import checkpoint

MAX_GAP_SECONDS = 300


def landed_partitions(landed_trades: DataFrame, pair_coins: DataFrame) -> DataFrame:
    """Return landed row counts, hour counts and load readiness per configured pair and date.

    Covers every date from the first to the last landed date, so missing dates have zero counts.
    """
    partition_stats = checkpoint(
        landed_trades.groupBy(upper("symbol").alias("symbol"), "dt").agg(
            count("*").alias("landed_rows"),
            count_distinct("flush_hour").alias("hours_present"),
        )
    )
    all_dates = partition_stats.agg(sequence(F.min("dt"), F.max("dt"))).scalar()
    ready_dates = (
        partition_stats.join(pair_coins, "symbol", "semi")
        .agg(collect_set("dt"))
        .scalar()
    )
    pairs_with_dates = pair_coins.withColumn("days", all_dates)
    expected_partitions = pairs_with_dates.select("symbol", explode("days").alias("dt"))
    return expected_partitions.join(partition_stats, ["symbol", "dt"], "left").select(
        "symbol",
        "dt",
        zeroifnull("landed_rows").alias("landed_rows"),
        zeroifnull("hours_present").cast("int").alias("hours_present"),
        col("hours_present").isNotNull().alias("has_data"),
        array_contains(ready_dates, col("dt")).alias("load_ready"),
    )


def layer_reconciliation(
    received: DataFrame, landed: DataFrame, loaded: DataFrame
) -> DataFrame:
    """Count each layer's distinct ticks and those missing downstream, per pair and trade date."""
    layers = {"received": received, "landed": landed, "loaded": loaded}

    def flag_layer_ticks(layer: str) -> DataFrame:
        keyed_ticks = layers[layer].where("symbol IS NOT NULL AND trade_id IS NOT NULL")
        return keyed_ticks.where(is_epoch_ms("trade_time_ms")).select(
            upper("symbol").alias("symbol"),
            epoch_date("trade_time_ms").alias("trade_date"),
            "trade_id",
            *(lit(name == layer).alias(f"in_{name}") for name in layers),
        )

    ticks = (
        reduce(DataFrame.union, map(flag_layer_ticks, layers))
        .groupBy("symbol", "trade_date", "trade_id")
        .agg(*(bool_or(f"in_{name}").alias(f"in_{name}") for name in layers))
    )
    return ticks.groupBy("symbol", "trade_date").agg(
        *(count_if(f"in_{name}").alias(name) for name in layers),
        count_if(col("in_received") & ~col("in_landed")).alias("received_not_landed"),
        count_if(col("in_landed") & ~col("in_loaded")).alias("landed_not_loaded"),
    )


def trade_id_gaps(raw_trades: DataFrame) -> DataFrame:
    """Find the ranges of missing IDs between each pair's first and last trade ID.

    IDs are packed into 64-bit bitmasks before the shuffle. Only the run boundaries in each bitmask
    are then sorted, which for consecutive IDs is one row in 32.
    """
    bitmasks = (
        raw_trades.where("symbol IS NOT NULL AND trade_id IS NOT NULL")
        .groupBy(upper("symbol").alias("symbol"), expr("trade_id & ~63L").alias("base"))
        .agg(expr("bit_or(shiftleft(1L, int(trade_id & 63)))").alias("present"))
    )
    run_boundaries = (
        bitmasks.withColumns(
            {
                "firsts": expr("present & ~shiftleft(present, 1)"),
                "lasts": expr("present & ~shiftrightunsigned(present, 1)"),
            }
        )
        .withColumn("bit", expr("explode(sequence(0, 63))"))
        .where("bit_get(firsts | lasts, bit) = 1")
        .selectExpr(
            "symbol", "base + bit AS trade_id", "bit_get(firsts, bit) = 1 AS starts_run"
        )
    )
    with_previous_id = with_lag(
        run_boundaries, ["symbol"], ["trade_id"], "trade_id", "previous_id"
    )
    first_missing = col("previous_id") + 1
    return with_previous_id.where(
        col("starts_run") & (first_missing < col("trade_id"))
    ).select(
        "symbol",
        first_missing.alias("first_missing_id"),
        (col("trade_id") - 1).alias("last_missing_id"),
        try_subtract("trade_id", first_missing).alias("missing_count"),
    )


def feed_outages(
    messages: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Find gaps longer than ``max_gap_seconds`` in which no message of any type arrived.

    Such a gap cannot fit inside a time bucket of ``max_gap_seconds``, so only the first and last
    arrival in each bucket are needed.
    """
    bucket_ms = floor_ms(to_epoch_ms("received_at"), max_gap_seconds * SECOND_MS)
    bucket_bounds = messages.groupBy(bucket_ms.alias("interval_ms")).agg(
        F.min("received_at").alias("silent_until"),
        F.max("received_at").alias("last_arrival"),
    )
    gap_seconds = seconds_between("silent_from", "silent_until")
    return (
        with_lag(bucket_bounds, [], ["interval_ms"], "last_arrival", "silent_from")
        .where(gap_seconds > max_gap_seconds)
        .select(
            "silent_from",
            "silent_until",
            gap_seconds.cast("double").alias("silent_seconds"),
        )
    )


def approx_ingest_latency(messages: DataFrame) -> DataFrame:
    """Compute the maximum and approximate percentiles of tick latency per arrival date."""
    ticks = select_valid_ticks(parse_messages(messages)).withColumn(
        "lag_ms", arrival_latency_ms()
    )
    return ticks.groupBy(col("received_at").cast("date").alias("received_date")).agg(
        count("*").alias("message_count"),
        F.max("lag_ms").alias("max_lag_ms"),
        *approx_quantiles("lag_ms", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}),
    )

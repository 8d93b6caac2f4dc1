"""Streaming jobs that maintain small live tables for market and feed monitoring."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    unix_date,
    upper,
    when,
)

from tickmart.feeds.trades import parse_messages, arrival_latency_ms
from tickmart.functions.times import (
    DAY_MS,
    SECOND_MS,
    floor_ms,
    from_epoch_ms,
    to_epoch_ms,
)
from tickmart.jobs.warehouse import Warehouse
from tickmart.models.staging import stage_markets
from tickmart.operators.asof import asof_join
from tickmart.operators.selection import (
    broadcast_if_small,
    earliest_per_key,
    latest_per_key,
)
from tickmart.session import cached, checkpoint
from tickmart.streaming.job import FLUSH_INTERVAL_SECONDS, StreamJob, parse_priced_ticks

ALERT_RATIOS = (0.95, 1.05)

_TRADE_SCHEMA = {"trade_id": "bigint", "trade_time": "timestamp_ntz", "price": "double"}
_COUNT_COLUMNS = ("message_count", "rejected_count", "late_count")


class LatestPrices(StreamJob):
    """Track the latest trade per pair.

    A late-arriving tick never overwrites a newer trade, but a correction to that trade does.
    """

    name = "latest_prices"

    def __init__(self, warehouse: Warehouse, pair_coins: DataFrame) -> None:
        super().__init__(warehouse)
        self.pair_coins = pair_coins
        output_schema = {
            "symbol": "string",
            "coin_id": "string",
            **_TRADE_SCHEMA,
            "quantity": "double",
        }
        metadata_schema = {"received_at": "timestamp_ntz", "message_id": "bigint"}
        self.table = warehouse.table(
            f"live/{self.name}", output_schema | metadata_schema
        )

    def flush(self, batch_df: DataFrame, batch_id: int) -> None:
        columns = [name for name in self.table.schema if name != "coin_id"]
        latest_df = self._newest(parse_priced_ticks(batch_df).select(columns))
        updates_df = latest_df.join(self.pair_coins, "symbol", "left")
        self.table.merge(
            updates_df, lambda target, source: self._newest(target.union(source))
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("received_at", "message_id")

    @staticmethod
    def _newest(ticks_df: DataFrame) -> DataFrame:
        order_columns = ["trade_time", "trade_id", "received_at", "message_id"]
        return latest_per_key(ticks_df, ["symbol"], order_columns)


class PriceAlerts(StreamJob):
    """Record the earliest price threshold breach per pair, day and direction.

    A breach is a trade whose ratio to its coin's snapshot price is outside ``ALERT_RATIOS``.
    ``read_raw_markets`` is called for every batch, so new snapshots take effect immediately.
    """

    name = "price_alerts"

    def __init__(
        self,
        warehouse: Warehouse,
        pair_coins: DataFrame,
        read_raw_markets: Callable[[], DataFrame],
    ) -> None:
        super().__init__(warehouse)
        self.pair_coins = pair_coins
        self.read_raw_markets = read_raw_markets
        self._staged: DataFrame | None = None
        self._staged_files: frozenset[str] = frozenset()
        key_schema = {"symbol": "string", "trade_date": "date", "direction": "string"}
        schema = (
            key_schema
            | _TRADE_SCHEMA
            | {"snapshot_price": "double", "message_id": "bigint"}
        )
        self.table = warehouse.table(
            f"live/{self.name}", schema, partition_by=["trade_date"]
        )

    def flush(self, batch_df: DataFrame, batch_id: int) -> None:
        day_ms = floor_ms("trade_time_ms", DAY_MS).alias("day_ms")
        monitored_df = parse_priced_ticks(batch_df).join(
            self.pair_coins, "symbol", "semi"
        )
        with (
            cached(
                monitored_df.select(
                    "symbol", "trade_date", day_ms, *_TRADE_SCHEMA, "message_id"
                )
            ) as ticks_df,
            cached(self._snapshot_prices(ticks_df)) as prices_df,
        ):
            min_ratio, max_ratio = ALERT_RATIOS
            ratio = col("price") / col("snapshot_price")
            breaches_df = (
                ticks_df.join(broadcast_if_small(prices_df), ["symbol", "day_ms"])
                .withColumn(
                    "direction",
                    when(ratio > max_ratio, "up").when(ratio < min_ratio, "down"),
                )
                .where("direction IS NOT NULL")
            )
            self.table.merge(
                breaches_df, lambda target, source: self._earliest(target.union(source))
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("message_id")

    def _snapshot_prices(self, ticks_df: DataFrame) -> DataFrame:
        """For each pair and day with ticks, return the latest positive snapshot price as of that day."""
        pair_days_df = ticks_df.select("symbol", "day_ms").distinct()
        matched_df = asof_join(
            pair_days_df,
            self._snapshots(),
            "symbol",
            "day_ms",
            "snapshot_ms",
            ["current_price_usd"],
        )
        return matched_df.selectExpr(
            "symbol", "day_ms", "event.current_price_usd AS snapshot_price"
        )

    def _snapshots(self) -> DataFrame:
        """Return positive daily prices for monitored pairs, restaging only when input files change."""
        raw_markets_df = self.read_raw_markets()
        input_files = frozenset(raw_markets_df.inputFiles())
        if self._staged is None or input_files != self._staged_files:
            day_ms = unix_date("market_date").cast("bigint") * DAY_MS
            self._staged = checkpoint(
                stage_markets(raw_markets_df.join(self.pair_coins, "coin_id", "semi"))
                .where(col("current_price_usd") > 0)
                .select("coin_id", day_ms.alias("snapshot_ms"), "current_price_usd")
                .join(self.pair_coins, "coin_id")
            )
            self._staged_files = input_files
        return self._staged

    @staticmethod
    def _earliest(breaches_df: DataFrame) -> DataFrame:
        key_columns = ["symbol", "trade_date", "direction"]
        return earliest_per_key(
            breaches_df, key_columns, ["trade_time", "trade_id", "message_id"]
        )


class FeedHealth(StreamJob):
    """Count messages, rejects, late ticks and active pairs per flush interval of arrival time.

    Adding counts is not idempotent, so partial aggregates are upserted by batch ID and then
    summed into the final metrics. A replayed batch overwrites its rows instead of double counting.
    """

    name = "feed_health"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        metrics_schema = dict.fromkeys([*_COUNT_COLUMNS, "max_lag_ms"], "bigint")
        base_schema = {
            "dt": "date",
            "interval_start": "timestamp_ntz",
            **metrics_schema,
        }
        table_options = {
            "partition_by": ["dt"],
            "derived": {"dt": col("interval_start").cast("date")},
        }
        partial_schema = base_schema | {"symbol": "string", "batch_id": "bigint"}
        schema = base_schema | {"pair_count": "bigint"}
        self.parts = warehouse.table(
            f"state/{self.name}/parts", partial_schema, **table_options
        )
        self.table = warehouse.table(f"live/{self.name}", schema, **table_options)

    def flush(self, batch_df: DataFrame, batch_id: int) -> None:
        metadata_columns = {"batch_id": lit(batch_id), **self.parts.derived}
        with cached(
            self._count(batch_df).withColumns(metadata_columns)
        ) as partial_metrics_df:
            self.parts.upsert(partial_metrics_df, ["batch_id"])
            metrics_df = (
                self.parts.read_folders(partial_metrics_df)
                .groupBy("interval_start")
                .agg(
                    *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
                    F.max("max_lag_ms").alias("max_lag_ms"),
                    count_distinct("symbol").alias("pair_count"),
                )
            )
            self.table.overwrite_folders(metrics_df)

    def read(self) -> DataFrame:
        return self.table.read().drop("dt")

    @staticmethod
    def _count(batch_df: DataFrame) -> DataFrame:
        interval_ms = FLUSH_INTERVAL_SECONDS * SECOND_MS
        interval_start = from_epoch_ms(
            floor_ms(to_epoch_ms("received_at"), interval_ms)
        )
        is_valid = col("reason").isNull()
        lag_ms = when(is_valid, arrival_latency_ms())
        symbol = when(is_valid, upper("symbol"))
        return (
            parse_messages(batch_df)
            .groupBy(interval_start.alias("interval_start"), symbol.alias("symbol"))
            .agg(
                count("*").alias("message_count"),
                count("reason").alias("rejected_count"),
                count_if(lag_ms > interval_ms).alias("late_count"),
                F.max(lag_ms).alias("max_lag_ms"),
            )
        )

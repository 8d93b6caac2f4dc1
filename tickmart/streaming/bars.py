"""Streaming OHLC bars that remain exact under duplicate and corrected ticks.

Highs and lows cannot be retracted when a tick is corrected. Ticks are therefore appended to a
journal, and each batch recomputes only the hours or minutes that contain a version of its ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_and, rank

from tickmart.feeds.trades import parse_messages
from tickmart.functions.numbers import finite_or_null
from tickmart.functions.times import (
    MINUTE_MS,
    SECOND_MS,
    epoch_hour,
    floor_ms,
    from_epoch_ms,
)
from tickmart.jobs.warehouse import Warehouse
from tickmart.operators.bars import (
    BAR,
    PARTIAL_BAR,
    finalize_bars,
    merge_bars,
    partial_bars,
)
from tickmart.operators.selection import earliest_per_key, latest_per_key
from tickmart.session import cached, checkpoint
from tickmart.streaming.job import StreamJob, parse_priced_ticks, select_valid_trades
from tickmart.streaming.journal import TickJournal

_DAY_KEY_SCHEMA = {"symbol": "string", "trade_date": "date"}
_HOUR_KEY_SCHEMA = _DAY_KEY_SCHEMA | {"hour": "int"}
_MINUTE_KEY_SCHEMA = _HOUR_KEY_SCHEMA | {"minute_ms": "bigint"}
_TICK_VERSION_SCHEMA = {
    "trade_id": "bigint",
    "trade_time_ms": "bigint",
    "price": "double",
    "quantity": "double",
    "quote_qty": "double",
    "received_at": "timestamp_ntz",
    "message_id": "bigint",
}
_ARRIVAL_ORDER_COLUMNS = ["received_at", "message_id"]


class DailyBars(StreamJob):
    """Daily bars from the latest version of each tick per hour, matching the nightly build.

    Each daily bar is merged from hourly partial aggregates.
    """

    name = "daily_bars"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        table_options = {"partition_by": ["trade_date"], "required": "symbol"}
        self.journal = TickJournal.by_hour(
            warehouse, self.name, _HOUR_KEY_SCHEMA | _TICK_VERSION_SCHEMA
        )
        self.parts = warehouse.table(
            f"state/{self.name}/parts", _HOUR_KEY_SCHEMA | PARTIAL_BAR, **table_options
        )
        self.table = warehouse.table(
            f"live/{self.name}", _DAY_KEY_SCHEMA | BAR, **table_options
        )

    def flush(self, batch: DataFrame, batch_id: int) -> None:
        staging_exprs = {
            "hour": epoch_hour("trade_time_ms"),
            "trade_time_ms": floor_ms("trade_time_ms", SECOND_MS),
            "quote_qty": finite_or_null("quote_qty"),
        }
        incoming = select_valid_trades(parse_messages(batch)).withColumns(staging_exprs)
        day_keys = list(_DAY_KEY_SCHEMA)
        hour_keys = list(_HOUR_KEY_SCHEMA)
        tick_keys = ["trade_id", *_HOUR_KEY_SCHEMA]
        with cached(
            latest_per_key(
                incoming.select(*hour_keys, *_TICK_VERSION_SCHEMA),
                tick_keys,
                _ARRIVAL_ORDER_COLUMNS,
            )
        ) as ticks:
            if ticks.isEmpty():
                return
            latest_ticks = latest_per_key(
                self.journal.record(ticks, "trade_date", "hour"),
                tick_keys,
                _ARRIVAL_ORDER_COLUMNS,
            )
            hourly_bars = partial_bars(
                latest_ticks.where("price > 0"), hour_keys, "trade_time_ms", "quote_qty"
            )
            affected_hours = ticks.select(hour_keys).distinct()
            self.parts.replace(affected_hours, hourly_bars)
            all_hourly_bars = self.parts.read_folders(affected_hours).join(
                affected_hours, day_keys, "semi"
            )
            self.table.replace(
                affected_hours.select(day_keys),
                finalize_bars(merge_bars(all_hourly_bars, day_keys), day_keys),
            )

    def read(self) -> DataFrame:
        return self.table.read()


class MinuteBars(StreamJob):
    """One-minute bars from each tick's earliest version with a positive price.

    A journal partitioned by id identifies the earliest version of each incoming tick. The versions
    are then flagged and appended to a journal partitioned by hour. Once a version has been flagged
    as not the earliest, it is permanently excluded.
    """

    name = "minute_bars"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        version_schema = _MINUTE_KEY_SCHEMA | _TICK_VERSION_SCHEMA
        table_options = {"partition_by": ["trade_date", "hour"], "required": "symbol"}
        self.versions = TickJournal.by_id(warehouse, self.name, version_schema)
        self.journal = TickJournal.by_hour(
            warehouse, self.name, version_schema | {"first": "boolean"}
        )
        self.table = warehouse.table(
            f"live/{self.name}", _MINUTE_KEY_SCHEMA | BAR, **table_options
        )

    def flush(self, batch: DataFrame, batch_id: int) -> None:
        time_buckets = {
            "hour": epoch_hour("trade_time_ms"),
            "minute_ms": floor_ms("trade_time_ms", MINUTE_MS),
        }
        incoming = (
            parse_priced_ticks(batch)
            .withColumns(time_buckets)
            .select(*_MINUTE_KEY_SCHEMA, *_TICK_VERSION_SCHEMA)
        )
        minute_keys = list(_MINUTE_KEY_SCHEMA)
        tick_keys = ["trade_id", "symbol"]
        with cached(
            earliest_per_key(incoming, tick_keys, _ARRIVAL_ORDER_COLUMNS)
        ) as ticks:
            if ticks.isEmpty():
                return
            # Each batch contributes at most one version per tick.
            is_first = (
                rank().over(
                    Window.partitionBy(tick_keys).orderBy(_ARRIVAL_ORDER_COLUMNS)
                )
                == 1
            )
            flagged_versions = checkpoint(
                self.versions.record(ticks, "trade_id").withColumn("first", is_first)
            )
        grouped_versions = self.journal.record(flagged_versions, "minute_ms").groupBy(
            *minute_keys, *_TICK_VERSION_SCHEMA
        )
        earliest_ticks = grouped_versions.agg(bool_and("first").alias("first")).where(
            "first"
        )
        bars = finalize_bars(
            partial_bars(earliest_ticks, minute_keys, "trade_time_ms", "quote_qty"),
            minute_keys,
        )
        self.table.replace(flagged_versions.select(minute_keys).distinct(), bars)

    def read(self) -> DataFrame:
        return self.table.read().select(
            "symbol", from_epoch_ms("minute_ms").alias("bar_start"), *BAR
        )

"""Sessionize each symbol's ticks into trading bursts separated by inactivity gaps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    least,
    lit,
    sequence,
)

from tickmart.functions.times import (
    DAY_MS,
    SECOND_MS,
    epoch_date,
    floor_ms,
    from_epoch_ms,
)
from tickmart.jobs.warehouse import Warehouse
from tickmart.session import cached, checkpoint
from tickmart.sources.parquet_table import ParquetTable
from tickmart.streaming.job import StreamJob, parse_priced_ticks
from tickmart.streaming.journal import TickJournal

MAX_GAP_MS = 60 * SECOND_MS

_DAY_KEY_SCHEMA = {"symbol": "string", "trade_date": "date"}
_TICK_SCHEMA = _DAY_KEY_SCHEMA | {
    "slot": "bigint",
    "trade_id": "bigint",
    "trade_time_ms": "bigint",
}
_SPAN_SCHEMA = {"first_ms": "bigint", "last_ms": "bigint", "trade_count": "bigint"}


class TradeBursts(StreamJob):
    """Maintains a table of bursts, where a late tick can extend one burst or merge two.

    A burst for an active symbol can last months, so aggregation runs in three stages to avoid
    sending all of a symbol's ticks to one task: ticks into time slots of ``MAX_GAP_MS``, slots into
    per-day bursts, and day-boundary bursts (at most two per day) into multi-day bursts. Bursts are
    partitioned by start date, and only partitions with changed bursts are rewritten.
    """

    name = "trade_bursts"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        state_path = f"state/{self.name}"
        table_options = {"partition_by": ["trade_date"], "required": "symbol"}
        self.journal = TickJournal.by_hour(warehouse, self.name, _TICK_SCHEMA)
        self.slots = warehouse.table(
            f"{state_path}/slots",
            _DAY_KEY_SCHEMA | {"slot": "bigint"} | _SPAN_SCHEMA,
            **table_options,
        )
        self.day_ends = warehouse.table(
            f"{state_path}/day_ends", _DAY_KEY_SCHEMA | _SPAN_SCHEMA, **table_options
        )
        self.table = warehouse.table(
            f"live/{self.name}", _DAY_KEY_SCHEMA | _SPAN_SCHEMA, **table_options
        )

    def flush(self, batch: DataFrame, batch_id: int) -> None:
        incoming = parse_priced_ticks(batch).withColumn(
            "slot", floor_ms("trade_time_ms", MAX_GAP_MS)
        )
        with cached(incoming.select(*_TICK_SCHEMA).distinct()) as ticks:
            if ticks.isEmpty():
                return
            slots = checkpoint(_aggregate_slots(self.journal.record(ticks, "slot")))
            self.slots.upsert(slots, ["symbol", "slot"])
            affected_days = checkpoint(ticks.select(*_DAY_KEY_SCHEMA).distinct())
        day_bursts = checkpoint(
            _merge_spans(
                _read_day_partitions(self.slots, affected_days), list(_DAY_KEY_SCHEMA)
            )
        )
        at_day_boundary = (col("first_ms") % DAY_MS < MAX_GAP_MS) | (
            col("last_ms") % DAY_MS >= DAY_MS - MAX_GAP_MS
        )
        bursts = day_bursts.where(~at_day_boundary)
        boundary_bursts = day_bursts.where(at_day_boundary)
        if not boundary_bursts.isEmpty():
            self.day_ends.upsert(boundary_bursts, list(_DAY_KEY_SCHEMA))
            bursts = bursts.unionByName(
                self._across_midnight(
                    boundary_bursts.select(*_DAY_KEY_SCHEMA).distinct()
                )
            )
        self._publish(checkpoint(bursts))

    def read(self) -> DataFrame:
        time_columns = (
            from_epoch_ms(f"{prefix}_ms").alias(f"{prefix}_time")
            for prefix in ("first", "last")
        )
        return self.table.read().select("symbol", *time_columns, "trade_count")

    def _across_midnight(self, days: DataFrame) -> DataFrame:
        """Return the complete bursts that contain the given days' boundary bursts.

        The search window expands in both directions until no such burst can extend beyond it.
        """
        radius_days = 2
        while True:
            end_date = least(date_add("trade_date", radius_days), lit(date.max))
            search_dates = explode(
                sequence(date_sub("trade_date", radius_days), end_date)
            ).alias("trade_date")
            boundary_bursts = _read_day_partitions(
                self.day_ends, days.select("symbol", search_dates)
            )
            overlapping = _explode_trade_dates(
                _merge_spans(boundary_bursts, ["symbol"])
            ).join(days, list(_DAY_KEY_SCHEMA), "semi")
            bursts = checkpoint(
                overlapping.withColumn("trade_date", epoch_date("first_ms")).distinct()
            )
            if bursts.where(
                datediff(epoch_date("last_ms"), "trade_date") >= radius_days
            ).isEmpty():
                return bursts
            radius_days *= 16

    def _publish(self, bursts: DataFrame) -> None:
        """Write changed bursts, replacing existing bursts that start within them.

        Ticks are append-only, so bursts can only grow or merge.
        """
        self.table.recover()
        changed = checkpoint(bursts.subtract(self.table.read_folders(bursts)))
        if changed.isEmpty():
            return
        spans = _explode_trade_dates(changed).selectExpr(
            *_DAY_KEY_SCHEMA, "first_ms AS start", "last_ms AS end"
        )
        existing = self.table.read_folders(spans).join(spans, list(_DAY_KEY_SCHEMA))
        superseded = existing.where("first_ms BETWEEN start AND end").select(
            *_DAY_KEY_SCHEMA, "first_ms"
        )
        self.table.replace(
            checkpoint(superseded.union(changed.select(superseded.columns))), changed
        )


def _read_day_partitions(table: ParquetTable, days: DataFrame) -> DataFrame:
    return table.read_folders(days).join(days, list(_DAY_KEY_SCHEMA), "semi")


def _explode_trade_dates(bursts: DataFrame) -> DataFrame:
    dates = sequence(epoch_date("first_ms"), epoch_date("last_ms"))
    return bursts.withColumn("trade_date", explode(dates))


def _aggregate_slots(ticks: DataFrame) -> DataFrame:
    return (
        ticks.select(*_TICK_SCHEMA)
        .distinct()
        .groupBy(*_DAY_KEY_SCHEMA, "slot")
        .agg(
            F.min("trade_time_ms").alias("first_ms"),
            F.max("trade_time_ms").alias("last_ms"),
            count("*").alias("trade_count"),
        )
    )


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's spans that are at most ``MAX_GAP_MS`` apart. Spans must not overlap."""
    window = Window.partitionBy(*keys).orderBy("first_ms")
    gap_ms = col("first_ms") - lag("last_ms").over(window)
    return (
        spans.withColumn("after_pause", gap_ms > MAX_GAP_MS)
        .withColumn("burst_no", count_if("after_pause").over(window))
        .groupBy(*keys, "burst_no")
        .agg(
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            F.sum("trade_count").alias("trade_count"),
        )
        .drop("burst_no")
    )

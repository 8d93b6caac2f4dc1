"""Streaming ingestion jobs that upsert the latest version of each tick and market snapshot."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tickmart.feeds.markets import explode_coins, scan_market_payloads
from tickmart.feeds.trades import parse_messages, select_rejected_messages
from tickmart.jobs.warehouse import Warehouse
from tickmart.models.staging import (
    STAGED_MARKETS,
    deduplicate_snapshots,
    filter_valid_snapshots,
)
from tickmart.operators.selection import broadcast_if_small, latest_per_key, semi_join
from tickmart.session import cached, checkpoint
from tickmart.sources.schemas import MARKET_RESPONSES, RAW_TRADES
from tickmart.streaming.job import StreamJob, select_valid_trades

log = logging.getLogger(__name__)


class TradeLanding(StreamJob):
    """Keeps the latest message per trade id, symbol and trade hour in the landing zone.

    Partitioning uses event time rather than processing time, so a redelivered tick lands in the
    same partition as the original. A flush writes each affected partition once: it appends a file,
    or rewrites the partition if an existing tick is updated.
    """

    name = "trade_landing"

    def __init__(
        self, warehouse: Warehouse, pairs: Sequence[str] | None = None
    ) -> None:
        super().__init__(warehouse)
        self.pairs = pairs
        self.table = warehouse.landing["trades"]

    def flush(self, batch: DataFrame, batch_id: int) -> None:
        rejected_payload = when(col("reason").isNotNull(), col("payload"))
        with cached(
            parse_messages(batch).withColumn("payload", rejected_payload)
        ) as parsed:
            _quarantine_rejects(self, select_rejected_messages(parsed), batch_id)
            ticks = select_valid_trades(parsed, self.pairs)
            if not ticks.isEmpty():
                self._land(
                    ticks.withColumns(dict(self.table.derived)).select(
                        *self.table.schema
                    )
                )

    def read(self) -> DataFrame:
        return self.table.read().select(*RAW_TRADES, "dt", "hour")

    def _land(self, ticks: DataFrame) -> None:
        table = self.table
        partition_columns = list(self.table.partition_by)
        tick_keys = ["trade_id", "symbol", *partition_columns]
        arrival_order = ["ingested_at", "message_id"]
        latest_ticks = latest_per_key(ticks, tick_keys, arrival_order)
        if not table.exists():
            table.append(latest_ticks)
            return
        table.recover()
        existing = table.read_folders(ticks).select(
            *tick_keys, struct(*arrival_order).alias("stored")
        )
        is_new_or_updated = col("stored").isNull() | (
            struct(*arrival_order) > col("stored")
        )
        changes = checkpoint(
            latest_ticks.join(existing, tick_keys, "left").where(is_new_or_updated)
        )
        partitions_to_rewrite = checkpoint(
            changes.where(col("stored").isNotNull())
            .select(partition_columns)
            .distinct()
        )
        if not partitions_to_rewrite.isEmpty():
            table.upsert(semi_join(changes, partitions_to_rewrite), tick_keys)
        table.append(
            changes.join(
                broadcast_if_small(partitions_to_rewrite), partition_columns, "anti"
            )
        )


class MarketSnapshots(StreamJob):
    """Upserts staged market snapshots. Unlike the daily landing job, reruns replace earlier values."""

    name = "market_snapshots"
    source = "market_responses"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.table = warehouse.table(
            f"live/{self.name}", STAGED_MARKETS, partition_by=["market_date"]
        )

    def flush(self, batch: DataFrame, batch_id: int) -> None:
        with cached(scan_market_payloads(batch)) as pages:
            rejects = pages.where("reason IS NOT NULL").select(
                *MARKET_RESPONSES, "reason"
            )
            _quarantine_rejects(self, rejects, batch_id)
            snapshots = filter_valid_snapshots(
                explode_coins(pages.where("reason IS NULL"))
            )
            self.table.merge(
                snapshots,
                lambda existing, incoming: deduplicate_snapshots(
                    existing.union(incoming)
                ),
            )

    def read(self) -> DataFrame:
        return self.table.read()


def _quarantine_rejects(job: StreamJob, rejects: DataFrame, batch_id: int) -> None:
    if count := rejects.count():
        job.warehouse.set_aside(job.source, rejects, f"batch_{batch_id}")
        log.warning(
            "batch %d: %d rows of %s went to the quarantine",
            batch_id,
            count,
            job.source,
        )

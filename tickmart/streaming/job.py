"""Streaming job lifecycle: starting, draining and stopping."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from threading import Event, Lock
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, upper
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickmart.feeds.trades import select_valid_ticks, parse_messages
from tickmart.functions.times import epoch_date, from_epoch_ms
from tickmart.jobs.warehouse import Warehouse

FLUSH_INTERVAL_SECONDS = 300


class StreamJob(ABC):
    """Base class for jobs that merge micro-batches from ``source`` into a warehouse table."""

    name: ClassVar[str]
    source: ClassVar[str] = "trade_messages"

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self._flushing = Lock()

    @abstractmethod
    def flush(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, even after a partial failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self, stream: DataFrame, flush_seconds: int = FLUSH_INTERVAL_SECONDS
    ) -> StreamingQuery:
        """Start a background query on a fixed-interval trigger, resuming from the checkpoint."""
        return (
            self._writer(stream)
            .trigger(processingTime=f"{flush_seconds} seconds")
            .start()
        )

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all data available since the last run, then stop and return the output table."""
        self._writer(stream).trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def run(
        self,
        stream: DataFrame,
        stop_event: Event,
        flush_seconds: int = FLUSH_INTERVAL_SECONDS,
    ) -> DataFrame:
        """Flush at a fixed interval until ``stop_event`` is set, then drain the remaining data."""
        query = self.start(stream, flush_seconds)
        try:
            while not stop_event.is_set() and not query.awaitTermination(1):
                pass
        finally:
            self._stop_between_flushes(query)
        return self.drain(stream)

    def _stop_between_flushes(self, query: StreamingQuery) -> None:
        """Stop after any active flush, as Spark discards an interrupted write's staged output."""
        with self._flushing:
            query.stop()

    def _flush_unless_stopping(self, batch: DataFrame, batch_id: int) -> None:
        if not self._flushing.acquire(blocking=False):
            raise InterruptedError(
                "the job is stopping, and will read this batch again"
            )
        try:
            self.flush(batch, batch_id)
        finally:
            self._flushing.release()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        checkpoint_path = f"{self.warehouse.root}/state/{self.name}/progress"
        writer = stream.writeStream.foreachBatch(self._flush_unless_stopping)
        return writer.option("checkpointLocation", checkpoint_path)


def select_valid_trades(
    parsed: DataFrame, pairs: Sequence[str] | None = None
) -> DataFrame:
    """Return valid ticks with uppercase symbols, trade time and date, optionally for ``pairs`` only."""
    ticks = select_valid_ticks(parsed).withColumns(
        {
            "symbol": upper("symbol"),
            "trade_time": from_epoch_ms("trade_time_ms"),
            "trade_date": epoch_date("trade_time_ms"),
        }
    )
    if pairs is None:
        return ticks
    return ticks.where(col("symbol").isin([pair.upper() for pair in pairs]))


def parse_priced_ticks(messages: DataFrame) -> DataFrame:
    """Parse trade messages and return the valid ticks with a positive price."""
    return select_valid_trades(parse_messages(messages)).where(col("price") > 0)

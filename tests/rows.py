"""Build input rows with sensible defaults, so tests only specify the relevant fields."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickmart.sources.schemas import INPUT_TABLES, to_ddl

_EPOCH = datetime(1970, 1, 1)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_epoch_ms(text: str) -> int:
    """Convert a naive ISO 8601 string, interpreted as UTC, to epoch milliseconds."""
    return (datetime.fromisoformat(text) - _EPOCH) // timedelta(milliseconds=1)


def at(millis: int) -> datetime:
    """Convert epoch milliseconds to a naive UTC datetime."""
    return _EPOCH + timedelta(milliseconds=millis)


def iso(millis: int) -> str:
    """Format epoch milliseconds as an ISO 8601 string in UTC."""
    return at(millis).replace(tzinfo=UTC).isoformat()


def make_tick(
    symbol: str,
    trade_id: int,
    time_ms: int,
    price: float,
    quantity: float = 1.0,
    **overrides: object,
) -> dict:
    """Build a raw tick row ingested 50 ms after its trade time."""
    return {
        "trade_id": trade_id,
        "symbol": symbol,
        "price": price,
        "quantity": quantity,
        "quote_qty": price * quantity,
        "trade_time_ms": time_ms,
        "trade_time_utc": iso(time_ms),
        "is_buyer_maker": False,
        "ingested_at": iso(time_ms + 50),
        "dt": at(time_ms).date(),
        "flush_hour": at(time_ms).hour,
    } | overrides


def make_snapshot(
    coin_id: str, day: date | str, price: float | None, **overrides: object
) -> dict:
    """Build a raw market snapshot row ingested at 01:00 UTC on ``day``."""
    return {
        "coin_id": coin_id,
        "symbol": coin_id[:3],
        "name": coin_id.title(),
        "current_price_usd": price,
        "market_cap_usd": 1_000_000,
        "total_volume_usd": 5_000,
        "high_24h_usd": 110.0,
        "low_24h_usd": 90.0,
        "ingested_date": str(day),
        "ingested_at": f"{day}T01:00:00+00:00",
    } | overrides


def score(day: date | str, value: int | None, label: str = "Fear") -> dict:
    """Build a raw sentiment score row."""
    return {
        "score_date": str(day),
        "score": value,
        "classification": label,
        "ingested_at": iso(0),
    }


def make_message(message_id: int, payload: str | None, received_ms: int) -> dict:
    """Build a captured message row."""
    return {
        "message_id": message_id,
        "received_at": at(received_ms),
        "payload": payload,
    }


def make_trade_message(
    message_id: int, trade_id: int, time_ms: int, price: float, **overrides: object
) -> dict:
    """Build a valid trade message row. Arrival time increases with ``message_id``."""
    trade = {
        "s": "BTCUSDT",
        "t": trade_id,
        "T": time_ms,
        "p": str(price),
        "q": "1",
        "m": True,
    }
    return make_message(
        message_id,
        json.dumps({"data": trade | overrides}),
        to_epoch_ms("2024-02-01") + message_id,
    )


def make_input_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling missing columns with null."""
    return spark.createDataFrame(
        _to_arrow_table(table, list(rows)), to_ddl(INPUT_TABLES[table])
    )


def write_table(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Write rows as one Parquet file with an input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def _to_arrow_table(table: str, rows: Sequence[Mapping]) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[sql_type]) for name, sql_type in INPUT_TABLES[table].items()
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))

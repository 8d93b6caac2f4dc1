"""Parse and validate the trade stream, which has one JSON message per tick."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    json_object_keys,
    octet_length,
    try_subtract,
    when,
    zeroifnull,
)

from tickmart.functions import payloads
from tickmart.functions.times import epoch_to_iso, is_epoch_ms, to_epoch_ms, to_iso
from tickmart.operators.selection import with_pushdown_barrier
from tickmart.sources.schemas import RAW_TRADES, TRADE_MESSAGES

# Raw column name -> (JSON key, SQL type to parse as, expected value for rejection messages).
_FIELDS = {
    "trade_id": ("t", "bigint", "a 64-bit integer"),
    "symbol": ("s", "variant", "a string"),
    "price": ("p", "string", "a finite decimal number"),
    "quantity": ("q", "string", "a finite decimal number"),
    "trade_time_ms": ("T", "bigint", "a 64-bit integer"),
    "is_buyer_maker": ("m", "boolean", "a boolean"),
}
_PAYLOAD_SCHEMA = ", ".join(
    f"{key} {sql_type}" for key, sql_type, _ in _FIELDS.values()
)
_COLUMN_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, (_, sql_type, _) in _FIELDS.items()
)
_MESSAGE_SCHEMA_TEMPLATE = "struct<data struct<{0}>, {0}>"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the six trade fields and a rejection ``reason`` (null if valid) to each message.

    The trade is read from the payload's ``data`` key if present, otherwise from the top level.
    """
    # Keys that differ only by case cannot be selected by name, so a cast renames them by position.
    documents = payloads.with_parsed_json(
        messages, "payload", _MESSAGE_SCHEMA_TEMPLATE.format(_PAYLOAD_SCHEMA)
    ).withColumn(
        "document",
        col("document").cast(_MESSAGE_SCHEMA_TEMPLATE.format(_COLUMN_SCHEMA)),
    )
    is_unwrapped = ~array_contains(json_object_keys("payload"), "data")
    trade = coalesce(
        "document.data", when(is_unwrapped, col("document").dropFields("data"))
    )
    field_exprs = {name: col(f"trade.{name}") for name in _FIELDS} | {
        "symbol": payloads.as_string("trade.symbol"),
        "price": payloads.as_amount("trade.price"),
        "quantity": payloads.as_amount("trade.quantity"),
    }
    parsed = with_pushdown_barrier(documents.withColumn("trade", trade), **field_exprs)
    reason = (
        when(zeroifnull(octet_length("payload")) == 0, "payload is empty")
        .when(~col("is_json"), "payload is not valid JSON")
        .when(col("trade").isNull(), "trade is not a JSON object")
    )
    for name, (key, _, expected) in _FIELDS.items():
        reason = reason.when(
            col(name).isNull(), f"'{key}' is missing or not {expected}"
        )
    reason = reason.when(
        ~is_epoch_ms("trade_time_ms"), "'T' is outside the years 1970 to 9999"
    )
    return with_pushdown_barrier(parsed, reason=reason).select(
        *messages.columns, *_FIELDS, "reason"
    )


def select_valid_ticks(parsed: DataFrame) -> DataFrame:
    """Convert valid messages to raw ticks, keeping ``message_id`` and ``received_at``."""
    ticks = parsed.where(col("reason").isNull()).withColumns(
        {
            "quote_qty": col("price") * col("quantity"),
            "trade_time_utc": epoch_to_iso("trade_time_ms"),
            "ingested_at": to_iso("received_at"),
        }
    )
    return ticks.select("message_id", *RAW_TRADES, "received_at")


def arrival_latency_ms() -> Column:
    """Return a valid message's trade-to-receipt latency. Clock drift can make it negative."""
    return try_subtract(to_epoch_ms("received_at"), "trade_time_ms")


def select_rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return the invalid messages unchanged, each with its first validation error."""
    return parsed.where(col("reason").isNotNull()).select(*TRADE_MESSAGES, "reason")


def normalize_trades(messages: DataFrame) -> DataFrame:
    """Return one raw tick per valid message, keeping duplicates and non-positive amounts."""
    return select_valid_ticks(parse_messages(messages)).select(
        "message_id", *RAW_TRADES
    )


def reject_malformed_trades(messages: DataFrame) -> DataFrame:
    """Return the messages that ``normalize_trades`` drops, each with a rejection reason."""
    return select_rejected_messages(parse_messages(messages))

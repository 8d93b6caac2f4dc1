"""Input table schemas, declared as mappings of column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

RAW_TRADES = {
    "trade_id": "bigint",
    "symbol": "string",
    "price": "double",
    "quantity": "double",
    "quote_qty": "double",
    "trade_time_ms": "bigint",
    "trade_time_utc": "string",
    "is_buyer_maker": "boolean",
    "ingested_at": "string",
}

RAW_MARKETS = {
    "coin_id": "string",
    "symbol": "string",
    "name": "string",
    "current_price_usd": "double",
    "market_cap_usd": "bigint",
    "market_cap_rank": "int",
    "total_volume_usd": "bigint",
    "high_24h_usd": "double",
    "low_24h_usd": "double",
    "price_change_24h": "double",
    "price_change_pct_24h": "double",
    "circulating_supply": "double",
    "total_supply": "double",
    "last_updated": "string",
    "ingested_date": "string",
    "ingested_at": "string",
}

RAW_SENTIMENT = {
    "score_date": "string",
    "score": "int",
    "classification": "string",
    "timestamp_utc": "string",
    "ingested_at": "string",
}

LANDED_TRADES = RAW_TRADES | {"dt": "date", "flush_hour": "int"}

TRADE_MESSAGES = {
    "message_id": "bigint",
    "received_at": "timestamp_ntz",
    "payload": "string",
}

MARKET_RESPONSES = {
    "response_id": "bigint",
    "run_date": "date",
    "page_no": "bigint",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}

SENTIMENT_RESPONSES = {
    "response_id": "bigint",
    "run_date": "date",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}

PAIR_COINS = {"symbol": "string", "coin_id": "string"}

INPUT_TABLES: Mapping[str, Schema] = {
    "raw_trades": RAW_TRADES,
    "raw_markets": RAW_MARKETS,
    "raw_sentiment": RAW_SENTIMENT,
    "landed_trades": LANDED_TRADES,
    "trade_messages": TRADE_MESSAGES,
    "market_responses": MARKET_RESPONSES,
    "sentiment_responses": SENTIMENT_RESPONSES,
    "pair_coins": PAIR_COINS,
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())

"""Parser for the market snapshot feed. Each response is one page of coins, as a JSON array."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    forall,
    min_by,
    posexplode_outer,
    size,
    struct,
    upper,
)

from tickmart.feeds.responses import transport_error_reason
from tickmart.functions import payloads
from tickmart.functions.numbers import finite_or_null
from tickmart.functions.times import to_iso
from tickmart.operators.selection import with_pushdown_barrier
from tickmart.sources.schemas import RAW_MARKETS

# Maps each raw column name to its JSON key in a coin record.
_JSON_KEYS = {
    "coin_id": "id",
    "symbol": "symbol",
    "name": "name",
    "current_price_usd": "current_price",
    "market_cap_usd": "market_cap",
    "market_cap_rank": "market_cap_rank",
    "total_volume_usd": "total_volume",
    "high_24h_usd": "high_24h",
    "low_24h_usd": "low_24h",
    "price_change_24h": "price_change_24h",
    "price_change_pct_24h": "price_change_percentage_24h",
    "circulating_supply": "circulating_supply",
    "total_supply": "total_supply",
    "last_updated": "last_updated",
}
_COIN_SCHEMA = ", ".join(
    f"{key} {'double' if RAW_MARKETS[name] == 'double' else 'variant'}"
    for name, key in _JSON_KEYS.items()
)


def scan_market_payloads(responses: DataFrame) -> DataFrame:
    """Parse each response into a ``coins`` array and a failure ``reason`` (null if valid).

    A single record missing an id, symbol or name invalidates the whole response.
    """
    pages = payloads.with_parsed_json(
        responses, "body", f"array<struct<{_COIN_SCHEMA}>>"
    )
    pages = pages.withColumnRenamed("document", "coins")
    reason = (
        transport_error_reason()
        .when(col("coins").isNull(), "body is not a JSON array")
        .when(size("coins") == 0, "body lists no coins")
        .when(
            ~forall("coins", _has_required_fields), "a record has no id, symbol or name"
        )
    )
    return with_pushdown_barrier(pages, reason=reason).drop("is_json")


def explode_coins(pages: DataFrame) -> DataFrame:
    """Explode parsed ``pages`` into one raw row per coin, with response id and 0-based position."""
    records = pages.select(
        "response_id",
        col("run_date").cast("string").alias("ingested_date"),
        to_iso("fetched_at").alias("ingested_at"),
        posexplode_outer("coins").alias("position", "coin"),
    )
    column_exprs = {name: _extract_field(col("coin"), name) for name in _JSON_KEYS}
    column_exprs["symbol"] = upper(column_exprs["symbol"])
    return records.withColumns(column_exprs).select(
        "response_id", "position", *RAW_MARKETS
    )


def normalize_markets(responses: DataFrame) -> DataFrame:
    """Return raw rows from every valid response, including reruns."""
    return explode_coins(_get_valid_pages(responses))


def first_snapshots(responses: DataFrame) -> DataFrame:
    """Return raw rows from the earliest valid response for each run date and page."""
    sort_key = struct("fetched_at", "response_id")
    earliest_pages = (
        _get_valid_pages(responses)
        .groupBy("run_date", "page_no")
        .agg(
            min_by(struct("fetched_at", "response_id", "coins"), sort_key).alias("page")
        )
        .select("run_date", "page.*")
    )
    return explode_coins(earliest_pages).select(*RAW_MARKETS)


def _get_valid_pages(responses: DataFrame) -> DataFrame:
    return scan_market_payloads(responses).where(col("reason").isNull())


def _extract_field(coin: Column, name: str) -> Column:
    value = coin[_JSON_KEYS[name]]
    sql_type = RAW_MARKETS[name]
    if sql_type == "double":
        return finite_or_null(value)
    if sql_type == "string":
        return payloads.as_string(value)
    return payloads.as_whole_number(value, sql_type)


def _has_required_fields(coin: Column) -> Column:
    required_keys = ("id", "symbol", "name")
    has_id, has_symbol, has_name = (
        payloads.is_string(coin[key]) for key in required_keys
    )
    return has_id & has_symbol & has_name

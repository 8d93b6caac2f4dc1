"""Row counts and column profiles of the raw tables, before any cleaning."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    octet_length,
    struct,
    substring,
)

# Widths in bytes of the raw text columns, as declared in a relational warehouse.
TEXT_WIDTHS = {
    "coin_id": 100,
    "symbol": 20,
    "name": 200,
    "ingested_date": 10,
    "score_date": 10,
}
DEFAULT_TEXT_WIDTH = 50


def loaded_row_counts(
    raw_trades: DataFrame, raw_markets: DataFrame, raw_sentiment: DataFrame
) -> DataFrame:
    """Return row count and last ingestion time per load guard key (source, pair, date string)."""
    null_symbol = lit(None).cast("string")

    def count_rows(
        source: str, df: DataFrame, symbol: Column, load_day: Column
    ) -> DataFrame:
        keys = [
            lit(source).alias("source"),
            symbol.alias("symbol"),
            load_day.alias("load_day"),
        ]
        return df.groupBy(*keys).agg(
            count("*").alias("row_count"),
            F.max("ingested_at").alias("last_ingested_at"),
        )

    return (
        count_rows(
            "trades", raw_trades, col("symbol"), substring("trade_time_utc", 1, 10)
        )
        .union(count_rows("markets", raw_markets, null_symbol, col("ingested_date")))
        .union(count_rows("sentiment", raw_sentiment, null_symbol, col("score_date")))
    )


def raw_schema_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls and strings exceeding the declared width for each column of the given tables.

    Each table is scanned once, regardless of its number of columns.
    """
    return reduce(
        DataFrame.union, (_profile_columns(name, df) for name, df in tables.items())
    )


def _profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    row_count = count("*")

    def profile_column(column: str, sql_type: str) -> Column:
        max_bytes = lit(None).cast("int")
        overlong_count = lit(None).cast("bigint")
        if sql_type == "string":
            byte_length = octet_length(column)
            max_bytes = F.max(byte_length)
            overlong_count = count_if(
                byte_length > TEXT_WIDTHS.get(column, DEFAULT_TEXT_WIDTH)
            )
        return struct(
            lit(column).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - count(column)).alias("null_count"),
            max_bytes.alias("max_bytes"),
            overlong_count.alias("overlong_count"),
        )

    profiles = df.agg(
        array(*(profile_column(*field) for field in df.dtypes)).alias("profiles")
    )
    return profiles.select(lit(table_name).alias("table_name"), inline("profiles"))

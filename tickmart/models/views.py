"""The staging and intermediate models in Spark SQL, since persistent views require SQL text.

Tests verify that each query returns the same rows as the function of the same name. Names in
braces are placeholders for the raw tables and upstream views.
"""

from __future__ import annotations

from collections.abc import Collection

from tickmart.models.metrics import ROLLING_ROWS, SNAPSHOT_FALLBACKS
from tickmart.models.staging import STAGED_MARKETS

_DATE_PATTERN = "^(?!0000)[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
_TIME_PATTERN = "T[0-9][0-9]:[0-9][0-9]:[0-9][0-9]"


def _finite_or_null_sql(name: str) -> str:
    return f"IF(abs({name}) < double('inf'), {name}, NULL) AS {name}"


def _parse_date_sql(expr: str) -> str:
    return f"IF(length({expr}) = 10 AND {expr} RLIKE '{_DATE_PATTERN}', try_cast({expr} AS date), NULL)"


def _latest_per_key_sql(
    subquery: str, columns: Collection[str], keys: list[str], required_col: str
) -> str:
    """Build a query that returns the most recently ingested valid row per key.

    It uses an aggregate instead of a window, so counting or listing keys does not sort the values.
    """
    tiebreakers = [name for name in columns if name not in (*keys, "ingested_at")]
    return f"""
        SELECT {", ".join(name if name in keys else f"latest.{name}" for name in columns)} FROM (
            SELECT {", ".join(keys)}, max(struct(ingested_at, {", ".join(tiebreakers)})) AS latest
            FROM ({subquery})
            WHERE {" AND ".join(f"{name} IS NOT NULL" for name in (*keys, required_col))}
            GROUP BY {", ".join(keys)}
        )"""


_SNAPSHOT_EXPRS = {
    name: _finite_or_null_sql(name) if sql_type == "double" else name
    for name, sql_type in STAGED_MARKETS.items()
} | {
    "symbol": "upper(symbol) AS symbol",
    "market_date": f"{_parse_date_sql('ingested_date')} AS market_date",
}
_COALESCED_MEASURES_SQL = ", ".join(
    f"coalesce(bar.{name}, snapshot.{fallback}) AS {name}"
    for name, fallback in SNAPSHOT_FALLBACKS.items()
)

VIEWS = {
    "stage_trades": f"""
        SELECT
            trade_id, upper(symbol) AS symbol, price, {_finite_or_null_sql("quantity")}, {_finite_or_null_sql("quote_qty")},
            IF(
                trade_time_utc RLIKE '{_DATE_PATTERN}{_TIME_PATTERN}',
                try_cast(left(trade_time_utc, 19) AS timestamp_ntz),
                NULL
            ) AS trade_time_utc,
            {_parse_date_sql("left(trade_time_utc, 10)")} AS trade_date,
            is_buyer_maker
        FROM {{trades}}
        WHERE trade_id IS NOT NULL AND price > 0 AND price < double('inf')""",
    "stage_markets": _latest_per_key_sql(
        f"SELECT {', '.join(_SNAPSHOT_EXPRS.values())} FROM {{markets}}",
        STAGED_MARKETS,
        ["coin_id", "market_date"],
        "current_price_usd",
    ),
    "stage_sentiment": _latest_per_key_sql(
        f"SELECT {_parse_date_sql('score_date')} AS score_date, score, classification, ingested_at "
        "FROM {sentiment}",
        ["score_date", "score", "classification", "ingested_at"],
        ["score_date"],
        "score",
    ),
    "daily_ohlcv": """
        SELECT
            symbol, trade_date,
            min(struct(trade_time_utc, trade_id, price)).price AS open_price,
            max(price) AS high_price,
            min(price) AS low_price,
            max(struct(trade_time_utc, trade_id, price)).price AS close_price,
            sum(quote_qty) AS volume_usd,
            count(*) AS trade_count,
            try_divide(sum(price * quantity), sum(quantity)) AS vwap
        FROM {stage_trades}
        GROUP BY symbol, trade_date""",
    # The semi join drops unmapped pairs as they are scanned. Dates use null-safe equality: with
    # a plain =, Spark would infer a not-null filter and parse every tick's date first.
    "coin_daily_metrics": f"""
        SELECT *, avg(close_price) OVER recent AS rolling_7d_avg_price
        FROM (
            SELECT
                snapshot.coin_id, snapshot.symbol, name, market_date, {_COALESCED_MEASURES_SQL}, market_cap_usd,
                zeroifnull(trade_count) AS trade_count, vwap
            FROM {{stage_markets}} snapshot
            LEFT JOIN (
                SELECT * FROM {{daily_ohlcv}}
                SEMI JOIN {{pair_coins}} USING (symbol)
                JOIN {{pair_coins}} USING (symbol)
            ) bar ON bar.coin_id = snapshot.coin_id AND trade_date <=> market_date
        )
        WINDOW recent AS (
            PARTITION BY coin_id ORDER BY market_date ROWS {ROLLING_ROWS - 1} PRECEDING
        )""",
}

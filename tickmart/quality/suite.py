"""Data quality checks that run after every build."""

from __future__ import annotations

from tickmart.quality.checks import (
    Check,
    check_accepted_values,
    check_not_null,
    check_relationships,
    check_unique,
)

# Labels used by the sentiment feed, ordered from lowest to highest score.
SENTIMENT_LABELS = ("Extreme Fear", "Fear", "Neutral", "Greed", "Extreme Greed")

# Columns that must not be null, by model.
_NOT_NULL_COLUMNS = {
    "stage_markets": [
        "coin_id",
        "symbol",
        "market_date",
        "current_price_usd",
        "market_cap_usd",
    ],
    "stage_sentiment": ["score_date", "score", "classification"],
    "stage_trades": ["trade_id", "symbol", "price", "trade_date"],
    "daily_ohlcv": ["symbol", "trade_date", "open_price", "vwap"],
    "coin_daily_metrics": ["coin_id", "market_date", "close_price", "market_cap_usd"],
    "dim_coin": ["coin_key", "coin_id", "symbol", "first_seen_date"],
    "dim_date": ["date_key", "full_date", "year", "is_weekend"],
    "dim_sentiment": ["sentiment_key", "score_date", "score", "classification"],
    "fact_trades": [
        "trade_id",
        "date_key",
        "coin_key",
        "open_price",
        "close_price",
        "volume_usd",
        "market_cap_usd",
    ],
}

# Columns that must each be unique, by model.
_UNIQUE_COLUMNS = {
    "stage_sentiment": ["score_date"],
    "stage_trades": ["trade_id"],
    "dim_coin": ["coin_key", "coin_id"],
    "dim_date": ["date_key", "full_date"],
    "dim_sentiment": ["sentiment_key", "score_date"],
    "fact_trades": ["trade_id"],
}

WAREHOUSE_CHECKS: tuple[Check, ...] = (
    *(
        check_not_null(model, col)
        for model, cols in _NOT_NULL_COLUMNS.items()
        for col in cols
    ),
    *(
        check_unique(model, col)
        for model, cols in _UNIQUE_COLUMNS.items()
        for col in cols
    ),
    check_accepted_values("stage_sentiment", "classification", SENTIMENT_LABELS),
    check_accepted_values("dim_sentiment", "classification", SENTIMENT_LABELS),
    check_relationships("fact_trades", "date_key", "dim_date", "date_key"),
    check_relationships("fact_trades", "coin_key", "dim_coin", "coin_key"),
)

"""Queries for the warehouse models and the dashboard, computed directly from the raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickmart.jobs.warehouse import Warehouse
from tickmart.models import dashboard, marts, metrics
from tickmart.plans.inputs import (
    REPORTING_DATE,
    read_markets,
    read_models,
    read_sentiment,
    read_trades,
)


def stage_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed ticks that have an id and a positive price."""
    return read_trades(spark, folder)


def stage_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest snapshot with a price for each coin and day."""
    return read_markets(spark, folder)


def stage_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest sentiment score for each day."""
    return read_sentiment(spark, folder)


def daily_ohlcv(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily OHLCV bars for each pair."""
    return metrics.daily_ohlcv(read_trades(spark, folder))


def coin_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each coin's daily metrics and rolling average, using ticks where available."""
    return read_models(spark, folder).coin_daily_metrics


def coin_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first-seen date for each combination of coin, ticker and name."""
    return marts.coin_first_seen(read_markets(spark, folder))


def dim_coin(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the coin dimension."""
    return _rebuild_scratch_mart(
        spark, "dim_coin", marts.dim_coin(read_markets(spark, folder))
    )


def dim_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the sentiment dimension."""
    return _rebuild_scratch_mart(
        spark, "dim_sentiment", marts.dim_sentiment(read_sentiment(spark, folder))
    )


def fact_trades(
    spark: SparkSession, folder: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Rebuild and return the daily fact table."""
    fact_df = read_models(spark, folder, today).fact_trades
    return _rebuild_scratch_mart(spark, "fact_trades", fact_df).drop("market_date")


def star_join(
    spark: SparkSession, folder: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Join the fact table to the coin, date and sentiment dimensions."""
    models = read_models(spark, folder, today)
    dimensions = models.dim_coin, models.dim_date, models.dim_sentiment
    return marts.star_join(models.fact_trades, *dimensions)


def price_over_time(
    spark: SparkSession, folder: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Return chart data for the daily close of the three main tickers."""
    models = read_models(spark, folder, today).for_tickers(dashboard.TICKERS)
    return dashboard.price_over_time(
        models.fact_trades, models.dim_coin, models.dim_date
    )


def sentiment_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return chart data for the daily sentiment score."""
    return dashboard.sentiment_over_time(
        marts.dim_sentiment(read_sentiment(spark, folder))
    )


def volume_by_coin(
    spark: SparkSession, folder: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Return chart data for the daily volume of the three main tickers."""
    models = read_models(spark, folder, today).for_tickers(dashboard.TICKERS)
    return dashboard.volume_by_coin(
        models.fact_trades, models.dim_coin, models.dim_date
    )


def price_vs_rolling_avg(
    spark: SparkSession, folder: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Return chart data for the primary ticker's close and its rolling average."""
    models = read_models(spark, folder, today).for_tickers(dashboard.TICKERS[:1])
    return dashboard.price_vs_rolling_avg(
        models.fact_trades, models.dim_coin, models.dim_date
    )


def market_cap_share(
    spark: SparkSession, folder: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Return chart data for each coin's market cap share on the latest day. Needs no tick data."""
    models = read_models(spark, folder, today).since_latest_day()
    market_caps_df = marts.lookup_required_keys(models.stage_markets, models.calendar)
    return dashboard.market_cap_share(market_caps_df, models.dim_coin)


def _rebuild_scratch_mart(spark: SparkSession, mart: str, rows: DataFrame) -> DataFrame:
    return Warehouse.scratch(spark).rebuild_mart(mart, rows)

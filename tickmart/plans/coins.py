"""Queries that analyse daily coin time series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickmart.analytics import history, market, momentum, returns, similarity
from tickmart.learning import forecasts, regimes, segments
from tickmart.plans.inputs import (
    REPORTING_DATE,
    read_markets,
    read_models,
    read_returns,
    read_sentiment,
)

# Default train/test split: forecasts train on days before this date and predict the rest.
SPLIT_DATE = date(2024, 2, 20)


def top_coins(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 largest coins for each day."""
    return market.top_coins(read_markets(spark, folder))


def top_coin_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the coins that enter or leave the top 20."""
    return market.top_coin_changes(top_coins(spark, folder))


def market_share_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each coin's daily market cap share and rank."""
    return market.market_share_history(read_markets(spark, folder))


def cap_weighted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a cap-weighted price index of the whole market."""
    return market.cap_weighted_index(read_markets(spark, folder))


def coin_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each coin's daily return, volatility and drawdown."""
    return returns.coin_returns(read_markets(spark, folder))


def benchmark_betas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each coin's beta against the three benchmark coins."""
    return returns.benchmark_betas(read_returns(spark, folder))


def returns_by_sentiment(
    spark: SparkSession, folder: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Aggregate volume and next-day return by coin and sentiment label."""
    models = read_models(spark, folder, today)
    return returns.returns_by_sentiment(models.fact_days, models.dim_sentiment)


def period_rollup(
    spark: SparkSession, folder: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Compute weekly, monthly and quarterly bars per coin."""
    return history.period_rollup(read_models(spark, folder, today).fact_days)


def filled_daily_prices(
    spark: SparkSession, folder: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Fill date gaps so each coin has a closing price for every calendar day."""
    return history.filled_daily_prices(read_models(spark, folder, today).fact_days)


def coin_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity periods of each coin's tickers and names."""
    return history.coin_name_history(read_markets(spark, folder))


def rolling_avg_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days on which a closing price crosses its rolling average."""
    return momentum.rolling_avg_crossovers(
        read_models(spark, folder).coin_daily_metrics
    )


def backtest_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the crossover strategy against buy-and-hold for each coin."""
    return momentum.backtest_crossovers(read_models(spark, folder).coin_daily_metrics)


def momentum_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each coin's exponential moving averages and relative strength."""
    return momentum.momentum_indicators(read_models(spark, folder).coin_days)


def similar_coins(spark: SparkSession, folder: str) -> DataFrame:
    """Find each coin's five nearest neighbours by return similarity."""
    return similarity.similar_coins(read_returns(spark, folder))


def comovement_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group coins with correlated returns."""
    return similarity.comovement_groups(coin_returns(spark, folder))


def market_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each coin's loading on the factor that best explains all returns."""
    return similarity.market_factor(read_returns(spark, folder))


def cluster_coins(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster coins into five segments by size, volume and volatility."""
    return segments.cluster_coins(read_markets(spark, folder))


def volatility_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Label each coin-day with its volatility regime: calm or turbulent."""
    return regimes.volatility_regimes(
        read_markets(spark, folder), read_sentiment(spark, folder)
    )


def forecast_volume(
    spark: SparkSession, folder: str, split: date = SPLIT_DATE
) -> DataFrame:
    """Return forecast and actual next-day volume."""
    return forecasts.forecast_volume(read_markets(spark, folder), split)


def predict_large_moves(
    spark: SparkSession, folder: str, split: date = SPLIT_DATE
) -> DataFrame:
    """Return the predicted probability of a price move over 5% and the actual outcome."""
    sentiment_df = read_sentiment(spark, folder)
    return forecasts.predict_large_moves(
        read_returns(spark, folder), sentiment_df, split
    )

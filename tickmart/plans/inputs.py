"""Input readers shared by the named queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickmart.analytics.returns import daily_returns
from tickmart.analytics.ticks import clean_ticks
from tickmart.dates import calendar_through
from tickmart.models import staging
from tickmart.models.lineage import Models
from tickmart.sources.inputs import read_table

# Default calendar end date for named queries, fixed so that results are reproducible.
REPORTING_DATE = date(2024, 12, 31)


def read_models(
    spark: SparkSession, folder: str, today: date = REPORTING_DATE
) -> Models:
    """Return all models as lazy DataFrames over the folder's raw tables."""
    table_names = ("raw_trades", "raw_markets", "raw_sentiment", "pair_coins")
    return Models(
        *(read_table(spark, folder, name) for name in table_names),
        calendar_through(today),
    )


def read_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged ticks, including duplicates."""
    return staging.stage_trades(read_table(spark, folder, "raw_trades"))


def read_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged market snapshots."""
    return staging.stage_markets(read_table(spark, folder, "raw_markets"))


def read_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged sentiment scores."""
    return staging.stage_sentiment(read_table(spark, folder, "raw_sentiment"))


def read_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned tick history."""
    return clean_ticks(read_table(spark, folder, "raw_trades"))


def read_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily returns for all coins."""
    return daily_returns(read_markets(spark, folder))

"""Queries that run data quality checks on the models and audit the feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickmart.feeds.trades import normalize_trades
from tickmart.jobs.build import run_checks
from tickmart.jobs.warehouse import Warehouse
from tickmart.plans.inputs import REPORTING_DATE, read_markets, read_models, read_trades
from tickmart.quality import checks, completeness, model_audits, raw_audits
from tickmart.quality.suite import WAREHOUSE_CHECKS
from tickmart.sources.inputs import read_table

_RAW_TABLES = ("raw_trades", "raw_markets", "raw_sentiment")


def quality_report(
    spark: SparkSession, folder: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Run the data quality checks on all nine models and count failures per check."""
    models = read_models(spark, folder, today).pinned()
    return run_checks(Warehouse.scratch(spark), models.by_name()).report


def quality_failures(
    spark: SparkSession, folder: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Return the failing values for each check."""
    models = read_models(spark, folder, today).pinned()
    return checks.quality_failures(models.by_name(), WAREHOUSE_CHECKS)


def orphan_keys(
    spark: SparkSession, folder: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Find foreign keys with no matching row in the parent model."""
    return model_audits.orphan_keys(read_models(spark, folder, today))


def calendar_coverage(
    spark: SparkSession, folder: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Return the date dimension with the fact table's daily coin, tick and sentiment coverage."""
    models = read_models(spark, folder, today)
    return model_audits.calendar_coverage(models.fact_trades, models.dim_date)


def frozen_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Find stale prices: periods in which a coin's snapshot price did not change."""
    return model_audits.frozen_prices(read_markets(spark, folder))


def tick_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return trades corrected by the exchange, with their before and after values."""
    return model_audits.tick_corrections(read_table(spark, folder, "raw_trades"))


def duplicate_trade_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find trade ids that occur more than once."""
    return model_audits.duplicate_trade_ids(read_trades(spark, folder))


def approx_distinct_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts and approximate distinct trade counts per day, week and month."""
    return model_audits.approx_distinct_trades(read_trades(spark, folder))


def restated_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Find daily bars that late-arriving ticks changed after first publication."""
    return model_audits.restated_bars(read_table(spark, folder, "raw_trades"))


def loaded_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw rows per source, pair and day."""
    return raw_audits.loaded_row_counts(
        *(read_table(spark, folder, name) for name in _RAW_TABLES)
    )


def raw_schema_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit every raw column for nulls and strings that exceed the length limit."""
    tables = {name: read_table(spark, folder, name) for name in _RAW_TABLES}
    return raw_audits.raw_schema_audit(tables)


def landed_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Report which configured pairs have landed ticks for each day."""
    return completeness.landed_partitions(
        read_table(spark, folder, "landed_trades"),
        read_table(spark, folder, "pair_coins"),
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the stream, landing zone and raw table to find missing ticks."""
    return completeness.layer_reconciliation(
        normalize_trades(read_table(spark, folder, "trade_messages")),
        read_table(spark, folder, "landed_trades"),
        read_table(spark, folder, "raw_trades"),
    )


def trade_id_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of missing trade ids to backfill."""
    return completeness.trade_id_gaps(read_table(spark, folder, "raw_trades"))


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods with no messages on the trade stream."""
    return completeness.feed_outages(read_table(spark, folder, "trade_messages"))


def approx_ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate daily percentiles of tick ingestion latency."""
    return completeness.approx_ingest_latency(
        read_table(spark, folder, "trade_messages")
    )

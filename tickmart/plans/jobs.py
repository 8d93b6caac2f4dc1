"""Queries that run each batch job in a scratch warehouse seeded from the data folder."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickmart.jobs import (
    archive,
    build,
    daily,
    rebuild,
    refresh,
    release,
    repair,
    ticks,
)
from tickmart.jobs.warehouse import Warehouse
from tickmart.plans.inputs import REPORTING_DATE
from tickmart.session import run_concurrently
from tickmart.sources.inputs import read_responses, read_table, stream_table
from tickmart.sources.parquet_table import ParquetTable
from tickmart.sources.schemas import INPUT_TABLES

# Default run date for the archive job.
ARCHIVING_DATE = date(2024, 6, 1)


def ingest_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily snapshots to the landing zone and return its contents."""
    return _land(spark, folder, "markets")


def ingest_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily sentiment scores to the landing zone and return its contents."""
    return _land(spark, folder, "sentiment")


def load_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Load new snapshot dates from the landing zone and return the raw table."""
    return _land_and_load(spark, folder, "markets")


def load_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Load new sentiment dates from the landing zone and return the raw table."""
    return _land_and_load(spark, folder, "sentiment")


def daily_ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Land and load both daily feeds, and report the status of each date."""
    warehouse = _create_seeded_warehouse(spark, folder, "markets", "sentiment")
    return daily.daily_ingest_run(warehouse, read_responses(spark, folder)).report


def sentiment_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing sentiment dates from later responses and list each date with its origin."""
    responses_df = read_table(spark, folder, "sentiment_responses")
    return daily.sentiment_backfill(
        _create_seeded_warehouse(spark, folder, "sentiment"), responses_df
    )


def load_trade_days(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed pair-days missing from the raw table and report the status of each."""
    landed_df = read_table(spark, folder, "landed_trades")
    return ticks.load_trade_days(
        _create_seeded_warehouse(spark, folder, "trades"), landed_df
    )


def load_new_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed ticks missing from the raw table and return the appended rows."""
    landed_df = read_table(spark, folder, "landed_trades")
    return ticks.load_new_trades(
        _create_seeded_warehouse(spark, folder, "trades"), landed_df
    ).appended


def tick_load_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scheduled tick load for every landed date, and report on each configured pair."""
    landed_df, pair_coins_df = (
        read_table(spark, folder, name) for name in ("landed_trades", "pair_coins")
    )
    return ticks.tick_load_run(
        _create_seeded_warehouse(spark, folder, "trades"), landed_df, pair_coins_df
    )


def repair_trade_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill trade id gaps from the captured stream and report what is still missing per gap."""
    messages_df = read_table(spark, folder, "trade_messages")
    return repair.repair_trade_gaps(
        _create_seeded_warehouse(spark, folder, "trades"), messages_df
    )


def archive_landing(
    spark: SparkSession, folder: str, today: date = ARCHIVING_DATE
) -> DataFrame:
    """Partition landed ticks by hour, archive old dates, and list each storage tier's contents."""
    landing_zone = archive.TieredLanding(Warehouse.scratch(spark))
    landing_zone.hourly.append(read_table(spark, folder, "landed_trades"))
    landing_zone.archive_old(today)
    return landing_zone.contents()


def merge_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert landed ticks into the current ticks table and return the merged table."""
    warehouse = Warehouse.scratch(spark)
    ticks.initialize_current_ticks(warehouse, read_table(spark, folder, "raw_trades"))
    return ticks.merge_keep_last(warehouse, read_table(spark, folder, "landed_trades"))


def rebucket_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Repartition landed ticks by trade hour and return the counts for each new partition."""
    landed_df = read_table(spark, folder, "landed_trades")
    return ticks.rebucket_landing(Warehouse.scratch(spark), landed_df)


def build_marts(
    spark: SparkSession, folder: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Publish and validate all nine models, and report their row counts and failed checks."""
    warehouse = Warehouse.scratch(spark)
    # The build never writes to the raw tables, so read them in place from the data folder.
    for source in warehouse.raw:
        name = f"raw_{source}"
        warehouse.raw[source] = ParquetTable(
            spark, f"{folder}/{name}.parquet", INPUT_TABLES[name]
        )
    models = warehouse.models(read_table(spark, folder, "pair_coins"), today)
    return build.build_marts(warehouse, models, refreshable=False).report


def republish_marts(
    spark: SparkSession, folder: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Publish all models, run the three loads, republish, and report the reader-visible state."""
    warehouse = _create_seeded_warehouse(
        spark, folder, "trades", "markets", "sentiment"
    )
    pair_coins_df = read_table(spark, folder, "pair_coins")
    build.materialize_models(
        warehouse, warehouse.models(pair_coins_df, today), refreshable=False
    )
    return release.republish_marts(
        warehouse, pair_coins_df, today, lambda: _load_all(warehouse, folder)
    )


def incremental_fact_refresh(
    spark: SparkSession, folder: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Build the marts, run the three loads, refresh incrementally, and return the fact table."""
    warehouse = _create_seeded_warehouse(
        spark, folder, "trades", "markets", "sentiment"
    )
    pair_coins_df = read_table(spark, folder, "pair_coins")
    build.materialize_models(
        warehouse, warehouse.models(pair_coins_df, today), ["marts"]
    )
    _load_all(warehouse, folder)
    return refresh.refresh_marts(warehouse, pair_coins_df, today).drop(
        "loaded_at", "market_date"
    )


def feeds_to_fact(
    spark: SparkSession, folder: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Build a warehouse from only the captured feeds and return the fact table."""
    result = rebuild.feeds_to_fact(
        Warehouse.scratch(spark),
        stream_table(spark, folder, "trade_messages"),
        read_responses(spark, folder),
        read_table(spark, folder, "pair_coins"),
        today,
    )
    return result.report.drop("loaded_at", "market_date")


def _create_seeded_warehouse(
    spark: SparkSession, folder: str, *sources: str
) -> Warehouse:
    """Create a scratch warehouse, seeding the raw tables for ``sources`` from the data folder."""
    warehouse = Warehouse.scratch(spark)

    def seed_raw_table(source: str) -> None:
        warehouse.raw[source].append(read_table(spark, folder, f"raw_{source}"))

    run_concurrently(spark, [partial(seed_raw_table, source) for source in sources])
    return warehouse


def _load_all(warehouse: Warehouse, folder: str) -> None:
    spark = warehouse.spark
    load_tasks = [
        lambda: ticks.load_new_trades(
            warehouse, read_table(spark, folder, "landed_trades")
        ),
        lambda: daily.daily_ingest_run(warehouse, read_responses(spark, folder)),
    ]
    run_concurrently(spark, load_tasks)


def _land(spark: SparkSession, folder: str, source: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    daily.land_new_dates(
        warehouse, source, read_responses(spark, folder, source)[source]
    )
    return warehouse.landing[source].read().drop("dt")


def _land_and_load(spark: SparkSession, folder: str, source: str) -> DataFrame:
    warehouse = _create_seeded_warehouse(spark, folder, source)
    daily.land_new_dates(
        warehouse, source, read_responses(spark, folder, source)[source]
    )
    daily.load_new_dates(warehouse, source)
    return warehouse.raw[source].read().drop("dt")

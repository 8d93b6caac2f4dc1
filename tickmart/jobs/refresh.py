"""Incrementally refresh the marts after loads, without rebuilding unchanged days."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, expr

from tickmart.functions.keys import surrogate_key
from tickmart.jobs.build import materialize_models
from tickmart.jobs.build_state import BuildState, fingerprint_raw_partitions
from tickmart.jobs.warehouse import Warehouse
from tickmart.models.lineage import Models
from tickmart.models.marts import dim_coin
from tickmart.models.metrics import ROLLING_ROWS
from tickmart.operators.selection import semi_join, top_per_key
from tickmart.session import checkpoint
from tickmart.sources.parquet_table import ParquetTable

log = logging.getLogger(__name__)


def refresh_marts(
    warehouse: Warehouse, pair_coins: DataFrame, today: date | None = None
) -> DataFrame:
    """Refresh the marts to match a full build from the raw tables, and return the fact table.

    Ticks and snapshots are read only for days whose raw partitions changed. Facts are recomputed
    only for those days and each coin's next six rows, whose rolling average includes them. A
    partition is rewritten only if at least one of its rows changes.
    """
    models = warehouse.models(pair_coins, today)
    state = BuildState(warehouse)
    fingerprints = fingerprint_raw_partitions(models)
    # Safe to collect: at most one row per source and calendar day.
    previous = set(state.built_from.read().collect())
    current = set(fingerprints.collect())
    if not previous or any(
        row.in_calendar and row.dt > models.calendar.last for row in previous
    ):
        log.info(
            "building in full: there is no finished build, or it reaches beyond today"
        )
        materialize_models(warehouse, models, ["marts"])
        return warehouse.mart("fact_trades").published().read()

    fact_table = warehouse.mart("fact_trades").published()
    changes = current - previous
    changed_days = sorted({row.dt for row in changes})
    log.info("refreshing for %d changed days", len(changed_days))
    if market_days := {row.dt for row in changes if row.source != "sentiment"}:
        state.coin_days.overwrite_folders(
            _filter_to_days(models, sorted(market_days)).coin_days
        )
    warehouse.rebuild_mart("dim_date", models.dim_date)
    if changes:
        coin_days = state.coin_days.read()
        _refresh_dim_coin(warehouse, coin_days, changed_days)
        warehouse.rebuild_mart("dim_sentiment", models.dim_sentiment)
        _upsert_facts(
            fact_table, compute_affected_facts(models, coin_days, changed_days)
        )
        fact_table.take_name(warehouse.schema_name("marts"), "fact_trades")
        state.built_from.overwrite(fingerprints)
    return fact_table.read()


def compute_affected_facts(
    models: Models, coin_days: DataFrame, days: list[date]
) -> DataFrame:
    """Compute facts for ``days`` and for later rows whose rolling average includes them.

    ``days`` must be sorted in ascending order.
    """
    lookback = ROLLING_ROWS - 1
    day = col("market_date")
    history = semi_join(coin_days, coin_days.where(day.isin(days)).select("coin_id"))
    # Select by row count, since a coin's adjacent rows may be any number of days apart.
    preceding = top_per_key(
        history.where(day < days[0]), ["coin_id"], [day.desc()], lookback
    )
    following = top_per_key(history.where(day > days[-1]), ["coin_id"], [day], lookback)
    in_range = history.where(day.between(days[0], days[-1]))
    candidates = in_range.union(preceding.union(following).drop("position"))
    coin_window = Window.partitionBy("coin_id").orderBy("market_date")
    flags = {
        "needed": bool_or(day.isin(days)).over(
            coin_window.rowsBetween(-lookback, lookback)
        ),
        "affected": bool_or(day.isin(days)).over(coin_window.rowsBetween(-lookback, 0)),
    }
    input_rows = checkpoint(candidates.withColumns(flags).where("needed"))
    affected_keys = input_rows.where("affected").select(
        surrogate_key("coin_id", "market_date").alias("trade_id")
    )
    return models.facts_from(input_rows).join(affected_keys, "trade_id", "semi")


def _filter_to_days(models: Models, days: list[date]) -> Models:
    date_filter = col("dt").isin(days)
    trades = models.raw_trades.where(date_filter)
    markets = models.raw_markets.where(date_filter)
    return replace(models, raw_trades=trades, raw_markets=markets)


def _refresh_dim_coin(
    warehouse: Warehouse, coin_days: DataFrame, days: list[date]
) -> None:
    """Recompute only the coins in ``days`` that are new, renamed or seen earlier than recorded."""
    existing = warehouse.mart("dim_coin").published().read()
    join_condition = expr(
        "seen.coin_id = known.coin_id AND seen.symbol <=> known.symbol"
        " AND seen.name <=> known.name AND market_date >= first_seen_date"
    )
    incoming = coin_days.where(col("market_date").isin(days)).alias("seen")
    changed_ids = checkpoint(
        incoming.join(existing.alias("known"), join_condition, "anti")
        .select("coin_id")
        .distinct()
    )
    if not changed_ids.isEmpty():
        recomputed = dim_coin(semi_join(coin_days, changed_ids))
        warehouse.rebuild_mart(
            "dim_coin",
            existing.join(changed_ids, "coin_id", "anti").unionByName(recomputed),
        )


def _upsert_facts(fact_table: ParquetTable, updates: DataFrame) -> None:
    fact_table.recover()
    updates = checkpoint(updates)
    changed = updates.drop("loaded_at").subtract(
        fact_table.read_folders(updates).drop("loaded_at")
    )
    fact_table.upsert(
        checkpoint(updates.join(changed, "trade_id", "semi")), ["trade_id"]
    )

"""Bootstrap a warehouse from existing raw tables or from the captured feeds alone."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickmart.functions.times import epoch_hour
from tickmart.jobs.build import build_marts
from tickmart.jobs.daily import daily_ingest_run
from tickmart.jobs.warehouse import Outcome, Warehouse
from tickmart.session import checkpoint, run_concurrently
from tickmart.streaming.landing import TradeLanding

log = logging.getLogger(__name__)


def bulk_load(warehouse: Warehouse, source: str, df: DataFrame) -> int:
    """Atomically append rows to a source's raw table and return the row count.

    There is no check for already loaded rows. Columns are cast to the declared types. For files
    whose types vary, see ``import_daily_files``.
    """
    raw_table = warehouse.raw[source]
    raw_table.recover()
    with warehouse.loading(source, df):
        raw_table.append_whole(df)
    row_count = df.count()
    log.info("%s: loaded %d rows", source, row_count)
    return row_count


def feeds_to_fact(
    warehouse: Warehouse,
    message_stream: DataFrame,
    responses: Mapping[str, DataFrame],
    pair_coins: DataFrame,
    today: date | None = None,
) -> Outcome:
    """Land and load all three feeds, build and validate the marts, and return the fact table.

    Every stage skips completed work, so an interrupted run can be restarted at any point.
    Malformed messages are quarantined; failed dates and checks are listed in the result.
    A later run also loads any ticks and corrections captured since the previous one.
    """
    tasks = [
        lambda: _sync_raw_from_landing(
            warehouse, TradeLanding(warehouse).drain(message_stream)
        ),
        lambda: daily_ingest_run(warehouse, responses),
    ]
    _, ingest = run_concurrently(warehouse.spark, tasks)
    build = build_marts(warehouse, warehouse.models(pair_coins, today))
    return Outcome(
        warehouse.marts["fact_trades"].read(), [*ingest.failures, *build.failures]
    )


def _sync_raw_from_landing(warehouse: Warehouse, landed: DataFrame) -> None:
    """Upsert landed ticks into the raw table, rewriting only date partitions with corrections."""
    raw_table = warehouse.raw["trades"]
    raw_table.recover()
    keys = ["trade_id", "symbol", "dt", "hour"]

    def with_hour(ticks: DataFrame) -> DataFrame:
        return ticks.withColumn("hour", epoch_hour("trade_time_ms"))

    def upsert_ticks(existing: DataFrame, new: DataFrame) -> DataFrame:
        return (
            with_hour(existing)
            .join(with_hour(new), keys, "anti")
            .drop("hour")
            .unionByName(new)
        )

    existing = with_hour(raw_table.read())
    delta = checkpoint(landed.subtract(existing) if raw_table.exists() else landed)
    # Safe to broadcast: at most one row per calendar day.
    stale_days = broadcast(
        checkpoint(delta.join(existing, keys, "semi").select("dt").distinct())
    )
    with warehouse.loading("trades", delta):
        if not stale_days.isEmpty():
            raw_table.merge(delta.join(stale_days, "dt", "semi"), upsert_ticks)
        raw_table.append(delta.join(stale_days, "dt", "anti"))

"""Backfill trade ID gaps in the raw table from the captured stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when, zeroifnull

from tickmart.feeds.trades import select_valid_ticks, parse_messages
from tickmart.functions.numbers import finite_or_null
from tickmart.jobs.warehouse import Warehouse
from tickmart.operators.ordered import with_exclusive_cumsum
from tickmart.operators.selection import latest_per_key
from tickmart.quality.completeness import trade_id_gaps
from tickmart.session import checkpoint
from tickmart.sources.raw_ticks import TICK_KEY_COLUMNS, normalize_ticks

_GAP_KEYS = ["symbol", "first_missing_id"]
_ARRIVAL_ORDER = ["received_at", "message_id"]


def repair_trade_gaps(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Append the latest valid message for each trade that falls in a gap in its pair's IDs.

    Returns each original gap with the recovered trade count and USD volume, and the number of IDs
    that must still be fetched. The job is idempotent and never modifies existing rows.
    """
    raw_table = warehouse.raw["trades"]
    raw_table.recover()
    gaps = checkpoint(trade_id_gaps(raw_table.read()))
    valid_ticks = normalize_ticks(
        select_valid_ticks(parse_messages(messages)), *_ARRIVAL_ORDER
    )
    ticks = checkpoint(latest_per_key(valid_ticks, TICK_KEY_COLUMNS, _ARRIVAL_ORDER))
    recovered = checkpoint(
        ticks.join(
            _match_ticks_to_gaps(ticks.select(TICK_KEY_COLUMNS), gaps), TICK_KEY_COLUMNS
        )
    )
    with warehouse.loading("trades", recovered):
        raw_table.append_whole(recovered)
    totals = recovered.groupBy(_GAP_KEYS).agg(
        count("*").alias("trades"),
        F.sum(when(col("price") > 0, finite_or_null("quote_qty"))).alias(
            "recovered_volume_usd"
        ),
    )
    return gaps.join(totals, _GAP_KEYS, "left").select(
        *_GAP_KEYS,
        "last_missing_id",
        zeroifnull("trades").alias("recovered_count"),
        (col("missing_count") - zeroifnull("trades")).alias("still_missing"),
        "recovered_volume_usd",
    )


def _match_ticks_to_gaps(ticks: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return the keys of ticks that fall in a gap, with that gap's ``first_missing_id``.

    Joining on the pair alone would compare each of its ticks with each of its gaps. Instead, ticks
    and gap starts are sorted together, and each tick is checked only against the last gap that
    starts at or before it.
    """
    starts = gaps.withColumns({"trade_id": col("first_missing_id"), "opens": lit(1)})
    events = starts.unionByName(
        ticks.withColumn("opens", lit(0)), allowMissingColumns=True
    )
    numbered = with_exclusive_cumsum(
        events, ["symbol"], ["trade_id", desc("opens")], started="opens"
    )
    numbered = checkpoint(numbered.withColumn("gap_no", col("started") + col("opens")))
    gap_bounds = numbered.where("opens = 1").select(
        *_GAP_KEYS, "last_missing_id", "gap_no"
    )
    candidates = numbered.where("opens = 0 AND gap_no > 0").select(
        *TICK_KEY_COLUMNS, "gap_no"
    )
    joined = candidates.join(gap_bounds, ["symbol", "gap_no"])
    return joined.where("trade_id <= last_missing_id").select("trade_id", *_GAP_KEYS)

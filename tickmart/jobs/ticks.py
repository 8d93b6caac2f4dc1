"""Jobs that load, compact, upsert and repartition ticks."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    lit,
    struct,
    to_json,
    unix_date,
    upper,
    when,
    xxhash64,
)

from tickmart.dates import DateRange
from tickmart.functions.keys import id_block, pair_folder
from tickmart.functions.numbers import exact_sum
from tickmart.functions.times import is_epoch_ms
from tickmart.jobs.warehouse import Warehouse
from tickmart.operators.selection import latest_per_key, semi_join
from tickmart.session import checkpoint
from tickmart.sources.inputs import create_literal_df
from tickmart.sources.parquet_table import ParquetTable
from tickmart.sources.raw_ticks import (
    TICK_KEY_NOT_NULL,
    TICK_KEY_COLUMNS,
    normalize_ticks,
)
from tickmart.sources.schemas import RAW_TRADES

log = logging.getLogger(__name__)

_MERGE_LOG_SCHEMA = {"merge_no": "bigint", "fingerprint": "string"}
_MAX_WARNING_EXAMPLES = 10


@dataclass(frozen=True)
class TickLoadResult:
    """The result of ``load_new_trades``."""

    appended: DataFrame
    rows_loaded: int
    rows_without_identity: int


def load_new_trades(warehouse: Warehouse, landed: DataFrame) -> TickLoadResult:
    """Append the latest landed version of each tick that is not already in the raw table.

    Existing rows are never modified, and the next run completes an interrupted one. Cost scales
    with the landed data: only raw partitions that may contain one of its IDs are scanned.
    """
    landed_count, null_key_count = landed.agg(
        F.count("*"), count_if(~expr(TICK_KEY_NOT_NULL))
    ).first()
    if landed_count == 0:
        log.info("no ticks have landed; nothing to load")
        return TickLoadResult(landed.select(*RAW_TRADES), 0, 0)
    new_ticks = _append_new_ticks(
        warehouse,
        latest_per_key(normalize_ticks(landed), TICK_KEY_COLUMNS, ["ingested_at"]),
    )
    result = TickLoadResult(new_ticks, new_ticks.count(), null_key_count)
    log.info(
        "loaded %d ticks; %d rows had no pair or id", result.rows_loaded, null_key_count
    )
    return result


def tick_load_run(
    warehouse: Warehouse,
    landed: DataFrame,
    pairs: DataFrame,
    dates: DateRange | None = None,
) -> DataFrame:
    """Run the scheduled load of the configured ``pairs`` for ``dates``, or for all landed dates.

    Equivalent to running ``load_new_trades`` on each date's partitions, oldest first, but in one
    pass. Returns a ``status`` per ``symbol`` and ``run_date``: ``skipped`` if no configured pair
    landed data that day, ``empty`` if this pair landed none (only a warning), ``current`` if
    nothing was new, and ``loaded`` otherwise.
    """
    dates = dates or DateRange.spanning(landed, "dt")
    pairs = pairs.select(col("symbol").alias("pair"))
    batch = landed.where(dates.contains("dt")).withColumn("pair", upper("symbol"))
    batch = semi_join(batch, pairs)
    counts = checkpoint(
        batch.groupBy("pair", "dt").agg(
            F.count("*").alias("landed_rows"),
            count_if(isnull("trade_id")).alias("unidentified_rows"),
        )
    )
    versions = normalize_ticks(batch, "dt").withColumn("earliness", -unix_date("dt"))
    new_ticks = latest_per_key(versions, TICK_KEY_COLUMNS, ["earliness", "ingested_at"])
    if not counts.isEmpty():
        new_ticks = _append_new_ticks(warehouse, new_ticks)
    loaded_counts = new_ticks.groupBy(col("symbol").alias("pair"), "dt").agg(
        F.count("*").alias("rows_loaded")
    )
    status = (
        when(
            ~array_contains(counts.agg(collect_set("dt")).scalar(), col("dt")),
            "skipped",
        )
        .when(col("landed_rows") == 0, "empty")
        .when(col("rows_loaded") == 0, "current")
        .otherwise("loaded")
    )
    count_cols = ["landed_rows", "unidentified_rows", "rows_loaded"]
    report = checkpoint(
        _cross_join_pairs_and_days(pairs, dates.spine(warehouse.spark, "dt"))
        .join(counts, ["pair", "dt"], "left")
        .join(loaded_counts, ["pair", "dt"], "left")
        .fillna(0, count_cols)
        .select("pair", "dt", status.alias("status"), *count_cols)
    )
    _warn_empty_pair_days(report)
    return report.withColumnsRenamed({"pair": "symbol", "dt": "run_date"})


def load_trade_days(
    warehouse: Warehouse,
    landed: DataFrame,
    pairs: Sequence[str] | None = None,
    dates: DateRange | None = None,
) -> DataFrame:
    """Append whole landed pair-days unchanged, skipping those already in the raw table.

    Intended for completed days: ticks that land after their day was loaded need
    ``load_new_trades``. Defaults to all landed pairs and dates. Returns a ``status`` per pair and
    ``dt``: ``loaded``, ``skipped`` or ``empty`` (only a warning).
    """
    raw_table = warehouse.raw["trades"]
    raw_table.recover()
    # Track loads explicitly: a landing partition with only late ticks or lower-case symbols leaves
    # no matching raw row, so a rerun could not tell that it was already loaded.
    load_log = warehouse.table("raw/loaded_pair_days", {"pair": "string", "dt": "date"})
    if dates:
        landed = landed.where(dates.contains("dt"))
    landed = landed.withColumn("pair", upper("symbol"))
    counts = checkpoint(
        landed.groupBy("pair", "dt").agg(F.count("*").alias("landed_rows"))
    )
    days = dates.spine(warehouse.spark, "dt") if dates else counts.select("dt")
    existing = (
        raw_table.read_folders(days)
        .selectExpr("symbol AS pair", "dt")
        .union(load_log.read())
    )
    status = (
        when(col("is_present"), "skipped")
        .when(col("landed_rows") == 0, "empty")
        .otherwise("loaded")
    )
    pairs_df = counts.where("pair IS NOT NULL").select("pair")
    if pairs is not None:
        pairs_df = create_literal_df(
            warehouse.spark, {"pair": "string"}, [[p.upper()] for p in pairs]
        )
    report = checkpoint(
        _cross_join_pairs_and_days(pairs_df, days)
        .join(counts, ["pair", "dt"], "left")
        .join(
            existing.distinct().withColumn("is_present", lit(True)),
            ["pair", "dt"],
            "left",
        )
        .fillna({"landed_rows": 0})
        .select("pair", "dt", status.alias("status"), "landed_rows")
    )
    pending_pair_days = report.where("status = 'loaded'").select("pair", "dt")
    new_ticks = semi_join(landed, pending_pair_days).select(*RAW_TRADES)
    with warehouse.loading("trades", new_ticks):
        raw_table.append_whole(new_ticks, (load_log, pending_pair_days))
    _warn_empty_pair_days(report)
    rows_loaded = expr("IF(status = 'loaded', landed_rows, 0)")
    return report.withColumnRenamed("pair", "symbol").withColumn(
        "rows_loaded", rows_loaded
    )


def compact_trade_days(warehouse: Warehouse, dates: DateRange) -> DataFrame:
    """Compact small files left in raw partitions by frequent loads, and return daily row counts."""
    raw_table = warehouse.raw["trades"]
    days = dates.spine(warehouse.spark, "dt")
    raw_table.compact(days)
    warehouse.ensure_raw_tables("trades")
    return (
        raw_table.read_folders(days).groupBy("dt").agg(F.count("*").alias("row_count"))
    )


def get_current_ticks_table(warehouse: Warehouse) -> ParquetTable:
    """Return the table maintained by ``merge_keep_last``, which has one row per tick.

    It is partitioned by pair and ID block, so a correction goes to the same partition as the
    original even if the trade time changes, and a merge rewrites only the affected ID blocks.
    """
    partition_exprs = {"pair": pair_folder("symbol"), "id_block": id_block("trade_id")}
    schema = RAW_TRADES | {"outcome": "string", "merge_no": "bigint"}
    schema |= {"pair": "string", "id_block": "bigint"}
    options = {"partition_by": list(partition_exprs), "derived": partition_exprs}
    return warehouse.table("live/current_ticks", schema, **options)


def initialize_current_ticks(warehouse: Warehouse, raw_trades: DataFrame) -> None:
    """Overwrite the current ticks table with the latest version of each raw tick."""
    warehouse.set_aside(
        "ticks_without_identity", _select_ticks_missing_keys(raw_trades)
    )
    ticks = latest_per_key(
        normalize_ticks(raw_trades), TICK_KEY_COLUMNS, ["ingested_at"]
    )
    audit_cols = {"outcome": lit("kept"), "merge_no": lit(0)}
    get_current_ticks_table(warehouse).overwrite(ticks.withColumns(audit_cols))


def merge_keep_last(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Upsert landed ticks into the current ticks table, and return that table.

    A landed row replaces an existing one regardless of timestamps. ``outcome`` is relative to the
    table before this merge: ``kept``, ``replaced`` or ``inserted``. A batch identical to the most
    recent one replays or resumes that merge without changing any outcome.
    """
    warehouse.set_aside("ticks_without_identity", _select_ticks_missing_keys(landed))
    table = get_current_ticks_table(warehouse)
    merge_no = _get_or_create_merge_number(warehouse, landed)
    audit_cols = {"outcome": lit("inserted"), "merge_no": lit(merge_no)}
    in_this_merge = col("merge_no") == merge_no

    def upsert_ticks(existing: DataFrame, new: DataFrame) -> DataFrame:
        updates = latest_per_key(new, TICK_KEY_COLUMNS, ["ingested_at"]).drop("outcome")
        match_outcome = (
            when(in_this_merge, col("outcome")).otherwise("replaced").alias("outcome")
        )
        merged = updates.join(
            existing.select(*TICK_KEY_COLUMNS, match_outcome), TICK_KEY_COLUMNS, "left"
        )
        unchanged = existing.join(updates, TICK_KEY_COLUMNS, "anti")
        return unchanged.unionByName(merged.fillna({"outcome": "inserted"}))

    table.merge(normalize_ticks(landed).withColumns(audit_cols), upsert_ticks)
    outcome = when(in_this_merge, col("outcome")).otherwise("kept")
    return table.read().select(*RAW_TRADES, outcome.alias("outcome"))


def rebucket_landing(warehouse: Warehouse, flushed: DataFrame) -> DataFrame:
    """Repartition ticks by trade hour instead of the collector's flush time.

    Only partitions that receive ticks are overwritten, and each is replaced in full, so the input
    must include every tick for the hours it covers. Existing ticks missing from the input are
    quarantined with a warning. Returns, per partition written, the row count read back and the
    number of rows that moved to another hour or day.
    """
    is_valid = coalesce(
        col("symbol").isNotNull() & is_epoch_ms("trade_time_ms"), lit(False)
    )
    warehouse.set_aside("ticks_without_folder", flushed.where(~is_valid))
    schema = RAW_TRADES | {"flush_date": "date", "flush_hour": "int"}
    table = warehouse.hourly_buckets("landing/refiled_trades", schema)
    ticks = flushed.where(is_valid).withColumnRenamed("dt", "flush_date")
    ticks = ticks.withColumn("symbol", upper("symbol")).withColumns(dict(table.derived))
    partitions = checkpoint(ticks.select(*table.partition_by).distinct())
    if table.exists():
        unmatched = checkpoint(
            table.read_folders(partitions).subtract(ticks.select(*table.schema))
        )
        if count := unmatched.count():
            warehouse.set_aside("ticks_of_replaced_folders", unmatched)
            log.warning(
                "%d stored ticks are not in this run and went to the quarantine", count
            )
    table.overwrite_folders(ticks)
    day_changed = col("flush_date") != col("dt")
    return (
        table.read_folders(partitions)
        .groupBy("symbol", "dt", "hour")
        .agg(
            F.count("*").alias("row_count"),
            count_if(day_changed | (col("flush_hour") != col("hour"))).alias(
                "moved_rows"
            ),
            count_if(day_changed).alias("moved_day_rows"),
        )
    )


def _select_ticks_missing_keys(ticks: DataFrame) -> DataFrame:
    return ticks.where(f"NOT ({TICK_KEY_NOT_NULL})").select(*RAW_TRADES)


def _append_new_ticks(warehouse: Warehouse, ticks: DataFrame) -> DataFrame:
    """Append and return the ticks not yet in the raw table. The input must be deduplicated."""
    raw_table = warehouse.raw["trades"]
    ticks = checkpoint(ticks)
    raw_table.recover()
    unmatched = ticks.join(raw_table.identities_near(ticks), TICK_KEY_COLUMNS, "anti")
    new_ticks = checkpoint(unmatched.select(ticks.columns))
    with warehouse.loading("trades", new_ticks):
        raw_table.append(new_ticks)
    return new_ticks


def _cross_join_pairs_and_days(pairs: DataFrame, days: DataFrame) -> DataFrame:
    """Cross join pairs and days by exploding a single date array, bounded by the calendar."""
    with_days = pairs.distinct().withColumn(
        "days", days.agg(collect_set("dt")).scalar()
    )
    return with_days.select("pair", explode("days").alias("dt"))


def _warn_empty_pair_days(report: DataFrame) -> None:
    empty = report.where("status = 'empty'").select(
        concat_ws(" ", "pair", "dt").alias("name")
    )
    if examples := [
        row.name for row in empty.orderBy("name").take(_MAX_WARNING_EXAMPLES)
    ]:
        log.warning(
            "%d pair-days had no ticks, first %s", empty.count(), ", ".join(examples)
        )


def _get_or_create_merge_number(warehouse: Warehouse, landed: DataFrame) -> int:
    """Return the latest merge number if its fingerprint matches, or record and return the next."""
    merge_log = warehouse.table("state/merges", _MERGE_LOG_SCHEMA)
    row_hash = xxhash64(to_json(struct(*RAW_TRADES)))
    fingerprint = ":".join(
        map(str, landed.agg(F.count("*"), exact_sum(row_hash)).first())
    )
    merge_no, last_fingerprint = merge_log.read().orderBy(desc("merge_no")).first() or (
        0,
        None,
    )
    if last_fingerprint != fingerprint:
        merge_no += 1
        merge_log.append(
            create_literal_df(
                warehouse.spark, _MERGE_LOG_SCHEMA, [(merge_no, fingerprint)]
            )
        )
    return merge_no

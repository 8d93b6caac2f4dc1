"""Land and load the two daily feeds for a single date or a date range in one job.

Reports have one row per date, so broadcasts and collects are bounded by the number of dates.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit, when

from tickmart.dates import DateRange
from tickmart.feeds.markets import first_snapshots
from tickmart.feeds.sentiment import get_latest_scores, sentiment_for_dates
from tickmart.jobs.warehouse import Outcome, Warehouse
from tickmart.models.staging import stage_sentiment
from tickmart.session import checkpoint, run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyFeed:
    """A feed's response-to-row transform and the name of its raw date string column."""

    pick_rows: Callable[[DataFrame], DataFrame]
    date_text: str


DAILY_FEEDS = {
    "markets": DailyFeed(first_snapshots, "ingested_date"),
    "sentiment": DailyFeed(sentiment_for_dates, "score_date"),
}


def land_new_dates(
    warehouse: Warehouse,
    source: str,
    responses: DataFrame,
    dates: DateRange | None = None,
) -> Outcome:
    """Write ``dates`` (default: all run dates) to the landing zone, skipping those already landed.

    The report has ``attempts``, ``rows_landed`` and a ``status`` per ``dt``: landed, skipped, or
    failed if no response produced a row. A failed date gets no partition and does not block others.
    """
    report = _land(warehouse, source, responses, dates)
    return warehouse.finish_run(
        f"land {source}", report, _get_failure_messages(report, source)
    )


def load_new_dates(
    warehouse: Warehouse, source: str, dates: DateRange | None = None
) -> Outcome:
    """Append landed ``dates`` (default: all) to the raw table, skipping any that already have rows.

    The report has ``rows_landed``, ``rows_loaded`` and a ``status`` per ``dt``: loaded, skipped,
    or failed if nothing has landed. Each date is loaded atomically.
    """
    report = _load_dates(
        warehouse, source, dates and dates.spine(warehouse.spark, "dt")
    )
    return warehouse.finish_run(
        f"load {source}", report, _get_failure_messages(report, source)
    )


def daily_ingest_run(
    warehouse: Warehouse,
    responses: Mapping[str, DataFrame],
    dates: DateRange | None = None,
) -> Outcome:
    """Land and then load each source in ``responses``, and report per source and run date.

    Sources run concurrently, and a failure in one does not block the others.
    """

    def ingest(source: str) -> DataFrame:
        run_dates = _land(warehouse, source, responses[source], dates).select(
            "dt", "attempts"
        )
        return _load_dates(warehouse, source, run_dates).withColumn(
            "source", lit(source)
        )

    reports = run_concurrently(
        warehouse.spark, [partial(ingest, source) for source in responses]
    )
    failures = [
        msg
        for messages in map(_get_failure_messages, reports, responses)
        for msg in messages
    ]
    report = reduce(DataFrame.union, reports).selectExpr(
        "source", "dt AS run_date", "attempts", "rows_landed", "status", "rows_loaded"
    )
    return warehouse.finish_run("daily ingest", report, failures)


def sentiment_backfill(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Backfill missing daily scores from the history in the responses.

    Returns every date that has a score after the backfill, with ``origin`` loaded or backfilled.
    """
    raw = warehouse.raw["sentiment"]
    raw.recover()
    existing_dates = stage_sentiment(raw.read()).select(
        col("score_date").cast("string")
    )
    missing_scores = checkpoint(
        get_latest_scores(responses).join(existing_dates, "score_date", "anti")
    )
    with warehouse.loading("sentiment", missing_scores):
        raw.append(missing_scores)
    backfilled = missing_scores.selectExpr(
        "date(score_date) AS score_date", "'backfilled' AS origin"
    )
    all_scores = stage_sentiment(raw.read()).drop("ingested_at")
    return all_scores.join(backfilled, "score_date", "left").fillna(
        {"origin": "loaded"}
    )


def _land(
    warehouse: Warehouse, source: str, responses: DataFrame, dates: DateRange | None
) -> DataFrame:
    landing = warehouse.landing[source]
    landing.recover()
    responses = responses.withColumn("dt", col("run_date"))
    if dates:
        responses = responses.where(dates.contains("run_date"))
    days = _count_per_day(
        responses, "attempts", dates and dates.spine(warehouse.spark, "dt")
    )
    counts_before = checkpoint(
        _count_per_day(landing.read_folders(days), "rows_before", days)
    )
    pending_days = broadcast(counts_before.where("rows_before = 0"))
    landing.append_whole(
        DAILY_FEEDS[source].pick_rows(responses.join(pending_days, "dt", "semi"))
    )
    status = (
        when(col("rows_landed") == 0, "failed")
        .when(col("rows_before") > 0, "skipped")
        .otherwise("landed")
    )
    counts_after = _count_per_day(
        landing.read_folders(counts_before), "rows_landed", counts_before
    )
    return counts_after.select("dt", "attempts", "rows_landed", status.alias("status"))


def _load_dates(warehouse: Warehouse, source: str, days: DataFrame | None) -> DataFrame:
    landing = warehouse.landing[source]
    raw = warehouse.raw[source]
    landing.recover()
    raw.recover()
    landed = landing.read() if days is None else landing.read_folders(days)
    days = _count_per_day(landed, "rows_landed", days)
    date_col = DAILY_FEEDS[source].date_text
    existing_dates = raw.read_folders(days).select(date_col).distinct()
    status = (
        when(col("rows_landed") == 0, "failed")
        .when(col(date_col).isNotNull(), "skipped")
        .otherwise("loaded")
    )
    report = checkpoint(
        days.join(existing_dates, col("dt").cast("string") == col(date_col), "left")
        .withColumn("status", status)
        .withColumn("rows_loaded", expr("IF(status = 'loaded', rows_landed, 0)"))
        .drop(date_col)
    )
    rows_to_load = landed.join(
        broadcast(report.where("status = 'loaded'")), "dt", "semi"
    )
    with warehouse.loading(source, rows_to_load):
        raw.append_whole(rows_to_load)
    return report


def _count_per_day(df: DataFrame, count_col: str, days: DataFrame | None) -> DataFrame:
    """Count rows per ``dt``. If ``days`` is given, return exactly those dates, zero-filled."""
    counts = df.groupBy("dt").agg(count("*").alias(count_col))
    return (
        counts
        if days is None
        else days.join(counts, "dt", "left").fillna({count_col: 0})
    )


def _get_failure_messages(report: DataFrame, source: str) -> list[str]:
    rows = sorted(report.collect(), key=lambda row: row.dt)
    for row in rows:
        log.info("%s: %s", source, row.asDict())
    return [f"no {source} rows for {row.dt}" for row in rows if row.status == "failed"]
